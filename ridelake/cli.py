"""The command line: one command per job, with exit status 1 when data is refused or a check fails."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.catalog import REPORTS, REPORTS_BY_TOPIC
from ridelake.errors import DataRefused
from ridelake.feeds import DAILY_FEEDS, MONTHLY_FEEDS
from ridelake.lake import Lake, Warehouse
from ridelake.plans import areas, backfill, chains, landing, settling, typed, warehouse
from ridelake.quality.gates import check_typed, require_passed
from ridelake.run_dates import ALL_DATES, RunDates
from ridelake.session import build_session
from ridelake.sources.tables import Tables
from ridelake.sources.views import register_views
from ridelake.streaming import completion, ingest, pairing, totals
from ridelake.streaming.runner import Pace, await_all

logger = logging.getLogger("ridelake")

FEEDS_BY_CADENCE = {"daily": DAILY_FEEDS, "monthly": MONTHLY_FEEDS}
STREAMS = {
    "typed-ingest": ingest.start_typed_ingest,
    "area-upsert": ingest.start_area_upsert,
    "weekly-totals": totals.start_weekly_totals,
    "stop-type-totals": totals.start_stop_type_totals,
    "pairing": pairing.start_pairing,
    "completion": completion.start_completion_watch,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_report_list())
        return 0
    try:
        _resolve_args(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.job(
            spark or build_session(f"ridelake {args.command}", dict(args.conf)), args
        )
    except (DataRefused, FileNotFoundError) as refusal:
        logger.error("%s", refusal)
        return 1
    return 0


def _land(spark: SparkSession, args: Namespace) -> None:
    """Land the complete extracts among the stored API responses as raw JSON."""
    landed = landing.land_extracts(
        Tables(spark, args.source).responses(), args.lake, args.feeds, args.dates
    )
    require_passed(landed.extracts.withColumnRenamed("complete", "passed"))


def _type(spark: SparkSession, args: Namespace) -> None:
    """Load landed JSON into the typed tables."""
    typed.load_typed(
        spark, args.lake, args.feeds, args.dates, args.max_files, args.by_portal
    ).raise_if_refused()


def _check(spark: SparkSession, args: Namespace) -> None:
    """Check the typed tables for schema, emptiness and nulls in required columns."""
    require_passed(check_typed(spark, args.lake, args.feeds, args.dates))


def _dimensions(spark: SparkSession, args: Namespace) -> None:
    """Load the route and stop dimensions and their bridge from the typed tables."""
    warehouse.load_dimensions(
        spark, args.lake, args.dates, args.load_date, args.passenger_date
    ).raise_if_refused()


def _facts(spark: SparkSession, args: Namespace) -> None:
    """Load the date dimension and the three facts from the typed tables."""
    warehouse.load_facts(
        spark, args.lake, args.dates, args.load_date
    ).raise_if_refused()


def _settle(spark: SparkSession, args: Namespace) -> None:
    """Store one row per service day and key of each published fact, for reports to read."""
    for feed in DAILY_FEEDS:
        logger.info(
            "%s: settled %d days",
            feed.name,
            len(settling.refresh_deduplicated(spark, args.lake, feed)),
        )


def _areas(spark: SparkSession, args: Namespace) -> None:
    """Load landed GeoJSON boundary releases into the area dimension."""
    require_passed(
        areas.load_areas(
            spark,
            args.lake,
            args.dates,
            args.load_date,
            args.repair,
            dict(args.property),
        )
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Land, type, gate and publish each portal's delivery."""
    chain = chains.run_daily if args.cadence == "daily" else chains.run_monthly
    verdicts = chain(
        Tables(spark, args.source).responses(), args.lake, args.dates, args.load_date
    )
    require_passed(verdicts.withColumn("passed", F.col("status") == "published"))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Type, gate and publish archived daily run dates, resuming where an earlier run stopped."""
    tables = Tables(spark, args.source)
    raw = {feed: tables.raw(feed) for feed in DAILY_FEEDS}
    backfill.backfill(
        spark,
        raw,
        args.lake,
        args.dates,
        args.load_date,
        args.dates_per_step,
        args.retry_held,
    )
    ledger = args.dates.select(backfill.read_backfill_ledger(spark, args.lake))
    require_passed(ledger.withColumn("passed", F.col("status") == "published"))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    await_all(
        STREAMS[args.name](spark, args.lake, pace=Pace(args.every, args.max_files))
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report or rebuild on an archive or a lake; the list command names them."""
    _write_or_show(REPORTS[args.name](spark, args.source, **args.settings), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the lake's typed tables, warehouse tables and marts."""
    register_views(spark, args.lake, args.dates)
    _write_or_show(spark.sql(args.query), args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _format_report_list() -> str:
    lines = []
    for topic, reports in REPORTS_BY_TOPIC.items():
        lines += [
            topic,
            *(
                f"  {report.__name__}: {inspect.getdoc(report).splitlines()[0]}"
                for report in reports
            ),
        ]
    return "\n".join(lines)


def _resolve_args(args: Namespace) -> None:
    """Turn the plain options into the objects that the jobs take."""
    if "cadence" in args:
        args.feeds = FEEDS_BY_CADENCE[args.cadence]
    if "date" in args:
        if args.date and (args.first or args.last):
            raise ValueError("give either --date or a range with --from and --to")
        args.dates = (
            RunDates.on(args.date) if args.date else RunDates(args.first, args.last)
        )
    if args.lake:
        args.lake = Lake(
            args.lake, _build_warehouse(args) if "warehouse" in args else None
        )
    elif args.warehouse:
        raise ValueError("--warehouse needs --lake")
    if "source" in args:
        args.source = args.source or args.lake
        if not args.source:
            raise ValueError("give --source or --lake")
    if args.command == "report":
        accepted = inspect.signature(REPORTS[args.name]).parameters
        given = {
            "dates": args.dates,
            "load_date": args.load_date,
            "cutoff": args.cutoff,
        }
        args.settings = {
            name: value
            for name, value in given.items()
            if value not in (None, ALL_DATES)
        }
        if unsupported := sorted(args.settings.keys() - accepted.keys()):
            raise ValueError(f"{args.name} takes no {' or '.join(unsupported)}")
        args.settings |= {
            name: getattr(args, name)
            for name in ("lake", "load_date")
            if name in accepted
        }


def _build_warehouse(args: Namespace) -> Warehouse:
    table_options: dict[str, dict[str, str]] = {}
    for name, value in args.table_option:
        table, separator, key = name.partition(".")
        if not separator:
            raise ValueError(f"{name!r} is not TABLE.KEY")
        table_options.setdefault(table, {})[key] = value
    target = args.warehouse or Lake(args.lake).warehouse.target
    return Warehouse(target, args.format, args.mode, dict(args.option), table_options)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _day(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise ArgumentTypeError(f"{text!r} is not a date such as 2026-06-01") from None


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a positive number")
    return int(text)


def _build_parser() -> ArgumentParser:
    pairs = {"type": _pair, "action": "append", "default": [], "metavar": "KEY=VALUE"}
    cadence, lake, source, dates, target, result = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    cadence.add_argument("cadence", choices=FEEDS_BY_CADENCE)
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    source.add_argument("--source", help="raw archive to read; by default the lake")
    dates.add_argument(
        "--date", type=_day, help="one run date; without any date, all that are found"
    )
    dates.add_argument(
        "--from", dest="first", type=_day, help="first run date of a range"
    )
    dates.add_argument("--to", dest="last", type=_day, help="last run date of a range")
    target.add_argument(
        "--load-date", type=_day, help="value of updated_at; by default today"
    )
    target.add_argument(
        "--warehouse",
        help="folder or dataset of the star schema; by default in the lake",
    )
    target.add_argument(
        "--format", default="parquet", help="Spark data source of the warehouse"
    )
    target.add_argument("--mode", choices=("replace", "append"), default="replace")
    target.add_argument("--option", help="write option of the warehouse", **pairs)
    target.add_argument(
        "--table-option",
        help="write option of one table, with a KEY of the form TABLE.KEY",
        **pairs,
    )
    result.add_argument(
        "--output", help="new Parquet folder for the result; by default it is shown"
    )
    result.add_argument("--rows", type=_count, default=20, help="rows to show")

    parser = ArgumentParser(
        prog="ridelake",
        description="Bus open data from API responses to a star schema.",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the reports.")

    def command(
        job: Callable[[SparkSession, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        sub = commands.add_parser(
            job.__name__[1:], parents=parents, help=job.__doc__, description=job.__doc__
        )
        sub.add_argument("--conf", help="Spark setting", **pairs)
        sub.set_defaults(job=job)
        return sub

    command(_run, cadence, lake, source, dates, target)
    command(_land, cadence, lake, source, dates)
    sub = command(_type, cadence, lake, dates)
    sub.add_argument(
        "--max-files",
        type=_count,
        help="most files per run date; by default one per input split",
    )
    sub.add_argument(
        "--by-portal", action="store_true", help="keep each row's portal_id"
    )
    command(_check, cadence, lake, dates)
    sub = command(_dimensions, lake, dates, target)
    sub.add_argument(
        "--passenger-date",
        type=_day,
        help="take route names from this day's passenger rows",
    )
    command(_facts, lake, dates, target)
    command(_settle, lake, target)
    sub = command(_areas, lake, dates, target)
    sub.add_argument(
        "--repair",
        action=BooleanOptionalAction,
        default=True,
        help="resolve crossing and flat rings",
    )
    sub.add_argument(
        "--property", help="a column and the publisher's name for it", **pairs
    )
    sub = command(_backfill, lake, source, dates, target)
    sub.add_argument("--dates-per-step", type=_count, default=backfill.DATES_PER_STEP)
    sub.add_argument(
        "--retry-held",
        action="store_true",
        help="take up again the run dates that were held back",
    )
    sub = command(_stream, lake, target)
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--every", help='interval such as "5 minutes"; by default stop when caught up'
    )
    sub.add_argument("--max-files", type=_count, help="most files per batch")
    sub = command(_report, source, dates, target, result)
    sub.add_argument("name", choices=REPORTS, metavar="name")
    sub.add_argument(
        "--lake",
        help="lake to write tables to; by default a new one under spark.checkpoint.dir",
    )
    sub.add_argument("--cutoff", type=_day, help="first day of a forecast")
    command(_sql, lake, dates, target, result).add_argument("query")
    return parser
