"""Parsing of stored responses from the portals' paginated API.

An *extract* is the data one portal sent for one feed on one run date. Its *probe* requests only record 1 and
reports the total record count; its *pages* contain the records. A response is *valid* if its body is a well-formed
envelope ``{api_id: {"list_total_count": n, "row": [{...}, ...]}}``. Only the latest valid response to each request
is *accepted*, and an extract is *complete* when the record count of its accepted pages equals the reported total.

Deduplication and completeness checks run on narrow header rows. Bodies are parsed again only for selected pages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.feeds import API_FEEDS, Feed
from ridelake.functions.arithmetic import null_to_zero
from ridelake.functions.calendar import target_ymd
from ridelake.functions.json_text import (
    parse_json_strict,
    quote_numbers,
    unescape_numbers,
    escape_numbers,
    unescape_value,
)
from ridelake.operators.joins import materialize_lookup
from ridelake.runtime import force_repartition, repartition_small_scan

PAGE_SIZE = 1000
EXTRACT_KEY = ["portal_id", "feed", "dt"]
REQUEST_KEY = [*EXTRACT_KEY, "start_index", "end_index"]
RESPONSE_SCHEMA = (
    "response_id bigint, portal_id bigint, api_id string, "
    "start_index bigint, end_index bigint, fetched_at timestamp_ntz, body string, dt date"
)

_PAGES_PER_BLOCK = 10_000


def is_probe() -> Column:
    return (F.col("start_index") == 1) & (F.col("end_index") == 1)


def is_complete(total: Column, record_count: Column) -> Column:
    return F.coalesce((total > 0) & (total == record_count), F.lit(False))


def filter_by_feeds(responses_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return responses_df.filter(F.col("api_id").isin([feed.api_id for feed in feeds]))


def parse_response_headers(
    responses_df: DataFrame, feeds: Sequence[Feed] = API_FEEDS
) -> DataFrame:
    """Return the feeds' responses without bodies. ``announced`` and ``record_count`` are null for invalid ones."""

    def parse_counts(feed: Feed) -> Column:
        def get_counts_if_valid(body: Column) -> Column:
            total = body[feed.api_id]["list_total_count"]
            records = body[feed.api_id]["row"]
            is_valid = total.isNotNull() & F.forall(records, F.isnotnull)
            return F.when(
                is_valid,
                F.struct(
                    total.alias("announced"), F.size(records).alias("record_count")
                ),
            )

        envelope_schema = f"struct<{feed.api_id}: struct<list_total_count: bigint, row: array<struct<>>>>"
        return parse_json_strict(F.col("body"), envelope_schema, get_counts_if_valid)

    header = F.inline_outer(F.array(_case_by_feed(feeds, parse_counts)))
    return _with_feed_name(responses_df, feeds).select(
        *REQUEST_KEY, "fetched_at", "response_id", header
    )


def deduplicate_requests(headers_df: DataFrame) -> DataFrame:
    """Return one row per request, with its response counts and the header of its latest valid response, if any."""
    is_valid = F.col("record_count").isNotNull()
    header = F.struct("fetched_at", "response_id", "announced", "record_count")
    return (
        headers_df.groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~is_valid).alias("bad_responses"),
            F.max(F.when(is_valid, header)).alias("counting"),
        )
        .select(*REQUEST_KEY, "responses", "bad_responses", "counting.*")
    )


def summarize_extracts(requests_df: DataFrame) -> DataFrame:
    """Return one row per extract, with its reported total, received record count and completeness flag."""
    return (
        requests_df.groupBy(*EXTRACT_KEY)
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("bad_responses").alias("bad_responses"),
            F.max(F.when(is_probe(), F.col("announced"))).alias("total"),
            null_to_zero(F.sum(F.when(~is_probe(), F.col("record_count")))).alias(
                "records"
            ),
        )
        .withColumn("complete", is_complete(F.col("total"), F.col("records")))
    )


def plan_pages(requests_df: DataFrame) -> DataFrame:
    """Generate the page requests that cover records 1 through each extract's reported total, inclusive."""
    probes_df = requests_df.filter(is_probe() & (F.col("announced") > 0))
    block_size = PAGE_SIZE * _PAGES_PER_BLOCK
    # Generate pages in blocks, so that a very large extract never ends up in a single array or task.
    blocks_df = probes_df.select(
        *EXTRACT_KEY,
        "announced",
        F.explode(F.sequence(F.lit(1), "announced", F.lit(block_size))).alias("at"),
    )
    start_indexes = F.sequence(
        "at", F.least("announced", F.col("at") + block_size - 1), F.lit(PAGE_SIZE)
    )
    return (
        force_repartition(blocks_df, *EXTRACT_KEY, "at")
        .select(*EXTRACT_KEY, F.explode(start_indexes).alias("start_index"))
        .withColumn("end_index", F.col("start_index") + PAGE_SIZE - 1)
    )


def select_accepted_pages(
    responses_df: DataFrame, feeds: Sequence[Feed], requests_df: DataFrame | None = None
) -> DataFrame:
    """Return the feeds' accepted page responses with their bodies, optionally limited to those in ``requests_df``.

    Nearly all pages are accepted, so this anti-joins on the excluded IDs. As long as those are small enough to
    broadcast, no bodies are shuffled.
    """
    pages_df = filter_by_feeds(responses_df, feeds).filter(~is_probe())
    if requests_df is None:
        requests_df = deduplicate_requests(parse_response_headers(pages_df, feeds))
    excluded_df = materialize_lookup(
        pages_df.select("response_id").join(
            requests_df.select("response_id"), "response_id", "left_anti"
        )
    )
    return _with_feed_name(pages_df, feeds).join(
        excluded_df, "response_id", "left_anti"
    )


def prefilter_by_target_day(pages_df: DataFrame) -> DataFrame:
    """Drop pages of multi-day feeds that cannot contain the run's target day, without parsing their JSON."""
    body = F.col("body")
    is_multi_day = F.col("api_id").isin(
        [feed.api_id for feed in API_FEEDS if feed.lists_several_days]
    )
    has_escaped_digit = body.contains("\\u003")
    return pages_df.filter(
        ~is_multi_day | body.contains(target_ymd("dt")) | has_escaped_digit
    )


def flatten_records(pages_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode a feed's pages into one raw row per record, using the portal's record numbering.

    Numeric values keep their original text.
    """
    record_type = (
        "struct<" + ", ".join(f"{name}: string" for name in feed.json_fields) + ">"
    )
    records = _records(quote_numbers(F.col("body")), feed, record_type)
    return pages_df.select(
        "response_id", "start_index", "portal_id", "dt", F.posexplode(records)
    ).select(
        "response_id",
        (F.col("start_index") + F.col("pos")).alias("record_no"),
        "portal_id",
        "dt",
        *(F.col(f"col.{name}").alias(name.lower()) for name in feed.json_fields),
    )


def extract_record_json(pages_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return each record as a JSON string with all its fields. Multi-day feeds are filtered to the target day."""
    records = _case_by_feed(
        feeds, lambda feed: _records(escape_numbers(F.col("body")), feed, "string")
    )

    def build_day_filter(feed: Feed) -> Column:
        if not feed.lists_several_days:
            return F.lit(True)
        day = F.get_json_object("record", f"$.{feed.source_of('base_ymd').upper()}")
        return unescape_value(day) == F.col("target_ymd")

    return (
        prefilter_by_target_day(pages_df)
        .withColumn("target_ymd", target_ymd("dt"))
        .select(
            *EXTRACT_KEY, "api_id", "target_ymd", F.explode(records).alias("record")
        )
        .filter(_case_by_feed(feeds, build_day_filter))
        .select(*EXTRACT_KEY, unescape_numbers(F.col("record")).alias("record"))
    )


def extract_record_field_names(pages_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return each record's JSON keys as the array column ``field_names``."""
    records = _case_by_feed(feeds, lambda feed: _records(F.col("body"), feed, "string"))
    return pages_df.select(*EXTRACT_KEY, F.explode(records).alias("record")).select(
        *EXTRACT_KEY, F.json_object_keys("record").alias("field_names")
    )


def _with_feed_name(responses_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    filtered_df = repartition_small_scan(
        filter_by_feeds(responses_df, feeds), "response_id"
    )
    return filtered_df.withColumn(
        "feed", _case_by_feed(feeds, lambda feed: F.lit(feed.name))
    )


def _case_by_feed(
    feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]
) -> Column:
    first_feed, *other_feeds = feeds
    case_expr = F.when(F.col("api_id") == first_feed.api_id, build_expr(first_feed))
    for feed in other_feeds:
        case_expr = case_expr.when(F.col("api_id") == feed.api_id, build_expr(feed))
    return case_expr


def _records(body: Column, feed: Feed, record_type: str) -> Column:
    return F.from_json(body, f"{feed.api_id} struct<row: array<{record_type}>>")[
        feed.api_id
    ]["row"]
