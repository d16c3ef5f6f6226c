"""Completeness and schema drift audits of portal API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import API_FEEDS
from ridelake.functions.arithmetic import null_to_zero
from ridelake.operators.joins import materialize_lookup
from ridelake.runtime import checkpoint
from ridelake.sources import responses as api
from ridelake.sources.responses import EXTRACT_KEY, PAGE_SIZE
from ridelake.sources.tables import Tables


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each extract's reported total with the records and pages received to detect missing or partial pages.

    Missing pages are computed as expected minus received, so an implausibly large total adds no processing cost.
    """
    requests = checkpoint(
        api.deduplicate_requests(
            api.parse_response_headers(Tables(spark, data_dir).responses())
        )
    )
    start = F.col("start_index")
    total = F.col("total")
    is_page_aligned = (start % PAGE_SIZE == 1) & (
        F.try_subtract("end_index", start) == PAGE_SIZE - 1
    )
    totals = materialize_lookup(
        requests.filter(api.is_probe()).select(
            *EXTRACT_KEY, F.col("announced").alias("total")
        )
    )
    received_pages = (
        requests.filter(is_page_aligned & F.col("response_id").isNotNull())
        .join(totals, EXTRACT_KEY)
        .filter(start <= total)
        .select(*EXTRACT_KEY)
        .hint("rebalance")
        .groupBy(*EXTRACT_KEY)
        .agg(F.count("*").alias("received_pages"))
    )
    expected = F.when(
        total > 0, F.call_function("div", total - 1, F.lit(PAGE_SIZE)) + 1
    ).when(total.isNotNull(), 0)
    missing_pages = (expected - null_to_zero("received_pages")).alias("missing_pages")
    return (
        api.summarize_extracts(requests)
        .join(received_pages, EXTRACT_KEY, "left")
        .select(
            *EXTRACT_KEY,
            "responses",
            "bad_responses",
            "total",
            "records",
            missing_pages,
            "complete",
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that a portal added to or dropped from a feed, with the number of records affected.

    Records are first counted by their list of field names, so each distinct schema is compared only once.
    """
    pages = api.select_accepted_pages(Tables(spark, data_dir).responses(), API_FEEDS)
    schemas = checkpoint(
        api.extract_record_field_names(pages, API_FEEDS)
        .groupBy(*EXTRACT_KEY, "field_names")
        .count()
    )
    fields_by_feed = F.create_map(
        *(F.lit(item) for feed in API_FEEDS for item in (feed.name, feed.json_fields))
    )
    actual = F.col("field_names")
    expected = fields_by_feed[F.col("feed")]

    def tag_fields(names: Column, kind: str) -> Column:
        return F.transform(
            names,
            lambda name: F.struct(
                name.alias("field_name"), F.lit(kind).alias("drift_kind")
            ),
        )

    unknown = F.array_except(actual, expected)
    missing = F.array_except(expected, actual)
    drifted_fields = F.concat(
        tag_fields(unknown, "unknown"), tag_fields(missing, "missing")
    )
    return (
        schemas.select(*EXTRACT_KEY, "count", F.inline(drifted_fields))
        .groupBy(*EXTRACT_KEY, "field_name", "drift_kind")
        .agg(F.sum("count").alias("affected_records"))
        .join(
            schemas.groupBy(*EXTRACT_KEY).agg(F.sum("count").alias("records")),
            EXTRACT_KEY,
        )
    )
