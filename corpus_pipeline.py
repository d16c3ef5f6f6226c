"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm import (
    corpus,
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
)
from ridelake.runtime import materialize, repartition_small_scan


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Duplicate rows pass or fail together."""
    return quality.filter_by_quality(docs, corpus.table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Texts with no words are always kept."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, corpus.table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped; rows without PII are unchanged."""
    return personal_data.redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences. Long texts are chunked; a null or empty text uses one token."""
    return packing.pack_pieces(packing.tokenize(docs), packing.SEQUENCE_CAPACITY)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of each cleaned document chunk. Each stage is materialized to shared storage."""
    docs = corpus.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_small_scan(docs), sf_dir))
    return docs


if __name__ == "__main__":
    from ridelake.llm.cli import main

    main(jobs=[run])
