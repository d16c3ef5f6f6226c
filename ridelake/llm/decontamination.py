"""Detect exact and approximate matches of benchmark passages in training documents.

Benchmark items are indexed in full with a sliding window at every offset, so an excerpt matches wherever it starts.
The distinct items are hash-partitioned into blocks of bounded size. The documents are scanned once per block, with the
block shipped in the task closure. Tasks filter candidates by the q-gram lemma and verify them by banded alignment.
Only the matches are shuffled.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import corpus
from ridelake.llm.batches import Kernel, apply_text_kernel
from ridelake.llm.qgrams import PassageIndex, Q, WindowConfig, normalised
from ridelake.llm.rows import row_key, materialize_lookup, wrap_in_struct
from ridelake.runtime import materialize, run_with_metrics, create_local_df


class SearchConfig(NamedTuple):
    """Settings for benchmark leak detection.

    A leak is a match of ``match_words`` consecutive words or ``passage_chars`` consecutive characters of an item, or
    of a whole item. Up to ``edit_percent`` of its characters may differ. Passages shorter than ``min_chars`` are too
    short to indicate contamination and are skipped. Each task indexes about ``block_passages * passage_chars``
    characters at once; the block size does not affect the results.
    """

    passage_chars: int = 100
    edit_percent: int = 10
    min_chars: int = 30
    block_passages: int = 25_000
    match_words: int = 13


def extract_benchmark_passages(benchmark: DataFrame, search: SearchConfig) -> DataFrame:
    """Return distinct (``item_id``, ``passage``) pairs, where the passage is the item's full normalised text."""
    if not Q <= search.min_chars <= search.passage_chars:
        raise ValueError(f"min_chars must be from {Q} to passage_chars")

    def kernel(texts: pa.Array) -> list[str]:
        return [normalised(text) for text in texts.to_pylist()]

    items = benchmark.select(
        "item_id", apply_text_kernel(lambda: kernel, "string").alias("passage")
    )
    return items.filter(F.length("passage") >= search.min_chars).distinct()


def _search_block(docs: DataFrame, block: DataFrame, search: SearchConfig) -> DataFrame:
    passages = block.select("passage").distinct().toArrow()["passage"].to_pylist()

    def make_kernel() -> Kernel:
        window_config = WindowConfig(
            search.passage_chars, search.match_words, search.min_chars
        )
        return PassageIndex(passages, search.edit_percent, window_config).search

    fields = (
        "passage: int, start: int, end: int, edits: int, part_start: int, part_end: int"
    )
    matches_col = apply_text_kernel(make_kernel, f"array<struct<{fields}>>")
    scanned = (docs if passages else docs.limit(0)).select(
        row_key(), matches_col.alias("finds")
    )
    matches = scanned.select("key", F.inline("finds")).withColumnRenamed(
        "passage", "number"
    )
    passage_lookup = create_local_df(
        docs.sparkSession, list(enumerate(passages)), "number int, passage string"
    )
    return materialize(
        matches.join(F.broadcast(passage_lookup), "number").drop("number")
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig
) -> DataFrame:
    passages, metrics = run_with_metrics(
        materialize,
        extract_benchmark_passages(benchmark, search),
        chars=F.sum(F.length("passage")),
    )
    num_blocks = math.ceil(
        (metrics["chars"] or 1) / (search.block_passages * search.passage_chars)
    )
    blocks = (
        passages.filter(F.pmod(F.xxhash64("passage"), F.lit(num_blocks)) == block)
        for block in range(num_blocks)
    )
    return reduce(
        DataFrame.union, map(partial(_search_block, docs, search=search), blocks)
    ).join(passages, "passage")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``item_id``, ``passage``, ``start``, ``end`` (code points) and ``edits``.

    ``passage`` is the matched substring of the normalised item, and ``edits`` is the edit distance of its best window.
    """
    matched_text = F.substring(
        "passage", F.col("part_start") + 1, F.col("part_end") - F.col("part_start")
    )
    leaks = _search_benchmark(docs, benchmark, search).withColumn(
        "passage", matched_text
    )
    return leaks.select(
        "key.doc_id", "item_id", "passage", "start", "end", "edits"
    ).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, number of matched items and ``leaks``.

    Each leak has an ``item_id``, the span from the item's first match to its last, and the minimum edit distance.
    Null and empty texts or items never match. Duplicate items count once, and an item with a null id counts like any
    other. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    leaks = (
        _search_benchmark(docs, benchmark, search)
        .groupBy("key", "item_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("edits").alias("edits"),
        )
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("item_id", "start", "end", "edits"))
            ).alias("leaks")
        )
    )
    leaks_col = F.coalesce("leaks", F.array())
    flagged = docs.select(row_key()).join(leaks, "key", "left")
    return flagged.select(
        "key.doc_id",
        (F.size(leaks_col) > 0).alias("contaminated"),
        F.size(leaks_col).alias("n_items"),
        leaks_col.alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated_keys = materialize_lookup(
        _search_benchmark(docs, benchmark, search).select("key").distinct()
    )
    return (
        wrap_in_struct(docs, row_key())
        .join(contaminated_keys, "key", "anti")
        .select("doc.*")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matched items."""
    return flag_contaminated(
        corpus.read_documents(spark, data_dir),
        corpus.table(spark, data_dir, "benchmark"),
    )
