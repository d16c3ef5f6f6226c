"""Best-fit bin packing of documents into training sequences, in bulk-synchronous steps.

Each step range-sorts the unplaced pieces together with the gaps (free space) in the sequences, largest first. In that
order, best fit reduces to bracket matching: a gap opens a bracket and a piece closes one, so a piece matches the
smallest gap that fits and was not taken by a larger piece. Matches are adjacent at the same bracket depth, so a shuffle
by depth finds them without a sequential pass. Unmatched pieces are distributed over the gaps they fit and accepted in
rank order. Gap sizes are then updated for the next step. A corpus of any size takes about ten steps, and only narrow
rows are shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm import corpus
from ridelake.llm.pieces import tokenize_into_pieces
from ridelake.runtime import materialize, create_local_df

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_CAPACITY = 4096
EOS_TOKEN_ID = 1

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33

_STATE_COLUMNS = ("size", "is_gap", "sequence_id", "item", "place")


def _range_sort(state: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Sort and materialize gaps and items. Also return their equal-size runs: up to two per size plus one per range."""
    sort_keys = (F.desc("size"), F.desc("is_gap"), "sequence_id", "item", "place")
    sorted_state = state.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = materialize(
        sorted_state.withColumn("place", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("range", F.shiftright("place", _ROW_BITS))
    runs = indexed.groupBy("range", "size", "is_gap").agg(
        F.min("place").alias("first"), F.count("*").alias("rows")
    )
    return indexed, sorted(runs.collect(), key=lambda run: run.first)


def _min_new_sequences(runs: list[Row], capacity: int) -> int:
    """Return a lower bound on the new sequences needed: items of each size or larger need enough space and slots."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for run in runs:
        if not 0 < (run.size or 0) <= capacity:
            raise ValueError(f"a length of {run.size} is not from 1 to {capacity}")
        counts[int(run.is_gap), run.size] += run.rows
    (items, gaps), (tokens, free_space) = (
        np.cumsum(histogram[:, ::-1], axis=1)[:, ::-1]
        for histogram in (counts, counts * np.arange(capacity + 1))
    )
    sizes = np.flatnonzero(counts[0])
    slots = np.array([gaps[size::size].sum() for size in sizes])
    slack = np.minimum(
        (free_space - tokens)[sizes] // capacity,
        (slots - items[sizes]) // (capacity // sizes),
    )
    return max(0, -int(slack.min()))


def _rank_gaps_and_items(
    sorted_state: DataFrame, runs: list[Row], new_sequence_ids: range, capacity: int
) -> DataFrame:
    """Prepend the new empty sequences and add the number of preceding ``gaps`` and ``items`` to each row."""
    spark = sorted_state.sparkSession
    run_offsets = []
    running_counts = {True: len(new_sequence_ids), False: 0}
    for run in runs:
        run_offsets.append(
            (
                run.range,
                run.size,
                run.is_gap,
                run.first,
                running_counts[True],
                running_counts[False],
            )
        )
        running_counts[run.is_gap] += run.rows
    schema = "range bigint, size bigint, is_gap boolean, first bigint, gaps bigint, items bigint"
    index_in_run = F.col("place") - F.col("first")
    ranked = sorted_state.join(
        F.broadcast(create_local_df(spark, run_offsets, schema)),
        ["range", "size", "is_gap"],
    ).select(
        *_STATE_COLUMNS,
        (F.col("gaps") + F.when(F.col("is_gap"), index_in_run).otherwise(0)).alias(
            "gaps"
        ),
        (F.col("items") + F.when(F.col("is_gap"), 0).otherwise(index_in_run)).alias(
            "items"
        ),
    )
    empty_sequences = spark.range(new_sequence_ids.start, new_sequence_ids.stop).select(
        F.lit(capacity).alias("size"),
        F.lit(True).alias("is_gap"),
        F.col("id").alias("sequence_id"),
        (F.col("id") - new_sequence_ids.start).alias("gaps"),
        F.lit(0).alias("items"),
    )
    return (
        ranked.unionByName(empty_sequences, allowMissingColumns=True)
        if new_sequence_ids
        else ranked
    )


def _assign_target_gaps(ranked: DataFrame) -> DataFrame:
    """Add the rank of each row's ``target`` gap. Each depth partition has at most two rows per size."""
    is_gap = F.col("is_gap")
    gaps = F.col("gaps")
    depth = F.col("depth")
    matched_gap = F.lag(gaps).over(
        Window.partitionBy(depth).orderBy(gaps + F.col("items"))
    )
    # Unmatched items have depths 0, -1, -2, ..., so the modulo assigns them round-robin to the gaps they fit.
    target = F.when(is_gap, gaps).otherwise(
        F.coalesce(matched_gap, F.pmod(-depth, gaps))
    )
    return ranked.withColumn(
        "depth", gaps - F.col("items") + is_gap.cast("long")
    ).withColumn("target", target)


def _place_items(assignments: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to accepted items and update the gap sizes.

    A gap always accepts its matched item. It accepts further items only while space remains for another item of the
    matched size, so that every sequence is completed by a best fit.
    """
    is_gap, size = F.col("is_gap"), F.col("size")
    target_window = Window.partitionBy("target").orderBy(F.col("gaps") + F.col("items"))
    running_window = target_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap_size = F.first(size).over(running_window)
    matched_size = F.nth_value(size, 2).over(running_window)
    free_space = gap_size - F.sum(F.when(~is_gap, size)).over(running_window)
    is_accepted = ~is_gap & (
        (F.row_number().over(target_window) == 2) | (free_space >= matched_size)
    )
    placements = assignments.withColumns(
        {
            "offset": F.when(is_accepted, capacity - free_space - size),
            "sequence_id": F.when(
                is_gap | is_accepted, F.first("sequence_id").over(running_window)
            ),
        }
    )
    used_space = F.sum(F.when(F.col("offset").isNotNull(), size).otherwise(0)).over(
        Window.partitionBy("target")
    )
    return placements.withColumn(
        "size", F.when(is_gap, size - used_space).otherwise(size)
    ).select(*_STATE_COLUMNS, "offset")


def pack_best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to narrow rows with a ``length`` from 1 to ``capacity``.

    Null or out-of-range lengths raise ``ValueError``. Every row is placed, including duplicates, and items are
    contiguous from offset 0. Ties on length are broken by column values, so the result doesn't depend on partitioning.
    Existing ``sequence_id`` and ``offset`` columns are overwritten, and empty input gives empty output.
    """
    items = items.drop("sequence_id", "offset")
    state = materialize(
        items.select(
            F.col("length").cast("long").alias("size"),
            F.lit(False).alias("is_gap"),
            F.lit(None).cast("long").alias("sequence_id"),
            F.struct("*").alias("item"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    placements = state.withColumn("offset", F.col("size")).limit(0)
    new_sequence_ids = range(0)
    while True:
        sorted_state, runs = _range_sort(state)
        if all(run.is_gap for run in runs):
            return placements.select("item.*", "sequence_id", "offset")
        new_sequence_ids = range(
            new_sequence_ids.stop,
            new_sequence_ids.stop + _min_new_sequences(runs, capacity),
        )
        step_result = materialize(
            _place_items(
                _assign_target_gaps(
                    _rank_gaps_and_items(sorted_state, runs, new_sequence_ids, capacity)
                ),
                capacity,
            ).filter("size > 0")
        )
        placements = placements.unionByName(step_result.filter("offset IS NOT NULL"))
        state = step_result.filter("offset IS NULL").drop("offset")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Return the placement of each piece from ``tokenize_into_pieces``, with checksum ``ids_crc32`` instead of ``ids``.

    Null and empty texts occupy one token. Duplicate rows and rows with a null id are packed like any other.
    """
    return pack_best_fit(
        pieces.select(
            "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
        ),
        capacity,
    )


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""

    def build_join_key(checksum: Column) -> Column:
        return F.struct("doc_id", "piece", "length", checksum.alias("checksum")).alias(
            "key"
        )

    piece_tokens = pieces.select(build_join_key(F.crc32("ids")), "ids").dropDuplicates(
        ["key"]
    )
    return (
        placements.select(build_join_key(F.col("ids_crc32")), "sequence_id", "offset")
        .join(piece_tokens, "key")
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "key.doc_id", "ids"))).alias(
                "parts"
            )
        )
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces using the default tokenizer and sequence length."""
    return tokenize_into_pieces(
        docs,
        corpus.get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_CAPACITY,
        EOS_TOKEN_ID,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack the corpus, returning the sequence and offset of every piece."""
    return pack_pieces(
        tokenize(corpus.read_documents(spark, data_dir), tokenizer_dir),
        SEQUENCE_CAPACITY,
    )
