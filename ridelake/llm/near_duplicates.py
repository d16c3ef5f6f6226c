"""Near-duplicate document detection with HyperMinHash and locality-sensitive hashing (LSH).

Identical shingle sets collapse into one node. Nodes whose compressed registers match in a band share an LSH bucket.
Candidate pairs are filtered by a collision-corrected Jaccard estimate, then verified exactly on the full texts.

Buckets are never expanded into all pairs. Each member is compared with one pivot, the member with the most bucket
collisions, which connects a large cluster of near duplicates in linear time. If a bucket still spans several
components, exact overlap bounds select the few remaining candidate pairs. The resulting groups are the same as those
from an all-pairs comparison within every bucket.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import corpus, hyperminhash
from ridelake.llm.overlap_bounds import is_similar, find_candidate_pairs
from ridelake.llm.rows import row_key, materialize_lookup, wrap_in_struct
from ridelake.operators.graph import find_connected_components
from ridelake.operators.joins import join_lookup
from ridelake.runtime import materialize


class SimilarityConfig(NamedTuple):
    """Near-duplicate criteria: the shingle size in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 75

    @property
    def least_estimate(self) -> float:
        """The cutoff for the Jaccard estimate: six standard errors below the threshold, so false negatives are rare."""
        threshold = self.percent / 100
        return (
            threshold
            - 6 * math.sqrt(threshold * (1 - threshold) / hyperminhash.BUCKETS)
            - 1 / hyperminhash.BUCKETS
        )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        join_lookup(df, roots, "node")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _assign_lsh_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a row per ``node`` and non-singleton ``bucket``, with the bucket size in ``members``."""
    keys = hyperminhash.band_keys(F.col("registers"), config.percent / 100)
    bands = nodes.select("node", F.explode(keys).alias("bucket"))
    shared_buckets = (
        bands.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    )
    return materialize(join_lookup(bands, shared_buckets, "bucket", "inner"))


def _build_pivot_pairs(members: DataFrame, collision_counts: DataFrame) -> DataFrame:
    pivots = (
        members.join(collision_counts, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node")).node.alias("dst"))
    )
    return (
        join_lookup(members, pivots, "bucket", "inner")
        .select(F.col("node").alias("src"), "dst")
        .filter("src != dst")
    )


def _verify_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the threshold. Texts are joined only for pairs that pass the sketch filter.

    A pivot may be the ``dst`` of a third of all pairs. That side is joined last, when the rows already carry the
    ``src`` payload, so that adaptive query execution detects the skew and splits the partition.
    """
    a, b = F.col("a"), F.col("b")

    def join_endpoints(df: DataFrame, column: str) -> DataFrame:
        for endpoint, alias in (("src", "a"), ("dst", "b")):
            df = df.join(
                candidate_docs.select(
                    F.col("node").alias(endpoint), F.struct("size", column).alias(alias)
                ),
                endpoint,
            )
        return df

    filtered_pairs = (
        join_endpoints(pairs.distinct(), "registers")
        .filter(is_similar(F.least(a.size, b.size), a.size, b.size, config.percent))
        .select("src", "dst", hyperminhash.estimate_jaccard_col(a, b).alias("estimate"))
        .filter(F.col("estimate") >= config.least_estimate)
    )
    return (
        join_endpoints(filtered_pairs, "text")
        .withColumn(
            "overlap", hyperminhash.count_common_shingles(config.words, a.text, b.text)
        )
        .filter(is_similar(F.col("overlap"), a.size, b.size, config.percent))
        .select("src", "dst")
    )


def _build_cross_component_pairs(
    members: DataFrame,
    roots: DataFrame,
    candidate_docs: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return pairs that could still merge two components of a bucket. Two-member buckets are already fully checked."""
    labelled_members = materialize(
        _with_component(members.filter("members > 2"), roots)
    )
    split_buckets = (
        labelled_members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("split"))
        .filter("split")
    )
    unresolved_nodes = (
        join_lookup(labelled_members, split_buckets, "bucket", "semi")
        .select("node", "component")
        .distinct()
    )
    elements = (
        candidate_docs.join(materialize_lookup(unresolved_nodes), "node")
        .withColumn("shingles", hyperminhash.shingle_hashes(config.words))
        .select("node", "component", "size", F.explode("shingles").alias("element"))
    )
    return find_candidate_pairs(elements, config.percent)


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is directly or transitively connected to a smaller one."""
    members = _assign_lsh_buckets(nodes, config)
    collision_counts = materialize_lookup(
        members.groupBy("node")
        .agg(F.sum("members").alias("company"))
        .join(nodes.select("node", "key"), "node")
    )
    # Recompute the sketches of the few candidates to avoid shuffling the registers of every document.
    texts = (
        docs.select(row_key(), "text")
        .join(collision_counts, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    candidate_docs = materialize(
        texts.withColumn("sketch", hyperminhash.sketch(config.words)).select(
            "node", "text", "sketch.*"
        )
    )
    roots = find_connected_components(
        _verify_pairs(
            _build_pivot_pairs(members, collision_counts), candidate_docs, config
        )
    )
    cross_edges = _verify_pairs(
        _build_cross_component_pairs(members, roots, candidate_docs, config),
        candidate_docs,
        config,
    )
    return find_connected_components(roots.toDF("src", "dst").union(cross_edges))


def _group_near_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``size`` and ``component``.

    For components with several rows, ``first`` is the smallest key, preferring keys with a non-null id.
    """
    sketches = materialize(
        docs.select(
            row_key(), hyperminhash.sketch(config.words).alias("sketch")
        ).select("key", "sketch.*", F.monotonically_increasing_id().alias("row"))
    )
    non_empty = sketches.filter("size > 0")
    fingerprint_groups = non_empty.groupBy("fingerprint").agg(
        F.min("row").alias("node"), F.count("*").alias("rows")
    )
    duplicates = join_lookup(
        non_empty, fingerprint_groups.filter("rows > 1"), "fingerprint", "inner"
    ).filter("row != node")
    duplicates = materialize_lookup(duplicates.select("row", "node"))
    roots = _find_component_roots(
        docs,
        non_empty.join(duplicates, "row", "anti").withColumnRenamed("row", "node"),
        config,
    )

    assignments = sketches.join(duplicates, "row", "left").select(
        "key", "size", F.coalesce("node", "row").alias("node")
    )
    assignments = materialize(_with_component(assignments, roots))
    canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key")).key
    representatives = (
        assignments.groupBy("component")
        .agg(canonical_key.alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return join_lookup(assignments, representatives, "component")


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept`` flag.

    Null texts and texts without words match nothing. Each row is matched on its own text: duplicate rows get the same
    result, and a row with a null id is grouped normally but kept only if every id in its group is null. The similarity
    threshold is inclusive. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    component_id = F.coalesce("first.doc_id", "key.doc_id")
    return _group_near_duplicates(docs, config).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per group, choosing one with the smallest id and preserving all columns."""
    key_counts = materialize(
        _group_near_duplicates(docs, config)
        .filter("first IS NOT NULL")
        .groupBy("key", "first")
        .count()
    )
    keys_to_dedup = materialize_lookup(
        key_counts.filter("key = first AND count > 1").select("key")
    )
    excluded_keys = materialize_lookup(
        key_counts.filter("key != first OR count > 1").select("key")
    )
    keyed_docs = wrap_in_struct(docs, row_key())
    deduplicated = keyed_docs.join(excluded_keys, "key", "anti")
    if not keys_to_dedup.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(keys_to_dedup, "key", "semi").dropDuplicates(["key"])
        )
    return deduplicated.select("doc.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(corpus.read_documents(spark, data_dir))
