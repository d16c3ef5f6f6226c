"""Candidate generation for a set similarity join across components, using exact overlap bounds to prune pairs.

Combines prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008)
with a bitmap filter (Sandes et al., 2017). Elements unique to one component can't connect components and are dropped
first. That alone prunes texts that only share boilerplate, and most outliers of a large near-duplicate cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import join_lookup, tiled_join
from ridelake.runtime import materialize

_BITMAP_WORDS = 8
_TILE_ROWS = 200


def is_similar(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    """Check in exact arithmetic whether the Jaccard similarity of two sets is at least ``threshold_pct`` percent."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def _build_prefixes(elements: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix: its rarest shared elements, at least one of which any similar set must contain.

    ``rest`` is the number of shared elements from that position onwards.
    """
    shared_elements = (
        elements.groupBy("element")
        .agg(
            F.count("*").alias("sets"),
            (F.min("component") < F.max("component")).alias("shared"),
        )
        .filter("shared")
    )
    bit_mask = F.expr("shiftleft(1L, int(element & 63))")
    word_index = F.pmod(F.shiftright("element", 6), F.lit(_BITMAP_WORDS))
    bitmap = F.array(
        *(
            F.bit_xor(F.when(word_index == index, bit_mask).otherwise(0))
            for index in range(_BITMAP_WORDS)
        )
    )
    prefix_length = F.col("shared") - F.ceil(F.col("size") * threshold_pct / 100) + 1
    return (
        join_lookup(elements, shared_elements.drop("shared"), "element", "inner")
        .groupBy("node", "component", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("sets", "element"))).alias("rarest"),
            bitmap.alias("bitmap"),
        )
        .withColumn("shared", F.size("rarest").cast("long"))
        .filter(prefix_length > 0)
        .select(
            "*",
            F.posexplode(F.slice("rarest.element", 1, prefix_length.cast("int"))).alias(
                "place", "element"
            ),
        )
        .withColumn("rest", F.col("shared") - F.col("place"))
        .drop("rarest", "place")
    )


def find_candidate_pairs(elements: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidate pairs (``src``, ``dst``), a superset of the similar pairs that span two components.

    ``elements`` has a row for each ``element`` of each set, with the set's ``node``, ``component`` and ``size``.
    """
    size, remaining, component, main_component = map(
        F.col, ("size", "rest", "component", "main")
    )
    prefixes = materialize(_build_prefixes(elements, threshold_pct))
    main_components = (
        prefixes.groupBy("element", "component")
        .count()
        .groupBy("element")
        .agg(
            F.max(F.struct("count", "component")).component.alias("main"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    prefixes = materialize(join_lookup(prefixes, main_components, "element", "inner"))

    # Each element's largest component probes with a join key that excludes its own sets, avoiding a self-join.
    join_keys = ["element", "for_main"]
    for_main_flags = F.when(component == main_component, F.lit([False])).otherwise(
        F.lit([False, True])
    )
    index_side = prefixes.filter(
        is_similar(remaining, size, size, threshold_pct)
    ).withColumn("for_main", F.explode(for_main_flags))
    min_sizes = index_side.groupBy(*join_keys).agg(F.min(size).alias("smallest"))
    probe_side = join_lookup(
        prefixes.withColumn("for_main", component == main_component),
        min_sizes,
        join_keys,
        "inner",
    )
    probe_side = materialize(
        probe_side.filter(is_similar(remaining, size, F.col("smallest"), threshold_pct))
    )

    set_summary = F.struct("size", "node", "component", "shared", "rest", "bitmap")
    a, b = F.col("a"), F.col("b")
    hamming_distance = sum(
        F.bit_count(a.bitmap[index].bitwiseXOR(b.bitmap[index]))
        for index in range(_BITMAP_WORDS)
    )
    max_overlap = F.least(
        a.rest, b.rest, F.shiftright(a.shared + b.shared - hamming_distance, 1)
    )
    sides = probe_side.select(*join_keys, set_summary.alias("a")), index_side.select(
        *join_keys, set_summary.alias("b")
    )
    return (
        tiled_join(*sides, join_keys, _TILE_ROWS)
        .filter(
            (a.component != b.component)
            & (a > b)
            & is_similar(max_overlap, a.size, b.size, threshold_pct)
        )
        .select(a.node.alias("src"), b.node.alias("dst"))
    )
