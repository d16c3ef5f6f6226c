"""Test near-duplicate grouping against a brute-force all-pairs reference."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from ridelake.crosscheck import get_equivalent_sql
from ridelake.llm import hyperminhash
from ridelake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    near_duplicates,
)
from ridelake.llm.overlap_bounds import find_candidate_pairs
from ridelake.runtime import create_local_df
from tests.compare import assert_matches_sql
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    replace_random_words,
)


def make_adversarial_corpus(rng: Random) -> list[str | None]:
    """Generate a near-threshold cluster, a long similarity chain, shared boilerplate, duplicates and boundary pairs at 0.75."""
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 80)
    chain = [generate_text(rng, 100)]
    for _ in range(60):
        chain.append(replace_random_words(rng, chain[-1], 2))
    cluster = [
        replace_random_words(rng, original, rng.randint(1, 7)) for _ in range(250)
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 60))}" for _ in range(100)
    ]
    word_lists = [generate_text(rng, 4 * size + 4).split() for size in range(1, 40)]
    truncated = [
        " ".join(words[: 3 * size + 4 - size % 2])
        for size, words in enumerate(word_lists, 1)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
        *chain,
        *cluster,
        *boilerplate_texts,
        *map(" ".join, word_lists),
        *truncated,
        *chain[:1] * 300,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [75, 90])
def test_groups_match_all_pairs_reference(spark, percent):
    texts = make_adversarial_corpus(Random(percent))
    rows = find_near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(percent=percent)
    ).collect()
    assert {row.doc_id: row[1:3] for row in rows} == plain.duplicate_groups(
        dict(enumerate(texts)), percent
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_deduplication_keeps_smallest_id_with_nulls_last(spark):
    text = generate_text(Random(1), 100)
    other_text = generate_text(Random(2), 100)
    rows = [
        (None, text),
        (7, text),
        (5, f"{text} more"),
        (5, f"{text} more"),
        (None, other_text),
        (None, other_text),
    ]
    deduplicated = drop_near_duplicates(
        create_local_df(spark, rows, "doc_id bigint, text string")
    ).collect()
    assert sorted(deduplicated, key=str) == [(5, f"{text} more"), (None, other_text)]


def test_candidates_cover_all_cross_component_edges_with_few_false_positives(spark):
    rng = Random(3)
    original = generate_text(rng, 120)
    sets = [
        plain.shingles(replace_random_words(rng, original, rng.randint(1, 8)))
        for _ in range(200)
    ]
    rows = [
        (node, max(node, 120), len(shingles), hash(element))
        for node, shingles in enumerate(sets)
        for element in shingles
    ]
    elements_df = create_local_df(
        spark, rows, "node bigint, component bigint, size bigint, element bigint"
    )
    candidates = {
        frozenset(pair) for pair in find_candidate_pairs(elements_df, 75).collect()
    }
    cross_component_pairs = (
        pair for pair in combinations(range(200), 2) if max(pair) > 120
    )
    edges = {
        frozenset((a, b))
        for a, b in cross_component_pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    assert edges and edges <= candidates and len(candidates) < 1.5 * len(edges)


def test_sketch_estimates_jaccard_with_two_bytes_per_bucket(spark):
    rng = Random(4)
    texts = [
        generate_text(rng, num_words)
        for num_words in (20, 300, 20_000)
        for _ in range(20)
    ]
    variants = [
        replace_random_words(rng, text, text.count(" ") * rng.randint(0, 30) // 100)
        for text in texts
    ]
    sketches = [
        [
            row.sketch
            for row in collect_sorted_by_id(
                make_documents(spark, side).select(
                    "doc_id", hyperminhash.sketch(5).alias("sketch")
                )
            )
        ]
        for side in (texts, variants)
    ]
    registers = (
        np.array([np.frombuffer(sketch.registers, "<u2") for sketch in side])
        for side in sketches
    )
    estimates = hyperminhash.estimate_jaccard(
        *registers, *(np.array([sketch.size for sketch in side]) for side in sketches)
    )
    pairs = zip(map(plain.shingles, texts), map(plain.shingles, variants))
    errors = estimates - [
        len(left & right) / len(left | right) for left, right in pairs
    ]
    assert len(sketches[0][0].registers) == 2 * hyperminhash.BUCKETS
    assert abs(errors.mean()) < 0.01 and abs(errors).max() < 0.1


def test_jaccard_estimate_corrects_for_random_collisions():
    registers = np.ones((1, hyperminhash.BUCKETS), np.uint16)
    size = np.array([10**6])
    assert 1 - hyperminhash.estimate_jaccard(registers, registers, size, size)[
        0
    ] == pytest.approx(0.1699 / 1024, rel=0.01)


def test_sample_result_matches_equivalent_sql(spark, sample):
    assert_matches_sql(
        near_duplicates(spark, sample), get_equivalent_sql(near_duplicates), sample
    )
