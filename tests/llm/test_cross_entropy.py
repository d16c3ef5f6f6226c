"""Tests for the sharded bigram models against leave-one-out reference models."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import corpus
from ridelake.llm.cross_entropy import closeness_to_good_text, cross_entropy_difference
from tests.llm import plain
from tests.llm.corpora import collect_sorted_by_id, make_documents, generate_text


@pytest.mark.parametrize(
    ("least_count", "limits"), [(8, ()), (2, (100,)), (8, (60, 2))]
)
def test_losses_match_reference_models(spark, least_count, limits):
    rng = Random(1)
    texts = [
        None,
        "",
        "Ba, ba. (BA) ...",
        *[generate_text(rng, 30)] * 20,
        *(generate_text(rng, size) for size in range(70)),
    ]
    in_target = F.col("doc_id") % 3 == 0
    scored_df = cross_entropy_difference(
        make_documents(spark, texts).repartition(7),
        in_target,
        least_count,
        5.0,
        *limits,
    )
    expected = plain.cross_entropies(
        [(text, doc_id % 3 == 0) for doc_id, text in enumerate(texts)], least_count, 5.0
    )
    for text, row, (target, background) in zip(
        texts, collect_sorted_by_id(scored_df), expected, strict=True
    ):
        assert row[1:] == pytest.approx(
            (len(plain.words(text)) + 1, target, background, target - background)
        )


def test_large_vocabulary_keeps_every_word_seen_twice_in_target(spark):
    large_vocab_text = " ".join(f"w{i}" for i in range(70_000))
    texts = [large_vocab_text, large_vocab_text, "w69997 w69998 w69999", "x y z"]
    rows = collect_sorted_by_id(
        cross_entropy_difference(
            make_documents(spark, texts).repartition(3),
            F.col("doc_id") < 2,
            smoothing=5.0,
        )
    )
    expected = plain.cross_entropies(
        [(text, doc_id < 2) for doc_id, text in enumerate(texts)], 2, 5.0
    )
    assert np.array(
        [(row.target_bits, row.background_bits) for row in rows]
    ) == pytest.approx(np.array(expected))
    assert rows[2].target_bits < rows[3].target_bits


def test_word_order_alone_distinguishes_target_from_background(spark):
    texts = ["one two three four " * 200, "four three two one " * 200] * 20
    same_order, reversed_order = collect_sorted_by_id(
        cross_entropy_difference(
            make_documents(spark, texts), F.col("doc_id").isin(2, 4, 6)
        )
    )[:2]
    assert same_order.score < 0 < reversed_order.score


def test_scores_are_zero_without_target_documents(spark):
    scored_df = cross_entropy_difference(
        make_documents(spark, ["a b", None]), F.lit(None)
    )
    assert [row.score for row in scored_df.collect()] == [0, 0]


def test_low_quality_sample_text_is_farther_from_target_than_high_quality(
    spark, sample
):
    rows = (
        closeness_to_good_text(spark, sample)
        .join(corpus.table(spark, sample, "labels"), "doc_id")
        .collect()
    )
    low_quality_scores, high_quality_scores = (
        np.array([row.score for row in rows if row.quality == label])
        for label in (0, 1)
    )
    assert (low_quality_scores[:, None] > high_quality_scores).mean() > 0.8
