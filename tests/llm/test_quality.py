"""Test text statistics and the certification of quality cutoffs from labelled data."""

from __future__ import annotations

import math
from random import Random

import pytest

from ridelake.llm import corpus
from ridelake.llm.bounds import clopper_pearson_upper
from ridelake.llm.quality import (
    COUNT_COLUMNS,
    RiskConfig,
    CutoffRule,
    certify_cutoffs,
    evaluate_quality,
    quality_verdicts,
    text_counts,
)
from ridelake.runtime import create_local_df
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_fuzz_texts,
)


def test_text_counts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "b c",
        "a b",
        "c",
        *generate_fuzz_texts(
            Random(1), ["a ", "b ", "é#", "\n", "\r", "<|> "], 1500, 30
        ),
    ]
    rows = collect_sorted_by_id(
        make_documents(spark, texts).select("doc_id", text_counts().alias("counts"))
    )
    assert [row.counts[:5] for row in rows] == [
        plain.quality_counts(text)[:5] for text in texts
    ]


@pytest.mark.parametrize(("hits", "trials"), [(0, 1), (0, 59), (3, 100), (250, 900)])
def test_binomial_tail_at_upper_bound_equals_alpha(hits, trials):
    rate = clopper_pearson_upper(hits, trials, 0.01)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(hits + 1)
    )
    assert tail == pytest.approx(0.01)


def test_upper_bound_matches_normal_approximation_for_large_samples():
    assert clopper_pearson_upper(10**7, 10**9, 0.025) == pytest.approx(
        0.01 + 1.96 * math.sqrt(0.0099e-9), abs=1e-8
    )


def test_more_strata_require_more_labels_per_stratum(spark):
    def get_certified_strata(**sizes: int) -> list[str]:
        rows = [
            (name, *[0] * len(COUNT_COLUMNS))
            for name, size in sizes.items()
            for _ in range(size)
        ]
        good_docs_df = create_local_df(
            spark,
            rows,
            ", ".join(
                ["stratum string", *(f"{name} bigint" for name in COUNT_COLUMNS)]
            ),
        )
        return sorted(
            row.stratum
            for row in certify_cutoffs(
                good_docs_df, [CutoffRule("symbols", 10)], RiskConfig()
            ).collect()
        )

    assert get_certified_strata(a=59) == ["a"]
    assert get_certified_strata(a=59, b=72) == ["b"]


def test_rule_applies_only_in_certified_strata(spark):
    rng = Random(2)

    def make_rows(
        lang: str | None, count: int, suffix: str, is_good: int
    ) -> list[tuple]:
        word_lists = (
            ["".join(rng.choices("abcdefgh", k=5)) + suffix for _ in range(60)]
            for _ in range(count)
        )
        return [(" ".join(words), lang, is_good) for words in word_lists]

    rows = (
        make_rows(None, 300, "", 1)
        + make_rows(None, 200, "###", 0)
        + make_rows("rare", 20, "", 1)
        + make_rows("rare", 5, "###", 0)
    )
    rows += make_rows("code", 200, "", 1) + make_rows("code", 20, "###", 1)
    schema = "doc_id int, text string, lang string, quality int"
    labelled_df = create_local_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    verdicts = collect_sorted_by_id(evaluate_quality(labelled_df, labelled_df))
    assert [row.kept for row in verdicts] == [
        bool(lang or is_good) for _, lang, is_good in rows
    ]
    assert (
        0 < verdicts[0].false_rejection_bound <= 0.05
        and verdicts[-1].false_rejection_bound is None
    )


def test_keeps_good_and_drops_low_quality_sample_documents(spark, sample):
    verdicts = collect_sorted_by_id(quality_verdicts(spark, sample))
    docs = collect_sorted_by_id(corpus.read_documents(spark, sample))
    assert [row[1:7] for row in verdicts] == [
        plain.quality_counts(doc.text) for doc in docs
    ]
    labelled_verdicts = [
        (row.quality, verdicts[row.doc_id])
        for row in corpus.table(spark, sample, "labels").collect()
    ]
    assert all(
        row.kept != row.base_failed for is_good, row in labelled_verdicts if is_good
    )
    assert sum(
        row.kept for is_good, row in labelled_verdicts if not is_good
    ) < 0.3 * sum(not is_good for is_good, _ in labelled_verdicts)
