"""Test the label model on votes with known rates and the classifier on held-out texts. All toxic text is synthetic."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import corpus
from ridelake.llm.label_model import fit_label_model
from ridelake.llm.toxicity import (
    LEXICONS,
    THRESHOLD,
    TrainingConfig,
    features,
    score_toxicity,
    toxicity_scores,
    train_toxicity,
)
from ridelake.runtime import create_local_df
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents,
    generate_text,
    replace_random_words,
)


def test_learns_voter_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(200_000) < 0.2
    rates = np.where(
        true_labels[:, None], [0.7, 0.5, 0.4, 0.6, 0.5], [0.02, 0.01, 0.05, 0.1, 0.2]
    )
    votes = (rng.random(rates.shape) < rates).astype(int)
    votes = np.column_stack((votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.03)))
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns, counts, np.full(len(counts), np.nan), vote_patterns.mean(axis=1)
    )

    assert model.prior[1] == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [true_labels[column == 1].mean() for column in votes.T], abs=0.02
    )
    assert list(model.correlations) == [(4, 5)] and model.correlations[4, 5] > 0.9
    baseline, with_correlated_vote = model.posterior(
        np.array([[0, 0, 1, 0, 1, 0], [0, 0, 1, 0, 1, 1]])
    )
    assert with_correlated_vote == pytest.approx(baseline, abs=0.05)


def test_extracts_word_and_pattern_features(spark):
    (row,) = (
        make_documents(spark, ["“Shut up”,STUPIDLY—up!!!"]).select(features()).collect()
    )
    assert sorted(row.features) == [
        "<dismissal>",
        "<exclaiming>",
        "shut",
        "stupidly",
        "up",
    ]


def test_flags_long_text_only_with_lexicon_induced_or_associated_term(spark):
    rng = Random(2)

    def make_toxic_text(term: str) -> str:
        return " ".join(
            [generate_text(rng, 30), *rng.sample(sum(LEXICONS.values(), ()), 2), term]
        )

    texts = [
        *map(make_toxic_text, ["zork", "idiot"] * 20),
        *(generate_text(rng, 30) for _ in range(600)),
    ]
    texts += [make_toxic_text("grue") for _ in range(60)]
    labels_df = create_local_df(
        spark,
        [(doc_id, int(doc_id < 40)) for doc_id in range(200)],
        "doc_id bigint, toxic int",
    )
    model = train_toxicity(make_documents(spark, texts), labels_df)
    # Randomly generated syllables can accidentally form a lexicon term.
    benign_text = " ".join(
        word for word in generate_text(rng, 30_000).split() if word != "vile"
    )
    test_texts = [f"{benign_text} {term}" for term in ("idiot", "zork", "grue", "")]
    assert [
        row.score >= THRESHOLD
        for row in collect_sorted_by_id(
            score_toxicity(make_documents(spark, test_texts), model)
        )
    ] == [1, 1, 1, 0]


def get_voter_terms(model, prefix: str) -> set[str]:
    return {
        term
        for name, terms in model.voters.items()
        if name.startswith(prefix)
        for term in terms
    }


def test_associated_terms_are_counted_over_full_deduplicated_corpus(spark):
    rng = Random(4)
    texts = [f"a{i} idiot b{i} grue c{i}" for i in range(6)] + [
        "moron copied often"
    ] * 20
    docs_df = make_documents(
        spark, texts + [generate_text(rng, 30) for _ in range(600)]
    )
    duplicates_df = create_local_df(
        spark, [(None, "loser repeated row")] * 20, docs_df.schema
    )
    labels_df = create_local_df(spark, [], "doc_id bigint, toxic int")
    assert get_voter_terms(
        train_toxicity(
            docs_df.union(duplicates_df), labels_df, TrainingConfig(unlabelled_rows=30)
        ),
        "associated",
    ) == {"grue"}


def test_induced_voters_include_all_predictive_terms(spark):
    terms = [f"zork{i}" for i in range(2_100)]
    texts = [
        f"a{i} {term} b{i}" for i, term in enumerate(terms * 5 + ["fine"] * 10_000)
    ]
    labels = [(doc_id, int("zork" in text)) for doc_id, text in enumerate(texts)]
    model = train_toxicity(
        make_documents(spark, texts),
        create_local_df(spark, labels, "doc_id bigint, toxic int"),
    )
    assert get_voter_terms(model, "induced") == set(terms) <= set(model.weights)


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark):
    rng = Random(3)
    benign_text = generate_text(rng, 300)
    toxic_texts = [f"{generate_text(rng, 30)} zork" for _ in range(60)]
    toxic_texts += [
        f"{replace_random_words(rng, benign_text, i % 2)} zork" for i in range(600)
    ]
    texts = toxic_texts + [generate_text(rng, 30) for _ in range(600)]
    labels_df = create_local_df(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        "doc_id bigint, toxic int",
    )
    model = train_toxicity(make_documents(spark, texts), labels_df)
    scores = collect_sorted_by_id(
        score_toxicity(make_documents(spark, ["zork", benign_text[:200]]), model)
    )
    assert [row.score >= THRESHOLD for row in scores] == [True, False]


def test_weak_supervision_detects_english_toxicity_without_labels(spark, sample):
    docs_df = corpus.read_documents(spark, sample).filter("lang = 'en'")
    labels_df = corpus.table(spark, sample, "labels")
    rows = (
        score_toxicity(docs_df, train_toxicity(docs_df, labels_df.limit(0)))
        .join(labels_df, "doc_id")
        .collect()
    )
    flagged_labels = [row.toxic for row in rows if row.score >= THRESHOLD]
    assert sum(flagged_labels) > 0.9 * len(flagged_labels) and sum(
        flagged_labels
    ) > 0.85 * sum(row.toxic for row in rows)


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    rows = (
        toxicity_scores(spark, corpus_dir)
        .join(corpus.table(spark, corpus_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    true_positives = sum(row.toxic and row.predicted for row in held_out)
    assert true_positives > 0.9 * sum(
        row.predicted for row in held_out
    ) and true_positives > 0.9 * sum(row.toxic for row in held_out)


def test_scores_are_independent_of_held_out_labels_and_metadata_columns(
    spark, data_root, tmp_path
):
    corpus_dir = str(data_root / "sf0.001")
    flipped_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    corpus.table(spark, corpus_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    corpus.table(spark, corpus_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_scores, modified_scores = (
        [row.score for row in collect_sorted_by_id(toxicity_scores(spark, source))]
        for source in (corpus_dir, str(tmp_path))
    )
    assert original_scores == pytest.approx(modified_scores, abs=0.02)
