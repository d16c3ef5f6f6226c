"""Test the q-gram filter and banded alignment against a full edit-distance reference."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from ridelake.llm import corpus, qgrams
from ridelake.llm.decontamination import (
    SearchConfig,
    benchmark_leaks,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.compare import collect_rows
from tests.llm import plain
from tests.llm.corpora import collect_sorted_by_id, make_documents, generate_text


def with_typos(rng: Random, text: str, count: int) -> str:
    for _ in range(count):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", f"z{text[pos]}"]) + text[pos + 1 :]
    return text


def make_benchmark(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("hits_at_once", [7, 1 << 19])
def test_passage_search_matches_edit_distance_reference(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(hits_at_once)
    passages = [generate_text(rng, 40)[:length].strip() for length in (30, 64, 100)] + [
        "ab" * 40
    ]
    texts = [
        " ".join(
            [
                generate_text(rng, rng.randint(0, 3)),
                with_typos(rng, passage, typos),
                generate_text(rng, typos % 2),
            ]
        )
        for passage in passages
        for typos in [*range(14)] * 2
    ]
    texts = [
        *map(qgrams.normalised, texts),
        passages[2][:45] + "z" * 9 + passages[2][45:],
        *passages[2].partition(" "),
    ]
    texts += [passages[2][:50], passages[2][50:]]
    results = qgrams.PassageIndex(passages, 10).search(pa.array(texts)).to_pylist()
    for text, matches in zip(texts, results, strict=True):
        for passage_id, passage in enumerate(passages):
            edits = plain.min_substring_edit_distance(passage, text)
            min_edits = min(
                (match["edits"] for match in matches if match["passage"] == passage_id),
                default=None,
            )
            assert min_edits == (
                edits if edits <= qgrams.edit_budget(len(passage), 10) else None
            )


def test_flags_items_despite_case_punctuation_typos_and_truncation(spark):
    rng = Random(1)
    item = generate_text(rng, 80)
    prefix = "😀 İ...  "
    reformatted = item.upper().replace(" ", "!!\n ")
    texts = [
        f"{prefix}{reformatted}, etc",
        with_typos(rng, item, 20),
        item[90:250],
        item[:60],
        generate_text(rng, 5000),
    ]
    # The first 60 characters contain 14 words; the first 40 contain 10.
    flagged = collect_sorted_by_id(
        flag_contaminated(
            make_documents(spark, [*texts, item[:40]]), make_benchmark(spark, [item])
        )
    )
    assert [row.contaminated for row in flagged] == [
        True,
        True,
        True,
        True,
        False,
        False,
    ]
    assert flagged[0].leaks == [(0, len(prefix), len(prefix + reformatted), 0)]


@pytest.mark.parametrize("hits_at_once", [7, 1 << 19])
def test_window_search_matches_edit_distance_reference(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(hits_at_once)
    items = [generate_text(rng, 18), generate_text(rng, 30).replace(" ", "")[:80]]
    texts = [
        with_typos(rng, item[start : start + 64], start % 9)
        for item in items
        for start in range(0, 30, 2)
    ]
    texts = list(map(qgrams.normalised, texts))
    results = (
        qgrams.PassageIndex(items, 10, qgrams.WindowConfig(70, 13, 30))
        .search(pa.array(texts))
        .to_pylist()
    )
    for passage_id, item in enumerate(items):
        ngrams = [
            " ".join(item.split()[start : start + 13])
            for start in range(len(item.split()) - 12)
        ]
        windows = [item[start : start + 70] for start in range(len(item) - 69)] + [
            ngram for ngram in ngrams if len(ngram) < 70
        ]
        for text, matches in zip(texts, results, strict=True):
            costs = [
                (
                    plain.min_substring_edit_distance(window, text),
                    qgrams.edit_budget(len(window), 10),
                )
                for window in windows
            ]
            expected = min(
                (edits for edits, budget in costs if edits <= budget), default=None
            )
            assert (
                min(
                    (
                        match["edits"]
                        for match in matches
                        if match["passage"] == passage_id
                    ),
                    default=None,
                )
                == expected
            )


def test_detects_excerpts_at_any_offset(spark):
    words = generate_text(Random(3), 60).split()
    unspaced = generate_text(Random(4), 60).replace(" ", "")
    excerpts = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    excerpts += [unspaced[start : start + 100] for start in range(len(unspaced) - 99)]
    docs_df = make_documents(spark, [*excerpts, " ".join(words[:8])])
    benchmark_df = make_benchmark(spark, [" ".join(words), unspaced])
    assert [
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ] == [len(excerpts)]
    assert all(
        text in row.passage
        for text, row in zip(
            excerpts,
            collect_sorted_by_id(find_leaks(docs_df, benchmark_df)),
            strict=True,
        )
    )


def test_leaks_are_independent_of_benchmark_block_size(spark):
    rng = Random(2)
    items = [generate_text(rng, 25) for _ in range(6)]
    docs_df = make_documents(spark, [" ".join(items[:4]), items[5]])
    benchmark_df = make_benchmark(spark, [*items, items[5]])
    leaks = collect_rows(find_leaks(docs_df, benchmark_df))
    assert {leak[:2] for leak in leaks} == {
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 5),
        (1, 6),
    }
    assert (
        collect_rows(find_leaks(docs_df, benchmark_df, SearchConfig(block_passages=4)))
        == leaks
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert flag_contaminated(
        make_documents(spark, ["text"]), make_benchmark(spark, [])
    ).collect() == [(0, False, 0, [])]


def test_flags_sample_documents_containing_benchmark_items(spark, sample):
    items = [
        qgrams.normalised(row.text)
        for row in corpus.table(spark, sample, "benchmark").collect()
    ]
    texts = (
        qgrams.normalised(doc.text)
        for doc in collect_sorted_by_id(corpus.read_documents(spark, sample))
    )
    expected = [any(item in text for item in items) for text in texts]
    assert (
        any(expected)
        and [
            row.contaminated
            for row in collect_sorted_by_id(benchmark_leaks(spark, sample))
        ]
        == expected
    )
