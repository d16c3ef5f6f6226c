"""Tests for secret scanning. All credentials here are fake."""

from __future__ import annotations

from hashlib import sha256
from random import Random

from ridelake.llm import corpus
from ridelake.llm.credentials import (
    STRONG_KINDS,
    extract_credential_parts,
    redact_secrets,
    scan_secrets,
    secret_spans,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_fuzz_texts,
)

ACCESS_ID = "AKIA" + "MADEUP0" * 2 + "XY"
RANDOM_KEY = "q7Zk2Wm9Xp4Lr8Tn3Vb6Yc1Hs5"


def detect_secrets(spark, *texts: str) -> list[list[tuple]]:
    rows = collect_sorted_by_id(scan_secrets(make_documents(spark, texts)))
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for row, text in zip(rows, texts)
    ]


def test_strong_secrets_match_reference_patterns(spark):
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "toKen",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "AKIA",
        "0123456789",
        "abcdef",
    ]
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(Random(1), fragments, 2000, 25)]
    all_spans = [
        [span[:3] for span in row.spans]
        for row in collect_sorted_by_id(scan_secrets(make_documents(spark, texts)))
    ]
    strong_spans = [
        [span for span in spans if span[0] in STRONG_KINDS] for spans in all_spans
    ]
    assert strong_spans == list(map(plain.strong_secrets, texts))
    assert {kind for spans in strong_spans for kind, _, _ in spans} == set(STRONG_KINDS)


def test_reports_weak_candidates_with_complementary_part(spark):
    assert detect_secrets(
        spark,
        "user = ann\npwd = hunter2",
        f"{ACCESS_ID} and then {RANDOM_KEY}",
        "😀 postgres://ann:s3cr3t@db.example.com:5432/shop",
    ) == [
        [("login", "ann"), ("password", "hunter2")],
        [("access", ACCESS_ID), ("key", RANDOM_KEY)],
        [("login", "ann"), ("password", "s3cr3t"), ("endpoint", "db.example.com:5432")],
    ]


def test_ignores_unpaired_out_of_scope_or_distant_weak_candidates(spark):
    texts = (
        f"pwd = hunter2 {RANDOM_KEY}",
        "user = ann at https://example.com",
        "user = ann\n \npwd = hunter2",
        "[one]\nuser = ann\n[two]\npwd = hunter2",
        "user = ann" + " " * 195 + "pwd = hunter2",
        "user = ann made an AbstractSingletonProxyFactoryBean2",
    )
    assert detect_secrets(spark, *texts) == [[]] * len(texts)


def test_interval_join_matches_pairwise_comparison(spark):
    fragments = [
        "user=ann ",
        "pwd=hunter2 ",
        "host=db.example ",
        f"{ACCESS_ID} ",
        "\n\n",
        " ",
        "." * 7,
        "." * 19,
    ]
    docs_df = make_documents(spark, generate_fuzz_texts(Random(2), fragments, 300, 30))
    max_distance = 16

    def is_linked(left, right):
        is_near = (
            max(left.start, right.start) - min(left.end, right.end) <= max_distance
        )
        return (
            is_near
            and left.scope == right.scope
            and [left.role, right.role].count("secret") == 1
        )

    expected = [
        {
            part
            for part in row.parts
            if part.kind in STRONG_KINDS
            or any(is_linked(part, other) for other in row.parts)
        }
        for row in collect_sorted_by_id(
            docs_df.select("doc_id", extract_credential_parts().alias("parts"))
        )
    ]
    assert [
        set(row.spans)
        for row in collect_sorted_by_id(scan_secrets(docs_df, max_distance))
    ] == expected


def test_credential_dense_text_avoids_pairwise_comparison(spark):
    (row,) = scan_secrets(
        make_documents(spark, ["user=ann pwd=hunter2 " * 20_000])
    ).collect()
    assert len(row.spans) == 40_000


def test_redacts_linked_parts_and_preserves_unpaired_parts(spark):
    texts = [f"user = ann, token = '{'0123abcd' * 3}'", "user = ann", None]
    redacted = collect_sorted_by_id(redact_secrets(make_documents(spark, texts)))
    assert [row.text for row in redacted] == [
        "user = [LOGIN], [ASSIGN]'",
        "user = ann",
        None,
    ]


def test_secret_spans_report_matches_reference_on_sample(spark, sample):
    for doc, row in zip(
        collect_sorted_by_id(corpus.read_documents(spark, sample)),
        collect_sorted_by_id(secret_spans(spark, sample)),
        strict=True,
    ):
        expected_spans = plain.strong_secrets(doc.text)
        expected_counts = tuple(
            sum(span[0] == kind for span in expected_spans) for kind in STRONG_KINDS
        )
        assert row[1:5] == (
            *expected_counts,
            sha256(plain.format_spans(expected_spans).encode()).hexdigest(),
        )
        assert ",".join(
            span for span in row.spans.split(",") if span.startswith(STRONG_KINDS)
        ) == plain.format_spans(expected_spans)
        assert expected_spans or not row.spans
