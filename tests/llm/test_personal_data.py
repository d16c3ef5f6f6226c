"""Test personal data (PII) detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

from ridelake.llm import corpus
from ridelake.llm.personal_data import (
    SEED_KINDS,
    find_personal_data,
    personal_data_spans,
    redact_personal_data,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    generate_fuzz_texts,
)

# "call me" mostly precedes well-formed phone numbers. "fax" never does, but most of its numbers are discovered via "call me".
CONTEXT_TEXTS = [
    *(f"please call me +1 202 555 {1000 + i} today" for i in range(400)),
    *(f"or call me 555-{2000 + i} instead" for i in range(60)),
    *(f"our fax 555-{2000 + i} too" for i in range(60)),
    *(f"see invoice 77-{3000 + i} below" for i in range(900)),
]
UNSEEN_TEXTS = [
    "so call me (030) 123456 now",
    "their fax 555-9999 broke",
    "old invoice 555-8888 paid",
]


def test_seed_spans_match_reference_patterns(spark):
    fragments = [
        "ann",
        "@",
        "example.com",
        ".",
        "_",
        "+1",
        " ",
        "-",
        "(",
        "255",
        "256",
        "007",
        "1.2.3",
        "😀",
        "4242" * 4,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *generate_fuzz_texts(Random(1), fragments, 3000, 14),
    ]
    rows = collect_sorted_by_id(find_personal_data(make_documents(spark, texts)))
    seed_spans = [
        [span for span in row.spans if span.kind in SEED_KINDS] for row in rows
    ]
    assert seed_spans == list(map(plain.personal_data, texts))
    assert {span.kind for spans in seed_spans for span in spans} == set(SEED_KINDS)


def test_bootstrapping_discovers_new_formats_then_new_patterns(spark):
    def discover_spans(generations: int) -> list[list[tuple]]:
        rows = collect_sorted_by_id(
            find_personal_data(
                make_documents(spark, [*UNSEEN_TEXTS, *CONTEXT_TEXTS]),
                generations=generations,
            )
        )
        return [
            [(span.kind, text[span.start : span.end]) for span in row.spans]
            for row, text in zip(rows, UNSEEN_TEXTS)
        ]

    assert discover_spans(1) == [[("likely_phone", "(030) 123456")], [], []]
    assert discover_spans(3) == [
        [("likely_phone", "(030) 123456")],
        [("likely_phone", "555-9999")],
        [],
    ]


def test_learns_no_pattern_from_duplicates_of_one_seed(spark):
    assert not collect_sorted_by_id(
        find_personal_data(
            make_documents(
                spark,
                [UNSEEN_TEXTS[0], *CONTEXT_TEXTS[:1] * 400, *CONTEXT_TEXTS[-900:]],
            )
        )
    )[0].spans


def test_rejects_spurious_pattern_among_many_candidates(spark):
    rng = Random(2)
    values = (rng.choice(["+1 202 555 ", "77-"]) + str(10_000 + i) for i in range(8000))
    texts = [
        UNSEEN_TEXTS[0],
        *CONTEXT_TEXTS[:16],
        *(f"{generate_text(rng, 2)} {value}" for value in values),
    ]
    assert not collect_sorted_by_id(find_personal_data(make_documents(spark, texts)))[
        0
    ].spans


def test_redacts_discovered_spans_and_merges_overlaps(spark):
    texts = [UNSEEN_TEXTS[0], "😀 1.2.3.4@example.com, 4242-4242-4242-4242 or 10.0.0.1"]
    redacted = collect_sorted_by_id(
        redact_personal_data(make_documents(spark, [*texts, *CONTEXT_TEXTS]))
    )
    assert [row.text for row in redacted[:2]] == [
        "so call me [LIKELY_PHONE] now",
        "😀 [EMAIL], [CARD] or [IP]",
    ]


def test_sample_report_matches_reference(spark, sample):
    for doc, row in zip(
        collect_sorted_by_id(corpus.read_documents(spark, sample)),
        collect_sorted_by_id(personal_data_spans(spark, sample)),
        strict=True,
    ):
        spans = plain.personal_data(doc.text)
        counts = tuple(sum(span[0] == kind for span in spans) for kind in SEED_KINDS)
        assert row[1:6] == (
            *counts,
            sha256(plain.format_spans(spans).encode()).hexdigest(),
        )
        assert row.spans.startswith(plain.format_spans(spans))
