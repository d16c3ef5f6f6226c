"""Find, format and redact text spans. Offsets are 0-based code point positions with an exclusive end."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import apply_text_kernel, sanitize_text
from ridelake.llm.rows import row_key, wrap_in_struct
from ridelake.operators.joins import with_join_hint
from ridelake.runtime import materialize, run_with_metrics


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class SpanMatcher(NamedTuple):
    """Selects the leftmost regex matches that pass ``accepts``. The span is the ``value`` group, if there is one."""

    kind: str
    pattern: regex.Pattern
    accepts: Callable[[regex.Match], bool] = bool


def find_spans(matchers: Sequence[SpanMatcher], text: str) -> list[Span]:
    return [
        Span(kind, *match.span(pattern.groupindex.get("value", 0)))
        for kind, pattern, accepts in matchers
        for match in pattern.finditer(text)
        if accepts(match)
    ]


def replace_spans(
    text: str, spans: Iterable[Span], replacement: Callable[[Span], str]
) -> str:
    """Replace each span with ``replacement(span)``. Overlapping spans are merged and take the first span's kind."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.kind)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    ends = [0, *(span.end for span in merged)]
    return (
        "".join(
            text[end : span.start] + replacement(span)
            for end, span in zip(ends, merged)
        )
        + text[ends[-1] :]
    )


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Mask spans with NUL characters to exclude them from later searches while preserving offsets."""
    return replace_spans(text, spans, lambda span: "\0" * (span.end - span.start))


def scan_text(
    scan: Callable[[str], list[tuple]],
    prefilter: str,
    fields: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``scan`` to each text and return its matches as an array column.

    ``prefilter`` is an RE2 pattern that must match every text for which ``scan`` returns results. Texts that fail it
    are skipped without being converted to Python strings.
    """

    def kernel(texts: pa.Array) -> list:
        matches: list = [[]] * len(texts)
        for text_idx in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            matches[text_idx] = scan(texts[text_idx].as_py())
        return matches

    return apply_text_kernel(lambda: kernel, f"array<struct<{fields}>>", text)


def filter_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def count_by_kind(spans: Column | str, kind: str) -> Column:
    return F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")


def sort_spans(spans: Column, kinds: Sequence[str], by_kind_first: bool) -> Column:
    """Sort spans by start offset, then by position in ``kinds``. ``by_kind_first`` swaps the two sort keys."""

    def with_sort_keys(span: Column) -> Column:
        keys = [
            span.start.alias("start"),
            F.array_position(F.lit(list(kinds)), span.kind).alias("place"),
        ]
        return F.struct(
            *(reversed(keys) if by_kind_first else keys), span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_keys)).getField("span")


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact_text(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Texts without spans, including null texts, are returned unchanged."""

    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        def redact_row(text: str, span_dicts: list[dict] | None) -> str:
            row_spans = (
                Span(span["kind"], span["start"], span["end"])
                for span in span_dicts or ()
            )
            return replace_spans(text, row_spans, lambda span: f"[{span.kind.upper()}]")

        return pa.array(
            map(redact_row, texts.to_pylist(), span_lists.to_pylist()), texts.type
        )

    has_spans = F.size(spans) > 0
    return F.when(
        has_spans,
        F.arrow_udf(redact, "string")(sanitize_text(F.when(has_spans, text)), spans),
    ).otherwise(text)


def redact_documents(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Redact documents using the ``spans`` for each ``key``, preserving all rows and columns.

    Rows without spans are unchanged. If there is an ``n_chars`` column, it is recomputed for redacted rows.
    """
    redactions_df = spans_df.filter(F.size("spans") > 0).dropDuplicates(["key"])
    redactions_df, metrics = run_with_metrics(
        materialize, redactions_df, spans=F.sum(F.size("spans"))
    )
    joined_df = wrap_in_struct(docs, row_key()).join(
        with_join_hint(redactions_df, metrics["spans"] or 0), "key", "left"
    )
    doc = F.col("doc").withField("text", F.col("clean"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", F.nvl2("spans", F.length("clean"), "doc.n_chars")
        )
    joined_df = joined_df.withColumn(
        "clean", redact_text(F.col("doc.text"), F.col("spans"))
    )
    return joined_df.select(doc.alias("doc")).select("doc.*")
