"""Secret scanning that links the parts of a credential by proximity.

Strong matches are always reported: a long assigned value, an access key id or a long hexadecimal string. Weak
candidates (a short password, a random-looking token, a user name or a host) are inconclusive alone, so they are
reported only if a complementary part is within the link distance and in the same scope. A scope is a paragraph or a
``[section]`` of a configuration file. Two parts are complementary if one is a secret and the other is an identifier
or an endpoint.
"""

from __future__ import annotations

from bisect import bisect_right

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import corpus, spans
from ridelake.llm.rows import row_key
from ridelake.llm.spans import SpanMatcher, find_spans, mask_spans
from ridelake.runtime import materialize

MAX_LINK_DISTANCE = 200


def _compile_assignment_pattern(name_pattern: str, value_pattern: str) -> regex.Pattern:
    return regex.compile(
        rf"""(?ai)(?<![a-z0-9])(?:{name_pattern})["']?\x20*[:=]\x20*["']?(?P<value>{value_pattern})"""
    )


def _looks_random(match: regex.Match) -> bool:
    """Detect generated keys, which mix both cases with digits and, unlike camel-case names, alternate often."""
    runs = regex.findall(r"[a-z]+|[A-Z]+|[0-9]+", match[0])
    return len({(run.islower(), run.isupper()) for run in runs}) == 3 and 5 * len(
        runs
    ) >= 2 * len(match[0])


_STRONG_MATCHERS = (
    SpanMatcher(
        "assign",
        regex.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        lambda match: len(match[2]) >= 12,
    ),
    SpanMatcher("access", regex.compile(r"AKIA[A-Z0-9]{14,}")),
    SpanMatcher("hex", regex.compile(r"[0-9a-f]{16,}")),
)

# Weak matchers in priority order. Each one scans the text with all earlier matches masked.
_WEAK_MATCHERS = (
    SpanMatcher(
        "password", regex.compile(r"://[^\s\x00/:@]*+:(?P<value>[^\s\x00/@]++)@")
    ),
    SpanMatcher("login", regex.compile(r"://(?P<value>[^\s\x00/:@]++):[^\s/@]++@")),
    SpanMatcher(
        "endpoint",
        regex.compile(r"(?a)://(?:[^\s/@]*+@)?(?P<value>\w(?:[\w.-]*\w)?(?::[0-9]+)?)"),
    ),
    SpanMatcher(
        "password",
        _compile_assignment_pattern(
            "pass(?:word|wd|phrase)?|pwd|secret(?:_?access)?(?:_?key)?|token|api_?key|private_?key",
            r"""[^\s\x00"',;]{4,}""",
        ),
    ),
    SpanMatcher(
        "login",
        _compile_assignment_pattern(
            "user(?:_?name|_?id)?|uid|login|account|(?:client|app|key)_?id",
            r"[\w.@+-]{3,}",
        ),
    ),
    SpanMatcher(
        "endpoint",
        _compile_assignment_pattern(
            "host(?:name)?|server|endpoint", r"\w[\w.-]{2,}+(?!://)(?::[0-9]+)?"
        ),
    ),
    SpanMatcher("login", regex.compile(r"(?a)[\w.+-]++(*SKIP)@[\w-]++(?:\.[\w-]++)+")),
    SpanMatcher(
        "endpoint", regex.compile(r"(?a)(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]+")
    ),
    SpanMatcher("key", regex.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}"), _looks_random),
)

_ROLE_BY_KIND = {
    "assign": "secret",
    "access": "identifier",
    "hex": "secret",
    "password": "secret",
    "key": "secret",
    "login": "identifier",
    "endpoint": "endpoint",
}
STRONG_KINDS = tuple(matcher.kind for matcher in _STRONG_MATCHERS)

_SCOPE_BREAK_PATTERN = regex.compile(
    r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]++\][\x20\t\r]*+\n)"
)

# Texts with neither an access key id nor a potential secret produce no findings and can be skipped.
_PREFILTER_PATTERN = (
    r"""(?i:pass|password|passwd|passphrase|pwd|secret|access|token|key)["']? *[:=]"""
    r"|AKIA|[0-9a-f]{16}|[A-Za-z0-9+/_-]{20}|://[^/@]*@"
)


def _find_parts(text: str) -> list[tuple]:
    matched_spans = find_spans(_STRONG_MATCHERS, text)
    masked_text = mask_spans(text, matched_spans)
    for matcher in _WEAK_MATCHERS:
        candidates = find_spans([matcher], masked_text)
        masked_text = mask_spans(masked_text, candidates)
        matched_spans += candidates
    scope_breaks = [match.end() for match in _SCOPE_BREAK_PATTERN.finditer(text)]
    return [
        (*span, _ROLE_BY_KIND[span.kind], bisect_right(scope_breaks, span.start))
        for span in matched_spans
    ]


def extract_credential_parts(text: Column | str = "text") -> Column:
    """Extract every strong match and weak candidate from a text, with its role and scope index."""
    return spans.scan_text(
        _find_parts,
        _PREFILTER_PATTERN,
        "kind: string, start: int, end: int, role: string, scope: int",
        text,
    )


def find_linked_candidates(parts: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak candidates in (``row``, ``part``) that have a complementary part within ``max_distance``.

    The range join runs as an equi-join on bins of width ``max_distance``. Each bin holds a bounded number of parts,
    so the work is linear and distributed across tasks even for a text with many matches.
    """

    def explode_to_bins(df: DataFrame, alias: str, margin: int) -> DataFrame:
        first, last = (
            F.floor(bound / max_distance)
            for bound in (F.col("part.start") - margin, F.col("part.end") + margin)
        )
        join_key = F.struct("row", "part.scope", "number").alias(f"{alias}_cell")
        binned = df.withColumn("number", F.explode(F.sequence(first, last)))
        return binned.select(join_key, F.col("part").alias(alias))

    weak, other = F.col("weak"), F.col("other")
    is_complementary = (weak.role == "secret") != (other.role == "secret")
    within_distance = (other.start <= weak.end + max_distance) & (
        weak.start <= other.end + max_distance
    )
    same_bin = F.col("weak_cell") == F.col("other_cell")
    return (
        explode_to_bins(
            parts.filter(~F.col("part.kind").isin(*STRONG_KINDS)), "weak", max_distance
        )
        .join(
            explode_to_bins(parts, "other", 0),
            same_bin & is_complementary & within_distance,
            "semi",
        )
        .select("weak_cell.row", weak.alias("part"))
        .distinct()
    )


def _detect_spans(docs: DataFrame, max_distance: int) -> DataFrame:
    scanned = materialize(
        docs.select(row_key(), extract_credential_parts().alias("parts")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    strong_spans = spans.filter_by_kind("parts", *STRONG_KINDS)
    has_candidates = F.size(strong_spans) < F.size("parts")
    candidate_rows = scanned.filter(has_candidates)
    linked = find_linked_candidates(
        candidate_rows.select("row", F.explode("parts").alias("part")), max_distance
    )
    with_links = candidate_rows.join(
        linked.groupBy("row").agg(F.collect_list("part").alias("linked")), "row", "left"
    )
    return (
        with_links.select(
            "key",
            F.concat(strong_spans, F.coalesce("linked", F.array())).alias("spans"),
        )
        .union(scanned.filter(~has_candidates).select("key", strong_spans))
        .withColumn(
            "spans",
            spans.sort_spans(F.col("spans"), list(_ROLE_BY_KIND), by_kind_first=False),
        )
    )


def scan_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (kind, start, end, role, scope), sorted by start and then kind.

    A null or empty text has no spans. Parts are linked only within a row, so duplicate rows and rows with duplicate
    or null ids each get the result for their own text. Texts are scanned in full and never shuffled. Other columns
    are ignored, and empty input produces empty output.
    """
    return _detect_spans(docs, max_distance).select("key.doc_id", "spans")


def redact_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Replace every detected span in ``text`` with ``[KIND]``, preserving all rows and columns."""
    return spans.redact_documents(docs, _detect_spans(docs, max_distance))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and report all spans, plus counts and a digest of the strong matches."""
    return scan_secrets(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        *(spans.count_by_kind("spans", kind) for kind in STRONG_KINDS),
        F.sha2(
            spans.format_spans(spans.filter_by_kind("spans", *STRONG_KINDS)), 256
        ).alias("base_sha256"),
        spans.format_spans("spans").alias("spans"),
    )
