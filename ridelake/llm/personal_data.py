"""Personal data (PII) detection using strict formats and bootstrapped context patterns.

Well-formed e-mail addresses, IP addresses, card and phone numbers are the seeds. The words around any
identifier-like token form lexical patterns, such as ``call me <number>``. Patterns and the distinct identifiers they
extract form a bipartite graph. A pattern's confidence is derived from its identifiers, and an identifier takes the
confidence of its best pattern. The two scores are updated alternately, following Pantel and Pennacchiotti, "Espresso"
(2006). Tokens matched by a reliable pattern are reported as ``likely_<kind>``, regardless of their format.
"""

from __future__ import annotations

from statistics import NormalDist

import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm import corpus, spans
from ridelake.llm.bounds import wilson_lower
from ridelake.llm.rows import row_key
from ridelake.llm.spans import SpanMatcher, find_spans, mask_spans
from ridelake.operators.joins import join_lookup
from ridelake.runtime import materialize, run_with_metrics

MIN_CONFIDENCE = 0.5

# Maximum bootstrapping iterations. Extracted identifiers seed the next one, so a limit is needed to bound drift.
GENERATIONS = 3

# Family-wise error rate: the probability of overestimating any pattern's reliability, however many are tested.
_SIGNIFICANCE_LEVEL = 0.01

_CONTEXT_CHARS = 48


def _extract_digits(match: regex.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_ip_address(match: regex.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(match: regex.Match) -> bool:
    digits = _extract_digits(match)
    luhn = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn % 10 == 0


# (*SKIP) resumes the search after a run that failed to match. The matches are the same, but long runs take linear time.
_SEED_MATCHERS = (
    SpanMatcher(
        "email",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
    ),
    SpanMatcher("ip", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    SpanMatcher("card", regex.compile(r"[0-9](?:[\x20-]?[0-9]++)++"), _is_card_number),
    SpanMatcher(
        "phone",
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
)
SEED_KINDS = tuple(matcher.kind for matcher in _SEED_MATCHERS)
_KINDS = (*SEED_KINDS, *(f"likely_{kind}" for kind in SEED_KINDS))

_CANDIDATE_MATCHER = SpanMatcher(
    "candidate",
    regex.compile(r"""(?ax) (?<![\w.+@-]) (?:
            [\w.+-]++ \x20? [\[(]at[\])] \x20? [\w-]++ (?: (?: \. | \x20? [\[(]dot[\])] \x20? ) [\w-]++ )*+
          | [+(]? [0-9] (?: [\x20()./-]{0,2} [0-9] ){5,}+ [\w@]*+
          | (?= [A-Za-z_.+-]*+ [0-9@] ) [\w.+@-]{5,} \w
        )"""),
)


def _find_mentions(text: str) -> list[tuple]:
    seeds = find_spans(_SEED_MATCHERS, text)
    mentions = seeds + find_spans([_CANDIDATE_MATCHER], mask_spans(text, seeds))
    masked = mask_spans(text, mentions)
    width = _CONTEXT_CHARS
    return [
        (
            kind,
            start,
            end,
            text[start:end],
            masked[max(0, start - width) : start],
            masked[end : end + width],
        )
        for kind, start, end in mentions
    ]


def extract_mentions(text: Column | str = "text") -> Column:
    """Extract the seed and candidate mentions of a text, each with its value and its left and right context."""
    fields = "kind: string, start: int, end: int, value: string, before: string, after: string"
    return spans.scan_text(_find_mentions, r"[0-9@]|[\[(]at[\])]", fields, text)


def _explode_context_patterns(mentions: DataFrame) -> DataFrame:
    """Return one row per mention and context pattern: one preceding word, two preceding words, or one on each side."""
    is_number = ~F.col("value").rlike("[A-Za-z@]")
    left_words, right_words = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+|\x00+"), 0)
        for side in ("before", "after")
    )
    contexts = mentions.select("row", F.inline("mentions")).select(
        "row",
        "kind",
        "start",
        "end",
        F.when(is_number, F.translate("value", "+()- ", ""))
        .otherwise(F.lower("value"))
        .alias("instance"),
        F.when(is_number, "<number>").otherwise("<name>").alias("slot"),
        F.try_element_at(left_words, F.lit(-2)).alias("far"),
        F.try_element_at(left_words, F.lit(-1)).alias("near"),
        F.try_element_at(right_words, F.lit(1)).alias("next"),
    )
    base_pattern = F.concat("near", F.lit(" "), "slot")
    patterns = F.array(
        base_pattern,
        F.concat("far", F.lit(" "), base_pattern),
        F.concat(base_pattern, F.lit(" "), "next"),
    )
    occurrences = contexts.withColumn("pattern", F.explode(patterns)).drop(
        "far", "near", "next"
    )
    return occurrences.filter(~F.col("pattern").rlike(r"\x00"))


def _compute_base_rates(edges: DataFrame) -> DataFrame:
    """Return a small table of the base rate (``chance``) of each seed ``kind`` per ``slot``, across all patterns."""
    base_rate = F.col("count") / F.sum("count").over(Window.partitionBy("slot"))
    return materialize(
        edges.groupBy("slot", "kind")
        .count()
        .select("slot", "kind", base_rate.alias("chance"))
        .coalesce(1)
    )


def _select_best_per_key(scored: DataFrame, key: str | list[str]) -> DataFrame:
    best = scored.groupBy(key).agg(F.max(F.struct("confidence", "kind")).alias("best"))
    return best.select("*", "best.*").drop("best")


def learn_reliable_patterns(
    occurrences: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    generations: int = GENERATIONS,
) -> DataFrame:
    """Return each ``pattern`` that predicts a ``kind`` of personal data, with its ``confidence``.

    The confidence is a Wilson lower bound on the mean score of the pattern's distinct identifiers, where seeds score 1
    and unknown identifiers 0. It must also reach the base rate, so that ``the <number>`` is not learned from a corpus
    full of phone numbers.
    """
    seed_kind = F.max(F.when(F.col("kind").isin(*SEED_KINDS), F.col("kind")))
    edges = materialize(
        occurrences.groupBy("pattern", "slot", "instance").agg(seed_kind.alias("kind"))
    )
    base_rates = F.broadcast(_compute_base_rates(edges))
    instance_counts = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    instance_counts, count_metrics = run_with_metrics(
        materialize, instance_counts, patterns=F.count("*")
    )
    z = -NormalDist().inv_cdf(_SIGNIFICANCE_LEVEL / max(count_metrics["patterns"], 1))
    seeds = edges.dropna(subset="kind").select(
        "instance", F.lit(1.0).alias("confidence"), "kind"
    )
    instance_scores, prev_total = seeds, None
    for _ in range(generations):
        support = (
            join_lookup(
                edges.drop("kind"),
                _select_best_per_key(instance_scores, "instance"),
                "instance",
                "inner",
            )
            .groupBy("pattern", "slot", "kind")
            .agg(F.sum("confidence").alias("support"))
        )
        scored = (
            support.join(instance_counts, "pattern")
            .join(base_rates, ["slot", "kind"])
            .withColumn(
                "confidence",
                F.round(wilson_lower(F.col("support"), F.col("instances"), z), 6),
            )
            .filter(F.col("confidence") >= F.greatest("chance", F.lit(min_confidence)))
        )
        exact_sum = F.sum(F.col("confidence").cast("decimal(7, 6)"))
        patterns, metrics = run_with_metrics(
            materialize, _select_best_per_key(scored, "pattern"), total=exact_sum
        )
        if metrics["total"] == prev_total:
            break
        extracted = join_lookup(edges.drop("kind"), patterns, "pattern", "inner")
        instance_scores = seeds.unionByName(extracted.select(*seeds.columns))
        prev_total = metrics["total"]
    return patterns


def _detect_spans(
    docs: DataFrame, min_confidence: float, generations: int
) -> DataFrame:
    mentions = materialize(
        docs.select(row_key(), extract_mentions().alias("mentions")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    occurrences = _explode_context_patterns(mentions)
    patterns = learn_reliable_patterns(occurrences, min_confidence, generations)
    candidates = occurrences.filter(F.col("kind") == _CANDIDATE_MATCHER.kind).drop(
        "kind"
    )
    inferred_spans = (
        _select_best_per_key(
            join_lookup(candidates, patterns, "pattern", "inner"),
            ["row", "start", "end"],
        )
        .groupBy("row")
        .agg(
            F.collect_list(
                F.struct(
                    F.concat(F.lit("likely_"), "kind").alias("kind"), "start", "end"
                )
            ).alias("more")
        )
    )
    seed_spans = F.transform(
        spans.filter_by_kind("mentions", *SEED_KINDS),
        lambda mention: mention.dropFields("value", "before", "after"),
    )
    all_spans = F.concat("seeds", F.coalesce("more", F.array()))
    return (
        mentions.select("row", "key", seed_spans.alias("seeds"))
        .join(inferred_spans, "row", "left")
        .select(
            "key",
            spans.sort_spans(all_spans, _KINDS, by_kind_first=True).alias("spans"),
        )
    )


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    generations: int = GENERATIONS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (kind, start, end), sorted by kind (seed kinds first), then start.

    A null or empty text has no spans. Duplicate rows get the same spans and add no evidence, since patterns count
    distinct identifiers. Confidence ties go to the kind that sorts last. Texts are never truncated, other columns are
    ignored, and empty input gives empty output.
    """
    return _detect_spans(docs, min_confidence, generations).select(
        "key.doc_id", "spans"
    )


def redact_personal_data(
    docs: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    generations: int = GENERATIONS,
) -> DataFrame:
    """Replace every detected span in ``text`` with ``[KIND]``, preserving all rows and columns."""
    return spans.redact_documents(
        docs, _detect_spans(docs, min_confidence, generations)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a SHA-256 digest of its seed spans, and all detected spans."""
    return find_personal_data(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        *(spans.count_by_kind("spans", kind) for kind in SEED_KINDS),
        F.sha2(
            spans.format_spans(spans.filter_by_kind("spans", *SEED_KINDS)), 256
        ).alias("base_sha256"),
        spans.format_spans("spans").alias("spans"),
    )
