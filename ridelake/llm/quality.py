"""Quality filters with cutoffs calibrated to bound the false rejection rate.

The labelled texts are split in two. The training split yields a ``ladder``: an ordered list of cutoffs on simple text
statistics, most conservative first. The holdout split determines ``rungs``, the number of cutoffs applied in each
stratum. A cutoff is certified if the exact binomial upper bound on the cumulative false rejection rate is within the
limit. Cutoffs are tested in a fixed sequence, with a Bonferroni correction across strata, as in Angelopoulos et al.,
"Learn then Test" (2021). The limit therefore holds for all strata simultaneously, provided that the labelled texts
are independent samples from their strata.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm import corpus
from ridelake.llm.batches import apply_text_kernel, to_struct_array
from ridelake.llm.bounds import clopper_pearson_upper_col
from ridelake.llm.rows import get_binary_labels, row_key, wrap_in_struct
from ridelake.llm.words import TokenizedTexts, factorize, split_words
from ridelake.operators.joins import join_lookup, with_join_hint
from ridelake.runtime import materialize, run_with_metrics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)

# Each rule is a ratio between 0 and 1, given as (numerator, denominator). Higher values mean lower quality.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "upper_case": ("n_upper_words", "n_words"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}

_NUM_BINS = 200

# Number of bad texts a cutoff must reject per false rejection. A lower cost is tried only if no cutoff qualifies
# at a higher one.
_FALSE_REJECTION_COSTS = (100, 20, 4)


class RiskConfig(NamedTuple):
    """Limits every stratum's false rejection rate to ``false_rejection``, with joint probability ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.95


class CutoffRule(NamedTuple):
    """Rejects texts whose ratio for ``rule`` exceeds ``cutoff``. ``grade`` is the cutoff's bin index."""

    rule: str
    grade: int

    @property
    def cutoff(self) -> float:
        return self.grade / _NUM_BINS


class QualityPolicy(NamedTuple):
    """Ordered cutoffs and, per ``stratum``, the number applied (``rungs``) and their ``false_rejection_bound``."""

    ladder: list[CutoffRule]
    strata: DataFrame


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    non_blank_idx = np.flatnonzero(pc.binary_length(pc.ascii_trim_whitespace(lines)))
    text_idx = pc.list_parent_indices(line_lists).to_numpy()[non_blank_idx]
    distinct_line_text_idx = np.unique(
        factorize(lines)[non_blank_idx] * len(texts) + text_idx
    ) % len(texts)
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        distinct_line_text_idx, minlength=len(texts)
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    # Word ids are scoped to each text, so a trigram cannot match one in another text or one spanning two texts.
    word_ids = factorize(words.owners * len(words.vocabulary) + words.ids)
    bigram_ids = factorize(word_ids[:-1] * len(word_ids) + word_ids[1:])
    trigram_ids = factorize(bigram_ids[:-1] * len(word_ids) + word_ids[2:])
    starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return is_repeated


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    ends = np.cumsum(words.counts)

    def sum_word_values(word_values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate(([0], np.cumsum(word_values, dtype=np.int64)))
        return prefix_sums[ends] - prefix_sums[ends - words.counts]

    def sum_vocab_values(vocab_values: pa.Array) -> np.ndarray:
        return sum_word_values(vocab_values.to_numpy(zero_copy_only=False)[words.ids])

    n_lines, n_distinct_lines = _count_lines(texts)
    return to_struct_array(
        n_words=words.counts,
        word_chars=sum_vocab_values(pc.utf8_length(words.vocabulary)),
        n_symbols=sum_vocab_values(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=sum_word_values(_in_repeated_window(words)),
        n_lines=n_lines,
        n_upper_words=sum_vocab_values(pc.utf8_is_upper(words.vocabulary)),
        n_letterless_words=sum_vocab_values(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    )


def text_counts(text: Column | str = "text") -> Column:
    """Return a struct of the ``COUNT_COLUMNS`` for a text. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace. A duplicate line is a non-blank line that equals an earlier line. A repeated
    word is part of a word trigram that occurs at least twice in the text.
    """
    fields = ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS)
    return apply_text_kernel(lambda: _compute_text_counts, f"struct<{fields}>", text)


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _ratio_bin(rule: str) -> Column:
    numerator, denominator = map(F.expr, RULES[rule])
    return F.ceil(_NUM_BINS * numerator / F.greatest(denominator, F.lit(1)))


def _first_failed_cutoff(cutoffs: list[CutoffRule]) -> Column:
    """Return the 1-based position of the first cutoff that rejects a text, or ``len(cutoffs) + 1`` if none does."""
    failures = (
        F.when(_ratio_bin(rule) > bin_idx, position)
        for position, (rule, bin_idx) in enumerate(cutoffs, 1)
    )
    return F.coalesce(*failures, F.lit(len(cutoffs) + 1))


def _find_best_cutoff(texts: DataFrame, min_gain: float) -> CutoffRule | None:
    """Return the cutoff that best separates bad texts from good ones, or None if none reaches ``min_gain``.

    Ties are broken by taking the rule with the most tied bins, then the median of those bins.
    """
    binned_df = texts.select("label", F.posexplode(F.array(*map(_ratio_bin, RULES))))
    histogram = np.zeros((2, len(RULES), _NUM_BINS + 1))
    for label, rule_idx, bin_idx, count in (
        binned_df.groupBy(*binned_df.columns).count().collect()
    ):
        histogram[label, rule_idx, bin_idx] = count
    true_rejections, false_rejections = histogram.sum(
        axis=2, keepdims=True
    ) - histogram.cumsum(axis=2)
    for cost in _FALSE_REJECTION_COSTS:
        gain = true_rejections - cost * false_rejections
        if gain.max() >= min_gain:
            is_best = gain == gain.max()
            rule_idx = is_best.sum(axis=1).argmax()
            best_bins = np.flatnonzero(is_best[rule_idx])
            return CutoffRule(
                list(RULES)[rule_idx], int(best_bins[len(best_bins) // 2])
            )
    return None


def propose_cutoffs(labelled_df: DataFrame) -> list[CutoffRule]:
    """Select cutoffs greedily while the gain is at least 2 texts and at least 1% of the bad texts."""
    min_gain = max(2, labelled_df.filter("label = 0").count() / 100)
    cutoffs: list[CutoffRule] = []
    while cutoff := _find_best_cutoff(
        labelled_df.filter(_first_failed_cutoff(cutoffs) > len(cutoffs)), min_gain
    ):
        cutoffs.append(cutoff)
    return cutoffs


def certify_cutoffs(
    good_holdout_df: DataFrame, cutoffs: list[CutoffRule], risk: RiskConfig
) -> DataFrame:
    """Return the maximum number of cutoffs (``rungs``) per ``stratum`` that meets the risk limit on good holdout texts.

    Strata with no certified cutoff are omitted.
    """
    failure_counts_df = good_holdout_df.groupBy(
        "stratum", _first_failed_cutoff(cutoffs).alias("first")
    ).count()
    failure_counts_df, metrics = run_with_metrics(
        materialize,
        failure_counts_df.withColumn(
            "place", F.row_number().over(Window.partitionBy("stratum").orderBy("first"))
        ),
        strata=F.count_if(F.col("place") == 1),
    )
    alpha = (1 - risk.confidence) / max(metrics["strata"], 1)
    n_rejected = F.sum(
        F.when(F.col("first") <= F.col("rungs"), F.col("count")).otherwise(0)
    )
    certified_df = (
        failure_counts_df.withColumn(
            "rungs",
            F.explode(F.lit(list(range(1, len(cutoffs) + 1))).cast("array<int>")),
        )
        .groupBy("stratum", "rungs")
        .agg(n_rejected.alias("rejected"), F.sum("count").alias("tested"))
        .withColumn(
            "bound",
            clopper_pearson_upper_col(F.col("rejected"), F.col("tested"), alpha),
        )
        .filter(F.col("bound") <= risk.false_rejection)
        .groupBy("stratum")
        .agg(
            F.max("rungs").alias("rungs"), F.max("bound").alias("false_rejection_bound")
        )
    )
    return with_join_hint(materialize(certified_df), metrics["strata"])


def _stratum_key(column: str) -> Column:
    return F.struct(F.col(column).alias("value")).alias("stratum")


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Materialize each row's ``key``, ``stratum`` and counts, the only columns that calibration and evaluation need."""
    counts_df = docs.select(
        row_key(), _stratum_key(stratum), text_counts().alias("counts")
    )
    return materialize(counts_df.select("key", "stratum", "counts.*"))


def calibrate_policy(
    counts_df: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> QualityPolicy:
    """Select and certify cutoffs from per-document counts and ``quality`` labels, where 1 means good.

    Duplicate texts count once and land in the same split. One third of the texts, chosen by hash, is used for training.
    """
    labelled_df = materialize(
        join_lookup(
            counts_df.filter(~_fails_base_rules()).select("*", "key.*"),
            get_binary_labels(labels, "quality"),
            "doc_id",
            "inner",
        )
        .groupBy("text_hash", "stratum", *COUNT_COLUMNS)
        .agg(F.max("label").alias("label"))
    )
    is_train = F.pmod("text_hash", F.lit(3)) == 0
    cutoffs = propose_cutoffs(labelled_df.filter(is_train))
    return QualityPolicy(
        cutoffs,
        certify_cutoffs(
            labelled_df.filter(~is_train & (F.col("label") == 1)), cutoffs, risk
        ),
    )


def apply_policy(counts_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Add ``base_failed``, ``failed_rule``, ``kept`` and the stratum's ``false_rejection_bound`` to each row."""
    first_failed = _first_failed_cutoff(policy.ladder)
    rule_names = F.lit([cutoff.rule for cutoff in policy.ladder]).cast("array<string>")
    return (
        counts_df.join(policy.strata, "stratum", "left")
        .withColumn("base_failed", _fails_base_rules())
        .withColumn(
            "failed_rule",
            F.when(
                first_failed <= F.col("rungs"),
                F.try_element_at(rule_names, first_failed),
            ),
        )
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the ``doc_id``, counts and quality verdict for each row.

    Two base rules always apply and are not covered by the false rejection guarantee: a text needs at least 50 words
    (so null and empty texts fail), and at most half of its words may be repeated. If a stratum has no labels, or too
    few to certify a cutoff, only the base rules apply and the bound is null. Null is treated as its own stratum.

    Duplicate rows get the same verdict, and a ratio equal to its cutoff passes. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    counts_df = measure(docs, stratum)
    verdicts_df = apply_policy(counts_df, calibrate_policy(counts_df, labels, risk))
    return verdicts_df.select(
        "key.doc_id",
        *COUNT_COLUMNS[:5],
        "base_failed",
        "kept",
        "failed_rule",
        "false_rejection_bound",
        *COUNT_COLUMNS[5:],
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``. Counts are recomputed, which is cheaper than shuffling texts."""
    policy = calibrate_policy(measure(docs, stratum), labels, risk)
    counts_df = wrap_in_struct(
        docs, _stratum_key(stratum), text_counts().alias("counts")
    ).select("doc", "stratum", "counts.*")
    return apply_policy(counts_df, policy).filter("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality verdict, with the false rejection rate bounded per language."""
    return evaluate_quality(
        corpus.read_documents(spark, data_dir), corpus.table(spark, data_dir, "labels")
    )
