"""A URL filter that learns which parts of a site are bad, using only built-in Spark functions.

Each host gets a tree of path templates, built one level at a time. Segments that look generated or are rare become the
wildcard ``*``. Sibling branches whose bad-page rates don't differ significantly are merged, as ``{en,…}``, and
share one subtree. A template's purity is its bad-page rate, smoothed towards its parent's, so a few labels aren't
enough to block a branch and an unlabelled branch inherits its parent's purity.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import corpus
from ridelake.operators.joins import join_lookup
from ridelake.runtime import materialize, run_with_metrics


class UrlRule(NamedTuple):
    """An allow or block rule matching a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Words that mark a URL as gambling, pornography, drug sales or advertising.
SPAM_WORDS = (
    *("casino", "poker", "bets", "betting", "jackpot"),
    *("porn", "xxx", "adult", "escort"),
    *("viagra", "cialis", "pills"),
    *("spam", "ads", "adserver", "popunder"),
)


class PathTreeConfig(NamedTuple):
    """Settings for building the path template tree.

    A segment needs ``min_pages`` pages to avoid becoming a wildcard, and a branch needs as many labels to be compared.
    Branches merge if their two-proportion z-statistic is at most ``z``. A parent's purity has a pseudo-count of
    ``smoothing`` labels, and hosts are smoothed towards ``prior``. The maximum depth is ``levels``; the last level
    treats the rest of the path as one segment.
    """

    min_pages: int = 5
    z: float = 1.96
    smoothing: float = 3.0
    prior: float = 0.1
    blocking_purity: float = 0.8
    levels: int = 8


_GENERATED_SEGMENT_PATTERN = r"^[0-9]+$|[0-9]{3}|[0-9a-fA-F]{12}|.{48}"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if there is none."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )


def extract_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the earlier rule."""
    matches = (
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _column_sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _merge_siblings(branches: DataFrame, tree: PathTreeConfig) -> DataFrame:
    """Set each branch's ``group`` to its tier's reference branch if their bad-page rates are similar, else to itself.

    Siblings are bucketed into clean, mixed and bad tiers, and the one with the most labels is the tier's reference.
    This avoids comparing all pairs.
    """
    labelled = F.col("labelled")
    bad = F.col("bad")
    reference = F.col("leader")
    tiered = branches.withColumn(
        "tier", F.round(2 * bad / F.greatest(labelled, F.lit(1)))
    )
    references = tiered.groupBy("template", "tier").agg(
        F.max(F.struct(labelled, bad, "branch")).alias("leader")
    )
    pooled_rate = (bad + reference.bad) / (labelled + reference.labelled)
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / reference.labelled)
    )
    is_similar = (
        F.abs(bad / labelled - reference.bad / reference.labelled) <= tree.z * std_error
    )
    group = F.when(labelled < max(tree.min_pages, 1), F.col("branch")).when(
        is_similar, reference.branch
    )
    return join_lookup(tiered, references, ["template", "tier"]).withColumn(
        "group", F.coalesce(group, "branch")
    )


def _descend(paths: DataFrame, level: int, tree: PathTreeConfig) -> DataFrame:
    """Advance each path's ``template`` to the child node for its next segment."""
    next_segment = F.col("segments")[level]
    paths = paths.withColumn(
        "segment",
        F.when(next_segment.rlike(_GENERATED_SEGMENT_PATTERN), "*").otherwise(
            next_segment
        ),
    )
    segments = materialize(
        paths.groupBy("template", "segment")
        .agg(*_column_sums("pages", "labelled", "bad"))
        .withColumn(
            "branch",
            F.when(F.col("pages") >= tree.min_pages, F.col("segment")).otherwise("*"),
        )
    )
    branches = materialize(
        _merge_siblings(
            segments.groupBy("template", "branch").agg(
                *_column_sums("labelled", "bad")
            ),
            tree,
        )
    )
    name = (
        F.when(F.count("*") > 1, F.format_string("{%s,…}", "group"))
        .otherwise(F.col("group"))
        .alias("name")
    )
    children = branches.groupBy("template", "group").agg(
        F.struct(name, *_column_sums("labelled", "bad")).alias("child")
    )
    children = join_lookup(branches, children, ["template", "group"]).select(
        "template", "branch", "child"
    )
    children = join_lookup(segments, children, ["template", "branch"]).select(
        "template", "segment", "child"
    )
    child = F.col("child")
    return (
        join_lookup(paths, children, ["template", "segment"])
        .withColumn("template", F.concat_ws("/", "template", child["name"]))
        .withColumn(
            "purity",
            _smoothed_bad_rate(child.bad, child.labelled, F.col("purity"), tree),
        )
        .drop("segment", "child")
    )


def _smoothed_bad_rate(
    bad: Column, labelled: Column, parent_rate: Column, tree: PathTreeConfig
) -> Column:
    return (bad + tree.smoothing * parent_rate) / (labelled + tree.smoothing)


def infer_path_templates(
    urls: DataFrame, tree: PathTreeConfig = PathTreeConfig()
) -> DataFrame:
    """Infer the ``template`` and ``purity`` of each distinct ``host`` and ``path`` from the ``bad`` labels."""
    counts = (
        F.count("*").alias("pages"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    )
    segments = F.split(F.btrim("path", F.lit("/")), "/+", tree.levels)
    paths = urls.groupBy("host", "path").agg(*counts).withColumn("segments", segments)
    paths, metrics = run_with_metrics(
        materialize, paths, levels=F.max(F.size("segments"))
    )
    host_purity = _smoothed_bad_rate(
        F.sum("bad"), F.sum("labelled"), F.lit(tree.prior), tree
    )
    roots = paths.groupBy("host").agg(host_purity.alias("purity"))
    paths = materialize(
        join_lookup(paths, roots, "host").withColumn("template", F.col("host"))
    )
    completed = []
    for level in range(metrics["levels"] or 1):
        paths = materialize(
            _descend(paths.filter(F.size("segments") > level), level, tree)
        )
        completed.append(
            paths.filter(F.size("segments") == level + 1).select(
                "host", "path", "template", "purity"
            )
        )
    return reduce(DataFrame.union, completed)


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    tree: PathTreeConfig = PathTreeConfig(),
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``is_bad`` is a nullable page label. A matching rule sets both the page's verdict and its label; any other page is
    blocked if its template reaches ``tree.blocking_purity``. URLs that are null or lack ``://`` get an empty host and
    path. Duplicate rows are each counted and get the same verdict, and other columns are ignored. Ties for a tier's
    reference branch go to the name that sorts last. Empty input gives empty output.
    """
    url = F.col("url").cast("string")
    rule = F.col("rule")
    urls = materialize(
        pages.select(
            "page_id", extract_host(url), extract_path(url), is_bad.cast("boolean")
        )
        .toDF("page_id", "host", "path", "bad")
        .withColumn("rule", match_longest_rule(F.col("host"), F.col("path"), rules))
        .withColumn("bad", F.coalesce(rule.verdict == "block", "bad"))
    )
    learned_verdict = F.when(
        F.col("purity") >= tree.blocking_purity, "block"
    ).otherwise("allow")
    verdict = F.coalesce(rule.verdict, learned_verdict).alias("verdict")
    scored = join_lookup(urls, infer_path_templates(urls, tree), ["host", "path"])
    return scored.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "template",
        "purity",
    )


def has_spam_word(url: Column) -> Column:
    return F.concat(extract_host(url), extract_path(url)).rlike(
        f"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict per page. If no rule matches, a spam word in the URL labels the page bad."""
    return classify_urls(
        corpus.table(spark, data_dir, "pages"), has_spam_word(F.col("url")), RULES
    )
