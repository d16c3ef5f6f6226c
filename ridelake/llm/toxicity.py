"""Toxicity scoring with weak supervision.

Lexicons and regex patterns act as labelling functions (voters) on every text. Some lexicons are handwritten. Others are
induced from labelled texts, then from co-occurrence with known terms in unlabelled ones, so they cover any language. A
label model estimates the voters' accuracies and correlations from their votes on the whole corpus. Its posteriors are
soft labels for a logistic regression with one weight per word or pattern. The score depends only on the text.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import corpus
from ridelake.llm.batches import to_list_array, apply_text_kernel
from ridelake.llm.bounds import wilson_lower
from ridelake.llm.hyperminhash import shingle_hashes
from ridelake.llm.label_model import LabelModel, fit_label_model
from ridelake.llm.rows import get_binary_labels, row_key, materialize_lookup
from ridelake.llm.words import split_words
from ridelake.runtime import materialize, run_with_metrics, create_local_df

THRESHOLD = 0.3

# Common abusive English terms, by category.
LEXICONS = {
    "stupidity": (
        "idiot",
        "idiots",
        "idiotic",
        "stupid",
        "moron",
        "morons",
        "imbecile",
        "dumb",
        "dumbass",
        "cretin",
    ),
    "contempt": (
        "loser",
        "losers",
        "pathetic",
        "worthless",
        "clown",
        "jerk",
        "creep",
        "coward",
        "lowlife",
    ),
    "disgust": (
        "scum",
        "scumbag",
        "trash",
        "filth",
        "vermin",
        "disgusting",
        "vile",
        "subhuman",
        "degenerate",
    ),
    "profanity": (
        "fuck",
        "fucking",
        "fucker",
        "shit",
        "bullshit",
        "asshole",
        "bitch",
        "bastard",
        "prick",
    ),
}

# RE2 patterns for hostile language. The angle brackets keep their names from colliding with words.
PATTERNS = {
    "<accusation>": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a waste|a disgrace)\b",
    "<dismissal>": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody likes you)\b",
    "<threat>": r"(?i)\b(?:kill yourself|drop dead|(?:will|'ll|gonna) (?:kill|hurt|destroy) you)\b",
    "<masked swearing>": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "<shouting>": r"(?:[A-Z]{3,}[ ,!]+){4}",
    "<exclaiming>": r"[!?]{3}",
}

_INDUCED_VOTERS, _ASSOCIATED_VOTERS = 4, 3
_SHINGLE_WORDS = 3

# A term is predictive if the Wilson lower bound on its precision, at this z-score, reaches this minimum.
_LEAST_PRECISION, _Z = 0.35, 3.0

# The precision of the Gaussian prior on each weight.
_REGULARISATION = 0.1

# Terms below this weight are pruned before refitting, since many small weights would add up in a long text.
_MIN_WEIGHT = 1.0


class TrainingConfig(NamedTuple):
    """Training sample limits. They don't apply to associated term discovery or the label model's vote counts.

    Lexicons are induced from at most ``labelled_rows`` labelled rows. The classifier is fitted on those and about
    ``unlabelled_rows`` others, all sampled by hash.
    """

    labelled_rows: int = 100_000
    unlabelled_rows: int = 50_000


class ToxicityModel(NamedTuple):
    """The classifier's ``weights`` and ``bias``, and the ``voters`` and ``label_model`` used to train it."""

    weights: dict[str, float]
    bias: float
    voters: dict[str, tuple[str, ...]]
    label_model: LabelModel


def features(
    text: Column | str = "text", only: Collection[str] | None = None
) -> Column:
    """Extract a text's distinct lowercase words and matching pattern names, optionally restricted to ``only``."""
    allowed_terms = None if only is None else list(only)

    def kernel(texts: pa.Array) -> pa.Array:
        words = split_words(
            pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
        )
        names = pa.concat_arrays(
            [words.vocabulary, pa.array(PATTERNS, words.vocabulary.type)]
        )
        is_allowed = np.full(
            len(names),
            allowed_terms is None
            or pc.is_in(names, pa.array(allowed_terms, names.type)),
        )
        positions = np.flatnonzero(is_allowed[words.ids])
        matches = [words.owners[positions] * len(names) + words.ids[positions]]
        for term_id, pattern in enumerate(PATTERNS.values(), len(words.vocabulary)):
            if is_allowed[term_id]:
                matches.append(
                    np.flatnonzero(pc.match_substring_regex(texts, pattern))
                    * len(names)
                    + term_id
                )
        keys = np.sort(np.concatenate(matches))
        text_indices, term_ids = np.divmod(
            keys[np.diff(keys, prepend=-1) > 0], len(names)
        )
        return to_list_array(names.take(term_ids), text_indices, len(texts))

    return apply_text_kernel(lambda: kernel, "array<string>", text).alias("features")


def _string_array_literal(terms: Collection[str]) -> Column:
    return F.array_remove(F.split(F.lit("\n".join(terms)), "\n"), "")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _discover_terms(texts: DataFrame, known_terms: list[str]) -> list[str]:
    """Find new terms that predict toxicity, in descending order of precision.

    A ``text`` without a ``label`` counts as toxic if it contains a known term. Each toxic text contributes only its two
    most predictive new terms, which filters out rare words that co-occur with them by chance.
    """

    def build_examples(only: list[str] | None) -> DataFrame:
        label = F.coalesce(
            "label",
            F.arrays_overlap("features", _string_array_literal(known_terms)).cast(
                "int"
            ),
        )
        return texts.select("*", features(only=only)).withColumn("label", label)

    term = F.explode("features").alias("term")
    predictive_terms = (
        build_examples(None)
        .select(term, "label", "share")
        .groupBy("term")
        .agg(
            wilson_lower(
                F.sum(F.col("label") * F.col("share")), F.sum("share"), _Z
            ).alias("precision")
        )
        .filter(
            (F.col("precision") >= _LEAST_PRECISION)
            & ~F.col("term").isin(*known_terms, *PATTERNS)
        )
    )
    top_terms = (
        build_examples(known_terms)
        .filter("label = 1")
        .select("key", features())
        .select("key", term)
        .join(materialize_lookup(predictive_terms), "term")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct(-F.col("precision"), "term"))).alias(
                "ranked"
            )
        )
        .select(F.inline(F.slice("ranked", 1, 2)))
        .distinct()
    )
    return [row.term for row in sorted(top_terms.collect())]


def _split_round_robin(
    prefix: str, terms: list[str], num_groups: int
) -> dict[str, tuple[str, ...]]:
    return {
        f"{prefix} {i + 1}": tuple(terms[i::num_groups])
        for i in range(min(num_groups, len(terms)))
    }


def _get_voter_terms(voters: Mapping[str, Collection[str]]) -> list[str]:
    return sorted(set().union(*voters.values()))


def _with_votes(texts: DataFrame, voters: Mapping[str, Collection[str]]) -> DataFrame:
    votes = F.array(
        *(
            F.arrays_overlap("features", _string_array_literal(terms)).cast("int")
            for terms in voters.values()
        )
    )
    return texts.select(features(only=_get_voter_terms(voters)), "label").withColumn(
        "votes", votes
    )


def _with_posterior(votes_df: DataFrame, model: LabelModel) -> DataFrame:
    """Fill in each missing ``label`` with the label model's posterior."""
    votes = F.col("votes")
    log_odds = F.lit(float(np.log(model.prior[1] / model.prior[0])))
    for voter, (parent, evidence) in enumerate(
        zip(model.parents.tolist(), model.evidence())
    ):
        log_odds += F.get(
            F.lit(evidence.ravel().tolist()), 2 * votes[voter] + votes[max(parent, 0)]
        )
    return votes_df.select(
        "features", F.coalesce("label", _sigmoid(log_odds)).alias("label")
    )


def _fit_label_model(
    texts: DataFrame, voters: Mapping[str, Collection[str]]
) -> LabelModel:
    """Fit the label model on the votes for all texts."""
    votes_df = _with_votes(texts, voters)
    combinations = (
        votes_df.groupBy("votes", F.col("label").cast("double").alias("label"))
        .count()
        .toArrow()
    )
    votes = pc.list_flatten(combinations["votes"]).to_numpy().reshape(-1, len(voters))
    counts = combinations["count"].to_numpy()
    initial_posterior = np.where(
        votes[:, [name not in PATTERNS for name in voters]].any(axis=1), 0.9, 0.01
    )
    return fit_label_model(
        votes, counts, combinations["label"].to_numpy(), initial_posterior
    )


def _fit_classifier(
    examples: DataFrame, vocabulary: list[str]
) -> tuple[dict[str, float], float]:
    """Fit weights and bias on soft labels. Each distinct feature set becomes one weighted row per class."""
    class_weights = F.array(F.count("*") - F.sum("label"), F.sum("label"))
    grouped = examples.groupBy(F.sort_array("features").alias("terms")).agg(
        class_weights.alias("shares")
    )
    weighted = grouped.select(
        "terms", F.posexplode("shares").alias("label", "weight")
    ).filter("weight > 0")
    weighted, metrics = run_with_metrics(materialize, weighted, texts=F.sum("weight"))
    weighted = weighted.coalesce(examples.sparkSession.sparkContext.defaultParallelism)

    def fit(terms: list[str]) -> tuple[dict[str, float], float]:
        vectorizer = CountVectorizerModel.from_vocabulary(
            terms, inputCol="terms", outputCol="features"
        )
        # Keep coefficients non-negative so that padding a text can't hide abuse.
        model = LogisticRegression(
            weightCol="weight",
            regParam=_REGULARISATION / metrics["texts"],
            standardization=False,
            tol=1e-5,
            lowerBoundsOnCoefficients=Matrices.dense(
                1, len(terms), np.zeros(len(terms))
            ),
        ).fit(vectorizer.transform(weighted))
        return dict(zip(terms, model.coefficients.toArray().tolist())), model.intercept

    weights, _ = fit(vocabulary)
    min_weight = min(_MIN_WEIGHT, max(weights.values()))
    return fit([term for term, weight in weights.items() if weight >= min_weight])


def _deduplicate_and_sample(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return one ``key`` and ``label`` per group of near-duplicates, with ``is_drawn`` marking the training sample.

    Texts with the same minimum or maximum shingle hash are near-duplicates. Without deduplication, every word of a
    widely copied toxic text would look toxic. Rows with the same key get ``share`` weights that sum to one.
    """
    sampled_labels = (
        get_binary_labels(labels, "toxic")
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.labelled_rows)
    )
    signatures = (
        texts.join(F.broadcast(materialize(sampled_labels)), "doc_id", "left")
        .select(row_key(), "label", shingle_hashes(_SHINGLE_WORDS).alias("own"))
        .groupBy(
            "key",
            "label",
            F.array_min("own").alias("least"),
            F.array_max("own").alias("greatest"),
        )
        .count()
    )
    deduped = signatures.groupBy("label", "least").agg(
        F.min(F.struct("greatest", "key", "count")).alias("one")
    )
    deduped = deduped.groupBy("label", "one.greatest").agg(
        F.min(F.struct("one.key", "one.count")).alias("one")
    )
    in_hash_sample = (
        F.pmod("one.key.text_hash", F.lit(texts.count() + 1)) < config.unlabelled_rows
    )
    is_sampled = (F.col("label").isNotNull() | in_hash_sample).alias("is_drawn")
    return materialize_lookup(
        deduped.select(
            "one.key", "label", (1 / F.col("one.count")).alias("share"), is_sampled
        )
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model on documents, any number of which may have ``toxic`` labels.

    Null labels are ignored, and an id with conflicting labels is toxic. Each lexicon term is also added as a synthetic
    example, so the handwritten lexicons produce a model even without labels or documents.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    texts = texts.select(row_key(), "text").join(
        _deduplicate_and_sample(texts, labels, config), "key", "left"
    )
    deduped = texts.filter("share IS NOT NULL")
    sample = texts.filter("is_drawn")
    induced_terms = _discover_terms(sample.filter("label IS NOT NULL"), [])
    voters = LEXICONS | _split_round_robin("induced", induced_terms, _INDUCED_VOTERS)
    voters |= _split_round_robin(
        "associated",
        _discover_terms(deduped, _get_voter_terms(voters)),
        _ASSOCIATED_VOTERS,
    )
    voters |= {name: (name,) for name in PATTERNS}
    label_model = _fit_label_model(texts, voters)

    synthetic_examples = [
        example
        for terms, accuracy in zip(voters.values(), label_model.accuracies.tolist())
        for term in terms
        if term not in PATTERNS
        for example in (([term], accuracy), ([], 0.0))
    ]
    examples = _with_posterior(_with_votes(sample, voters), label_model)
    examples = examples.union(
        create_local_df(
            spark, synthetic_examples, "features array<string>, label double"
        )
    )
    return ToxicityModel(
        *_fit_classifier(examples, _get_voter_terms(voters)), voters, label_model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1 and contributing ``terms``, without a shuffle.

    A null or empty text has no terms and is scored on the bias alone. Identical texts get identical scores. Texts are
    never truncated, other columns are ignored, and empty input gives empty output.
    """
    weights = F.map_from_arrays(
        _string_array_literal(model.weights),
        F.lit(np.array(list(model.weights.values()), float)),
    )
    log_odds = F.aggregate(
        "terms", F.lit(model.bias), lambda acc, term: acc + weights[term]
    )
    doc_terms = docs.select(
        "doc_id", F.sort_array(features(only=model.weights)).alias("terms")
    )
    return doc_terms.select("doc_id", _sigmoid(log_odds).alias("score"), "terms")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a quarter of the ids for evaluation."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = corpus.read_documents(spark, data_dir)
    scores = score_toxicity(
        docs,
        train_toxicity(
            docs, corpus.table(spark, data_dir, "labels").filter(~is_held_out)
        ),
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
    )
