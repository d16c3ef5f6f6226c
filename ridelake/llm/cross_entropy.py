"""Cross-entropy difference scoring between a target set and the whole corpus (Moore and Lewis, 2010).

Two bigram models use the same smoothing and the same vocabulary, built from the target. One is trained on the target
and the other on all documents, with counts scaled to the target's size. A text's score is the mean difference of its
per-token losses.

The vocabulary and the models grow with the corpus, so they are never collected. Words and bigrams are keyed by 64-bit
hashes, and texts are stored in dictionary-encoded blocks. Each block pre-aggregates its counts and shuffles them to
shards by key. Each shard sums the counts and returns the totals to the blocks: first for words, which determines the
vocabulary, and then for bigrams. The shard of a hot key receives a row from every block, so blocks are also salted
into groups (the ``lane`` column) that exchange subtotals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import corpus
from ridelake.llm.batches import chunk_texts, sanitize_text
from ridelake.llm.rows import get_binary_labels, materialize_lookup
from ridelake.llm.words import hash_strings, factorize, split_words
from ridelake.runtime import materialize, run_with_metrics, temporarily

# Minimum count in the target for a word to enter the vocabulary. All other words map to the unknown token.
MIN_COUNT = 2

# Special tokens. Each value serves as both the token's key and its id within a block.
_END, _UNKNOWN = 0, 1

# The word count at which a word's observed bigrams carry the same weight as the unigram model.
SMOOTHING = 500.0

# Aggregation size per task: tokens per shard and blocks per salt group. Neither affects the scores.
SHARD_TOKENS, LANE_BLOCKS = 3_000_000, 1_000_000

_MODELS = ("target", "overall")
_COUNTS_SCHEMA = "keys binary, target binary, overall binary"
_BLOCK_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maps a block's word keys and tokens to the sorted distinct keys to count, and each token's index into them.
_KeyFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd, splitting them into byte planes for a better compression ratio."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    return (
        bytes([width])
        + len(values).to_bytes(4)
        + pa.compress(planes, "zstd", asbytes=True)
    )


def _decompress_ints(compressed: pa.BinaryScalar, dtype: type = np.int64) -> np.ndarray:
    data = compressed.as_py()
    width, count = data[0], int.from_bytes(data[1:5])
    planes = np.frombuffer(
        pa.decompress(data[5:], width * count, "zstd", asbytes=True), np.uint8
    )
    return planes.reshape(width, count).T.ravel().view(f"<u{width}").astype(dtype)


def _concat_shard_column(
    totals: pa.Table, name: str, dtype: type = np.int64
) -> np.ndarray:
    """Decompress and concatenate one column of a block's per-shard totals, in the block's key order."""
    return np.concatenate(
        [
            _decompress_ints(part, dtype)
            for part in totals[name].take(pc.sort_indices(totals["shard"]))
        ]
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode texts into one row per block, with ``keys`` hashing the lowercased, punctuation-trimmed words.

    ``tokens`` holds indices into the keys, with an end token after each text.
    """
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _BLOCK_BYTES):
            block = batch[chunk]
            words = split_words(block["text"])
            hashes = hash_strings(
                pc.utf8_trim(pc.utf8_lower(words.vocabulary), ".,;:\"'()")
            )
            keys, ids = np.unique(np.maximum(hashes, _UNKNOWN + 1), return_inverse=True)
            tokens = np.full(len(words.ids) + len(block), _END)
            tokens[np.arange(len(words.ids)) + words.owners] = ids[words.ids] + 1
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(block)], block[name])
                for name in ("doc_id", "in_target")
            }
            encoded = {
                "tokens": [_compress_ints(tokens)],
                "keys": [_compress_ints(np.insert(keys, 0, _END))],
                "size": [len(tokens)],
            }
            yield pa.record_batch(list_columns | encoded)


def _unigram_keys(
    keys: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return keys, tokens


def _bigram_keys(keys: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each token together with its predecessor. The odd multiplier distributes the hashes evenly."""
    return np.unique(
        (keys[np.roll(tokens, 1)] * _HASH_MULTIPLIER + keys[tokens]) * _HASH_MULTIPLIER,
        return_inverse=True,
    )


def _token_text_indices(tokens: np.ndarray) -> np.ndarray:
    return np.cumsum(np.roll(tokens, 1) == _END) - 1


def _count_by_shard(
    batches: Iterator[pa.RecordBatch], keying: _KeyFunction, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block and shard, with the block's distinct ``keys`` in that shard and their local counts."""
    for batch in batches:
        for block_id, in_target, word_keys, compressed in zip(
            batch["block"], batch["in_target"], batch["keys"], batch["tokens"]
        ):
            tokens = _decompress_ints(compressed)
            keys, key_indices = keying(_decompress_ints(word_keys, np.uint64), tokens)
            target_counts = np.bincount(
                key_indices[np.array(in_target.values)[_token_text_indices(tokens)]],
                minlength=len(keys),
            )
            shard_ids = (keys >> 32).astype(np.int64) * shards >> 32
            shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
            columns = {
                "keys": keys,
                "target": target_counts,
                "overall": np.bincount(key_indices),
            }
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(shard_starts)),
                    "shard": shard_ids[shard_starts],
                }
                | {
                    name: list(map(_compress_ints, np.split(values, shard_starts[1:])))
                    for name, values in columns.items()
                }
            )


def _merge_counts(*tables: pa.Table) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """Return the distinct ``keys`` of all rows with per-model totals, and each row's indices into those keys."""

    def decompress_column(name: str, dtype: type) -> list[np.ndarray]:
        return [
            _decompress_ints(compressed, dtype)
            for table in tables
            for compressed in table[name]
        ]

    row_keys = decompress_column("keys", np.uint64)
    keys = pc.dictionary_encode(np.concatenate(row_keys))
    key_indices = keys.indices.to_numpy()
    totals = {
        model: np.bincount(
            key_indices, np.concatenate(decompress_column(model, float))
        ).astype(np.int64)
        for model in _MODELS
    }
    return {"keys": keys.dictionary.to_numpy()} | totals, np.split(
        key_indices, np.cumsum(list(map(len, row_keys)))[:-1]
    )


def _compute_subtotals(asked: pa.Table) -> pa.Table:
    compressed = {
        name: [_compress_ints(values)]
        for name, values in _merge_counts(asked)[0].items()
    }
    return pa.table(
        {"shard": asked["shard"][:1], "lane": asked["lane"][:1]} | compressed
    )


def _compute_corpus_counts(
    blocks: DataFrame,
    keying: _KeyFunction,
    shards: int,
    num_salts: int,
    least_count: float = np.inf,
) -> DataFrame:
    """Return the corpus-wide counts of the keys in each ``block`` and ``shard``, preserving key order.

    The returned ``keys`` column holds only the keys that occur at least ``least_count`` times in the target.
    """

    def lookup_totals(asked: pa.Table, other_subtotals: pa.Table) -> pa.Table:
        # Workers are reused, and Arrow's allocator would otherwise retain memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        totals, key_indices = _merge_counts(asked, other_subtotals)
        key_indices = key_indices[: len(asked)]
        selected = {
            "keys": [idx[totals["target"][idx] >= least_count] for idx in key_indices]
        } | dict.fromkeys(_MODELS, key_indices)
        columns = {
            name: pa.array(
                [_compress_ints(totals[name][idx]) for idx in selected[name]],
                pa.binary(),
            )
            for name in selected
        }
        return pa.table({"block": asked["block"], "shard": asked["shard"]} | columns)

    schema = f"block bigint, shard bigint, {_COUNTS_SCHEMA}"
    block_counts = (
        blocks.select("block", "in_target", "keys", "tokens")
        .mapInArrow(partial(_count_by_shard, keying=keying, shards=shards), schema)
        .withColumn("lane", F.pmod(F.hash("block"), F.lit(num_salts)))
        .groupBy("shard", "lane")
    )
    other_subtotals = (
        block_counts.applyInArrow(
            _compute_subtotals, f"shard bigint, lane int, {_COUNTS_SCHEMA}"
        )
        .filter(F.lit(num_salts > 1))
        .withColumn(
            "lane",
            F.explode(F.array_remove(F.lit(list(range(num_salts))), F.col("lane"))),
        )
        .groupBy("shard", "lane")
    )
    return block_counts.cogroup(other_subtotals).applyInArrow(lookup_totals, schema)


def _apply_vocabulary(block: pa.Table, totals: pa.Table, least_count: int) -> pa.Table:
    """Map a block's out-of-vocabulary words to the unknown token and attach corpus counts for the rest.

    The trailing columns are partial sums to aggregate over all blocks. Each word contributes the fraction of its
    occurrences in this block to ``vocabulary``, so that column sums to the vocabulary size.
    """
    tokens = _decompress_ints(block["tokens"][0])
    counts = {model: _concat_shard_column(totals, model) for model in _MODELS}
    vocab_ids = np.flatnonzero(counts["target"][1:] >= least_count) + 1
    # Small ids for common words make the tokens compress better.
    order = np.argsort(-counts["overall"][vocab_ids])
    vocab_ids = vocab_ids[order]
    partial_sums = {
        "vocabulary": [
            (np.bincount(tokens)[vocab_ids] / counts["overall"][vocab_ids]).sum()
        ]
    }
    id_map = np.full(len(counts["target"]), _UNKNOWN)
    id_map[_END], id_map[vocab_ids] = _END, np.arange(len(vocab_ids)) + 2
    tokens = id_map[tokens]
    keys = _concat_shard_column(totals, "keys", np.uint64)
    columns = {
        "tokens": tokens,
        "keys": np.insert(keys[keys != _END][order], 0, [_END, _UNKNOWN]),
    }
    for model, model_tokens in zip(
        _MODELS,
        (
            tokens[np.array(block["in_target"][0].values)[_token_text_indices(tokens)]],
            tokens,
        ),
    ):
        columns[model] = np.concatenate(
            ([counts[model][_END], 0], counts[model][vocab_ids])
        )
        partial_sums |= {
            f"{model}_tokens": [len(model_tokens)],
            f"{model}_unknown": [np.count_nonzero(model_tokens == _UNKNOWN)],
        }
    unchanged = {name: block[name] for name in ("block", "doc_id", "in_target")}
    return pa.table(
        unchanged
        | {name: [_compress_ints(values)] for name, values in columns.items()}
        | partial_sums
    )


def _score_block(
    block: pa.Table,
    totals: pa.Table,
    corpus_stats: Mapping[str, float],
    smoothing: float,
) -> pa.Table:
    pa.default_memory_pool().release_unused()
    tokens = _decompress_ints(block["tokens"][0])
    text_indices = _token_text_indices(tokens)
    prev_tokens = np.roll(tokens, 1)
    bigram_indices = _bigram_keys(
        _decompress_ints(block["keys"][0], np.uint64), tokens
    )[1]
    lengths = np.bincount(text_indices)

    def count_within_text(keys: np.ndarray) -> np.ndarray:
        codes = factorize(text_indices << 32 | keys)
        return np.bincount(codes)[codes]

    text_bigram_counts = count_within_text(bigram_indices)
    text_word_counts = count_within_text(tokens)

    def compute_losses(model: str, in_training_set: np.ndarray) -> np.ndarray:
        """Return each token's loss in bits, using leave-one-out counts so that a text doesn't bias its own score."""
        word_counts = _decompress_ints(block[model][0])
        total_tokens = corpus_stats[f"{model}_tokens"]
        leave_out = in_training_set[text_indices]
        word_counts[_UNKNOWN] = corpus_stats[f"{model}_unknown"]
        scale = corpus_stats["target_tokens"] / max(total_tokens, 1)
        unigram_probs = (
            scale * (word_counts[tokens] - leave_out * text_word_counts) + 1
        ) / (
            scale * (total_tokens - leave_out * lengths[text_indices])
            + round(corpus_stats["vocabulary"])
            + 2
        )
        bigram_counts = (
            _concat_shard_column(totals, model)[bigram_indices]
            - leave_out * text_bigram_counts
        )
        context_counts = word_counts[prev_tokens] - leave_out * np.roll(
            text_word_counts, 1
        )
        return -np.log2(
            (scale * bigram_counts + smoothing * unigram_probs)
            / (scale * context_counts + smoothing)
        )

    target_losses = compute_losses("target", np.array(block["in_target"][0].values))
    background_losses = compute_losses("overall", np.ones(len(lengths), bool))
    token_metrics = {
        "target_bits": target_losses,
        "background_bits": background_losses,
        "score": target_losses - background_losses,
    }
    return pa.table(
        {"doc_id": block["doc_id"][0].values, "n_tokens": lengths}
        | {
            name: np.bincount(text_indices, per_token) / lengths
            for name, per_token in token_metrics.items()
        }
    )


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    least_count: int = MIN_COUNT,
    smoothing: float = SMOOTHING,
    tokens_per_shard: int = SHARD_TOKENS,
    blocks_per_salt: int = LANE_BLOCKS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, mean ``target_bits`` and ``background_bits``, and their difference.

    The difference is the ``score``; lower means more similar to the rows where ``in_target`` is true. Every text has
    a trailing end token, so a null or empty text has one token. Duplicate rows are all counted and get equal scores.
    The vocabulary has no size limit and includes every word that occurs at least ``least_count`` times in the target.
    If the target is empty, all scores are 0. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    if least_count < 1:
        raise ValueError("least_count must be at least 1")
    texts = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
    )
    id_type = dict(texts.dtypes)["doc_id"]
    base_schema = f"doc_id array<{id_type}>, in_target array<boolean>, tokens binary"
    encoded = texts.mapInArrow(
        _encode_blocks, f"{base_schema}, keys binary, size bigint"
    )
    encoded = encoded.withColumn("block", F.monotonically_increasing_id())

    def apply_vocabulary(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _apply_vocabulary(block, totals, least_count)

    count_columns = [
        f"{model}_{kind}" for model in _MODELS for kind in ("tokens", "unknown")
    ]
    schema = ", ".join(
        [
            "block bigint",
            base_schema,
            _COUNTS_SCHEMA,
            "vocabulary double",
            *(f"{name} bigint" for name in count_columns),
        ]
    )
    with temporarily(docs.sparkSession) as materialize_temp:
        encoded, metrics = run_with_metrics(
            materialize_temp, encoded, tokens=F.sum("size"), blocks=F.count("*")
        )
        shards = (metrics["tokens"] or 0) // tokens_per_shard + 1
        num_salts = metrics["blocks"] // blocks_per_salt + 1
        word_counts = _compute_corpus_counts(
            encoded, _unigram_keys, shards, num_salts, least_count
        ).groupBy("block")
        blocks = (
            encoded.drop("keys")
            .groupBy("block")
            .cogroup(word_counts)
            .applyInArrow(apply_vocabulary, schema)
        )
        blocks, corpus_stats = run_with_metrics(
            materialize,
            blocks,
            **{name: F.sum(name) for name in ("vocabulary", *count_columns)},
        )

    def score_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(block, totals, corpus_stats, smoothing)

    bigram_counts = (
        _compute_corpus_counts(blocks, _bigram_keys, shards, num_salts)
        .drop("keys")
        .groupBy("block")
    )
    score_schema = "target_bits double, background_bits double, score double"
    return (
        blocks.groupBy("block")
        .cogroup(bigram_counts)
        .applyInArrow(score_block, f"doc_id {id_type}, n_tokens bigint, {score_schema}")
    )


def closeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, using those with a positive quality label as the target."""
    positive_labels = get_binary_labels(
        corpus.table(spark, data_dir, "labels"), "quality"
    ).filter("label = 1")
    docs = (
        corpus.read_documents(spark, data_dir)
        .select("doc_id", "text")
        .join(materialize_lookup(positive_labels), "doc_id", "left")
    )
    return cross_entropy_difference(docs, F.col("label") == 1)
