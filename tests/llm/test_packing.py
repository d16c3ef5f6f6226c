"""Test packing against sequential best-fit decreasing and verify that token IDs round-trip."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelake.llm import corpus, token_counts
from ridelake.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
    packed_pieces,
)
from ridelake.llm.pieces import tokenize_into_pieces
from ridelake.runtime import create_local_df
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_fuzz_texts,
)


def validate_and_count_sequences(rows, capacity: int) -> int:
    """Return the sequence count, asserting that each fits the capacity and is filled from offset 0 without gaps or overlaps."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def items(spark, lengths):
    return create_local_df(spark, list(enumerate(lengths)), "number int, length int")


def encode_texts(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(corpus.get_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def test_assigns_items_to_best_fitting_sequence_in_decreasing_order(spark):
    placements = pack_best_fit(items(spark, [70, 60, 55, 44, 29, 28]), 100).collect()
    bins = {
        frozenset(
            row.length for row in placements if row.sequence_id == placement.sequence_id
        )
        for placement in placements
    }
    assert bins == {frozenset(pair) for pair in [(70, 29), (60, 28), (55, 44)]}


@pytest.mark.parametrize(
    "choices", [range(1, 513), range(1, 9), [171], [100] * 10 + [*range(5, 305, 15)]]
)
def test_sequence_count_is_close_to_sequential_best_fit(spark, choices):
    lengths = Random(1).choices(choices, k=6000)
    placements = pack_best_fit(items(spark, lengths), 512).collect()
    assert sorted(row[:2] for row in placements) == list(enumerate(lengths))
    assert (
        validate_and_count_sequences(placements, 512)
        <= 1.01 * best_fit_decreasing(lengths, 512) + 1
    )


def test_packing_is_independent_of_partitioning(spark):
    lengths = Random(2).choices([7, 12, 13, 20, 31], k=500)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_rows(
        pack_best_fit(items(session, lengths).repartition(5), 40)
    ) == collect_rows(pack_best_fit(items(spark, lengths), 40))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="not from 1 to 10"):
        pack_best_fit(items(spark, [5, length]), 10)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, token_counts.TOKENIZER])
def test_token_ids_round_trip_through_packed_sequences(spark, name):
    fragments = [
        "Word",
        "J",
        "Éß",
        "'",
        "s",
        " ",
        " ",
        "\n",
        "\xa0",
        "\N{COMBINING CARON}",
        "42",
        "!",
        "_",
        "Σ",
        "😀",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        *generate_fuzz_texts(Random(3), fragments, 200, 40),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents(spark, texts), corpus.get_tokenizer_path(name), 16, 1
    )
    placements_df = pack_pieces(pieces_df, 16)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df, placements_df).collect()
    }
    reconstructed_ids = [[] for _ in texts]
    for row in sorted(placements_df.collect()):
        assert row.start == 16 * row.piece == len(reconstructed_ids[row.doc_id])
        reconstructed_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert reconstructed_ids == encode_texts(name, texts)


def test_sample_packing_is_within_one_percent_of_lower_bound(spark, sample):
    encodings = encode_texts(
        TOKENIZER_FILE,
        (
            doc.text
            for doc in collect_sorted_by_id(corpus.read_documents(spark, sample))
        ),
    )
    expected = [
        (doc_id, piece_index, 4096 * piece_index, len(piece), zlib.crc32(piece))
        for doc_id, token_ids in enumerate(encodings)
        for piece_index, piece in enumerate(
            np.split(np.array(token_ids, "<u4"), range(4096, len(token_ids), 4096))
        )
    ]
    placements = packed_pieces(spark, sample).collect()
    assert sorted(row[:5] for row in placements) == expected
    assert (
        validate_and_count_sequences(placements, 4096)
        <= 1.01 * sum(map(len, encodings)) / 4096 + 1
    )
