"""Test prefix token counts against tokenizing each prefix independently."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm import corpus, packing
from ridelake.llm.token_counts import (
    TOKENIZER,
    count_prefix_tokens,
    longest_prefix,
    token_budgets,
    prefix_token_count,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_fuzz_texts,
)

TEXT_FRAGMENTS = [
    *(
        "'",
        "re",
        "ll",
        "s",
        "they've",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\N{IDEOGRAPHIC SPACE}",
    ),
    *(
        "<|endoftext|>",
        "<|",
        "|>",
        "aaaa",
        "0000",
        "====",
        ".",
        "understanding",
        "é",
        "한국어",
        "😀",
        "²",
    ),
]


@pytest.fixture(scope="module")
def tokens():
    tokenizer = Tokenizer.from_file(str(corpus.get_tokenizer_path(TOKENIZER)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def run_count_prefixes(spark, texts):
    return count_prefix_tokens(
        make_documents(spark, texts), corpus.get_tokenizer_path(TOKENIZER)
    )


def test_prefix_counts_match_independent_tokenization(spark, tokens):
    rng = Random(1)
    unicode_chars = [
        chr(code)
        for code in rng.choices(range(0x11000), k=3000)
        if not 0xD800 <= code < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 300,
        *generate_fuzz_texts(rng, TEXT_FRAGMENTS, 1500, 12),
        *generate_fuzz_texts(rng, unicode_chars, 300, 20),
    ]
    for text, row in zip(
        texts, collect_sorted_by_id(run_count_prefixes(spark, texts)), strict=True
    ):
        text = text or ""
        assert row[1:] == (
            len(text.encode()),
            [tokens(text[:end]) for end in range(len(text) + 1)],
        ), text


def test_stored_counts_support_token_budget_queries_without_text(
    spark, tokens, tmp_path
):
    text = "Misunderstandings, incomprehensibly 😀 multiplied."
    run_count_prefixes(spark, [text]).write.parquet(f"{tmp_path}/counts")
    counts_col = F.col("prefix_counts")
    limit_col = F.col("number")
    queries_df = spark.read.parquet(f"{tmp_path}/counts").withColumn(
        "number", F.explode(F.lit(list(range(-1, 60))))
    )
    results = queries_df.select(
        longest_prefix(counts_col, limit_col), prefix_token_count(counts_col, limit_col)
    ).collect()
    max_prefix_lengths = [
        max(end for end in range(len(text) + 1) if tokens(text[:end]) <= budget)
        for budget in range(60)
    ]
    assert results == [
        (None, None),
        *zip(max_prefix_lengths, (tokens(text[:end]) for end in range(60))),
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_prefix_tokens(
            make_documents(spark, []), corpus.get_tokenizer_path(packing.TOKENIZER_FILE)
        )


def test_sample_report_matches_tokenizer(spark, sample, tokens):
    for doc, row in zip(
        collect_sorted_by_id(corpus.read_documents(spark, sample)),
        collect_sorted_by_id(token_budgets(spark, sample)),
        strict=True,
    ):
        token_count = tokens(doc.text)
        assert row[1:4] == (len(doc.text.encode()), token_count, token_count > 1024)
        assert row.fitting_chars == len(doc.text) or tokens(
            doc.text[: row.fitting_chars]
        ) in range(1021, 1025)
