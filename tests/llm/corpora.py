"""Small test corpora. All texts, addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from ridelake.runtime import create_local_df

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiou"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "İstanbul ẞ ΟΔΟΣ K 한글 e\N{COMBINING ACUTE ACCENT} 😀😀 \0 end",
    "no\N{NO-BREAK SPACE}break\x85here\x1c and\N{LINE SEPARATOR}there \N{IDEOGRAPHIC SPACE} ",
    "line\n\nline\n \n \nline\r\nline\n",
    "a a a a a a a a",
]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(32):x}"
    return " ".join(words)


def generate_fuzz_texts(
    rng: Random, fragments: list[str], num_texts: int, max_fragments: int
) -> list[str]:
    """Generate texts by randomly concatenating fragments that are likely to hit an operator's edge cases."""
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(num_texts)
    ]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[id_col])
