"""Test the pipeline and CLI end to end on a corpus with one synthetic case per stage."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ridelake.llm import corpus, packing
from ridelake.llm.cli import main
from ridelake.runtime import create_local_df
from tests.compare import collect_values
from tests.llm.corpora import generate_text, replace_random_words


def test_pipeline_applies_each_stage_to_previous_output(spark, tmp_path):
    rng = Random(1)
    benchmark_item = generate_text(rng, 30)
    clean_texts = [generate_text(rng, 200) for _ in range(150)]
    low_quality_texts = [generate_text(rng, 60).replace(" ", "$$$ ") for _ in range(30)]
    too_short = " ".join(clean_texts[1].split()[:49])
    long_enough = " ".join(clean_texts[1].split()[:52])
    dropped_texts = [
        *low_quality_texts,
        too_short,
        clean_texts[0],
        replace_random_words(rng, clean_texts[0], 2),
        f"{generate_text(rng, 80)} {benchmark_item}",
    ]
    pii_text = f"{generate_text(rng, 80)} ann@example.com"
    texts = [*clean_texts, *dropped_texts, long_enough, pii_text]
    tables = {
        "documents": (
            [
                (doc_id, text, "en", "web", len(text))
                for doc_id, text in enumerate(texts)
            ],
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": (
            [
                (doc_id, int(doc_id < len(clean_texts)))
                for doc_id in range(len(clean_texts) + 25)
            ],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(0, benchmark_item)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_local_df(spark, rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    main(
        ["run", "--corpus", str(tmp_path), "--output", f"{tmp_path}/packed"],
        spark,
        [corpus_pipeline.run],
    )

    expected_texts = dict(enumerate(clean_texts)) | {len(texts) - 2: long_enough}
    expected_texts[len(texts) - 1] = pii_text.replace("ann@example.com", "[EMAIL]")
    tokenizer = Tokenizer.from_file(
        str(corpus.get_tokenizer_path(packing.TOKENIZER_FILE))
    )
    encodings = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for doc_id, text in expected_texts.items()
    }
    expected = [
        (doc_id, zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, token_ids in encodings.items()
    ]
    assert (
        collect_values(spark.read.parquet(f"{tmp_path}/packed"), "doc_id", "ids_crc32")
        == expected
    )
