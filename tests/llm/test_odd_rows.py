"""Test all operators and pipeline stages on nulls, edge-case texts, duplicates, column name collisions and empty input."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from random import Random
from uuid import uuid4

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

import corpus_pipeline
from ridelake.llm import (
    corpus,
    credentials,
    cross_entropy,
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
    token_counts,
    toxicity,
    urls,
)
from ridelake.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "key",
        "row",
        "node",
        "size",
        "count",
        "counts",
        "label",
        "stratum",
        "kept",
        "spans",
        "mentions",
    ),
    *(
        "features",
        "score",
        "n_words",
        "length",
        "offset",
        "sequence_id",
        "host",
        "path",
        "in_target",
        "odd.name",
    ),
)

# The texts and the email address are synthetic test data.
TWICE, UNNAMED, NAMESAKE, LEAKED = (
    generate_text(Random(seed), 60) for seed in range(4)
)
LONG_TEXT = generate_text(Random(9), 150_000) + " ann@example.com"
ROWS = [
    *(
        (doc_id, text, "en", None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "x" * 300_000, "7" * 50_000])
    ),
    *[(20, TWICE, None, "web", 1)] * 2,
    (20, NAMESAKE, "en", "web", 1),
    (None, UNNAMED, "en", "web", 1),
    (21, LONG_TEXT, "en", "web", 1),
    (22, LEAKED, "en", "web", 1),
    (None, None, None, None, None),
]


def _table(docs_df, corpus_dir, name):
    return corpus.table(docs_df.sparkSession, corpus_dir, name)


ROW_PRESERVING_OPERATORS = {
    "secrets": lambda docs_df, _: credentials.scan_secrets(docs_df),
    "toxicity": lambda docs_df, corpus_dir: toxicity.score_toxicity(
        docs_df, toxicity.train_toxicity(docs_df, _table(docs_df, corpus_dir, "labels"))
    ),
    "quality": lambda docs_df, corpus_dir: quality.evaluate_quality(
        docs_df, _table(docs_df, corpus_dir, "labels")
    ),
    "groups": lambda docs_df, _: near_duplicates.find_near_duplicate_groups(docs_df),
    "spans": lambda docs_df, _: personal_data.find_personal_data(docs_df),
    "entropy": lambda docs_df, _: cross_entropy.cross_entropy_difference(
        docs_df, F.col("source") == "web"
    ),
    "urls": lambda docs_df, _: urls.classify_urls(
        docs_df.withColumnsRenamed({"doc_id": "page_id", "text": "url"}),
        F.col("n_chars") > 0,
        urls.RULES,
    ),
    "tokens": lambda docs_df, _: token_counts.count_prefix_tokens(
        docs_df, corpus.get_tokenizer_path(token_counts.TOKENIZER)
    ),
    "leaks": lambda docs_df, corpus_dir: decontamination.flag_contaminated(
        docs_df, _table(docs_df, corpus_dir, "benchmark")
    ),
}
STAGES = {
    name: lambda docs_df, corpus_dir, stage=stage: stage(
        docs_df.sparkSession, docs_df, corpus_dir
    )
    for name, stage in corpus_pipeline.STAGES
}


@pytest.fixture(scope="module")
def shipped(tmp_path_factory):
    """Yield a directory that captures every pickled Python command sent to executors."""
    capture_dir = tmp_path_factory.mktemp("shipped")
    original_dumps = CloudPickleSerializer.dumps

    def dump_and_capture(serializer, command) -> bytes:
        pickled = original_dumps(serializer, command)
        if not isinstance(command, Broadcast):
            (capture_dir / uuid4().hex).write_bytes(pickled)
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dump_and_capture)
        yield capture_dir


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, shipped):
    """Run each operator on each input in a thread pool and yield a dict of (dtypes, rows) futures."""
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [
        (20, 1, 0),
        (20, 0, 0),
        (None, 1, 1),
        (21, None, None),
        (0, 0, 0),
        (99, 1, 1),
        (22, 7, 7),
    ]
    create_local_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    items = [(None, LEAKED), (None, LEAKED), (1, None), (2, ""), (3, "one")]
    create_local_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    create_local_df(spark, ROWS, SCHEMA).select("*", *extra_columns).coalesce(
        2
    ).write.parquet(f"{corpus_dir}/odd.parquet")
    create_local_df(spark, [], SCHEMA).select("*", *extra_columns).write.parquet(
        f"{corpus_dir}/empty.parquet"
    )

    def run_operator(operator, table):
        result_df = operator(corpus.table(spark, corpus_dir, table), corpus_dir)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        operators = (STAGES | ROW_PRESERVING_OPERATORS).items()
        yield {
            (name, table): pool.submit(run_operator, operator, table)
            for table in ("odd", "empty")
            for name, operator in operators
        }


def get_result_rows(results, name):
    return results[name, "odd"].result()[1]


@pytest.mark.parametrize("name", [*ROW_PRESERVING_OPERATORS, *STAGES])
def test_empty_input_returns_empty_output_with_same_schema(results, name):
    assert results[name, "empty"].result() == (results[name, "odd"].result()[0], [])


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
def test_operator_preserves_rows_and_treats_null_text_as_empty(results, name):
    rows = get_result_rows(results, name)
    assert Counter(row[0] for row in rows) == Counter(row[0] for row in ROWS)
    null_result, empty_result = (
        next(row[1:] for row in rows if row[0] == doc_id) for doc_id in (0, 1)
    )
    assert null_result == empty_result or (name, null_result, empty_result) == (
        "groups",
        (0, 0, True),
        (0, 1, True),
    )
    assert max(Counter(repr(row) for row in rows if row[0] == 20).values()) >= 2


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_all_columns(results, name):
    dtypes, rows = results[name, "odd"].result()
    assert [column for column, _ in dtypes] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    assert {row[5:] for row in rows} == {("extra",) * len(CONFLICTING_COLUMNS)}


def test_filters_retain_expected_rows(results):
    input_counts = Counter(ROWS)

    def count_retained_rows(name):
        return Counter(row[:5] for row in get_result_rows(results, name))

    assert count_retained_rows("quality_rules") == Counter(
        row for row in ROWS if row[3] == "web"
    )
    assert input_counts - count_retained_rows("near_duplicates") == Counter(
        [(20, TWICE, None, "web", 1)]
    )
    assert input_counts - count_retained_rows("decontamination") == Counter(
        [(22, LEAKED, "en", "web", 1)]
    )


def test_redacts_end_of_long_text_and_leaves_other_rows_unchanged(results):
    redacted = LONG_TEXT.replace("ann@example.com", "[EMAIL]")
    expected = Counter(
        (21, redacted, "en", "web", len(redacted)) if row[0] == 21 else row
        for row in ROWS
    )
    assert (
        Counter(row[:5] for row in get_result_rows(results, "personal_data"))
        == expected
    )


def test_every_row_is_packed(results):
    rows = get_result_rows(results, "packing")
    assert Counter(row.doc_id for row in rows if row.piece == 0) == Counter(
        row[0] for row in ROWS
    )
    assert [row.length for row in rows if row.doc_id in (0, 1, 2)] == [1, 1, 1]
    assert max(row.offset + row.length for row in rows) == packing.SEQUENCE_CAPACITY


def test_executor_code_unpickles_without_package_installed(results, shipped):
    wait(results.values())
    script = "import pickle, sys; sys.modules['ridelake'] = None; [pickle.load(open(one, 'rb')) for one in sys.argv[1:]]"
    pickle_paths = list(shipped.iterdir())
    assert (
        pickle_paths
        and subprocess.run([sys.executable, "-c", script, *pickle_paths]).returncode
        == 0
    )
