"""Command-line interface for the corpus jobs: ``python -m ridelake.llm JOB --corpus FOLDER --output FOLDER``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm.credentials import secret_spans
from ridelake.llm.cross_entropy import closeness_to_good_text
from ridelake.llm.decontamination import benchmark_leaks
from ridelake.llm.near_duplicates import near_duplicates
from ridelake.llm.packing import packed_pieces
from ridelake.llm.personal_data import personal_data_spans
from ridelake.llm.quality import quality_verdicts
from ridelake.llm.token_counts import token_budgets
from ridelake.llm.toxicity import toxicity_scores
from ridelake.llm.urls import url_verdicts
from ridelake.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS = (
    quality_verdicts,
    near_duplicates,
    benchmark_leaks,
    personal_data_spans,
    secret_spans,
    toxicity_scores,
    closeness_to_good_text,
    url_verdicts,
    token_budgets,
    packed_pieces,
)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Sequence[Job] = JOBS,
) -> None:
    """Run one job on a corpus folder, in the given session or a new one, and write its result as Parquet."""
    parser = ArgumentParser(
        description="Prepare documents for language-model training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--corpus",
            required=True,
            help="folder with documents.parquet and the other tables",
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        spark or build_session(f"ridelake {args.command}"), args.corpus
    ).write.parquet(args.output)
