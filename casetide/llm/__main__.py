"""Command line: ``python -m casetide.llm JOB --data TABLES --result FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from casetide.llm import queries

JOBS = (
    queries.page_articles,
    queries.quality_rules,
    queries.quality_scores,
    queries.line_dedup,
    queries.passage_dedup,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.chat_windows,
    queries.hilbert_shards,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv`` (default: the command-line arguments) and write its result to Parquet."""
    parser = argparse.ArgumentParser(
        prog="casetide.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--result", required=True, help="new Parquet folder for the result"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(parser.prog)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    options.job(spark, options.data).write.parquet(options.result)


if __name__ == "__main__":
    main()
