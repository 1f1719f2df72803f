"""Command-line interface for the corpus jobs. Each job reads a data directory and writes its result as Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from waybill.llm import queries
from waybill.session import build_session
from waybill.sources.files import Location
from waybill.sources.scratch import temporary_snapshots

Job = Callable[[SparkSession, str], DataFrame]

JOBS: tuple[Job, ...] = (
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.nearest_embeddings,
    queries.secret_spans,
    queries.document_tokens,
    queries.repeated_bytes,
    queries.near_duplicate_groups,
    queries.template_lines,
    queries.source_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m waybill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        add_path_arguments(
            subparsers.add_parser(
                job.__name__, help=job.__doc__, description=job.__doc__
            )
        ).set_defaults(job=job)
    args = parser.parse_args(argv)
    write_result(build_session(), args.job, args.data_dir, args.output)


def add_path_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    """Add the input and output path arguments shared by all jobs."""
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    return parser


def write_result(spark: SparkSession, job: Job, data_dir: str, output: str) -> None:
    """Run a job, write its result and clean up its intermediate tables. Fail fast if ``output`` already exists."""
    if Location(spark, output).exists():
        raise FileExistsError(f"{output} exists already")
    with temporary_snapshots(spark):
        job(spark, data_dir).write.parquet(output)
