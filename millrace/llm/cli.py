"""Run a predefined corpus job from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from millrace.llm import queries
from millrace.session import build_session
from millrace.sources.store import Store

JOBS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.near_duplicates,
    queries.fingerprint_classes,
    queries.repeated_passages,
    queries.repeated_lines,
    queries.source_mix,
    queries.training_blocks,
    queries.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = build_session(options.job.__name__, options.master)
    result_df = options.job(spark, options.data)
    if options.output:
        Store(spark, options.output).replace(result_df)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        job_parser.add_argument(
            "--output", help="the folder to write to; without it, rows are shown"
        )
        job_parser.add_argument(
            "--master", help="the Spark master, unless spark-submit chooses it"
        )
        job_parser.set_defaults(job=job)
    return parser
