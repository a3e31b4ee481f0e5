"""Run a corpus job on a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from preyweb.llm import jobs
from preyweb.scratch import scratch_scope
from preyweb.session import build_session
from preyweb.sources.release import Release

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_main_text,
        jobs.pages_without_site_lines,
        jobs.document_quality,
        jobs.language_model_scores,
        jobs.document_licenses,
        jobs.near_copy_groups,
        jobs.repeated_passages,
        jobs.benchmark_leaks,
        jobs.source_mix,
        jobs.token_files,
    )
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the command-line arguments."""
    job_summaries = (
        f"  {name:26}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m preyweb.llm",
        description=__doc__,
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--out", required=True, help="folder for JOB.parquet and any token files"
    )
    return parser.parse_args(argv)


def run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the job and clean up its intermediate tables."""
    job = JOBS[arguments.job]
    options = {"out_dir": arguments.out} if job is jobs.token_files else {}
    with scratch_scope(spark):
        Release(spark, arguments.out).store(
            arguments.job, job(spark, arguments.data, **options)
        )


if __name__ == "__main__":
    command = parse_args()
    with build_session(f"preyweb {command.job}") as session:
        run_job(session, command)
