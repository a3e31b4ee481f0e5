"""Command-line interface to list jobs, run a job, or watch an inbox directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from preyweb.catalog import JOBS, STREAMS, summary
from preyweb.plans.inputs import read_taxonomy
from preyweb.rules import FISH_STUDY, StudyRules, load_rules
from preyweb.scratch import cleanup_scratch
from preyweb.session import build_session
from preyweb.sources.release import Release

_MAX_DISPLAY_ROWS = 30


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own SparkSession and clean up its scratch tables."""
    arguments = parse_args(argv)
    if arguments.command == "list":
        print(format_job_listing())
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("preyweb").setLevel(logging.INFO)
    with build_session(f"preyweb {arguments.name}") as spark:
        try:
            arguments.action(spark, arguments)
        finally:
            cleanup_scratch(spark)


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate the arguments. The result's `action` is the subcommand handler."""
    parser = argparse.ArgumentParser(prog="preyweb", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and streams")

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of input tables"
    )
    run_parser.set_defaults(action=run_job)
    run_parser.add_argument("name", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out", help="folder for the result and all files; else only show some rows"
    )
    run_parser.add_argument(
        "--rules",
        type=_parse_rules_arg,
        help="TOML file that changes the study's rules",
    )

    watch_parser = subparsers.add_parser(
        "watch", help="keep a table current while files arrive"
    )
    watch_parser.set_defaults(action=watch_inbox)
    watch_parser.add_argument("name", choices=STREAMS, metavar="STREAM")
    watch_parser.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    watch_parser.add_argument(
        "--out", required=True, help="folder for the table and the stream's state"
    )
    watch_parser.add_argument(
        "--data", help="folder of the taxonomy tables, for streams that resolve"
    )
    watch_parser.add_argument(
        "--rules",
        type=_parse_rules_arg,
        help="TOML file that changes the study's rules",
    )
    watch_parser.add_argument(
        "--every", help="interval such as '5 minutes'; else catch up once and stop"
    )
    watch_parser.add_argument(
        "--state-partitions",
        type=int,
        help="partitions of the state, which the first start fixes",
    )

    arguments = parser.parse_args(argv)
    if arguments.command != "list":
        target = (JOBS if arguments.command == "run" else STREAMS)[arguments.name]
        if arguments.rules and not _has_parameter(target, "rules"):
            parser.error(f"{arguments.name} takes no --rules")
        if _has_parameter(target, "taxonomy") and not arguments.data:
            parser.error(f"{arguments.name} needs --data")
    return arguments


def format_job_listing() -> str:
    """Format a listing of all jobs and streams with their summaries."""
    lines = []
    for title, entries in (
        ("Jobs, for `run`:", JOBS),
        ("Streams, for `watch`:", STREAMS),
    ):
        lines += [
            title,
            *(f"  {name:28}{summary(entry)}" for name, entry in entries.items()),
        ]
    return "\n".join(lines)


def run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job. With `--out`, save the result as `results/<job>.parquet` alongside its files."""
    job = JOBS[arguments.name]
    options = {"rules": arguments.rules} if arguments.rules else {}
    if _has_parameter(job, "out_dir"):
        options["out_dir"] = arguments.out
    result = job(spark, arguments.data, **options)
    if arguments.out:
        result = Release(spark, arguments.out).store(
            f"results/{arguments.name}", result
        )
    _show(result)


def watch_inbox(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a stream until it fails or, without `--every`, until the backlog is processed."""
    stream_type = STREAMS[arguments.name]
    options = {"rules": arguments.rules} if arguments.rules else {}
    if _has_parameter(stream_type, "taxonomy"):
        max_links = (arguments.rules or FISH_STUDY).max_links
        options["taxonomy"] = read_taxonomy(spark, arguments.data, max_links)
    stream = stream_type(spark, arguments.inbox, arguments.out, **options)
    if arguments.every:
        stream.start(arguments.state_partitions, processingTime=arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        stream.catch_up(arguments.state_partitions)
        _show(stream.table())


def _show(df: DataFrame) -> None:
    df.orderBy(df.columns[:2]).show(_MAX_DISPLAY_ROWS, truncate=40)


def _parse_rules_arg(path: str) -> StudyRules:
    try:
        return load_rules(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _has_parameter(target: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(target).parameters
