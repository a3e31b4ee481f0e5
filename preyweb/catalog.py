"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from preyweb.plans import (
    breadth,
    categories,
    curation,
    ecology,
    edges,
    estimates,
    food_web,
    models,
    republish,
    taxonomy,
    text_files,
    upkeep,
    whole_run,
)
from preyweb.streaming import edge_log, live_matrix, registers
from preyweb.streaming.inbox import InboxJob

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    whole_run,
    edges,
    breadth,
    categories,
    taxonomy,
    text_files,
    republish,
    curation,
    ecology,
    food_web,
    estimates,
    models,
    upkeep,
    edge_log,
    registers,
    live_matrix,
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def summary(job: Job | type[InboxJob]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


# Every public function in a job module is a job that takes a SparkSession and an input directory.
JOBS: dict[str, Job] = {
    name: job for module in _JOB_MODULES for name, job in _discover_jobs(module).items()
}

STREAMS: dict[str, type[InboxJob]] = {
    "edge_log": edge_log.EdgeLog,
    "first_reports": registers.FirstReports,
    "daily_intake": registers.DailyIntake,
    "unmatched_worklist": registers.UnmatchedPrey,
    "live_matrix": live_matrix.LiveMatrix,
}
