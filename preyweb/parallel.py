"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENCY = 6

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_running: int = MAX_CONCURRENCY,
) -> list[Result]:
    """Run the actions and return their results in order. Stop submitting after a failure."""
    futures: list[Future] = []
    running: set[Future] = set()
    with ThreadPoolExecutor(max_running) as pool:
        for action in actions:
            running = _poll_futures(running, timeout=0)
            # Each action gets its own copy of the caller's job group and scratch scope.
            target = inheritable_thread_target(spark)(action)
            futures.append(pool.submit(copy_context().run, target))
            running.add(futures[-1])
            if len(running) == max_running:
                running = _poll_futures(running, timeout=None)
    return [future.result() for future in futures]


def _poll_futures(running: set[Future], timeout: float | None) -> set[Future]:
    done, pending = wait(running, timeout, FIRST_COMPLETED)
    for future in done:
        future.result()
    return pending
