"""SparkSession setup and configuration tuned for these jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single prey can appear in a third of all records, so always split skewed join partitions,
    # even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep every record id in state, which outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A study generates several hundred classes. Caching them avoids recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Delete shuffle files when their action completes instead of waiting for the next driver GC.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_settings_lock = threading.RLock()

# Per-session stack of the config values saved on entry to `files_kept_open`.
_previous_max_writers: dict[SparkSession, list[str]] = {}
_max_writers_lock = threading.Lock()


def build_session(
    app_name: str = "preyweb", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from `extra_conf` or spark-submit.

    Results do not depend on `DEFAULT_SPARK_CONF`, so jobs can also use a session created elsewhere.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session config. Only one thread can be in this context at a time."""
    with _settings_lock:
        previous_conf = {key: spark.conf.get(key) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in previous_conf.items():
                spark.conf.set(key, value)


@contextmanager
def files_kept_open(spark: SparkSession, n_files: int) -> Iterator[None]:
    """Let each task write `n_files` output partitions concurrently instead of sorting by partition.

    Contexts in different threads may overlap. The last one to exit restores the original setting.
    """
    with _max_writers_lock:
        previous_limit = spark.conf.get(_MAX_WRITERS_CONF_KEY)
        _previous_max_writers.setdefault(spark, []).append(previous_limit)
        # Add one because Spark falls back to sorting as soon as it reaches the limit.
        spark.conf.set(_MAX_WRITERS_CONF_KEY, max(int(previous_limit), n_files + 1))
    try:
        yield
    finally:
        with _max_writers_lock:
            previous_limit = _previous_max_writers[spark].pop()
            if not _previous_max_writers[spark]:
                del _previous_max_writers[spark]
                spark.conf.set(_MAX_WRITERS_CONF_KEY, previous_limit)
