"""Intermediate tables in the cluster's shared scratch folder, `spark.checkpoint.dir`.

A table that several steps read is written there once as Parquet. That cuts its lineage, survives
the loss of any executor, and tells Spark its true size when it chooses how to join it.
"""

import logging
import tempfile
import threading
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from preyweb.session import files_kept_open
from preyweb.sources.files import ManagedFolder, StorePath

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"

# Parquet's default row group size, which is buffered for each open file.
_ROW_GROUP_BYTES = 128 << 20

_log = logging.getLogger(__name__)

# Scratch root folders, keyed by application id and then by checkpoint directory.
_roots: dict[str, dict[str, ManagedFolder]] = defaultdict(dict)
_roots_lock = threading.Lock()
_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new scratch folder that is accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits, or otherwise by `cleanup_scratch`.
    """
    with _roots_lock:
        roots = _roots[spark.sparkContext.applicationId]
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in roots:
            roots[checkpoint_dir] = ManagedFolder(spark, checkpoint_dir, "preyweb")
    return ManagedFolder(spark, str(_scope.get() or roots[checkpoint_dir]), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch folders created within this context."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch tables. DataFrames that read them become unusable."""
    with _roots_lock:
        roots = _roots.pop(spark.sparkContext.applicationId, {})
    for root in roots.values():
        root.remove()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, or a new scratch folder if it is not set."""
    return out_dir or str(create_scratch_folder(spark, "output"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write `df` to a scratch table and return a DataFrame that reads it."""
    return write_table(df, create_scratch_folder(df.sparkSession, label))


def materialize_partitioned(
    df: DataFrame, label: str, partition_columns: Sequence[str], n_parts: int
) -> DataFrame:
    """Materialize `df` partitioned by `partition_columns`, which can take `n_parts` values.

    Filters on those columns benefit from partition pruning. Each task uses concurrent writers
    instead of sorting its rows, and the default row group size is divided among those writers.
    """
    spark = df.sparkSession
    folder = str(create_scratch_folder(spark, label))
    with files_kept_open(spark, n_parts):
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES // n_parts)
        writer.parquet(folder, partitionBy=list(partition_columns), compression="zstd")
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)


def materialize_with_metric(
    df: DataFrame, label: str, metric_expr: str
) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return a SQL aggregate computed during the write."""
    return write_table_with_metric(
        df, create_scratch_folder(df.sparkSession, label), metric_expr
    )


class IterationCheckpoint:
    """A checkpoint that a job rewrites on every iteration. Only the latest version is kept."""

    def __init__(self, label: str):
        self._label = label
        self._folder: ManagedFolder | None = None

    def save(
        self, df: DataFrame, metric_expr: str, output_columns: Sequence[str] = ("*",)
    ) -> tuple[DataFrame, Any]:
        """Replace the checkpoint with `df`. Return it and a SQL aggregate computed on write."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            df.sparkSession, self._label
        )
        materialized_df, metric = write_table_with_metric(
            df, self._folder, metric_expr, output_columns
        )
        if previous_folder is not None:
            previous_folder.remove()
        _log.debug("%s: %s", self._label, metric)
        return materialized_df, metric


def write_table(df: DataFrame, new_folder: StorePath) -> DataFrame:
    """Write `df` to a folder that must not exist yet, and return a DataFrame that reads it."""
    df.write.parquet(str(new_folder), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(str(new_folder))


def write_table_with_metric(
    df: DataFrame,
    new_folder: StorePath,
    metric_expr: str,
    output_columns: Sequence[str] = ("*",),
) -> tuple[DataFrame, Any]:
    """Like `write_table`, but also return a SQL aggregate computed without an extra pass.

    `metric_expr` can reference any column of `df`, but only `output_columns` are written.
    """
    observation = Observation()
    observed_df = df.observe(observation, expr(f"{metric_expr} AS measure"))
    materialized_df = write_table(observed_df.select(*output_columns), new_folder)
    return materialized_df, observation.get["measure"]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="preyweb-"))
    return sc.getCheckpointDir()
