"""Incremental Parquet tables that are updated batch by batch without a full rewrite each time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from preyweb.operators.relational import null_safe_join
from preyweb.scratch import scratch_scope
from preyweb.sources.clustering import CLUSTER_KEY_COLUMN, Clustering
from preyweb.sources.files import StorePath, safe_overwrite_writer

# Spark's marker for a successful write. Also written explicitly, since a session may disable it.
_COMMIT_MARKER = "_SUCCESS"

_CLUSTER_KEY_FIELD = StructField(CLUSTER_KEY_COLUMN, LongType())


class BatchLog:
    """An append-only table of distinct rows, with one subfolder for each batch's new rows.

    A retried batch overwrites its own subfolder. Once there are more than `max_parts` subfolders,
    they are compacted into one, and the old ones can be left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        clustering: Clustering | None = None,
        max_parts: int = 50,
    ):
        self._spark = spark
        self._folder = StorePath(spark, path)
        self._columns = schema.fieldNames()
        self._schema = StructType([*schema, _CLUSTER_KEY_FIELD])
        self._clustering = clustering or Clustering(self._columns)
        self._max_parts = max_parts

    def add_unseen(self, df: DataFrame, batch: int) -> DataFrame:
        """Append and return the distinct rows of `df` that are not in any previous batch."""
        previous_parts = self._parts(batch - 1)
        if len(previous_parts) > self._max_parts:
            compacted_df = self._scan(previous_parts).orderBy(CLUSTER_KEY_COLUMN)
            _commit(compacted_df, self._folder / f"{batch - 1:012d}-merged")

        new_df = df.select(*self._columns).distinct()
        part = f"{batch:012d}-added"
        with scratch_scope(self._spark):
            if previous_parts:
                probe = self._clustering.probe(new_df)
                existing_df = probe.find_in(self._scan(previous_parts), self._columns)
                new_df = null_safe_join(
                    probe.rows, existing_df, self._columns, "left_anti"
                )
            _commit(self._clustering.arrange(new_df), self._folder / part)
        return self._scan([part]).drop(CLUSTER_KEY_COLUMN)

    def read(self, max_batch: int) -> DataFrame:
        """Read all batches up to and including `max_batch`."""
        return self._scan(self._parts(max_batch)).drop(CLUSTER_KEY_COLUMN)

    def look_up(self, keys_df: DataFrame, max_batch: int) -> DataFrame:
        """Return the rows as of `max_batch` that match `keys_df` on the clustering columns."""
        join_keys = self._clustering.columns
        probe = self._clustering.probe(keys_df.select(*join_keys).distinct())
        return probe.find_in(self._scan(self._parts(max_batch)), join_keys)

    def _parts(self, max_batch: int) -> list[str]:
        parts = [
            part
            for part in _list_committed(self._folder)
            if _parse_batch_id(part) <= max_batch
        ]
        return _since_last("merged", parts)

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        paths = [f"{self._folder}/{part}" for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table stored as a snapshot plus a subfolder of changed rows per later batch.

    A subfolder is visible only once it has a commit marker, so readers never see a partial batch
    and replaying a batch is a no-op. A new snapshot is written after `max_changes` batches. Older
    subfolders are no longer read and can be left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_changes: int = 20,
    ):
        self._spark = spark
        self._folder = StorePath(spark, path)
        self._columns = schema.fieldNames()
        self._stored_schema = StructType(
            [*schema, StructField("_batch", LongType()), _CLUSTER_KEY_FIELD]
        )
        self._key = key
        self._clustering = Clustering(key)
        self._max_changes = max_changes

    def last_batch(self) -> int:
        """Return the last committed batch id, or -1 if nothing has been committed."""
        live_folders = self._live_folders()
        return _parse_batch_id(live_folders[-1]) if live_folders else -1

    def read(self) -> DataFrame:
        """Read the full table. The snapshot is not shuffled as long as the change set is small."""
        live_folders = self._live_folders()
        snapshot = self._scan(live_folders[:1]).select(*self._columns)
        if len(live_folders) <= 1:
            return snapshot
        changes = self._scan(live_folders[1:])
        latest_changes = (
            changes.select(*self._columns)
            if len(live_folders) == 2
            else self._latest(changes)
        )
        return null_safe_join(snapshot, changes, self._key, "left_anti").union(
            latest_changes
        )

    def with_stored_versions(self, df: DataFrame) -> DataFrame:
        """Union `df` with the latest stored row for each of its keys. Assumes unique table keys."""
        probe = self._clustering.probe(df.select(*self._columns))
        versions = probe.find_in(self._scan(self._live_folders()), self._key)
        return self._latest(versions).union(probe.rows)

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert `df`, replacing all stored rows with matching keys. Skip committed batches.

        Only the first batch may contain duplicate keys.
        """
        live_folders = self._live_folders()
        if live_folders and batch <= _parse_batch_id(live_folders[-1]):
            return
        df = df.select(*self._columns)
        commit_type = (
            "changes" if 0 < len(live_folders) <= self._max_changes else "snapshot"
        )
        if live_folders and commit_type == "snapshot":
            df = null_safe_join(self.read(), df, self._key, "left_anti").union(df)
        batch_df = df.withColumn("_batch", lit(batch).cast("bigint"))
        _commit(
            self._clustering.arrange(batch_df),
            self._folder / f"{batch:012d}-{commit_type}",
        )

    def _live_folders(self) -> list[str]:
        return _since_last("snapshot", _list_committed(self._folder))

    def _scan(self, folder_names: Sequence[str]) -> DataFrame:
        paths = [f"{self._folder}/{name}" for name in folder_names]
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_columns = [name for name in self._columns if name not in self._key]
        latest_exprs = (max_by(name, "_batch").alias(name) for name in value_columns)
        return versions.groupBy(*self._key).agg(*latest_exprs).select(*self._columns)


def _commit(df: DataFrame, target: StorePath) -> None:
    safe_overwrite_writer(df, str(target)).parquet(str(target))
    (target / _COMMIT_MARKER).write_text("")


def _list_committed(folder: StorePath) -> list[str]:
    """Return the names of the committed subfolders in batch order."""
    return [marker.split("/")[0] for marker in folder.glob(f"*/{_COMMIT_MARKER}")]


def _since_last(commit_type: str, folder_names: list[str]) -> list[str]:
    start = max(
        (i for i, name in enumerate(folder_names) if name.endswith(commit_type)),
        default=0,
    )
    return folder_names[start:]


def _parse_batch_id(folder_name: str) -> int:
    return int(folder_name.split("-")[0])
