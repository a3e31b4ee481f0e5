"""Tables that persist across runs and are updated incrementally from feeds and deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, LongType, TimestampType

from preyweb.functions.text import blanks_as_null
from preyweb.operators.revisions import VERSION_COLUMNS, get_latest_revisions
from preyweb.operators.taxonomy import filter_taxa_with_id
from preyweb.scratch import scratch_scope
from preyweb.sources.clustering import Clustering
from preyweb.sources.incremental import BatchLog, KeyedTable
from preyweb.sources.schemas import TAXON_COLUMNS, build_schema


class StoredCache:
    """The taxon cache as a persistent table that revisions are upserted into.

    Every revised id keeps the version of its latest revision, and deleted ids remain as tombstones,
    so a late or duplicate revision can't overwrite a newer one, whichever feed it arrives in.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            *TAXON_COLUMNS,
            "removed",
            *VERSION_COLUMNS,
            removed=BooleanType(),
            revised_at=TimestampType(),
            revision_id=LongType(),
        )
        self._table = KeyedTable(spark, path, schema, ["taxon_id"])

    def load(self, taxon_cache: DataFrame) -> None:
        """Run the initial load, unless the table has already been loaded."""
        taxa = filter_taxa_with_id(taxon_cache).distinct()
        initial_rows = taxa.selectExpr(
            "*",
            "false AS removed",
            "timestamp(NULL) AS revised_at",
            "bigint(NULL) AS revision_id",
        )
        self._table.upsert(initial_rows, batch=0)

    def merge(self, revisions: DataFrame) -> None:
        """Upsert the latest valid revision of each id, if it is newer than the stored version."""
        version_expr = f"struct({', '.join(VERSION_COLUMNS)})"
        applied_versions = (
            self._table.read()
            .filter("revision_id IS NOT NULL")
            .selectExpr("taxon_id", f"{version_expr} AS applied")
        )
        changes = (
            get_latest_revisions(revisions)
            .join(applied_versions, "taxon_id", "left")
            .filter(f"applied IS NULL OR applied < {version_expr}")
            .withColumn("removed", expr("change_kind != 'put'"))
        )
        self._table.upsert(changes, self._table.last_batch() + 1)

    def read(self) -> DataFrame:
        return self._table.read().filter("NOT removed").select(*TAXON_COLUMNS)


class RecordCounts:
    """Record counts and first and last indexed times per `key`, updated with each delivery.

    The ids of merged records are logged alongside the table to prevent double counting. In both the
    table and the log, a merge reads only the pages near the delivery's keys and ids.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        schema = build_schema(
            *key,
            "n_records",
            "first_indexed",
            "last_indexed",
            n_records=LongType(),
            first_indexed=TimestampType(),
            last_indexed=TimestampType(),
        )
        self._key = key
        self._table = KeyedTable(spark, f"{path}/counts", schema, key)
        id_schema = build_schema("record_id", record_id=LongType())
        self._ids = BatchLog(
            spark,
            f"{path}/record_ids",
            id_schema,
            Clustering(id_schema.names, by_value=True),
        )

    def merge(self, delivery: DataFrame) -> None:
        """Upsert counts for the delivery's new records, treating empty strings in keys as null."""
        # The batch id comes from the counts table, so ids logged by a failed merge are overwritten.
        batch_id = self._table.last_batch() + 1
        new_ids = self._ids.add_unseen(delivery, batch_id)
        if new_ids.isEmpty():
            return
        records = delivery.select("record_id", "indexed_at", *blanks_as_null(self._key))
        # Repartition by record id so that deduplication and the join share one shuffle.
        new_records = (
            records.repartition("record_id").distinct().join(new_ids, "record_id")
        )
        per_record_counts = new_records.selectExpr(
            "*",
            "1L AS n_records",
            "indexed_at AS first_indexed",
            "indexed_at AS last_indexed",
        )
        totals = self._sum_up(per_record_counts)
        with scratch_scope(delivery.sparkSession):
            if batch_id > 0:
                totals = self._sum_up(self._table.with_stored_versions(totals))
            self._table.upsert(totals, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

    def _sum_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._key).agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_indexed").alias("first_indexed"),
            F.max("last_indexed").alias("last_indexed"),
        )
