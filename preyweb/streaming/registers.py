"""Running aggregates over incoming records, with each batch persisting only its changes."""

from abc import abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, struct
from pyspark.sql.streaming import DataStreamWriter

from preyweb.functions.dates import utc_date
from preyweb.operators.interactions import (
    LINK_KEY,
    is_feeding,
    named_feeding_rows,
    orient_feeding_rows,
)
from preyweb.operators.relational import null_safe_join
from preyweb.operators.taxonomy import Taxonomy
from preyweb.plans.inputs import read_export, read_taxonomy
from preyweb.plans.stored_tables import RecordCounts
from preyweb.scratch import materialize, scratch_scope
from preyweb.sources.incremental import KeyedTable
from preyweb.sources.schemas import INTERACTION_COLUMNS, PREY_COLUMNS
from preyweb.streaming.inbox import InboxJob, replay


class StatefulAggregationJob(InboxJob):
    """Keeps an aggregate in Spark's state store and upserts its changed rows into a table."""

    key: Sequence[str]

    @abstractmethod
    def aggregate(self, records: DataFrame) -> DataFrame:
        """Return the running aggregate of the stream, with one row per `key`."""

    def writers(self) -> dict[str, DataStreamWriter]:
        writer = self._entries.writeStream.outputMode("update")
        return {"register": writer.foreachBatch(self._store)}

    def table(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _entries(self) -> DataFrame:
        return self.aggregate(self.arriving_records())

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/register", self._entries.schema, self.key
        )

    def _store(self, updates: DataFrame, batch: int) -> None:
        # Materialize first: the state store advances only if the batch is computed once and in
        # full. An upsert that is retried or reads its input twice would not guarantee that.
        with scratch_scope(self.spark):
            self._table.upsert(materialize(updates, "changed"), batch)


class FirstReports(StatefulAggregationJob):
    """Tracks the earliest indexed record for each link."""

    key = LINK_KEY

    def aggregate(self, records: DataFrame) -> DataFrame:
        earliest = F.min(struct("indexed_at", "record_id", "dataset_name")).alias(
            "first"
        )
        return (
            named_feeding_rows(records)
            .groupBy(*LINK_KEY)
            .agg(earliest)
            .select(
                *LINK_KEY, "first.record_id", "first.dataset_name", "first.indexed_at"
            )
        )


class DailyIntake(StatefulAggregationJob):
    """Counts total, feeding and unusable records per dataset and indexing date."""

    key = ("dataset_name", "indexed_day")

    def aggregate(self, records: DataFrame) -> DataFrame:
        required_groups = (
            "interaction_type",
            "source_id, source_name",
            "target_id, target_name",
        )
        unusable_expr = " OR ".join(
            f"concat_ws('', {columns}) = ''" for columns in required_groups
        )
        return (
            records.select(
                "record_id",
                "dataset_name",
                utc_date("indexed_at").alias("indexed_day"),
                is_feeding().alias("feeding"),
                expr(unusable_expr).alias("unusable"),
            )
            .dropDuplicates(["record_id"])
            .groupBy(*self.key)
            .agg(
                count("*").alias("n_records"),
                count_if("feeding").alias("n_feeding"),
                count_if("unusable").alias("n_unusable"),
            )
        )


class UnmatchedPrey(InboxJob):
    """Maintains a worklist of prey terms that match no taxon, along with their records.

    Each prey is looked up once per batch, even for hot keys. Matched prey records are not stored.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, out_dir: str | None, taxonomy: Taxonomy
    ):
        super().__init__(spark, inbox, out_dir)
        self._taxonomy = taxonomy
        self._worklist = RecordCounts(spark, f"{self.folder}/worklist", PREY_COLUMNS)

    def writers(self) -> dict[str, DataStreamWriter]:
        feeding_records = orient_feeding_rows(self.arriving_records()).select(
            "record_id", *PREY_COLUMNS, "indexed_at"
        )
        return {"worklist": feeding_records.writeStream.foreachBatch(self._absorb)}

    def table(self) -> DataFrame:
        return self._worklist.read()

    def _absorb(self, records: DataFrame, batch: int) -> None:
        unmatched = self._taxonomy.unmatched(
            records.select(*PREY_COLUMNS).distinct(), PREY_COLUMNS
        )
        with scratch_scope(self.spark):
            self._worklist.merge(
                materialize(
                    null_safe_join(records, unmatched, PREY_COLUMNS, "left_semi"),
                    "meals",
                )
            )


def stream_first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the records and return the first report of each link, accounting for late data."""
    return replay(FirstReports, _read_records(spark, data_dir))


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the records and return daily total, feeding and unusable counts per dataset."""
    return replay(DailyIntake, _read_records(spark, data_dir))


def stream_unmatched_prey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the records and return the worklist of prey that match no taxon."""
    return replay(
        UnmatchedPrey,
        _read_records(spark, data_dir),
        taxonomy=read_taxonomy(spark, data_dir),
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir).select(
        "record_id", *INTERACTION_COLUMNS, "dataset_name", "indexed_at"
    )
