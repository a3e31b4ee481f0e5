"""Read and write the tables in a release, the output folder of a job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from preyweb.scratch import resolve_output_folder
from preyweb.sources import tsv
from preyweb.sources.files import safe_overwrite_writer
from preyweb.sources.tsv import PLAIN_LAYOUT, Layout, RowCounts

_log = logging.getLogger(__name__)


class Release:
    """Stores each table in `<folder>/<name>`. Writing a table overwrites any previous version."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, out_dir)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def text_folder(self, name: str) -> str:
        """Return the folder containing a published table's TSV files."""
        return tsv.get_published_folder(self.path(name))

    def quarantine_path(self, input_name: str) -> str:
        """Return the path where an input's invalid rows are quarantined."""
        return self.path(f"quarantine/{input_name}")

    def publish(
        self, name: str, df: DataFrame, layout: Layout = PLAIN_LAYOUT
    ) -> RowCounts:
        """Write a table as TSV and return its row counts."""
        counts = tsv.write_tsv(df, self.path(name), layout)
        _log.info(
            "%s: %d rows, %d of them quarantined",
            name,
            counts.n_rows,
            counts.n_quarantined,
        )
        return counts

    def read(
        self, name: str, schema: StructType, layout: Layout = PLAIN_LAYOUT
    ) -> DataFrame:
        """Read back the full table that was passed to `publish`, including quarantined rows."""
        published_df = tsv.read_tsv(
            self.spark, self.text_folder(name), schema, layout.header
        )
        return published_df.union(
            tsv.read_quarantined(self.spark, self.path(name), schema)
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and return a DataFrame that reads it."""
        path = self.path(f"{name}.parquet")
        safe_overwrite_writer(df, path).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def quarantine(self, input_name: str, invalid_df: DataFrame) -> None:
        """Write invalid input rows to the quarantine folder as JSON."""
        path = self.quarantine_path(input_name)
        safe_overwrite_writer(invalid_df, path).json(path)
