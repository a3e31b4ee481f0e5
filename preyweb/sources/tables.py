"""Read input tables using their declared schemas."""

import logging

from pyspark.sql import DataFrame, SparkSession

from preyweb.sources.files import StorePath
from preyweb.sources.schemas import INPUT_SCHEMAS
from preyweb.sources.text_tables import read_text_table

TEXT_SUFFIXES = (".tsv.gz", ".tsv")
_SUFFIXES = (".parquet", *TEXT_SUFFIXES)

_log = logging.getLogger(__name__)


def locate_table(spark: SparkSession, data_dir: str, table_name: str) -> StorePath:
    """Return the path to an input table's file or folder of part files."""
    for suffix in _SUFFIXES:
        path = StorePath(spark, f"{data_dir}/{table_name}{suffix}")
        if path.exists():
            return path
    raise FileNotFoundError(
        f"{data_dir} holds no {table_name} table ending in {', '.join(_SUFFIXES)}"
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from Parquet, or from TSV with or without headers.

    Malformed lines are dropped with a warning. Use `import_text_tables` to keep them for repair.
    """
    schema = INPUT_SCHEMAS[table_name]
    path = str(locate_table(spark, data_dir, table_name))
    if path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    parsed = read_text_table(spark, path, schema)
    if n_rejected := parsed.rejected.count():
        _log.warning(
            "%s: %d broken lines left out; see import_text_tables", path, n_rejected
        )
    return parsed.rows
