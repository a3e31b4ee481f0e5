"""Helpers for building small tables and comparing results."""

import gzip
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from preyweb.sources.schemas import INPUT_SCHEMAS, INTERACTION_COLUMNS

# Jobs that read from a source other than the input table directory.
FILE_BASED_JOBS = (
    "diff_releases",
    "full_run_resume",
    "import_text_tables",
    "matrix_from_hierarchy",
    "merge_parts",
    "vote_from_diet_files",
)


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001 and sf0.01", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples. Untyped columns in a DDL schema default to string."""
    if isinstance(schema, str):
        columns = (column.strip() for column in schema.split(","))
        schema = StructType.fromDDL(
            ", ".join(c if " " in c else f"{c} string" for c in columns)
        )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_timestamp(day_offset: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def make_export_records(
    interactions: Iterable[Sequence], first_id: int = 0, **overrides
) -> list[dict]:
    """Build one export record per interaction, with sequential ids and `indexed_at` a day apart."""
    return [
        {
            "record_id": record_id,
            "dataset_name": "trawl",
            "indexed_at": make_timestamp(record_id),
        }
        | dict(zip(INTERACTION_COLUMNS, interaction))
        | overrides
        for record_id, interaction in enumerate(interactions, first_id)
    ]


def make_eats_interaction(predator: str, prey: str) -> tuple:
    """Build an "eats" interaction between two names, with null ids."""
    return None, predator, "eats", None, prey


def write_table(
    path: Path, table_name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    pq.write_table(_to_arrow_table(INPUT_SCHEMAS[table_name], rows), path)


def write_inputs(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables and return the directory path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def list_part_files(table_dir: Path) -> list[Path]:
    """Return the part files of a published table, sorted by name."""
    return sorted(table_dir.glob("status=published/part-*"))


def read_published_lines(table_dir: Path) -> list[str]:
    """Read the lines of a published table without Spark."""
    contents = (
        (
            gzip.decompress(file.read_bytes())
            if file.suffix == ".gz"
            else file.read_bytes()
        )
        for file in list_part_files(table_dir)
    )
    return b"".join(contents).decode().split("\n")[:-1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the `with` block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capture_plan)
        yield plans


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the query and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.longMetric("shuffleBytesWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def get_shuffle_keys(*plans: str) -> list[set[str]]:
    """Return the partitioning columns of each hash or range shuffle in the plans."""
    shuffles = re.findall(
        r"Arguments: (?:hash|range)partitioning(.*)", "\n".join(plans)
    )
    return [set(re.findall(r"(\w+)#\d+", shuffle)) for shuffle in shuffles]


def collect_rows(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples, with timestamps in UTC."""
    return Counter(_iter_rows(df.toArrow()))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query result, allowing float rounding."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert _columns(actual) == _columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _iter_rows(table: pa.Table) -> Iterator[tuple]:
    columns = (
        [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in values
        ]
        for values in table.to_pydict().values()
    )
    return zip(*columns)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(_iter_rows(table), key=non_float_sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
