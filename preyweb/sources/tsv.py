"""Read and write plain TSV: no quoting, no escaping, and nulls as empty fields.

Names in the records can have leading quotes, trailing backslashes and space padding, all of
which a CSV dialect would alter. This module therefore joins and splits fields itself, and
quarantines as JSON the few rows that the format cannot represent.

An output table is a folder with the partitions `status=published` and, if needed,
`status=quarantined`. Both are written in a single pass and committed together.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, split, when
from pyspark.sql.types import StructType

from preyweb.functions.text import contains_any, quote_identifier
from preyweb.operators.relational import is_first_occurrence
from preyweb.session import files_kept_open
from preyweb.sources.files import StorePath
from preyweb.sources.text import (
    prepend_file_header,
    range_partition,
    read_lines,
    save_text,
    write_lines,
)

# Characters that are not allowed in field values.
SEPARATORS = ("\t", "\r", "\n")


@dataclass(frozen=True)
class Layout:
    """File layout options for an output table.

    `order_by` sorts lines within and across files, in filename order. `header` is written at the
    top of every file. `single_file` writes all lines in one task, so use it only for reports.
    `sorted_lines` overrides `order_by`: it deduplicates the lines and sorts them by their full
    text.
    """

    order_by: Sequence[str] = ()
    header: Sequence[str] | None = None
    gzip: bool = False
    single_file: bool = False
    sorted_lines: bool = False


PLAIN_LAYOUT = Layout()


@dataclass(frozen=True)
class RowCounts:
    """Total and quarantined row counts for a table."""

    n_rows: int
    n_quarantined: int


def get_published_folder(path: str) -> str:
    """Return the folder containing the published TSV files of the table at `path`."""
    return f"{path}/status=published"


def write_tsv(df: DataFrame, path: str, layout: Layout = PLAIN_LAYOUT) -> RowCounts:
    """Overwrite `path` with `df` as TSV, quarantining rows with a tab or line break in a value."""
    header = None if layout.header is None else "\t".join(layout.header)
    is_quarantined = expr("status = 'quarantined'")
    line = col("line_text")
    observation = Observation()
    lines = _partition_and_sort_lines(df, layout).observe(
        observation,
        count("*").alias("n_rows"),
        count_if(is_quarantined).alias("n_quarantined"),
    )
    # `prepend_file_header` is evaluated only for published lines, so it finds the first of them
    # regardless of where the quarantined rows are in the partition.
    output_df = lines.select(
        "status",
        when(is_quarantined, line).otherwise(prepend_file_header(line, header)),
    )
    with files_kept_open(df.sparkSession, 2):
        save_text(output_df, path, layout.gzip, subfolder_by=["status"])

    counts = RowCounts(**observation.get)
    if counts.n_rows == counts.n_quarantined:
        header_df = df.sparkSession.sql(
            "SELECT string(?) AS line_text", [header]
        ).dropna()
        write_lines(header_df, get_published_folder(path), layout.gzip)
    return counts


def read_quarantined(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows that `write_tsv` quarantined when writing to `path`."""
    folder = StorePath(spark, f"{path}/status=quarantined")
    return spark.read.schema(schema).json([str(folder)] if folder.exists() else [])


def read_tsv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Read files written by `write_tsv`. For other TSV files, see `text_tables`."""
    lines = read_lines(spark, path, line_end="\n")
    if header is not None:
        lines = lines.filter(col("line_text") != "\t".join(header))
    return parse_lines(lines, schema)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace `line_text` with typed columns; empty, missing and unparseable fields become null."""
    other_columns = [
        quote_identifier(name) for name in lines.columns if name != "line_text"
    ]
    fields = [
        f"try_cast(nullif(get(_fields, {index}), '') AS {field.dataType.simpleString()})"
        f" AS {quote_identifier(field.name)}"
        for index, field in enumerate(schema)
    ]
    return lines.withColumn("_fields", split("line_text", "\t")).selectExpr(
        *other_columns, *fields
    )


def _partition_and_sort_lines(df: DataFrame, layout: Layout) -> DataFrame:
    """Serialize rows to `status` and `line_text`, partitioned and sorted according to `layout`."""
    if layout.sorted_lines:
        # Duplicate lines share a range partition and are adjacent once sorted, so deduplication
        # needs no extra shuffle or hash table.
        sort_columns = ["status", "line_text"]
        lines = range_partition(_serialize_rows(df, {}), ["line_text"])
        flagged = lines.withColumn("_is_first", is_first_occurrence(sort_columns))
        return (
            flagged.filter("_is_first")
            .drop("_is_first")
            .sortWithinPartitions(*sort_columns)
        )
    sort_keys = {f"key_{index}": name for index, name in enumerate(layout.order_by)}
    if layout.single_file:
        lines = _serialize_rows(df, sort_keys).repartition(1)
    else:
        lines = _serialize_rows(
            range_partition(df, layout.order_by) if sort_keys else df, sort_keys
        )
    return lines.sortWithinPartitions("status", *sort_keys) if sort_keys else lines


def _serialize_rows(df: DataFrame, sort_keys: Mapping[str, str]) -> DataFrame:
    columns = [quote_identifier(name) for name in df.columns]
    fields = ", ".join(f"coalesce(string({column}), '')" for column in columns)
    string_columns = [
        quote_identifier(name) for name, dtype in df.dtypes if dtype == "string"
    ]
    return (
        df.withColumn("_texts", concat_ws("", *string_columns))
        .withColumn("_unfit", contains_any(["_texts"], SEPARATORS))
        .selectExpr(
            "IF(_unfit, 'quarantined', 'published') AS status",
            rf"IF(_unfit, to_json(struct({', '.join(columns)})), concat_ws('\t', {fields}))"
            " AS line_text",
            *(
                f"{quote_identifier(name)} AS {alias}"
                for alias, name in sort_keys.items()
            ),
        )
    )
