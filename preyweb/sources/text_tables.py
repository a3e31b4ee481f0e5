"""Parse externally produced or hand-edited TSV files against a declared schema."""

from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_overlap,
    col,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from preyweb.scratch import materialize, materialize_with_metric
from preyweb.sources.text import read_blocks, split_fields


class ParseResult(NamedTuple):
    """Successfully parsed rows and the raw lines that failed to parse."""

    rows: DataFrame
    rejected: DataFrame


class HeaderMode(Enum):
    """Whether a file's first line is a header. If OPTIONAL, it is when it names a schema column."""

    REQUIRED = auto()
    OPTIONAL = auto()
    ABSENT = auto()


def read_text_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header_mode: HeaderMode = HeaderMode.OPTIONAL,
) -> ParseResult:
    """Parse and materialize a file or folder, mapping columns by each file's header or by position.

    Lines are LF-delimited, with one trailing carriage return stripped. Empty fields become null
    and columns not in the schema are ignored. A line is rejected, with its `file_id` and a
    `reason`, if it has the wrong field count or a value cannot be cast to its column's type.
    Raises `ValueError` if a header is missing a schema column.
    """
    lines = split_fields(read_blocks(spark, path))
    data_lines = lines.join(
        _detect_file_layouts(lines, schema.fieldNames(), header_mode), "file_id"
    ).filter("NOT (has_header AND fields = columns)")
    raw_values = [
        expr(f"nullif(get(fields, places[{index}]), '')")
        for index in range(len(schema))
    ]
    values = [
        raw.try_cast(field.dataType).alias(field.name)
        for raw, field in zip(raw_values, schema)
    ]
    cast_failures = [
        raw.isNotNull() & value.isNull() for raw, value in zip(raw_values, values)
    ]
    reason = when(size("fields") != size("columns"), "field_count").when(
        array_contains(array(*cast_failures), True), "unreadable_value"
    )
    is_valid = col("reason").isNull()
    validated = data_lines.withColumn("reason", reason).select(
        when(is_valid, struct(*values)).alias("row"),
        when(~is_valid, struct("file_id", "line_text")).alias("line"),
        "reason",
    )
    materialized = materialize(validated, "text-table")
    return ParseResult(
        rows=materialized.filter(is_valid).select("row.*"),
        rejected=materialized.filter(~is_valid).select("line.*", "reason"),
    )


def _detect_file_layouts(
    lines: DataFrame, column_names: list[str], header_mode: HeaderMode
) -> DataFrame:
    """Return each file's `columns` and the indices (`places`) of the schema columns among them."""
    schema_columns = lit(column_names)
    has_header: Column = {
        HeaderMode.REQUIRED: lit(True),
        HeaderMode.OPTIONAL: arrays_overlap("first", schema_columns),
        HeaderMode.ABSENT: lit(False),
    }[header_mode]
    layouts = (
        lines.filter("block = 0")
        .withColumn("number", monotonically_increasing_id())
        .groupBy("file_id")
        .agg(min_by("fields", "number").alias("first"))
        .withColumn("has_header", has_header)
        .withColumn(
            "columns", when(col("has_header"), col("first")).otherwise(schema_columns)
        )
        .withColumn("missing", array_except(schema_columns, "columns"))
        .withColumn(
            "places",
            transform(
                schema_columns,
                lambda name: array_position("columns", name).cast("int") - 1,
            ),
        )
    )
    first_error_expr = "min(IF(size(missing) > 0, struct(file_id, missing), NULL))"
    materialized, error = materialize_with_metric(
        layouts, "file-layouts", first_error_expr
    )
    if error:
        raise ValueError(f"the header of {error[0]} lacks {', '.join(error[1])}")
    return materialized.drop("first", "missing")
