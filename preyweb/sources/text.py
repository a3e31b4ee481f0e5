"""Read and write folders of text files as DataFrames with one `line_text` per row."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, regexp_replace, split, when

from preyweb.operators.relational import (
    add_presorted_row_numbers,
    with_column_no_pushdown,
)
from preyweb.session import changed_settings, get_shuffle_partitions
from preyweb.sources.files import StorePath, safe_overwrite_writer

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IS_FIRST_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33} = 0"

# Part files are numbered with five digits, so any beyond this limit would sort out of order.
_MAX_ORDERED_FILES = 100_000

# Limits for tasks that hold their lines in memory. Each amounts to tens of MB uncompressed.
_LINES_PER_TASK = 250_000
_PACKED_BYTES_PER_TASK = 8 << 20

# BEST_SPEED is about 3x as fast as the default level and produces files about 20% larger.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# On local disk, Spark writes a hidden checksum next to each file, which manual edits invalidate.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_lines(
    spark: SparkSession, path: str | Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read plain or gzipped files, including multi-member gzip files, into one DataFrame.

    Unless `line_end` is given, both carriage returns and line feeds terminate a line.
    """
    return spark.read.text(path, lineSep=line_end).toDF("line_text")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder, adding a 1-based `line_no` that runs across files in filename order."""
    numbered = add_presorted_row_numbers(
        read_blocks(spark, path), ["file_id", "block"], "line_no"
    )
    return numbered.select("line_no", "line_text")


def read_numbered_folders(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read several folders like `read_numbered_lines`, adding each one's key as `folder`."""
    folder_dfs = (
        read_blocks(spark, path).withColumn("folder", lit(name))
        for name, path in paths.items()
    )
    lines = reduce(DataFrame.union, folder_dfs)
    numbered = add_presorted_row_numbers(
        lines, ["file_id", "block"], "line_no", group=["folder"]
    )
    return numbered.select("folder", "line_no", "line_text")


def limit_input_partition_size(
    spark: SparkSession, paths: Iterable[str]
) -> AbstractContextManager:
    """Return a context manager that keeps each task's input small enough to fit in memory.

    Spark sizes input partitions by file size, but sorted lines can decompress to 10x that or
    more. These settings read one file per task, cap the records per scratch file, and scale the
    number of shuffle partitions with the input size.
    """
    n_bytes = sum(StorePath(spark, path).size() for path in paths)
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(n_bytes / _PACKED_BYTES_PER_TASK)
    )
    settings = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.files.maxRecordsPerFile": _LINES_PER_TASK,
        "spark.sql.shuffle.partitions": n_partitions,
    }
    return changed_settings(spark, settings)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder, adding the source file as `file_id` and a per-file `line_no`."""
    numbered = add_presorted_row_numbers(
        read_blocks(spark, path), ["block"], "line_no", group=["file_id"]
    )
    return numbered.select("file_id", "line_no", "line_text")


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows so that output filenames sort in the same order as their ranges."""
    if get_shuffle_partitions(df.sparkSession) > _MAX_ORDERED_FILES:
        return df.repartitionByRange(_MAX_ORDERED_FILES, *order_by)
    return df.repartitionByRange(*order_by)


def write_lines(lines: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite a folder with one text file per partition of `lines`."""
    save_text(lines.select(prepend_file_header(col("line_text"))), path, gzip)


def save_text(
    df: DataFrame, path: str, gzip: bool, subfolder_by: Sequence[str] = ()
) -> None:
    """Overwrite a folder with the single text column of `df`, partitioned by `subfolder_by`."""
    writer = (
        safe_overwrite_writer(df, path)
        .partitionBy(*subfolder_by)
        .option("maxRecordsPerFile", 0)
    )
    writer.options(**(_GZIP_OPTIONS if gzip else {"compression": "none"})).text(path)


def prepend_file_header(line: Column, header: str | None = None) -> Column:
    """Prepend `header` to each file's first line, or escape a leading BOM if there is no header."""
    if header is not None:
        first_line = concat(lit(header + "\n"), line)
    else:
        # Readers strip a file's leading byte order mark, so double it when it is part of the data.
        first_line = regexp_replace(line, f"^{_BYTE_ORDER_MARK}", 2 * _BYTE_ORDER_MARK)
    return when(expr(_IS_FIRST_IN_PARTITION), first_line).otherwise(line)


def split_fields(lines: DataFrame) -> DataFrame:
    """Split each line on tabs into `fields`, after stripping one trailing carriage return."""
    line_expr = r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return with_column_no_pushdown(lines, "fields", split(expr(line_expr), "\t"))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read LF-delimited lines with their source `file_id` and `block` start offset."""
    lines = spark.read.options(**_NO_CHECKSUM_OPTIONS).text(path, lineSep="\n")
    return lines.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )
