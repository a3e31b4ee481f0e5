"""Relational helpers shared by all operators, designed to handle key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    monotonically_increasing_id,
    spark_partition_id,
)

from preyweb.functions.text import quote_identifier
from preyweb.scratch import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left key columns.

    Also use this join for hot keys. Spark splits a skewed join only if both sides come directly
    from a shuffle and no downstream step relies on its partitioning. An aggregation on the same
    columns, before or after a plain join, prevents that; null-safe keys are partitioned differently
    from such an aggregation, so the skew join optimization can still apply.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(right_key)}"
        for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined.drop(*right_keys.values())


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column while blocking predicate pushdown of filters that use it.

    Spark would push such a filter down by inlining the expression once per reference. Wrapping the
    expression in a single-row generator prevents that.
    """
    return df.withColumn(name, explode(array(expr)))


def get_mode_per_group(
    counts: DataFrame, group: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Return the value with the highest count in each group; ties go to the smallest value."""
    return counts.groupBy(*group).agg(
        weighted_mode(value_column, count_column).alias(value_column)
    )


def weighted_mode(value_column: str, count_column: str) -> Column:
    """Build the aggregate expression used by `get_mode_per_group`."""
    return F.expr(
        f"min(struct(-{count_column} AS fewer, {value_column} AS value)).value"
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based row number in `place`.

    For limits below 1,000 Spark also applies the limit before the shuffle, so no task writes
    more than `limit` rows of a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def is_first_occurrence(columns: Sequence[str]) -> Column:
    """Flag exactly one row per distinct value of `columns`. Assumes few duplicates per value.

    Storing the flag with a table allows deduplicating it later without another shuffle.
    """
    return F.row_number().over(Window.partitionBy(*columns).orderBy(columns[0])) == 1


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers within each group, without shuffling a whole group to one task."""
    sorted_df = df.orderBy(*group, *order_by).withColumn("_slice", spark_partition_id())
    return add_presorted_row_numbers(sorted_df, ["_slice"], name, group).drop("_slice")


def add_presorted_row_numbers(
    df: DataFrame, slice_by: Sequence[str], name: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers within each group of an already sorted DataFrame.

    Rows with the same `group` and `slice_by` values must be contiguous within one partition, and
    `slice_by` must define the order of these slices. The window runs only over per-slice counts.
    """
    keys = [*group, *slice_by]
    indexed = materialize(
        df.withColumn("_place", monotonically_increasing_id()), "slices"
    )
    slice_sizes = indexed.groupBy(*keys).agg(
        count("*").alias("_size"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*group).orderBy(*slice_by))
    offsets = slice_sizes.select(*keys, (running_count - col("_last")).alias("_shift"))
    # Materialize the offsets so Spark knows their size and can broadcast them, avoiding a shuffle.
    joined = null_safe_join(indexed, materialize(offsets, "shifts"), keys)
    return joined.select(*df.columns, F.expr("_place + _shift").alias(name))
