"""Cluster stored rows by a numeric key to enable data skipping on lookups.

Parquet stores min/max statistics for every page. A lookup pushes down a few range predicates that
cover its keys, so pages outside those ranges are never read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from preyweb.operators.relational import null_safe_join
from preyweb.scratch import materialize_with_metric

CLUSTER_KEY_COLUMN = "_spot"

_MAX_RANGES = 128

# Gaps up to the bucket width divided by this value skip too few rows to justify evaluating another
# predicate on every row.
_GAPS_PER_RANGE = 8


class Clustering:
    """Clusters rows by a hash of `columns`, or by one increasing numeric column if `by_value`."""

    def __init__(self, columns: Sequence[str], by_value: bool = False):
        self.columns = columns
        self._spot = (
            f"coalesce({columns[0]}, 0)"
            if by_value
            else f"xxhash64({', '.join(columns)})"
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the cluster key column and sort each partition by it for writing."""
        return df.withColumn(CLUSTER_KEY_COLUMN, expr(self._spot)).sortWithinPartitions(
            CLUSTER_KEY_COLUMN
        )

    def probe(self, df: DataFrame) -> "Probe":
        """Build a probe for looking up the keys in `df`. This eagerly materializes `df` once."""
        return Probe(df.withColumn(CLUSTER_KEY_COLUMN, expr(self._spot)))


class Probe:
    """Materialized lookup `rows` and up to `_MAX_RANGES` ranges covering their cluster keys."""

    def __init__(self, keyed_df: DataFrame):
        bounds_expr = f"struct(coalesce(min({CLUSTER_KEY_COLUMN}), 0), coalesce(max({CLUSTER_KEY_COLUMN}), 0))"
        materialized_df, (min_key, max_key) = materialize_with_metric(
            keyed_df, "probe", bounds_expr
        )
        bucket_width = (max_key - min_key) // (_MAX_RANGES - 1) + 1
        bucket_bounds = materialized_df.groupBy(
            expr(f"{CLUSTER_KEY_COLUMN} div {bucket_width}L")
        ).agg(F.min(CLUSTER_KEY_COLUMN), F.max(CLUSTER_KEY_COLUMN))
        ranges = _merge_ranges(
            sorted(row[1:] for row in bucket_bounds.collect()),
            bucket_width // _GAPS_PER_RANGE + 1,
        )
        self._ranges = [
            f"{CLUSTER_KEY_COLUMN} BETWEEN {start}L AND {end}L" for start, end in ranges
        ]
        self.rows = materialized_df.drop(CLUSTER_KEY_COLUMN)

    @property
    def is_empty(self) -> bool:
        return not self._ranges

    def find_in(self, clustered_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the rows of `clustered_df` that match a probe row on `join_keys`."""
        candidates = clustered_df.filter(
            _build_balanced_or(self._ranges or ["false"])
        ).drop(CLUSTER_KEY_COLUMN)
        return null_safe_join(candidates, self.rows, join_keys, "left_semi")


def _merge_ranges(
    ranges: Sequence[tuple[int, int]], max_gap: int
) -> list[tuple[int, int]]:
    """Merge sorted ranges that are at most `max_gap` apart."""
    merged: list[tuple[int, int]] = []
    for start, end in ranges:
        if merged and start - merged[-1][1] <= max_gap:
            start, _ = merged.pop()
        merged.append((start, end))
    return merged


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree, since a long chain of ORs is slow to plan."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:middle])} OR {_build_balanced_or(conditions[middle:])})"
