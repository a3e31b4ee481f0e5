"""Salted inner joins for hot keys with high fan-out.

The cost of such a key is the product of its row counts on both sides. Spark detects skewed joins by
input size and misses this, so a hot key's left rows are split into salt buckets (slices) and its
right rows are replicated to every bucket. Null keys match each other, as in `null_safe_join`.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, struct

from preyweb.operators.relational import is_first_occurrence, null_safe_join
from preyweb.scratch import materialize_with_metric
from preyweb.session import get_shuffle_partitions

ROWS_PER_SLICE = 1000

# Keeps a salt bucket no larger than an average partition, even with a 100x fan-out.
_SLICES_PER_PARTITION = 128

# This many salt buckets per partition spread a key evenly. More would only add replication.
_MAX_SPREAD = 2

# Track one hot key per partition, so any other key has fewer rows than an average partition.
_MIN_HOT_KEYS, _MAX_HOT_KEYS = 64, 60_000
_COUNTERS_PER_HOT_KEY = 16


class SaltedTable:
    """A materialized table for repeated salted joins on `keys`.

    Hot keys are detected by a bounded-size sketch computed while the table is written, so no extra
    scan is needed. The sketch affects only join performance, never the result.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], label: str):
        self._keys = keys
        key_hash = f"xxhash64({', '.join(keys)})"
        n_partitions = get_shuffle_partitions(rows.sparkSession)
        n_hot_keys = min(max(n_partitions, _MIN_HOT_KEYS), _MAX_HOT_KEYS)
        sketch = f"approx_top_k({key_hash}, {n_hot_keys}, {n_hot_keys * _COUNTERS_PER_HOT_KEY})"
        self.rows, (n_rows, hot_keys) = materialize_with_metric(
            rows, label, f"struct(count(*), {sketch})"
        )

        # Round bucket counts up to powers of two, so each row needs only a few set lookups.
        rows_per_bucket = max(
            ROWS_PER_SLICE, n_rows / n_partitions / _SLICES_PER_PARTITION
        )
        keys_by_bucket_count = defaultdict(list)
        for key, count in hot_keys:
            if count > rows_per_bucket:
                n_buckets = 2 ** math.ceil(math.log2(count / rows_per_bucket))
                keys_by_bucket_count[min(n_buckets, _MAX_SPREAD * n_partitions)].append(
                    f"{key}L"
                )
        cases = [
            f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in keys_by_bucket_count.items()
        ]
        self._n_slices = f"CASE {' '.join(cases)} END" if cases else None

    def join(self, right: DataFrame, only: Column | None = None) -> DataFrame:
        """Join the table, optionally filtered by the `only` predicate, with `right`."""
        left = self.rows if only is None else self.rows.filter(only)
        if self._n_slices is None:
            return null_safe_join(left, right, self._keys)
        left, right = (
            side.withColumn("_slices", expr(self._n_slices)) for side in (left, right)
        )
        return _join_slices(left, right, self._keys)

    def join_distinct(self, right: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join the table's keys and `columns` with `right` and return the distinct rows.

        Each side is deduplicated in the shuffle and sort that the join already needs, so a task
        buffers it only once. The join output is then already distinct and is never shuffled.
        """
        left, right = self._dealt_with(right, columns)
        return _join_prepartitioned(
            _deduplicate_by_sort(left), _deduplicate_by_sort(right)
        )

    def join_summed(
        self, right: DataFrame, columns: Sequence[str], count_column: str
    ) -> DataFrame:
        """Sum `count_column` by the table's keys and `columns`, then join with `right`.

        The aggregation reuses the join's shuffle.
        """
        left, right = self._dealt_with(right, columns, carried=[count_column])
        total = (
            F.sum(count_column)
            .cast(self.rows.schema[count_column].dataType)
            .alias(count_column)
        )
        return _join_prepartitioned(left.groupBy("_key", *columns).agg(total), right)

    def _dealt_with(
        self, right: DataFrame, columns: Sequence[str], carried: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Co-partition both sides by `_key`, a struct of the join keys and a salt.

        Left rows with the same keys and `columns` get the same salt.
        """
        n_buckets = expr(self._n_slices or "1")
        sides = (self.rows.select(*self._keys, *columns, *carried), right)
        salted = _add_salt(
            *(side.withColumn("_slices", n_buckets) for side in sides), carried
        )
        key_columns = [*self._keys, "_salt"]
        # Nulls inside a struct compare equal in both joins and aggregations. Both sides need
        # exactly the same key type, or the join would cast one of them and shuffle it again.
        join_key = struct(*key_columns).cast(
            salted[0].select(*key_columns).schema.toNullable()
        )
        return [
            side.withColumn("_key", join_key).drop(*key_columns).repartition("_key")
            for side in salted
        ]


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Run a salted join, counting the left keys first so any number of hot keys can be salted."""
    max_buckets = _MAX_SPREAD * get_shuffle_partitions(left.sparkSession)
    hot_keys = (
        left.groupBy(*keys)
        .agg(
            expr(
                f"int(least(ceil(count(*) / {rows_per_bucket}), {max_buckets})) AS _slices"
            )
        )
        .filter("_slices > 1")
    )
    left, right = (
        null_safe_join(side, hot_keys, keys, "left") for side in (left, right)
    )
    return _join_slices(left, right, keys)


def _join_slices(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Salt and join both sides. Each needs `_slices`, its key's bucket count (null means one)."""
    return null_safe_join(*_add_salt(left, right), [*keys, "_salt"]).drop("_salt")


def _deduplicate_by_sort(partitioned: DataFrame) -> DataFrame:
    """Deduplicate rows using a sort that starts with `_key`, so the join can reuse it."""
    is_first = is_first_occurrence(["_key", *partitioned.drop("_key").columns])
    return (
        partitioned.withColumn("_is_first", is_first)
        .filter("_is_first")
        .drop("_is_first")
    )


def _join_prepartitioned(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.join(right, "_key").select("_key.*", "*").drop("_key", "_salt")


def _add_salt(
    left: DataFrame, right: DataFrame, exclude_from_hash: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Replace `_slices` with `_salt`: hash left rows to one bucket, replicate right rows to all."""
    n_buckets = expr("coalesce(_slices, 1)")
    salted = left.withColumn(
        "_salt", pmod(F.hash(*left.drop(*exclude_from_hash).columns), n_buckets)
    )
    replicated = right.withColumn("_salt", explode(sequence(lit(0), n_buckets - 1)))
    return salted.drop("_slices"), replicated.drop("_slices")
