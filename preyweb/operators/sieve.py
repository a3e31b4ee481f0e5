"""Pre-filter rows before a shuffle using a bounded-size Bloom filter.

The filter has false positives but no false negatives. It must be followed by an exact check, so a
saturated filter hurts performance but never changes the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from preyweb.scratch import materialize_with_metric

# Each key sets three bits in one 64-bit word. The false positive rate is 2% at three million keys.
_WORDS = 1 << 19
_BITS_PER_KEY = 3


class BloomFilter:
    """A broadcast Bloom filter over the 64-bit `key_hash` values in `rows`."""

    def __init__(self, rows: DataFrame, key_hash: Column):
        rows_by_word = rows.groupBy(_word(key_hash).alias("_word"))
        self._words = broadcast(
            rows_by_word.agg(bit_or(_bloom_mask(key_hash)).alias("_bits"))
        )

    def mark(self, rows: DataFrame, key_hash: Column, name: str) -> DataFrame:
        """Add boolean column `name`, true if `key_hash` may be in the filter. Needs no shuffle."""
        joined = rows.withColumn("_word", _word(key_hash)).join(
            self._words, "_word", "left"
        )
        is_hit = (
            col("_bits")
            .bitwiseAND(_bloom_mask(key_hash))
            .eqNullSafe(_bloom_mask(key_hash))
        )
        return joined.withColumn(name, is_hit).drop("_word", "_bits")


def drop_rare_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate a wide, materialized DataFrame with few duplicates. Triggers a Spark job.

    Only rows whose hash may match another row's are shuffled in full and compared.
    """
    row_hash = xxhash64(*rows.columns)
    dup_hashes = (
        rows.groupBy(row_hash.alias("hash")).count().filter("count > 1").select("hash")
    )
    dup_hashes, n_dup_hashes = materialize_with_metric(
        dup_hashes, "shared-hashes", "count(*)"
    )
    if not n_dup_hashes:
        return rows
    marked = BloomFilter(dup_hashes, col("hash")).mark(rows, row_hash, "_suspect")
    return (
        marked.filter("NOT _suspect")
        .union(marked.filter("_suspect").distinct())
        .drop("_suspect")
    )


def _word(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % _WORDS


def _bloom_mask(key_hash: Column) -> Column:
    mask = lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_index = shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return mask
