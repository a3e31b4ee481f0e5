"""Shared DataFrame helpers for corpus operators: word splitting, row keys and scratch space."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    unhex,
)

from preyweb.scratch import scratch_scope
from preyweb.session import SHUFFLE_CLEANUP_CONF, changed_settings

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Per-row overhead excluding the text, so inputs with many empty rows are still partitioned.
_ROW_BYTES = 16


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def words_of(text: Column) -> Column:
    """Return all matches of `WORD`. Splitting on a space is much faster than regex extraction."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def digest(*values: Column | str) -> Column:
    """Compute a 16-byte hash of the values, treating null as a distinct value."""
    columns = (col(value) if isinstance(value, str) else value for value in values)
    hashes = (
        coalesce(sha2(column.cast("string"), 256), lit("-")) for column in columns
    )
    return unhex(substring(sha2(concat(*hashes), 256), 1, 32))


def doc_key() -> Column:
    """Build the join key that matches results to documents, even with null or duplicate ids."""
    return digest(col("doc_id").cast("long"), text_or_empty()).alias("doc_key")


def keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select the key and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(key, struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `doc_key` is not in `excluded`."""
    keyed_docs = keyed_rows(docs, doc_key())
    return keyed_docs.join(excluded.select("doc_key"), "doc_key", "left_anti").select(
        "row.*"
    )


def text_bytes(docs: DataFrame) -> int:
    """Return total text bytes plus per-row overhead, which operators use to size partitions."""
    return docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 0


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose class may not be importable on the executors."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Manage cleanup for steps whose intermediate data is as large as the corpus.

    Shuffle files are deleted once the downstream table is written, and scratch tables on exit.
    The result directory must therefore be allocated before entering this context.
    """
    with scratch_scope(spark), changed_settings(spark, SHUFFLE_CLEANUP_CONF):
        yield
