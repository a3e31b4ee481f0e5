"""Distributed Kneser-Ney training in Spark.

Training takes two passes over the corpus: one builds the vocabulary and one counts the
highest-order n-grams. Lower-order counts and context totals are derived from the next higher order.
Each table is hash-partitioned on its full key and pre-aggregated before the shuffle, so frequent
words and phrases do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from preyweb.llm.arrays import hash_rows, split_text_batches
from preyweb.llm.corpus import text_bytes, text_or_empty, workspace
from preyweb.llm.hash_arrays import ShardedHashTable
from preyweb.llm.kneser_ney import (
    DISCOUNT_UNIT,
    FIRST_WORD_ID,
    KneserNeyModel,
    model_table,
    ngram_columns,
    save_model,
    token_hashes,
)
from preyweb.llm.tallies import Records, ShardedCounts
from preyweb.scratch import resolve_output_folder, create_scratch_folder
from preyweb.sources.files import ManagedFolder, StorePath

_SLICE_BYTES = 3 << 20

# Approximate bytes of text per distinct word in a slice of prose.
_BYTES_PER_DISTINCT_WORD = 16

# Fallback for corpora that are too small or atypical to estimate discounts from.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


def train_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    records_per_shard: int = 1 << 20,
) -> KneserNeyModel:
    """Train a model on each row's full `text` and save it to an empty or scratch directory.

    A null or blank text contributes a single EOS token, and duplicate rows are each counted. A
    model trained on empty input has only the unknown word and assigns probability 1 to every text.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of 2 or more")
    spark = docs.sparkSession
    model_path = StorePath(spark, resolve_output_folder(spark, folder))
    model_path.make_empty_folder()
    with workspace(spark):
        model = _Trainer(docs, model_path.qualified(), records_per_shard).run(order)
    save_model(spark, model)
    return model


def estimate_discounts(histogram: Sequence[int]) -> list[int]:
    """Estimate fixed-point discounts for counts 0, 1, 2 and 3+ from counts-of-counts n1 to n4."""
    discounts = _DEFAULT_DISCOUNTS
    if all(histogram[:4]):
        ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
        estimates = [
            k - (k + 1) * ratio * histogram[k] / histogram[k - 1] for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > DISCOUNT_UNIT else discounts
    return [0, *(round(discount / DISCOUNT_UNIT) for discount in discounts)]


class _Trainer:
    """Coordinates one training run. Functions sent to executors are built outside this class."""

    def __init__(self, docs: DataFrame, folder: str, records_per_shard: int):
        self._spark = docs.sparkSession
        self._texts = docs.select(text_or_empty().alias("text"))
        self._folder = folder
        self._records_per_shard = records_per_shard
        self._n_shards: dict[str, int] = {}
        self._scratch: dict[str, ManagedFolder] = {}

    def run(self, order: int) -> KneserNeyModel:
        n_records = text_bytes(self._texts) // _BYTES_PER_DISTINCT_WORD
        word_counts = self._new_tally("words", n_records, [8], [8])
        histogram, n_tokens = word_counts.fill(self._texts, _word_records)
        vocab_size = sum(histogram)
        self._store("words", word_counts, _make_word_id_assigner(word_counts.n_shards))

        # The largest shard determines the maximum id, and shards are nearly balanced.
        id_width = _width(FIRST_WORD_ID + 2 * vocab_size + 100 * word_counts.n_shards)
        count_width = _width(n_tokens)
        backoff_width = _width(3 * vocab_size / DISCOUNT_UNIT)
        vocabulary = model_table(self._folder, "words", word_counts.n_shards)
        ngrams = self._new_tally(
            f"grams{order}", n_tokens, [id_width] * order, [count_width]
        )
        histogram, total = ngrams.fill(self._texts, _ngram_records(vocabulary, order))
        discounts = [estimate_discounts(histogram)]

        for k in range(order, 1, -1):
            n_ngrams = sum(histogram)
            key_widths = [id_width] * (k - 1)
            shards = ngrams.shards(self._spark)
            contexts = self._new_tally(
                f"contexts{k}", n_ngrams, key_widths, [count_width, backoff_width]
            )
            contexts.fill(shards, _context_records(ngrams, discounts[0]))
            self._store(f"contexts{k}", contexts)
            lower_ngrams = self._new_tally(
                f"grams{k - 1}", n_ngrams, key_widths, [count_width]
            )
            histogram, total = lower_ngrams.fill(shards, _continuation_records(ngrams))
            discounts.insert(0, estimate_discounts(histogram))
            self._store(f"grams{k}", ngrams)
            ngrams = lower_ngrams
        self._store("grams1", ngrams)

        backoff = sum(
            n * discounts[0][min(count, 3)] for count, n in enumerate(histogram, 1)
        )
        root = [total, backoff]
        return KneserNeyModel(
            self._folder, n_tokens, vocab_size, discounts, root, self._n_shards
        )

    def _new_tally(
        self, name: str, n_records: int, key_widths: list[int], count_widths: list[int]
    ) -> ShardedCounts:
        self._n_shards[name] = n_records // self._records_per_shard + 1
        self._scratch[name] = folder = create_scratch_folder(self._spark, name)
        folder.make_folder()
        return ShardedCounts(
            folder.qualified(), self._n_shards[name], key_widths, count_widths
        )

    def _store(
        self, name: str, counts: ShardedCounts, entry_fn: Callable | None = None
    ) -> None:
        """Write `counts` to the named model table and delete their scratch directory."""
        table, entry_fn = (
            model_table(self._folder, name, counts.n_shards),
            entry_fn or _count_entries,
        )
        counts.for_each_shard(
            self._spark,
            lambda shard, records: table.write_shard(shard, *entry_fn(shard, records)),
        )
        self._scratch.pop(name).remove()


def _width(max_value: float) -> int:
    return max(1, (int(max_value).bit_length() + 7) // 8)


def _count_entries(_: int, records: Records) -> tuple[np.ndarray, Sequence[np.ndarray]]:
    return hash_rows(records.keys), records.counts


def _make_word_id_assigner(n_shards: int) -> Callable:
    """Return a function that assigns word ids round-robin across shards.

    Frequent words get the lowest ids, so packed n-grams compress well.
    """

    def assign_ids(
        shard: int, words: Records
    ) -> tuple[np.ndarray, Sequence[np.ndarray]]:
        ranks = np.argsort(np.lexsort([*words.keys, ~words.counts[0]]))
        word_ids = (FIRST_WORD_ID + ranks * n_shards + shard).astype(np.uint64)
        return hash_rows(words.keys), [word_ids, *words.counts]

    return assign_ids


def _unit_count_records(keys: Sequence[np.ndarray]) -> Records:
    return Records(keys, [np.ones_like(keys[0])])


def _word_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        yield _unit_count_records(token_hashes(batch)[:1])


def _ngram_records(vocabulary: ShardedHashTable, order: int) -> Callable:
    def generate_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            hashes, offsets = token_hashes(batch)
            token_ids, _ = vocabulary.look_up(hash_rows([hashes]), 2)
            yield _unit_count_records(ngram_columns(token_ids, offsets, order))

    return generate_records


def _context_records(ngrams: ShardedCounts, discounts: Sequence[int]) -> Callable:
    def generate_records(shard_batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for _, (key_columns, [counts]) in ngrams.read(shard_batches):
            backoff = np.array(discounts, np.uint64)[np.minimum(counts, 3)]
            yield Records(key_columns[:-1], [counts, backoff])

    return generate_records


def _continuation_records(ngrams: ShardedCounts) -> Callable:
    def generate_records(shard_batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for _, (key_columns, _) in ngrams.read(shard_batches):
            yield _unit_count_records(key_columns[1:])

    return generate_records
