"""Detect documents that contain a benchmark item, verbatim or lightly edited.

Each item is compared with the document windows that have the same number of shingles. A multi-index
lookup on a window's SimHash returns all items of that size within a Hamming radius, and these
candidates are verified by exact weighted shingle similarity. Windows with too few shingles from
items of that size cannot pass verification, so they are pruned before fingerprinting. Items with
fewer words than a shingle are matched exactly against windows with the same word count.

The index is broadcast, so documents are scanned without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    make_valid_utf8,
    pmod,
    regexp_replace,
    xxhash64,
)

from preyweb.llm.arrays import (
    segment_offsets,
    concat_ranges,
    run_starts,
    segment_sums,
    split_text_batches,
    utf8_list,
)
from preyweb.llm.corpus import (
    broadcast_with_code,
    doc_key,
    text_bytes,
    text_or_empty,
    exclude_documents,
)
from preyweb.llm.simhash import HammingIndex, fingerprints
from preyweb.llm.words import TokenizedTexts, hash_windows, split_words, window_starts
from preyweb.scratch import materialize

# A byte translation table replaces the common ASCII punctuation with spaces; a regex handles the rest.
_OTHER_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)

_LEAK_SCHEMA = "doc_id long, doc_key binary, item_id long, similarity double"
_SLICE_BYTES = 1 << 20
_WINDOWS_PER_LOOKUP = 256
_FILTER_BITS = 23


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and index settings for leak detection.

    Similarity is the fraction of shingle weight that a window and an item have in common. Shingles
    that occur in more items get lower weights. Verbatim copies have identical fingerprints; at a
    similarity of 0.8, the Hamming distance averages 13 bits and is at most 19 in 97% of cases.
    A benchmark larger than `max_index_bytes` is split into shards of that size. Each shard takes one
    pass over the documents and uses the weights computed from the full benchmark.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19
    n_blocks: int = 5
    max_index_bytes: int = 8 << 20


def find_leaks(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `item_id` and the best `similarity` for each document-item match.

    `items` must have `item_id` and `text` columns. Matching ignores case, punctuation and whitespace.
    A document shorter than an item is compared in full. An item with fewer words than a shingle must
    match exactly. Null texts and texts without words never match. Duplicate document rows produce
    duplicate results, ids may be null, and the result is empty if either input is empty.
    """
    text = regexp_replace(
        make_valid_utf8(text_or_empty()), _OTHER_PUNCTUATION, " "
    ).alias("text")
    texts = docs.select(col("doc_id").cast("long"), doc_key(), text)
    items = items.select(col("item_id").cast("long"), text).distinct()
    n_shards = max(1, math.ceil(text_bytes(items) / search.max_index_bytes))
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    weights = _compute_shingle_weights(items, search)
    shards = (items.filter(shard_id == n).toArrow() for n in range(n_shards))
    shard_leaks = [
        _scan_for_leaks(texts, _ItemIndex(table, weights, search)) for table in shards
    ]
    return reduce(DataFrame.union, shard_leaks)


def flag_leaks(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, sorted `item_ids` and the best `similarity` per input row."""
    leaks_per_doc = (
        find_leaks(docs, items, search)
        .groupBy("doc_key")
        .agg(
            collect_set("item_id").alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    doc_keys = docs.select(col("doc_id").cast("long"), doc_key())
    return doc_keys.join(leaks_per_doc, "doc_key", "left").selectExpr(
        "doc_id",
        "similarity IS NOT NULL AS contaminated",
        "coalesce(sort_array(item_ids), array()) AS item_ids",
        "coalesce(similarity, 0) AS similarity",
    )


def remove_leaks(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark item, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, items, search))


def _words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    return split_words(utf8_list(pc.utf8_lower(texts)), _PUNCTUATION_TO_SPACE)


def _shingle(words: TokenizedTexts, length: int) -> tuple[np.ndarray, np.ndarray]:
    starts, bounds = window_starts(words.bounds, length)
    return hash_windows(words.hashes, starts, length), bounds


def _lookup_indices(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_values`, or -1 if it is missing."""
    left, right = (
        np.searchsorted(sorted_values, values, side) for side in ("left", "right")
    )
    return np.where(right > left, left, -1)


class _ShingleWeights:
    """IDF weights. Only shared shingles are stored; all others, even unseen ones, default to `most`."""

    def __init__(self, shared_counts: pa.Table, n_items: int):
        shingles = shared_counts["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        counts = np.append(shared_counts["count"].to_numpy()[order], 1)
        self._shared = shingles[order]
        self._weights = np.ceil(16 * np.log1p(n_items / counts)).astype(np.int32)
        self.most = self._weights[-1]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        return self._weights[_lookup_indices(shingles, self._shared)]


def _compute_shingle_weights(
    items: DataFrame, search: LeakSearchConfig
) -> _ShingleWeights:
    """Compute weights from the number of items containing each shingle across the full benchmark."""

    def emit_distinct_item_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            shingles, bounds = _shingle(_words(batch["text"]), search.shingle_words)
            item_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
            shingles = shingles[np.lexsort([shingles, item_indices])].view(np.int64)
            yield pa.record_batch(
                {"shingle": shingles[run_starts(item_indices, shingles)]}
            )

    counts = (
        items.mapInArrow(emit_distinct_item_shingles, "shingle long")
        .groupBy("shingle")
        .count()
    )
    return _ShingleWeights(counts.filter("count > 1").toArrow(), items.count())


def _scan_for_leaks(texts: DataFrame, index: "_ItemIndex") -> DataFrame:
    broadcast_index = broadcast_with_code(texts.sparkSession, index)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            broadcast_index.value.leaks_in, split_text_batches(batches, _SLICE_BYTES)
        )

    try:
        return materialize(texts.mapInArrow(scan_partition, _LEAK_SCHEMA), "leaks")
    finally:
        broadcast_index.destroy()


class _ShortItems:
    """Exact-match index of the items with `length` words, each hashed as a single shingle."""

    def __init__(self, words: TokenizedTexts, length: int):
        item_indices = np.flatnonzero(np.diff(words.bounds) == length)
        shingles = hash_windows(words.hashes, words.bounds[item_indices], length)
        self._length = length
        self._items = item_indices[np.argsort(shingles)]
        self._known, self._counts = np.unique(shingles, return_counts=True)
        self._firsts = segment_offsets(self._counts)

    def found_in(self, words: TokenizedTexts) -> Iterator[tuple[int, int]]:
        """Yield the distinct (document index, item index) matches."""
        if not len(self._items):
            return
        shingles, bounds = _shingle(words, self._length)
        shingle_ids = _lookup_indices(shingles, self._known)
        hits = np.flatnonzero(shingle_ids >= 0)
        pairs = np.unique(
            (np.searchsorted(bounds, hits, "right") - 1) << 32 | shingle_ids[hits]
        )
        doc_indices = pairs >> 32
        shingle_ids = pairs & 0xFFFFFFFF
        counts = self._counts[shingle_ids]
        yield from zip(
            np.repeat(doc_indices, counts),
            self._items[concat_ranges(self._firsts[shingle_ids], counts)],
        )


class _ItemIndex:
    """Index of the items' weighted shingles and fingerprints. Item size is measured in shingles."""

    def __init__(
        self, items: pa.Table, weights: _ShingleWeights, search: LeakSearchConfig
    ):
        self._search = search
        self._item_ids = items["item_id"].combine_chunks()
        self._weights = weights
        words = _words(items["text"])
        self._shingles, self._bounds = _shingle(words, search.shingle_words)
        self._short = [
            _ShortItems(words, length) for length in range(1, search.shingle_words)
        ]
        sizes = np.diff(self._bounds)

        item_indices = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort([item_indices, sizes[item_indices], self._shingles])
        shingles = self._shingles[order]
        item_indices = item_indices[order]
        self._known = shingles[run_starts(shingles)]

        group_starts = run_starts(shingles, sizes[item_indices])
        self._use_sizes = sizes[item_indices[group_starts]]
        self._use_bounds = np.append(
            run_starts(shingles[group_starts]), len(group_starts)
        )
        self._may_be_known = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_known[self._known >> 64 - _FILTER_BITS] = True

        self._hits_needed = self._least_hits_by_size(sizes)
        item_fingerprints = self._fingerprints(
            self._shingles, self._bounds[:-1], self._bounds[1:]
        )
        self._near = HammingIndex(
            item_fingerprints, sizes, search.radius, search.n_blocks
        )

    def leaks_in(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = _words(docs["text"])
        shingles, bounds = _shingle(words, self._search.shingle_words)
        doc_indices, starts, ends, sizes = self._possible_windows(shingles, bounds)
        queries = self._fingerprints(shingles, starts, ends)
        best_scores = {
            pair: 1.0
            for short_items in self._short
            for pair in short_items.found_in(words)
        }
        for offset in range(0, len(queries), _WINDOWS_PER_LOOKUP):
            batch = slice(offset, offset + _WINDOWS_PER_LOOKUP)
            for window, item in self._near.neighbours(queries[batch], sizes[batch]) + [
                offset,
                0,
            ]:
                similarity = self._similarity(
                    shingles[starts[window] : ends[window]], item
                )
                if similarity >= best_scores.get(
                    (doc_indices[window], item), self._search.min_similarity
                ):
                    best_scores[doc_indices[window], item] = similarity
        matched_docs, matched_items = (
            np.array(list(best_scores), np.int64).reshape(-1, 2).T
        )
        return (
            docs.select(["doc_id", "doc_key"])
            .take(matched_docs)
            .append_column("item_id", self._item_ids.take(matched_items))
            .append_column("similarity", pa.array(best_scores.values(), pa.float64()))
        )

    def _least_hits_by_size(self, sizes: np.ndarray) -> np.ndarray:
        """Return a lower bound on the shingle hits needed for a match, per item size.

        A similarity of t requires t / (2 - t) of an item's weight. The bound assumes that every hit
        has the maximum weight.
        """
        min_fraction = self._search.min_similarity / (2 - self._search.min_similarity)
        item_weights = segment_sums(self._weights.of(self._shingles), self._bounds)
        min_hits = np.arange(sizes.max(initial=0) + 1)
        np.minimum.at(
            min_hits,
            sizes,
            (min_fraction * item_weights / self._weights.most).astype(np.int64),
        )
        return np.maximum(min_hits, 1)

    def _hits(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (item size, position) pairs where the shingle occurs in an item of that size."""
        positions = np.flatnonzero(self._may_be_known[shingles >> 64 - _FILTER_BITS])
        shingle_ids = _lookup_indices(shingles[positions], self._known)
        positions = positions[shingle_ids >= 0]
        shingle_ids = shingle_ids[shingle_ids >= 0]
        n_sizes = self._use_bounds[shingle_ids + 1] - self._use_bounds[shingle_ids]
        sizes = self._use_sizes[concat_ranges(self._use_bounds[shingle_ids], n_sizes)]
        order = np.argsort(sizes, kind="stable")
        return sizes[order], np.repeat(positions, n_sizes)[order]

    def _possible_windows(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Sequence[np.ndarray]:
        """Return the document index, start, end and item size of each candidate window.

        A candidate has enough hits for its item size. Each is emitted once, from its first hit.
        """
        sizes, positions = self._hits(shingles)
        doc_indices = np.searchsorted(bounds, positions, "right") - 1
        lengths = np.minimum(sizes, bounds[doc_indices + 1] - bounds[doc_indices])
        last_hit = np.arange(len(positions)) + self._hits_needed[sizes] - 1
        clipped_hit = np.minimum(last_hit, len(positions) - 1)
        has_enough_hits = (last_hit == clipped_hit) & (sizes[clipped_hit] == sizes)

        after_prev_hit = np.roll(positions, 1) + 1
        after_prev_hit[run_starts(sizes)] = 0
        min_starts = np.maximum.reduce(
            [after_prev_hit, positions[clipped_hit] - lengths + 1, bounds[doc_indices]]
        )
        max_starts = np.minimum(positions, bounds[doc_indices + 1] - lengths)
        n_windows = np.maximum(max_starts - min_starts + 1, 0) * has_enough_hits
        starts = concat_ranges(min_starts, n_windows)
        doc_indices, lengths, sizes = (
            np.repeat(values, n_windows) for values in (doc_indices, lengths, sizes)
        )
        return doc_indices, starts, starts + lengths, sizes

    def _fingerprints(self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Compute each window's SimHash, skipping shingles that no window covers."""
        n_starts, n_ends = (
            np.bincount(offsets, minlength=len(shingles) + 1)
            for offsets in (starts, ends)
        )
        covered = np.flatnonzero(np.cumsum(n_starts - n_ends))
        weights = self._weights.of(shingles[covered])
        return fingerprints(
            shingles[covered], weights, *np.searchsorted(covered, [starts, ends])
        )

    def _similarity(self, window: np.ndarray, item: int) -> float:
        combined = np.concatenate(
            [window, self._shingles[self._bounds[item] : self._bounds[item + 1]]]
        )
        shingles, inverse, total_counts = np.unique(
            combined, return_inverse=True, return_counts=True
        )
        window_counts = np.bincount(inverse[: len(window)], minlength=len(shingles))
        weights = self._weights.of(shingles)
        return (
            2
            * (weights @ np.minimum(window_counts, total_counts - window_counts))
            / (weights @ total_counts)
        )
