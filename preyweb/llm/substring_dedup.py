"""Remove every passage that occurs more than once in a corpus, using a count-min sketch prefilter.

Most word windows are unique, so ruling them out should be cheap. In the first pass, each block of
documents emits a sparse local sketch: four-byte keys that each select one counter per row, emitted
twice if repeated within the block. The sketches are merged by addition. The merged sketch is
sharded, so it scales with the corpus and never saturates. It can only overestimate, so the second
pass can safely group just the windows with an estimate of two or more, by 96-bit fingerprint.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from preyweb.llm.arrays import (
    segment_offsets,
    run_starts,
    mix64,
    segment_sums,
    utf8_list,
)
from preyweb.llm.blocks import (
    ShardRequest,
    PartitionSizing,
    TextBlocks,
    build_capped_request,
    build_short_key_request,
)
from preyweb.llm.copies import number_copies
from preyweb.llm.corpus import select_id_and_text, text_bytes
from preyweb.llm.packets import assign_shards
from preyweb.llm.words import TokenizedTexts, hash_windows, split_words, window_starts

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text string"
)


@dataclass(frozen=True)
class CountMinConfig:
    """Count-min sketch dimensions. The defaults give a false positive rate of about 1%."""

    depth: int = 3
    counters_per_key: float = 4.0

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Build a sketch from `keys` and return each key's estimated count, capped at 2."""
        width = max(1, int(len(keys) * self.counters_per_key))
        estimates = np.full(len(keys), 2, np.uint32)
        for multiplier in mix64(np.arange(self.depth, dtype=np.uint64)) | 1:
            buckets = ((keys * multiplier >> 32) * width >> 32).view(np.int64)
            counters = np.zeros(width, np.uint32)
            np.add.at(counters, buckets, np.uint32(1))
            np.minimum(estimates, counters[buckets], out=estimates)
        return estimates


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    sketch: CountMinConfig = CountMinConfig(),
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Remove every word covered by a window that is duplicated within or across documents.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, the `removed` word ranges
    (zero-based, end-exclusive) and the remaining `text` with its whitespace preserved. All
    occurrences are removed, including the first, so no tie-breaking is needed. Matching is exact.

    Null text is treated as empty, and text shorter than a window is unchanged. Duplicate rows count
    as separate occurrences. Ids may be null or duplicated, and empty input gives an empty result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    blocks = TextBlocks(
        number_copies(select_id_and_text(docs), "doc_id"), text_bytes(docs), sizing
    )
    passes = _DedupPasses(window_words, blocks.n_shards)
    estimates = blocks.ask(passes.sketch, [4], sketch.estimate)
    duplicate_flags = blocks.ask(passes.fingerprints, [8, 4], _is_duplicate, estimates)
    return blocks.apply(passes.cut, _RESULT_SCHEMA, estimates, duplicate_flags)


@dataclass(frozen=True)
class _DedupPasses:
    """Per-block logic for each pass. Recomputing the hashes is cheaper than storing them."""

    window_words: int
    n_shards: int

    def sketch(self, docs: pa.Table) -> ShardRequest:
        _, _, hashes = self._windows(docs)
        return build_short_key_request(hashes, self.n_shards)

    def fingerprints(self, docs: pa.Table, estimates: np.ndarray) -> ShardRequest:
        return self._suspects(docs, estimates)[2]

    def cut(
        self, docs: pa.Table, estimates: np.ndarray, duplicate_flags: np.ndarray
    ) -> pa.Table:
        words, candidates, request = self._suspects(docs, estimates)
        duplicates = candidates[duplicate_flags[request.record_of] > 0]
        return _without_spans(
            docs, words, *_merge_windows(duplicates, self.window_words, words.bounds)
        )

    def _windows(self, docs: pa.Table) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        words = split_words(utf8_list(docs["text"]))
        starts, _ = window_starts(words.bounds, self.window_words)
        return words, starts, hash_windows(words.hashes, starts, self.window_words)

    def _suspects(
        self, docs: pa.Table, counts: np.ndarray
    ) -> tuple[TokenizedTexts, np.ndarray, ShardRequest]:
        words, starts, hashes = self._windows(docs)
        is_candidate = (
            counts[build_short_key_request(hashes, self.n_shards).record_of] > 1
        )
        starts = starts[is_candidate]
        hashes = hashes[is_candidate]
        checks = hash_windows(words.hashes, starts, self.window_words, seed=1)
        return (
            words,
            starts,
            build_capped_request(assign_shards(hashes, self.n_shards), hashes, checks),
        )


def _is_duplicate(hashes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    order = np.lexsort([checks, hashes])
    group_sizes = np.diff(run_starts(hashes[order], checks[order]), append=len(order))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = np.repeat(group_sizes > 1, group_sizes)
    return is_duplicate


def _merge_windows(
    starts: np.ndarray, length: int, doc_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows per document and return the span starts and ends."""
    group_ids = np.cumsum(np.diff(starts, prepend=0) > length)
    first_indices = run_starts(group_ids, np.searchsorted(doc_offsets, starts, "right"))
    return starts[first_indices], starts[np.roll(first_indices, -1) - 1] + length


def _without_spans(
    docs: pa.Table, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    span_offsets = np.searchsorted(starts, words.bounds)
    text_offsets = segment_offsets(pc.binary_length(docs["text"]).to_numpy() + 1)
    cut_points = (
        np.column_stack([words.starts[starts], words.ends[ends - 1]]).ravel().tolist()
    )
    texts = []
    for (first, last), (separator_pos, end) in zip(
        pairwise(2 * span_offsets), pairwise(text_offsets)
    ):
        boundaries = [separator_pos + 1, *cut_points[first:last], end]
        texts.append(
            b"".join(
                words.data[a:b] for a, b in zip(boundaries[0::2], boundaries[1::2])
            )
        )
    spans = pa.StructArray.from_arrays(
        [
            indices - np.repeat(words.bounds[:-1], np.diff(span_offsets))
            for indices in (starts, ends)
        ],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": segment_sums(ends - starts, span_offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )
