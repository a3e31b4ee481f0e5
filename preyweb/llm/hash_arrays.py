"""A read-only map from 64-bit hashes to integer rows, stored as sorted arrays in memory-mapped files.

Each shard is one file. Within a shard, the upper 32 bits of a hash select a bucket of about 16
entries, so only the lower 32 bits are stored; the false positive rate is about four in a billion.
Rows are dictionary-encoded with the narrowest possible integer type, so a typical n-gram takes
five bytes.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from preyweb.llm.array_files import map_arrays, write_arrays
from preyweb.llm.arrays import (
    segment_offsets,
    factorize,
    hash_rows,
    narrowed,
    representative_indices,
    run_starts,
)
from preyweb.llm.packets import assign_shards, shard_order

_ENTRIES_PER_BUCKET = 16

# Keeps a process with several tables below the OS limit on memory mappings.
_MAX_MAPPED_FILES = 4096


class ShardedHashTable:
    """Hash table backed by `<prefix>-<shard>.arrow` files. `whole_hashes` prevents false positives."""

    def __init__(self, prefix: str, n_shards: int, whole_hashes: bool = False):
        self._prefix, self._n_shards = prefix, n_shards
        self._key_type = np.uint64 if whole_hashes else np.uint32
        self._mapped: dict[int, dict[str, np.ndarray]] = {}

    def write_shard(
        self, shard: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write all entries of one shard to its file."""
        n_buckets = len(hashes) // _ENTRIES_PER_BUCKET + 1
        buckets = self._buckets(hashes, n_buckets)
        keys = hashes.astype(self._key_type)
        order = np.argsort(
            keys if self._key_type is np.uint64 else buckets << 32 | keys
        )
        distinct_rows, codes = factorize(hash_rows(columns))
        row_indices = representative_indices(codes, len(distinct_rows))
        arrays = {
            "bucket_bounds": narrowed(
                segment_offsets(np.bincount(buckets, minlength=n_buckets))
            ),
            "keys": keys[order],
            "codes": narrowed(codes)[order],
            "rows": narrowed(
                np.column_stack([column[row_indices] for column in columns]).ravel()
            ),
        }
        write_arrays(self._file(shard), arrays)

    def look_up(self, hashes: np.ndarray, n_columns: int) -> np.ndarray:
        """Return one array per column with the value for each hash, or 0 if the hash is missing."""
        distinct_hashes, inverse = factorize(hashes)
        order, shards = shard_order(distinct_hashes, self._n_shards)
        values = np.zeros((len(distinct_hashes), n_columns), np.uint64)
        for start, end in pairwise([*run_starts(shards), len(shards)]):
            arrays = self._map(int(shards[start]))
            query_indices = order[start:end]
            is_found, positions = self._search(arrays, distinct_hashes[query_indices])
            rows = arrays["rows"].reshape(-1, n_columns)
            values[query_indices[is_found]] = rows.take(
                arrays["codes"][positions[is_found]], axis=0
            )
        return values.take(inverse, axis=0).T

    def _search(
        self, arrays: dict, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search in each hash's bucket; return a found mask and positions."""
        bounds = arrays["bucket_bounds"]
        keys = arrays["keys"]
        buckets = self._buckets(hashes, len(bounds) - 1)
        query_keys = hashes.astype(self._key_type)
        low = bounds[buckets].astype(np.int64)
        high = bounds[buckets + 1].astype(np.int64) - 1
        is_nonempty = low <= high
        if not is_nonempty.any():
            return is_nonempty, low
        positions = np.minimum(low, high)
        for power in reversed(range(int((high - low).max()).bit_length())):
            probes = np.minimum(positions + (1 << power), high)
            positions += (probes - positions) * (keys[probes] <= query_keys)
        return is_nonempty & (keys[positions] == query_keys), positions

    def _buckets(self, hashes: np.ndarray, n_buckets: int) -> np.ndarray:
        within_shard = (hashes >> 32) * self._n_shards << 32
        return assign_shards(within_shard, n_buckets).view(np.int64)

    def _map(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self._mapped:
            if len(self._mapped) == _MAX_MAPPED_FILES:
                self._mapped.popitem()
            self._mapped[shard] = map_arrays(self._file(shard))
        return self._mapped[shard]

    def _file(self, shard: int) -> str:
        return f"{self._prefix}-{shard:07}.arrow"
