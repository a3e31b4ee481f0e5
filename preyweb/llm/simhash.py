"""SimHash fingerprints (Charikar 2002) and Hamming radius search (Norouzi et al. 2012)."""

from itertools import combinations, pairwise

import numpy as np

from preyweb.llm.arrays import segment_offsets, concat_ranges, mix64

_BITS = 64
_SLOT_BITS = 18


def fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each feature range. Prefix sums make overlapping ranges cheap.

    The weights are integers, so identical ranges get the same fingerprint regardless of position.
    """
    result = np.zeros(len(starts), np.uint64)
    for bit in range(_BITS):
        prefix_sums = segment_offsets(np.where(hashes >> bit & 1, weights, -weights))
        result |= (prefix_sums[ends] > prefix_sums[starts]).astype(np.uint64) << bit
    return result


class HammingIndex:
    """Index for finding all stored fingerprints of a given kind within `radius` bits of a query.

    Uses multi-index hashing: the bits are split into blocks, each with its own hash table. Two
    fingerprints within the radius differ by at most radius // n_blocks bits in at least one block,
    so probing every block with all flips of up to that many bits gives no false negatives.
    """

    def __init__(
        self, stored: np.ndarray, kinds: np.ndarray, radius: int, n_blocks: int
    ):
        self._stored = stored
        self._kinds = kinds
        self._radius = radius
        bit_offsets = [_BITS * block // n_blocks for block in range(n_blocks + 1)]
        self._tables = [
            _BlockTable(stored, kinds, low, high - low, radius // n_blocks)
            for low, high in pairwise(bit_offsets)
        ]

    def neighbours(self, queries: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Return the distinct (query index, stored fingerprint index) pairs that match."""
        matches = []
        for table in self._tables:
            query_idx, stored_idx = table.candidates(queries, kinds)
            distance = np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx])
            is_match = (distance <= self._radius) & (
                kinds[query_idx] == self._kinds[stored_idx]
            )
            matches.append(np.column_stack([query_idx, stored_idx])[is_match])
        return np.unique(np.concatenate(matches), axis=0)


class _BlockTable:
    def __init__(
        self, stored: np.ndarray, kinds: np.ndarray, low: int, width: int, radius: int
    ):
        self._low, self._width = low, width
        bit_subsets = (
            bits for n in range(radius + 1) for bits in combinations(range(width), n)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_subsets], np.uint64
        )
        self._flips = _to_slot_index(flip_masks)
        slots = self._slots(stored, kinds)
        self._entries = np.argsort(slots)
        self._counts = np.bincount(slots, minlength=1 << _SLOT_BITS).astype(np.int32)
        self._firsts = segment_offsets(self._counts).astype(np.int32)

    def candidates(
        self, queries: np.ndarray, kinds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probes = (self._slots(queries, kinds)[:, None] ^ self._flips).ravel()
        hits = np.flatnonzero(self._counts[probes] > 0)
        counts = self._counts[probes[hits]]
        entries = self._entries[concat_ranges(self._firsts[probes[hits]], counts)]
        return np.repeat(hits // len(self._flips), counts), entries

    def _slots(self, values: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        block = values >> self._low & (1 << self._width) - 1
        return _to_slot_index(block ^ mix64(kinds.astype(np.uint64)))


def _to_slot_index(values: np.ndarray) -> np.ndarray:
    return (values & (1 << _SLOT_BITS) - 1).view(np.int64)
