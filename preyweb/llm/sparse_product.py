"""Multiply two blocks of a sparse binary matrix whose rows are arrays of column ids."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from preyweb.llm.arrays import segment_offsets, factorize, concat_ranges, run_starts

# Approximate number of dense multiplications that cost as much as one sparse update.
_DENSE_SPEEDUP = 500

# Chunk sizes for the dense and sparse products, to bound memory usage.
_DENSE_COLUMNS, _SPARSE_UPDATES = 2048, 1 << 21


class _Ones(NamedTuple):
    """Nonzero entries of a binary matrix in coordinate (COO) format, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray

    def within(self, column_mask: np.ndarray) -> "_Ones":
        """Select the columns in `column_mask` and reindex them from zero."""
        entry_mask = column_mask[self.columns]
        return _Ones(
            self.rows[entry_mask],
            (np.cumsum(column_mask) - 1)[self.columns[entry_mask]],
        )


def overlap_counts(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows, i.e. `left @ right.T`.

    Frequent columns, such as phrases shared by near-duplicates, use dense multiplication. Every
    other column increments only the row pairs that contain it.
    """
    uniques, columns = factorize(np.concatenate([*left, *right]))
    sides = list(
        map(_sort_by_column, (left, right), np.split(columns, [sum(map(len, left))]))
    )
    n_updates = np.multiply(
        *(np.bincount(side.columns, minlength=len(uniques)) for side in sides)
    )
    is_dense = n_updates * _DENSE_SPEEDUP > len(left) * len(right)

    counts = np.zeros((len(left), len(right)), np.int64)
    _add_dense_product(counts, *(side.within(is_dense) for side in sides))
    _add_sparse_product(
        counts, *(side.within(~is_dense & (n_updates > 0)) for side in sides)
    )
    return counts


def _sort_by_column(rows: Sequence[np.ndarray], columns: np.ndarray) -> _Ones:
    order = np.argsort(columns)
    return _Ones(
        np.repeat(np.arange(len(rows)), list(map(len, rows)))[order], columns[order]
    )


def _add_dense_product(counts: np.ndarray, left: _Ones, right: _Ones) -> None:
    def densify(matrix: _Ones, n_rows: int, start: int) -> np.ndarray:
        chunk = slice(*np.searchsorted(matrix.columns, [start, start + _DENSE_COLUMNS]))
        dense = np.zeros((n_rows, _DENSE_COLUMNS), np.float32)
        dense[matrix.rows[chunk], matrix.columns[chunk] - start] = 1
        return dense

    n_left, n_right = counts.shape
    for start in range(0, left.columns.max(initial=-1) + 1, _DENSE_COLUMNS):
        counts += (
            densify(left, n_left, start) @ densify(right, n_right, start).T
        ).astype(np.int64)


def _add_sparse_product(counts: np.ndarray, left: _Ones, right: _Ones) -> None:
    column_offsets = segment_offsets(np.bincount(right.columns))
    match_starts = column_offsets[left.columns]
    n_matches = np.diff(column_offsets)[left.columns]
    chunk_starts = run_starts(np.cumsum(n_matches) // _SPARSE_UPDATES)
    for start, end in pairwise([*chunk_starts, len(match_starts)]):
        left_rows = np.repeat(left.rows[start:end], n_matches[start:end])
        right_rows = right.rows[
            concat_ranges(match_starts[start:end], n_matches[start:end])
        ]
        np.add.at(counts.ravel(), left_rows * counts.shape[1] + right_rows, 1)
