"""NumPy and Arrow idioms for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def segment_offsets(counts: Iterable[int]) -> np.ndarray:
    """Where each of consecutive segments of these lengths begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges of `counts` numbers from `starts`, one after the other."""
    bounds = segment_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers in each segment. Segments may be empty."""
    return np.diff(segment_offsets(values)[bounds])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before them, and the first."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order of appearance, and the place of each key among them."""
    places, distinct = pd.factorize(keys)
    return distinct, places


def representative_indices(numbers: np.ndarray, n_distinct: int) -> np.ndarray:
    """For each number from `factorize`, one of the places that have it."""
    places = np.empty(n_distinct, np.int64)
    places[numbers] = np.arange(len(numbers))
    return places


def narrowed(values: np.ndarray) -> np.ndarray:
    """Non-negative integers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers: the finaliser of SplitMix64."""
    mixed = values + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One hash for each row of columns of unsigned 64-bit integers."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes + column)
    return hashes


def utf8_list(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow column, without decoding them."""
    return [text.as_buffer().to_pybytes() for text in texts]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces with at most `max_bytes` of `text`, plus one document."""
    for batch in batches:
        starts = segment_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for first, end in pairwise([*run_starts(starts // max_bytes), len(batch)]):
            yield batch.slice(first, end - first)
