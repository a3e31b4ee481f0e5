"""Vectorized tokenization of text batches into arrays of 64-bit word hashes."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from preyweb.llm.arrays import segment_offsets, concat_ranges, mix64

ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Word i is `data[starts[i]:ends[i]]`. Text j spans word indices `bounds[j]:bounds[j + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: Sequence[bytes], translation: bytes | None = None
) -> TokenizedTexts:
    """Split UTF-8 texts on ASCII whitespace, after applying an optional byte translation table.

    Each text in `data` is preceded by a single space.
    """
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation)
    codes = np.frombuffer(data, np.uint8)
    in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    offsets = np.searchsorted(
        starts, segment_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(
        data, starts, ends, _hash_spans(data, starts, ends - starts), offsets
    )


def window_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and per-text offsets of the sliding windows within each text."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return concat_ranges(offsets[:-1], counts), segment_offsets(counts)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Hash the window of `length` words at each start. Each pass doubles the words covered."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        multiplier = mix64(np.array([seed << 32 | covered], np.uint64)) | 1
        hashes = (hashes[:-step] ^ hashes[:-step] >> 29) * multiplier + hashes[step:]
        covered += step
    return mix64(hashes[starts])


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span in eight-byte chunks. Most words fit in a single chunk."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

    def hash_chunk(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        content = uint64_view[positions] & _BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(mix64(content) + bytes_left.view(np.uint64))

    hashes = hash_chunk(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) >> 3
    word_idx = np.repeat(long_idx, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(long_idx), n_extra)
    np.add.at(
        hashes,
        word_idx,
        hash_chunk(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return hashes
