"""Encode texts as token ids using a tokenizer from the `tokenizers` library."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from preyweb.llm.arrays import (
    segment_offsets,
    factorize,
    representative_indices,
    concat_ranges,
    segment_sums,
)
from preyweb.llm.words import split_words

_SLOT_BITS = 22
_MAX_CACHED_IDS = 1 << 24
_CACHE_ENTRY = np.dtype([("hash", "u8"), ("start", "u4"), ("count", "u4")])
_WORDS_PER_CALL = 200
_WORD_SEPARATOR = b" \x01 "
_PLAIN_WORDS = "word then, last. \N{GOTHIC LETTER AHSA}".encode().split()


class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts and the token count per text."""
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        counts = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts


class WordEncoder(TextEncoder):
    """Produces the same ids as `TextEncoder` several times faster, for tokenizers that drop whitespace.

    Such tokenizers encode each word independently, and nearly all words are repeats. A fixed-size
    cache maps word hashes to token ids, so only cache misses are tokenized.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        sample = b" Two  words,\tit's.\r\n\x0b\x0cthen 12 3 more... a.b "
        if not np.array_equal(
            super().encode([sample])[0], super().encode(sample.split())[0]
        ):
            raise ValueError(
                f"{tokenizer_file} encodes white space, so it needs a TextEncoder"
            )
        self._divider_ids, _ = super().encode([_WORD_SEPARATOR])
        self._n_cached = _MAX_CACHED_IDS

        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or " "
        self._is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = 1
        ids, counts = super().encode(_PLAIN_WORDS)
        n_ends = segment_sums(self._is_end[ids], segment_offsets(counts))
        self._marks_ends = n_ends.tolist() == list(map(_min_word_ends, _PLAIN_WORDS))

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._n_cached >= _MAX_CACHED_IDS:
            self._start_cache()
        words = split_words(texts)
        slots = (words.hashes >> 64 - _SLOT_BITS).view(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        hashes, inverse = factorize(words.hashes[misses])
        unique_misses = misses[representative_indices(inverse, len(hashes))]
        spans = zip(
            words.starts[unique_misses].tolist(), words.ends[unique_misses].tolist()
        )
        new_entries = self._learn(
            hashes, [words.data[start:end] for start, end in spans]
        )
        self._entries[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )

        counts = entries["count"].astype(np.int64)
        ids = self._ids[concat_ranges(entries["start"], counts)]
        return ids.astype(np.uint32), segment_sums(counts, words.bounds)

    def _start_cache(self) -> None:
        self._entries = np.zeros(1 << _SLOT_BITS, _CACHE_ENTRY)
        id_dtype = np.min_scalar_type(len(self._is_end) - 1)
        self._ids, self._n_cached = np.empty(_MAX_CACHED_IDS, id_dtype), 0

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Tokenize the words, cache their token ids, and return their cache entries."""
        n_ends = np.fromiter(map(_min_word_ends, words), np.int64) * self._marks_ends
        plain_indices = np.flatnonzero(n_ends)
        other_indices = np.flatnonzero(n_ends == 0)
        words = np.array(words, object)
        encoded = [
            self._encode_plain(words[batch], n_ends[batch])
            for batch in _split_into_batches(plain_indices)
        ]
        encoded += [
            self._encode_together(words[batch])
            for batch in _split_into_batches(other_indices)
        ]
        ids, counts = map(np.concatenate, zip(*encoded))
        input_order = np.argsort(np.concatenate([plain_indices, other_indices]))

        start, self._n_cached = self._n_cached, self._n_cached + len(ids)
        if self._n_cached > len(self._ids):
            self._ids = np.resize(self._ids, self._n_cached)
        self._ids[start : self._n_cached] = ids
        columns = [
            hashes,
            start + segment_offsets(counts)[input_order],
            counts[input_order],
        ]
        return np.rec.fromarrays(columns, dtype=_CACHE_ENTRY).view(np.ndarray)

    def _encode_plain(
        self, words: np.ndarray, n_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one text and split the result at end-of-word tokens.

        `n_ends` is a lower bound for each word, so if the total matches, every word's count matches.
        """
        ids, _ = super().encode([b" ".join(words)])
        ends = np.flatnonzero(self._is_end[ids])
        if len(ends) != n_ends.sum():
            return self._encode_together(words)
        return ids, np.diff(ends[np.cumsum(n_ends) - 1], prepend=-1)

    def _encode_together(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one delimited text, which is much cheaper than encoding each separately.

        Falls back to per-word encoding in the rare case that a word contains the separator's token id.
        """
        ids, _ = super().encode([_WORD_SEPARATOR.join([*words, b""])])
        if len(self._divider_ids) == 1:
            ends = np.flatnonzero(ids == self._divider_ids)
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return super().encode(words)


def _min_word_ends(word: bytes) -> int:
    """Return 1 for an alphabetic word, 2 for one with a trailing period or comma, and 0 otherwise."""
    text = word.decode(errors="replace")
    return 1 if text.isalpha() else 2 * (text[-1] in ".," and text[:-1].isalpha())


def _split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
    return np.array_split(indices, len(indices) // _WORDS_PER_CALL + 1)
