import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from preyweb.llm.arrays import factorize, split_text_batches
from preyweb.llm.packets import pack, unpack
from preyweb.llm.words import hash_windows, split_words, window_starts
from tests.llm.corpora import sliding_windows, words

TEXTS_STRATEGY = st.lists(st.text("ab\x00é🐟 \n\x0b\x1c", max_size=60), max_size=6)


def encode_by_first_occurrence(items: list) -> list[int]:
    codes: dict = {}
    return [codes.setdefault(item, len(codes)) for item in items]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, window_size):
    tokenized = split_words([text.encode() for text in texts])
    assert np.diff(tokenized.bounds).tolist() == [len(words(text)) for text in texts]
    starts, _ = window_starts(tokenized.bounds, window_size)
    _, codes = factorize(hash_windows(tokenized.hashes, starts, window_size))
    assert codes.tolist() == encode_by_first_occurrence(
        [
            window
            for text in texts
            for window in sliding_windows(words(text), window_size)
        ]
    )


def test_long_word_hash_depends_on_every_byte_and_chunk_order():
    variants = [b"a" * index + b"b" + b"a" * (40 - index) for index in range(41)]
    variants += [b"0" * 8 + b"1" * 8 + b"2" * 8, b"0" * 8 + b"2" * 8 + b"1" * 8]
    assert len(set(split_words(variants).hashes)) == len(variants)


def test_packets_round_trip():
    columns = [
        np.array([0, 255, 7], np.uint64),
        np.array([2**64 - 1, 0, 2**40], np.uint64),
    ]
    packets = pack(columns, [1, 8], np.array([0, 0, 2, 3]))
    assert [len(packet) for packet in packets.to_pylist()] == [0, 18, 9]
    assert np.array_equal(
        unpack(pa.chunked_array([packets[:2], packets[2:]]), [1, 8]), columns
    )


def test_batch_splitting_preserves_all_rows_intact():
    batch = pa.record_batch({"text": ["aaa", "", "bbb", "c" * 50, "d"]})
    chunks = [
        chunk["text"].to_pylist() for chunk in split_text_batches([batch, batch[:0]], 5)
    ]
    assert chunks == [["aaa", "", "bbb"], ["c" * 50], ["d"]]
