import os
import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from preyweb.llm import encoders
from preyweb.llm.encoders import TextEncoder, WordEncoder
from preyweb.llm.repair import compress
from preyweb.llm.token_shards import (
    TokenShard,
    checksum_token_shards,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpora import (
    documents,
    generate_text,
    add_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import collect_rows

WORD_BPE_PATH = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
BYTE_BPE_PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
DOCUMENT_ROWS = with_edge_case_rows(
    [
        *(generate_text(n % 40, 100) for n in range(60)),
        "it's a<|endoftext|>b 's c\x01",
        generate_text(70, 40_000),
    ]
)


@pytest.mark.parametrize(
    ("encoder", "file"), [(WordEncoder, WORD_BPE_PATH), (TextEncoder, BYTE_BPE_PATH)]
)
def test_shards_round_trip_token_ids_in_order(spark, tmp_path, encoder, file):
    docs_df = add_conflicting_columns(
        documents(spark, DOCUMENT_ROWS[::-1]), "part", "ids", "start"
    )
    write_token_shards(docs_df, encoder(file), 2, str(tmp_path), shard_bytes=5000)
    rows = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()

    encode = Tokenizer.from_file(file).encode
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (doc_id, *encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text in DOCUMENT_ROWS
    )
    assert [r.doc_id for r in rows] == [
        *sorted(i for i, _ in DOCUMENT_ROWS if i is not None),
        None,
        None,
    ]
    assert [r.start for r in rows] == [
        *accumulate((len(r.ids) for r in rows[:-1]), initial=0)
    ]
    assert collect_rows(checksum_token_shards(spark, str(tmp_path))) == Counter(
        (r.doc_id, r.start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4")))
        for r in rows
    )

    token_ids = [token for row in rows for token in row.ids]
    rng = random.Random(1)
    manifest = spark.read.parquet(str(tmp_path / "manifest")).collect()
    largest_shard = max(manifest, key=lambda entry: entry.n_tokens)
    assert largest_shard.n_symbols < largest_shard.n_tokens / 2
    for entry in manifest:
        shard = TokenShard(f"file:{tmp_path}/{entry.file}")
        offsets = sorted(
            [0, len(shard), len(shard), *rng.choices(range(len(shard)), k=8)]
        )
        for start, end in pairwise(offsets):
            assert (
                shard.ids(start, end).tolist()
                == token_ids[entry.start + start : entry.start + end]
            )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=80), min_size=1, max_size=5
    )
)
def test_compression_round_trips_and_respects_document_boundaries(docs):
    ids = np.concatenate(docs)
    end_offsets = np.cumsum([len(doc) for doc in docs])
    grammar, symbols = compress(ids, end_offsets, min_count=2)
    assert np.array_equal(grammar.expand(symbols), ids)
    assert set(end_offsets) <= set(np.cumsum(grammar.lengths[symbols]))


def test_repeated_tokens_and_duplicate_documents_compress_to_few_symbols():
    assert len(compress(np.full(100_001, 70_000), np.array([100_001]))[1]) < 30
    repeated_ids = np.tile(np.random.default_rng(1).permutation(5000), 6)
    assert len(compress(repeated_ids, np.arange(1, 7) * 5000)[1]) == 6


def test_small_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoders, "_SLOT_BITS", 4)
    monkeypatch.setattr(encoders, "_MAX_CACHED_IDS", 900)
    word_encoder = WordEncoder(WORD_BPE_PATH)
    text_encoder = TextEncoder(WORD_BPE_PATH)
    for texts in (
        [generate_text(seed, 60).encode(), b"", b"broken \xff byte"]
        for seed in range(20)
    ):
        assert all(
            map(np.array_equal, word_encoder.encode(texts), text_encoder.encode(texts))
        )


def test_word_encoder_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(BYTE_BPE_PATH)


def test_write_accepts_empty_table_and_rejects_existing_output(spark, tmp_path):
    args = documents(spark, []), WordEncoder(WORD_BPE_PATH), 2, str(tmp_path)
    write_token_shards(*args)
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(*args)
