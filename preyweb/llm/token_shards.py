"""Store training token ids in grammar-compressed shard files that support random access.

Documents are range-partitioned and sorted by id, and each task splits its partition into shards.
A shard is an uncompressed, memory-mappable Arrow IPC file with these arrays:

    alphabet, left, right, lengths   Re-Pair grammar
    symbols                          compressed token ids
    landmarks                        seek index: the token offset of every 256th symbol
    doc_ids, has_id, doc_bounds      document ids, their validity mask and token offsets

The Parquet table `manifest` lists each `file` with its global `start` offset, `n_tokens`,
`n_symbols` and `n_docs`. It is written last, so its presence marks the folder as complete.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64, zeroifnull

from preyweb.llm.array_files import read_arrays, write_arrays
from preyweb.llm.arrays import segment_offsets, split_text_batches, utf8_list
from preyweb.llm.copies import number_copies
from preyweb.llm.corpus import broadcast_with_code, select_id_and_text, workspace
from preyweb.llm.encoders import TextEncoder
from preyweb.llm.repair import Grammar, compress
from preyweb.scratch import materialize
from preyweb.session import get_shuffle_partitions
from preyweb.sources.files import StorePath

_SYMBOLS_PER_SEEK_POINT = 256
_SHARD_STATS_SCHEMA = (
    "part long, file string, n_tokens long, n_symbols long, n_docs long"
)


def write_token_shards(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    folder: str,
    shard_bytes: int = 2 << 20,
) -> None:
    """Tokenize each document in full, append `eos_id`, and write the shards to an empty folder.

    Each shard covers about `shard_bytes` of text; documents are never split. Null ids sort last,
    and ties on id are broken by a hash of the text. Duplicate rows are preserved. Null text
    produces only `eos_id`, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = StorePath(spark, folder)
    target.make_empty_folder()
    # Broadcast the encoder so its cache is reused across tasks on the same worker.
    encoder_bc = broadcast_with_code(spark, encoder)
    base_path = target.qualified()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_idx, shard in enumerate(split_text_batches(batches, shard_bytes)):
            file_name = f"shard-{partition_id:07}-{shard_idx:07}.arrow"
            stats = _write_shard(
                f"{base_path}/{file_name}", shard, encoder_bc.value, eos_id
            )
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "file": file_name} | stats]
            )

    with workspace(spark):
        texts = number_copies(select_id_and_text(docs), "doc_id")
        sorted_docs = texts.orderBy(
            col("doc_id").asc_nulls_last(), xxhash64("text"), "copy"
        )
        shard_stats = materialize(
            sorted_docs.mapInArrow(write_partition, _SHARD_STATS_SCHEMA), "shards"
        )
        _with_start_offsets(shard_stats).write.parquet(f"{folder}/manifest")
    encoder_bc.destroy()


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, and token `ids`."""
    return _map_shards(
        spark, folder, lambda docs: docs, "doc_id long, start long, ids array<int>"
    )


def checksum_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all shards and return `doc_id`, `start`, `n_tokens` and `ids_crc32` per document.

    The checksum is computed over the token ids as little-endian 32-bit integers.
    """

    def compute_checksums(docs: pa.RecordBatch) -> pa.RecordBatch:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in docs["ids"]
        ]
        with_counts = docs.set_column(
            2, "n_tokens", docs["ids"].value_lengths().cast(pa.int64())
        )
        return with_counts.append_column("ids_crc32", pa.array(checksums, pa.int64()))

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return _map_shards(spark, folder, compute_checksums, schema)


class TokenShard:
    """Reader for one shard file. It needs no Spark session, so training data loaders can use it."""

    def __init__(self, path: str):
        self._arrays = read_arrays(path)
        self._grammar = Grammar(*(self._arrays[name] for name in Grammar._fields))

    def __len__(self) -> int:
        return int(self._arrays["doc_bounds"][-1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, expanding only the symbols that cover them."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(
                f"{start} to {end} is not within the shard's {len(self)} ids"
            )
        seek_points = self._arrays["landmarks"]
        first, last = np.searchsorted(seek_points, [start, end], "right") - [1, 0]
        symbols = self._arrays["symbols"][
            first * _SYMBOLS_PER_SEEK_POINT : last * _SYMBOLS_PER_SEEK_POINT
        ]
        offsets = seek_points[first] + segment_offsets(
            self._grammar.lengths.take(symbols)
        )
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, end)
        return self._grammar.expand(symbols[first:last])[
            start - offsets[first] : end - offsets[first]
        ]

    def documents(self, shard_start: int = 0) -> pa.RecordBatch:
        """Return all documents in the shard, with the same schema as `read_token_shards`."""
        offsets = self._arrays["doc_bounds"]
        return pa.record_batch(
            {
                "doc_id": pa.array(
                    self._arrays["doc_ids"], mask=self._arrays["has_id"] == 0
                ),
                "start": shard_start + offsets[:-1],
                "ids": pa.ListArray.from_arrays(
                    offsets, self.ids(0, len(self)).astype(np.int32)
                ),
            }
        )


def _map_shards(
    spark: SparkSession, folder: str, transform: Callable, schema: str
) -> DataFrame:
    base_path = StorePath(spark, folder).qualified()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield transform(
                    TokenShard(f"{base_path}/{entry['file']}").documents(entry["start"])
                )

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return manifest.repartition(get_shuffle_partitions(spark), "file").mapInArrow(
        read_partition, schema
    )


def _write_shard(
    path: str, docs: pa.RecordBatch, encoder: TextEncoder, eos_id: int
) -> dict:
    text_ids, counts = encoder.encode(utf8_list(docs["text"]))
    ids = np.insert(text_ids, np.cumsum(counts), eos_id)
    doc_offsets = segment_offsets(counts + 1)
    grammar, symbols = compress(ids, doc_offsets[1:])
    index = {
        "symbols": symbols,
        "landmarks": segment_offsets(grammar.lengths.take(symbols))[
            :-1:_SYMBOLS_PER_SEEK_POINT
        ],
        "doc_ids": docs["doc_id"].fill_null(0).to_numpy(),
        "has_id": docs["doc_id"].is_valid().cast(pa.uint8()).to_numpy(),
        "doc_bounds": doc_offsets,
    }
    write_arrays(path, grammar._asdict() | index)
    return {"n_tokens": len(ids), "n_symbols": len(symbols), "n_docs": len(docs)}


def _with_start_offsets(shard_stats: DataFrame) -> DataFrame:
    """Add each shard's global token offset. The unpartitioned window sees only one row per task."""
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = shard_stats.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    offsets = totals.select(
        "part", F.sum("n_tokens").over(preceding.orderBy("part")).alias("offset")
    )
    local_offset = F.sum("n_tokens").over(preceding.partitionBy("part").orderBy("file"))
    start = zeroifnull("offset") + zeroifnull(local_offset)
    return (
        shard_stats.join(offsets, "part")
        .withColumn("start", start)
        .drop("part", "offset")
    )
