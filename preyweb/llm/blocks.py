"""Sharded lookup of corpus-wide n-gram statistics for blocks of documents.

Documents are partitioned into blocks and n-gram hashes into shards, both of bounded size. Each
block sends its n-grams to their shards. A shard receives requests from all blocks and returns one
small integer per n-gram in request order, so requests need no positions or document ids. Nothing is
broadcast or collected, and every step is a pure function of its group, so Spark can retry it.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from preyweb.llm.arrays import segment_offsets
from preyweb.llm.packets import (
    group_round_robin,
    pack,
    pack_by_shard,
    assign_shards,
    unpack,
)

_PACKET_SCHEMA = "shard int, packet binary, block int"


@dataclass(frozen=True)
class PartitionSizing:
    """Target text bytes per block and per shard. Bounds task memory without affecting results."""

    block_bytes: int = 4 << 20
    shard_bytes: int = 12 << 20


class ShardRequest(NamedTuple):
    """A block's outgoing records, sorted by shard, and the record index of each of its n-grams."""

    shards: np.ndarray
    columns: Sequence[np.ndarray]
    record_of: np.ndarray


def build_capped_request(shards: np.ndarray, *keys: np.ndarray) -> ShardRequest:
    """Build a request that sends each key at most twice, however often the block repeats it.

    Sorting by the first key column must also sort the records by shard.
    """
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    sorted_keys = [key[order] for key in keys]
    is_sent = np.ones(len(order), bool)
    is_sent[2:] = np.logical_or.reduce([key[2:] != key[:-2] for key in sorted_keys])
    record_indices = np.empty_like(order)
    record_indices[order] = np.cumsum(is_sent) - 1
    return ShardRequest(
        shards[order[is_sent]], [key[is_sent] for key in sorted_keys], record_indices
    )


def build_short_key_request(hashes: np.ndarray, n_shards: int) -> ShardRequest:
    """Build a request with hashes truncated to four bytes. Collisions inflate n-gram counts."""
    shards = assign_shards(hashes, n_shards)
    return build_capped_request(shards, shards << 32 | hashes & 0xFFFFFFFF)


class TextBlocks:
    """Rows with a `text` column, hash-partitioned into blocks.

    All steps of a query reuse a single shuffle of these rows.
    """

    def __init__(self, docs: DataFrame, n_bytes: int, sizing: PartitionSizing):
        self._n_blocks = max(1, math.ceil(n_bytes / sizing.block_bytes))
        self.n_shards = max(1, math.ceil(n_bytes / sizing.shard_bytes))
        block_id = pmod(xxhash64(*docs.columns), lit(self._n_blocks))
        self._docs = docs.withColumn("block", block_id.cast("int"))

    def ask(
        self,
        request_fn: Callable[..., ShardRequest],
        widths: Sequence[int],
        response_fn: Callable[..., np.ndarray],
        *prior_responses: DataFrame,
    ) -> DataFrame:
        """Send each block's request to the shards and return the responses for `apply`.

        `request_fn` is called like `block_fn` in `apply`, and its records must not depend on row
        order. `response_fn` maps the columns of a shard's records to one byte per record.
        """

        def pack_requests(docs: pa.Table, *responses: np.ndarray) -> pa.Table:
            shards, columns, _ = request_fn(docs, *responses)
            packets = pa.table(pack_by_shard(shards, columns, widths))
            return packets.append_column(
                "block", pa.repeat(docs["block"][0], len(packets))
            )

        def handle_requests(received: pa.Table) -> pa.Table:
            n_records = pc.binary_length(received["packet"]).to_numpy() // sum(widths)
            values = response_fn(*unpack(received["packet"], widths))
            return received.set_column(
                1, "packet", pack([values], [1], segment_offsets(n_records))
            )

        requests = self.apply(pack_requests, _PACKET_SCHEMA, *prior_responses)
        return group_round_robin(requests, "shard", self.n_shards).applyInArrow(
            handle_requests, _PACKET_SCHEMA
        )

    def apply(
        self, block_fn: Callable[..., pa.Table], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Call `block_fn` with each block's rows and one response array per prior request."""
        blocks = group_round_robin(self._docs, "block", self._n_blocks)
        n_requests = len(responses)
        if not responses:
            return blocks.applyInArrow(lambda docs: block_fn(docs), schema)

        def apply_with_responses(docs: pa.Table, received: pa.Table) -> pa.Table:
            received = received.sort_by("shard")
            packets = (
                received.filter(pc.field("question") == n) for n in range(n_requests)
            )
            return block_fn(
                docs, *(unpack(table["packet"], [1])[0] for table in packets)
            )

        tagged_responses = [
            df.select(
                "shard", "packet", col("block").alias("to"), lit(n).alias("question")
            )
            for n, df in enumerate(responses)
        ]
        responses_by_block = group_round_robin(
            reduce(DataFrame.union, tagged_responses), "to", self._n_blocks
        )
        return blocks.cogroup(responses_by_block).applyInArrow(
            apply_with_responses, schema
        )
