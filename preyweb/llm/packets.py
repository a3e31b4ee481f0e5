"""Pack small records so that billions can be shuffled without Spark's per-row overhead.

A record consists of a few unsigned integers with fixed byte widths. All records that one batch
sends to a shard are serialized as a single binary packet. Packing does no per-packet work, so with
very many shards the cost per record approaches that of an ordinary row.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from preyweb.llm.arrays import narrowed, run_starts
from preyweb.session import get_shuffle_partitions


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map hashes to shards by equal-width range, ignoring the lower 32 bits."""
    return (hashes >> 32) * n_shards >> 32


def shard_order(hashes: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes by shard, and the shard ids in that order."""
    shards = narrowed(assign_shards(hashes, n_shards))
    order = np.argsort(shards, kind="stable")
    return order, shards[order]


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by an integer column below `n_groups`, partitioning round-robin to avoid hash skew."""
    n_partitions = min(n_groups, get_shuffle_partitions(df.sparkSession))
    return df.repartitionById(n_partitions, group_col).groupBy(group_col)


def pack(
    columns: Sequence[np.ndarray], widths: Sequence[int], bounds: np.ndarray
) -> pa.Array:
    """Serialize each segment of records as a packet, truncating values to their column's byte width."""
    fields = [
        column.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        for column, width in zip(columns, widths, strict=True)
    ]
    offsets = bounds.astype(np.int64) * sum(widths)
    records = np.concatenate(fields, axis=1)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def pack_by_shard(
    shards: np.ndarray, columns: Sequence[np.ndarray], widths: Sequence[int]
) -> pa.RecordBatch:
    """Pack records into `shard` and `packet` rows. Records must already be sorted by shard."""
    starts = run_starts(shards)
    packets = pack(columns, widths, np.append(starts, len(shards)))
    return pa.record_batch(
        {"shard": shards[starts].astype(np.int32), "packet": packets}
    )


def unpack(packets: pa.ChunkedArray, widths: Sequence[int]) -> list[np.ndarray]:
    """Deserialize packets into one array per column, preserving record order."""
    padded = pa.concat_arrays(
        [*packets.chunks, pa.array([bytes(sum(widths) + 8)], packets.type)]
    )
    data = padded.buffers()[2]
    n_records = (padded.total_values_length - 8) // sum(widths) - 1
    return [
        np.ndarray((n_records,), "<u8", data, sum(widths[:field_index]), (sum(widths),))
        & (1 << 8 * width) - 1
        for field_index, width in enumerate(widths)
    ]
