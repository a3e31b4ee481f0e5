"""Aggregate counts by key over a corpus, shuffling the keys as binary packets."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unhex

from preyweb.llm.array_files import read_arrays, write_arrays
from preyweb.llm.arrays import factorize, hash_rows, narrowed, representative_indices
from preyweb.llm.packets import group_round_robin, pack_by_shard, shard_order, unpack
from preyweb.session import get_shuffle_partitions


class Records(NamedTuple):
    """Parallel columns of unsigned 64-bit integers."""

    keys: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]

    def summed(self) -> tuple[np.ndarray, "Records"]:
        """Sum counts by key, returning the distinct key hashes and one record per key."""
        hashes, group_ids = factorize(hash_rows(self.keys))
        key_indices = representative_indices(group_ids, len(hashes))
        sums = np.zeros((len(self.counts), len(hashes)), np.uint64)
        for total, count in zip(sums, self.counts):
            np.add.at(total, group_ids, count)
        return hashes, Records([key[key_indices] for key in self.keys], list(sums))


@dataclass(frozen=True)
class ShardedCounts:
    """Aggregated records, hash-partitioned by key into one compressed file per shard."""

    folder: str
    n_shards: int
    key_widths: Sequence[int]
    count_widths: Sequence[int]

    def fill(
        self,
        df: DataFrame,
        to_records: Callable[[Iterable[pa.RecordBatch]], Iterable[Records]],
    ) -> tuple[list[int], int]:
        """Pre-aggregate each batch of records built from `df`, then merge and write them by shard.

        Returns a histogram of the first count column (bins 1, 2, 3, 4 and 5+) and its total.
        """
        widths = [*self.key_widths, *self.count_widths]
        n_keys = len(self.key_widths)

        def pre_aggregate(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in to_records(batches):
                hashes, (keys, counts) = records.summed()
                order, shards = shard_order(hashes, self.n_shards)
                yield pack_by_shard(
                    shards, [column[order] for column in (*keys, *counts)], widths
                )

        def merge_and_write(shard_packets: pa.Table) -> pa.Table:
            columns = unpack(shard_packets["packet"], widths)
            _, (keys, counts) = Records(columns[:n_keys], columns[n_keys:]).summed()
            arrays = {
                str(n): narrowed(column) for n, column in enumerate([*keys, *counts])
            }
            write_arrays(
                self._file(shard_packets["shard"][0].as_py()), arrays, compress=True
            )
            histogram = np.bincount(
                np.minimum(counts[0], 5).view(np.int64), minlength=6
            )
            return pa.table(
                {"figures": [[*histogram[1:].tolist(), int(counts[0].sum())]]}
            )

        packets = df.mapInArrow(pre_aggregate, "shard int, packet binary")
        empty_packets = self.shards(df.sparkSession).withColumn(
            "packet", unhex(lit(""))
        )
        shards = group_round_robin(packets.union(empty_packets), "shard", self.n_shards)
        stats = shards.applyInArrow(merge_and_write, "figures array<long>")
        *histogram, total = stats.agg(
            *(F.sum(col("figures")[n]) for n in range(6))
        ).collect()[0]
        return histogram, total

    def shards(self, spark: SparkSession) -> DataFrame:
        """Return one row per `shard`, for processing the shard files in parallel."""
        n_tasks = min(self.n_shards, get_shuffle_partitions(spark))
        return spark.range(0, self.n_shards, 1, n_tasks).selectExpr("int(id) AS shard")

    def read(
        self, shard_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, Records]]:
        """Yield the id and records of each shard listed in the given batches from `shards`."""
        n_keys = len(self.key_widths)
        for batch in shard_batches:
            for shard in batch["shard"].to_pylist():
                columns = [
                    a.astype(np.uint64) for a in read_arrays(self._file(shard)).values()
                ]
                yield shard, Records(columns[:n_keys], columns[n_keys:])

    def for_each_shard(
        self, spark: SparkSession, action: Callable[[int, Records], None]
    ) -> None:
        """Run `action` for every shard on the executors. The action must be idempotent."""

        def process_shards(
            shard_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, records in self.read(shard_batches):
                action(shard, records)
                yield pa.record_batch({"shard": [shard]})

        self.shards(spark).mapInArrow(process_shards, "shard long").write.format(
            "noop"
        ).mode("append").save()

    def _file(self, shard: int) -> str:
        return f"{self.folder}/{shard:07}.arrow"
