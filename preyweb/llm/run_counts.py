"""Find token n-grams that occur on many distinct pages of a host, for hosts of any size.

Within a host, an n-gram is identified by a 48-bit fingerprint. Most n-grams occur on a single page,
and their fingerprints would be larger than the pages themselves. The first pass therefore counts
hash buckets, which costs a few bits per n-gram. A bucket's page count is an upper bound for its
n-grams, so the second pass only needs to count the fingerprints in frequent buckets.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from preyweb.llm.arrays import run_starts
from preyweb.llm.corpus import workspace
from preyweb.llm.words import hash_windows, window_starts
from preyweb.operators.relational import null_safe_join
from preyweb.scratch import materialize, create_scratch_folder, write_table

COHORT_KEY = ("host", "cohort")

_RUN_BYTES = 6
_SHARD_RUNS = 2 << 20

# Target ratio of the frequency threshold to the average bucket load.
_HEADROOM = 32

_LONG = pa.int64()
_SENDER_FIELDS = {"host": pa.string(), "min_pages": _LONG, "owner": _LONG}
_PACKET_SCHEMA = pa.schema(
    _SENDER_FIELDS | {"shard": _LONG, "n_buckets": _LONG, "packet": pa.binary()}
)
_COUNT_SCHEMA = pa.schema(
    _SENDER_FIELDS | {"runs": pa.list_(_LONG), "counts": pa.list_(_LONG)}
)

Tokenizer = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def fingerprint_ngrams(
    tokens: np.ndarray, page_offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return fingerprints, start positions and per-page offsets of the n-grams within each page."""
    starts, offsets = window_starts(page_offsets, ngram_size)
    fingerprints = hash_windows(tokens, starts, ngram_size) >> 64 - 8 * _RUN_BYTES
    return fingerprints.view(np.int64), starts, offsets


def assign_variants_to_cohorts(pages: DataFrame, min_share: float) -> DataFrame:
    """Return the `variants` assigned to each `host` and `cohort`, with host-level statistics.

    Identical pages share a `variant` and `n_tokens`, and are counted by only one cohort. Variants
    with the same `owner` count as one page in `host_pages`. An n-gram is frequent if it occurs on
    at least `min_pages` of those pages.
    """
    spark = pages.sparkSession
    folder = create_scratch_folder(spark, "rosters")
    with workspace(spark):
        variants = pages.groupBy("host", "owner", "variant", "n_tokens")
        variants = materialize(
            variants.agg(F.min("cohort").alias("cohort")), "variants"
        )
        owner_stats = variants.groupBy("host", "owner").agg(
            expr("min(cohort) != max(cohort) AS is_split"),
            count("*").alias("n_variants"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        min_pages = greatest(lit(2), ceil(min_share * count("*")))
        # A few owners with many variants could saturate the buckets, so scale by the variant count.
        n_buckets = _HEADROOM * avg("n_variants") * (F.sum("n_tokens") + 1) / min_pages
        n_buckets = least(n_buckets, lit(1 << 8 * _RUN_BYTES))
        n_shards = ceil((F.sum("n_tokens") + 1) / _SHARD_RUNS)
        host_stats = owner_stats.groupBy("host").agg(
            count("*").alias("host_pages"),
            min_pages.alias("min_pages"),
            n_shards.alias("n_shards"),
            ceil(n_buckets / n_shards).alias("shard_width"),
        )
        split_owners = owner_stats.where("is_split").select("host", "owner", "is_split")
        assignments = (
            null_safe_join(variants, split_owners, ["host", "owner"], "left")
            .groupBy(*COHORT_KEY)
            .agg(collect_list(struct("variant", "is_split")).alias("variants"))
        )
        return write_table(null_safe_join(assignments, host_stats, ["host"]), folder)


def count_frequent_ngrams(
    pages: DataFrame, assignments: DataFrame, tokenize: Tokenizer, ngram_size: int
) -> DataFrame:
    """Return `host`, `run` and `n_pages` for n-grams with at least `min_pages` owners in a host.

    `tokenize` takes a subset of a cohort's pages and returns their tokens and per-page offsets.
    """

    def count_buckets(cohort: pa.Table, assignment: pa.Table) -> pa.Table:
        packets = [
            (host["host"], host["min_pages"], owner, *packet)
            for host in assignment.to_pylist()
            for owner, ngrams in _ngrams_by_owner(
                cohort, host["variants"], tokenize, ngram_size
            )
            for packet in _pack_buckets(_buckets(ngrams, host), host["shard_width"])
        ]
        return _table(packets, _PACKET_SCHEMA)

    def count_ngrams(cohort: pa.Table, assignment: pa.Table) -> pa.Table:
        rows = []
        for host, frequent in zip(
            assignment.drop_columns("busy").to_pylist(), assignment["busy"]
        ):
            frequent = np.sort(frequent.values.to_numpy())
            for owner, ngrams in _ngrams_by_owner(
                cohort, host["variants"], tokenize, ngram_size
            ):
                buckets = _buckets(ngrams, host)
                is_candidate = (
                    frequent.take(np.searchsorted(frequent, buckets), mode="clip")
                    == buckets
                )
                value_counts = np.unique(ngrams[is_candidate], return_counts=True)
                rows.append((host["host"], host["min_pages"], owner, *value_counts))
        return _table(rows, _COUNT_SCHEMA)

    cohorts = pages.groupBy(*COHORT_KEY)
    frequent_buckets = (
        cohorts.cogroup(assignments.groupBy(*COHORT_KEY))
        .applyInArrow(count_buckets, from_arrow_schema(_PACKET_SCHEMA))
        .groupBy("host", "shard")
        .applyInArrow(_frequent_buckets, "host string, bucket long")
        .groupBy("host")
        .agg(collect_list("bucket").alias("busy"))
    )
    return (
        cohorts.cogroup(
            null_safe_join(assignments, frequent_buckets, ["host"]).groupBy(*COHORT_KEY)
        )
        .applyInArrow(count_ngrams, from_arrow_schema(_COUNT_SCHEMA))
        .selectExpr(
            "host", "min_pages", "owner", "inline(arrays_zip(runs, counts)) AS (run, n)"
        )
        .groupBy("host", "min_pages", "run", "owner")
        .agg(expr("IF(owner IS NULL, sum(n), 1) AS n"))
        .groupBy("host", "min_pages", "run")
        .agg(F.sum("n").alias("n_pages"))
        .where("n_pages >= min_pages")
        .drop("min_pages")
    )


def _ngrams_by_owner(
    cohort: pa.Table, variants: list[dict], tokenize: Tokenizer, ngram_size: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each owner's distinct n-grams. Owners confined to this cohort are grouped under None."""
    variant_ids = pa.array([variant["variant"] for variant in variants], pa.int64())
    pages = cohort.take(pc.index_in(variant_ids, cohort["variant"]))
    ngrams, _, offsets = fingerprint_ngrams(*tokenize(pages), ngram_size)
    by_owner = defaultdict(list)
    groups = defaultdict(list)
    for owner, variant, (start, end) in zip(
        pages["owner"].to_pylist(), variants, pairwise(offsets)
    ):
        by_owner[owner, variant["is_split"]].append(ngrams[start:end])
    for (owner, is_split), page_ngrams in by_owner.items():
        groups[owner if is_split else None].append(_union(page_ngrams))
    return ((owner, np.concatenate(group)) for owner, group in groups.items())


def _buckets(runs: np.ndarray, host: dict) -> np.ndarray:
    return runs % (host["n_shards"] * host["shard_width"])


def _pack_buckets(
    buckets: np.ndarray, shard_width: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield each shard's id, distinct bucket count, and compressed buckets with their counts.

    Delta-encoded bucket ids are small integers, which compress well after a byte shuffle.
    """
    buckets, counts = np.unique(buckets, return_counts=True)
    shards = buckets // shard_width
    for start, end in pairwise([*run_starts(shards), len(shards)]):
        values = np.array(
            [np.diff(buckets[start:end], prepend=0), counts[start:end]], "<i8"
        )
        byte_planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
        yield shards[start], end - start, pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack_buckets(packet: bytes, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(pa.decompress(packet, 16 * n_buckets, "zstd"), np.uint8)
    deltas, counts = byte_planes.reshape(8, -1).T.copy().view("<i8").reshape(2, -1)
    return np.cumsum(deltas), counts


def _frequent_buckets(shard: pa.Table) -> pa.Table:
    """Return buckets that reach `min_pages`. An owner spanning cohorts counts once per bucket."""
    partial_counts, by_owner = [], defaultdict(list)
    for row in shard.select(["owner", "n_buckets", "packet"]).to_pylist():
        buckets, counts = _unpack_buckets(row["packet"], row["n_buckets"])
        if row["owner"] is None:
            partial_counts.append((buckets, counts))
        else:
            by_owner[row["owner"]].append(buckets)
    partial_counts += [
        (buckets, np.ones_like(buckets)) for buckets in map(_union, by_owner.values())
    ]
    buckets, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(buckets, kind="stable")
    group_starts = run_starts(buckets[order])
    is_frequent = (
        np.add.reduceat(counts[order], group_starts) >= shard["min_pages"][0].as_py()
    )
    frequent = buckets[order[group_starts[is_frequent]]]
    return pa.table(
        {"host": pa.repeat(shard["host"][0], len(frequent)), "bucket": frequent}
    )


def _union(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return values[run_starts(values)]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
