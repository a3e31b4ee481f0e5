"""Approximate similarity join of diets using banded MinHash LSH (Broder 1997).

At a low threshold, the exact search must join predators on most of their prey. Here, two diets
collide only if three hash functions each select the same minimum prey for both. The collision
probability per band is the cube of their Jaccard similarity, so diets with little overlap rarely
become candidates.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from preyweb.operators.salting import join_salted
from preyweb.operators.screens import build_minhash_filter, build_wide_parity_filter
from preyweb.operators.similarity import orient_pairs_by_size, verify_candidates
from preyweb.scratch import materialize
from preyweb.session import get_shuffle_partitions

_HASHES_PER_BAND = 3

# Probability that a pair exactly at the threshold collides in no band.
_FALSE_NEGATIVE_RATE = 0.005

# Target number of band keys per task, since each task holds all of its keys in memory.
_KEYS_PER_TASK = 400_000


def likely_similar_diets(
    links: DataFrame, min_prey: int, min_jaccard: Fraction
) -> DataFrame:
    """Approximate `find_similar_diets` with high recall and no false positives.

    Identical diets are never missed.
    """
    links = materialize(links, "links")
    # Collisions between diets sharing two prey become more frequent as the food web grows, so
    # filter the candidates in the task that generates them.
    prefilter = (
        build_wide_parity_filter().passes & build_minhash_filter(min_jaccard).passes
    )
    return verify_candidates(
        find_band_collisions(links, min_jaccard, min_prey).filter(prefilter), links
    )


def find_band_collisions(
    links: DataFrame, min_jaccard: Fraction, min_prey: int = 1
) -> DataFrame:
    """Return one row, with both sketches, for each key shared by two diets of comparable size."""
    diets = _sketch_diets(links, min_jaccard, min_prey)
    # Nearly all keys are unique to one diet, so join names and sketches only to the shared keys.
    diets_per_key = count("*").over(Window.partitionBy("key"))
    shared_keys = (
        _band_keys(diets, min_jaccard)
        .withColumn("holders", diets_per_key)
        .filter("holders > 1")
    )
    keys = materialize(
        shared_keys.join(diets, "diet").drop("diet", "holders", "prey"), "band-keys"
    )
    left, right = (
        keys.selectExpr(
            "key",
            f"pred_name AS pred_{side}",
            *(f"{name} AS {name}_{side}" for name in ("n", "sketch", "parity")),
        )
        for side in "ab"
    )
    collisions = join_salted(left, right, ["key"])
    return (
        orient_pairs_by_size(collisions, min_jaccard)
        .filter("n_a >= needed")
        .drop("key")
    )


def _sketch_diets(links: DataFrame, min_jaccard: Fraction, min_prey: int) -> DataFrame:
    """Return the id, size, sketches and `prey` hashes of each diet with at least `min_prey` prey."""
    # Repartition first: a partial sketch is far larger than the few links a task has per diet.
    diets = (
        links.repartition("pred_name")
        .groupBy("pred_name")
        .agg(
            count("*").alias("n"),
            build_minhash_filter(min_jaccard).sketch.alias("sketch"),
            build_wide_parity_filter().sketch.alias("parity"),
            collect_list(xxhash64("prey_name")).alias("prey"),
        )
        .filter(f"n >= {min_prey}")
    )
    return materialize(diets.withColumn("diet", monotonically_increasing_id()), "diets")


def _band_keys(diets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return a `key` per `diet` and band, plus one key that hashes the entire diet."""
    n_bands = math.ceil(-math.log(_FALSE_NEGATIVE_RATE) / min_jaccard**_HASHES_PER_BAND)
    n_tasks = max(
        get_shuffle_partitions(diets.sparkSession),
        diets.count() * n_bands // _KEYS_PER_TASK,
    )
    # The upper 32 bits define the random ordering, and the lower 32 bits identify the prey.
    minhashes = (
        expr(
            f"min(shiftleft(xxhash64(prey, band, {hash_idx}), 32) | (prey & 4294967295))"
        )
        for hash_idx in range(_HASHES_PER_BAND)
    )
    # Skip bands where every MinHash selects the same prey, as they would pair all its predators.
    has_multiple_prey = " OR ".join(
        f"shiftleft(firsts[0] ^ firsts[{hash_idx}], 32) != 0"
        for hash_idx in range(1, _HASHES_PER_BAND)
    )
    band_keys = (
        diets.repartition(n_tasks, "diet")
        .select("diet", explode("prey").alias("prey"))
        .withColumn("band", explode(sequence(lit(1), lit(n_bands))))
        .groupBy("diet", "band")
        .agg(array(*minhashes).alias("firsts"))
        .filter(has_multiple_prey)
        .select("diet", xxhash64("firsts").alias("key"))
    )
    return band_keys.union(
        diets.selectExpr("diet", "aggregate(prey, 0L, (key, one) -> key ^ one)")
    )
