"""Feeding guilds: k-means clusters of the diets' category flags."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, row_number

from preyweb.functions.categories import flag_vector
from preyweb.operators.category_stats import count_diet_patterns
from preyweb.operators.relational import null_safe_join
from preyweb.scratch import IterationCheckpoint, materialize_with_metric

_PATTERNS_PER_TASK = 100_000
_MAX_SEEDS = 20
_FIRST_STEPS = 300


class GuildClusters(NamedTuple):
    """The diets with their `guild` and `distance`, and each guild's `n_diets` and `centre`."""

    members: DataFrame
    centres: DataFrame


def find_guilds(masks: DataFrame, n_categories: int, n_guilds: int) -> GuildClusters:
    """Cluster the diets into `n_guilds` guilds, or one per distinct diet if there are fewer.

    Identical diets are deduplicated before clustering and weighted by their count.
    """
    vectors = count_diet_patterns(masks).withColumn(
        "flags", flag_vector("mask", n_categories)
    )
    patterns, n_patterns = materialize_with_metric(vectors, "patterns", "count(*)")
    if n_patterns <= n_guilds:
        assignments = patterns.withColumn(
            "guild", row_number().over(Window.orderBy("mask")) - 1
        )
    else:
        assignments = _assign_clusters(patterns, n_patterns, n_guilds)

    means_sql = ", ".join(
        f"sum(n_diets * flags[{bit}]) / sum(n_diets)" for bit in range(n_categories)
    )
    centroids = assignments.groupBy("guild").agg(
        F.sum("n_diets").alias("n_diets"), expr(f"array({means_sql})").alias("centre")
    )
    squared_diffs_sql = (
        "zip_with(flags, centre, (flag, mean) -> (flag - mean) * (flag - mean))"
    )
    distances = assignments.join(broadcast(centroids), "guild").selectExpr(
        "mask",
        "guild",
        f"aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square) AS distance",
    )
    return GuildClusters(
        null_safe_join(masks, distances, ["mask"]).drop("mask"), centroids
    )


def _assign_clusters(patterns: DataFrame, n_patterns: int, n_guilds: int) -> DataFrame:
    """Add `guild` using the first k-means seed that produces no empty cluster."""
    # Initial centroids are sampled per partition, so partitioning and row order must depend only
    # on the data.
    points = (
        patterns.repartition(1 + n_patterns // _PATTERNS_PER_TASK, "mask")
        .sortWithinPartitions("mask")
        .withColumn("features", array_to_vector("flags"))
    )
    k_means = KMeans(k=n_guilds, weightCol="n_diets", predictionCol="guild", tol=0.0)
    checkpoint = IterationCheckpoint("guilds")
    for seed in range(_MAX_SEEDS):
        clustered = (
            _fit_until_converged(k_means.setSeed(seed), points)
            .transform(points)
            .drop("features")
        )
        assignments, n_nonempty = checkpoint.save(clustered, "size(collect_set(guild))")
        if n_nonempty == n_guilds:
            return assignments
    raise RuntimeError(
        f"none of {_MAX_SEEDS} seeds fills {n_guilds} guilds; ask for fewer"
    )


def _fit_until_converged(k_means: KMeans, points: DataFrame) -> KMeansModel:
    """Fit k-means to convergence, doubling the iteration limit and refitting whenever it is hit."""
    max_iter = _FIRST_STEPS
    while (
        model := k_means.setMaxIter(max_iter).fit(points)
    ).summary.numIter == max_iter:
        max_iter *= 2
    return model
