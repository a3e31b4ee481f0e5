"""Predator diet metrics: top prey, diversity and overlap between life stages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if, desc, expr, lower

from preyweb.operators.interactions import LINK_KEY
from preyweb.operators.relational import top_n_per_group, null_safe_join, weighted_mode
from preyweb.operators.voting import (
    RANK_NAME_COLUMNS,
    RANKED_PREDATOR_COLUMNS,
    RANKED_PREY_COLUMNS,
)
from preyweb.sources.schemas import PREDATOR_COLUMNS

YOUNG_STAGES = ("juvenile", "larva")
ADULT_STAGE = "adult"

DEGREES_PER_BAND = 10


def top_prey(links: DataFrame, limit: int) -> DataFrame:
    """Return each predator's top `limit` prey by `n_records`, with their share of its records."""
    top_links = top_n_per_group(
        links, ["pred_name"], [desc("n_records"), "prey_name"], limit
    )
    totals = links.groupBy("pred_name").agg(F.sum("n_records").alias("n_all"))
    return top_links.join(totals, "pred_name").selectExpr(
        "pred_name", "place", "prey_name", "n_records", "n_records / n_all AS share"
    )


def diversity_indices(choices: DataFrame, vote_winners: DataFrame) -> DataFrame:
    """Compute Shannon and Levins indices per predator and rank, grouping prey by top-voted name."""
    prey = choices.select(*RANKED_PREY_COLUMNS, *PREDATOR_COLUMNS).distinct()
    group_counts = (
        null_safe_join(prey, vote_winners, RANKED_PREY_COLUMNS)
        .groupBy(*RANKED_PREDATOR_COLUMNS, "rank_name")
        .agg(count("*").alias("n"))
    )
    # Express both indices as sums over counts to avoid a second pass to compute shares.
    return group_counts.groupBy(*RANKED_PREDATOR_COLUMNS).agg(
        expr("sum(n) AS n_prey"),
        expr("count(*) AS n_ranks"),
        expr("IF(count(*) = 1, 0D, ln(sum(n)) - sum(n * ln(n)) / sum(n)) AS shannon"),
        expr("pow(sum(n), 2) / sum(pow(n, 2)) AS levins"),
        weighted_mode("rank_name", "n").alias("main_rank_name"),
    )


def summarize_consumers(diets: DataFrame) -> DataFrame:
    """Compute the predator count, specialist count and mean diet breadth per prey group."""
    breadths = diets.groupBy(*RANKED_PREDATOR_COLUMNS).agg(count("*").alias("breadth"))
    rank_totals = breadths.groupBy("rank_label").agg(count("*").alias("n_all"))
    return (
        null_safe_join(diets, breadths, RANKED_PREDATOR_COLUMNS)
        .groupBy(*RANK_NAME_COLUMNS)
        .agg(
            expr("count(*) AS n_fishes"),
            expr("count_if(breadth = 1) AS n_specialists"),
            expr("avg(breadth) AS mean_breadth"),
        )
        .join(broadcast(rank_totals), "rank_label")
        .selectExpr(
            *RANK_NAME_COLUMNS,
            "n_fishes",
            "n_specialists",
            "n_fishes / n_all AS share",
            "mean_breadth",
        )
    )


def stage_overlap(records: DataFrame) -> DataFrame:
    """Compute Schoener's overlap index between each predator's young and adult diets."""
    stage = lower("pred_stage")
    stage_counts = (
        records.filter(stage.isin(*YOUNG_STAGES, ADULT_STAGE))
        .groupBy(*LINK_KEY)
        .agg(
            count_if(stage != ADULT_STAGE).alias("young"),
            count_if(stage == ADULT_STAGE).alias("adult"),
        )
    )
    totals = (
        stage_counts.groupBy("pred_name")
        .agg(F.sum("young").alias("n_young"), F.sum("adult").alias("n_adult"))
        .filter("n_young > 0 AND n_adult > 0")
    )
    return (
        null_safe_join(stage_counts, totals, ["pred_name"])
        .groupBy("pred_name", "n_young", "n_adult")
        .agg(
            expr("count_if(young > 0 AND adult > 0) AS n_shared_prey"),
            expr("least(sum(least(young / n_young, adult / n_adult)), 1D) AS overlap"),
        )
    )


def with_latitude_band(df: DataFrame) -> DataFrame:
    """Drop invalid latitudes and (0, 0) coordinates, and add the latitude `band`'s lower bound."""
    band_sql = f"int(floor(floor(latitude) / {DEGREES_PER_BAND})) * {DEGREES_PER_BAND}"
    return df.filter(
        "latitude BETWEEN -90 AND 90 AND NOT (latitude = 0 AND longitude <=> 0)"
    ).withColumn("band", expr(band_sql))


def median_bands(counts: DataFrame, key: str) -> DataFrame:
    """Return the median latitude band per `key`, given record counts `n` by band.

    The median latitude falls in the median band, so at most 19 rows are sorted per key.
    """
    band_counts = counts.groupBy(key, "band").agg(F.sum("n").alias("n"))
    window = Window.partitionBy(key)
    at_or_above_median = 2 * F.sum("n").over(window.orderBy("band")) >= F.sum("n").over(
        window
    )
    return (
        band_counts.withColumn("past_middle", at_or_above_median)
        .filter("past_middle")
        .groupBy(key)
        .agg(F.min("band").alias("band"))
    )
