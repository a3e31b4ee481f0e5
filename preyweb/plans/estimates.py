"""Approximate jobs that accept a small, known error in exchange for bounded-size sketches."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from preyweb.functions.dates import utc_year
from preyweb.operators.banding import likely_similar_diets
from preyweb.operators.interactions import (
    LINK_KEY,
    food_web_links,
    named_feeding_rows,
    orient_feeding_rows,
)
from preyweb.plans.inputs import read_export
from preyweb.scratch import materialize
from preyweb.sources.release import Release

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_link_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct link counts by dataset, by year, by both and overall, to within 5%.

    Stores one HyperLogLog sketch per dataset and year, and derives all totals by merging them.
    """
    sketches = (
        named_feeding_rows(read_export(spark, data_dir))
        .groupBy("dataset_name", utc_year("indexed_at").alias("indexed_year"))
        .agg(hll_sketch_agg(xxhash64(*LINK_KEY), _SKETCH_BITS).alias("sketch"))
    )
    stored_sketches = Release(spark, out_dir).store("link_sketches", sketches)
    return stored_sketches.cube("dataset_name", "indexed_year").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_links")
    )


def approx_richness_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of prey count per predator by dataset, with at most 0.1% rank error."""
    richness = (
        named_feeding_rows(read_export(spark, data_dir))
        .groupBy("dataset_name", "pred_name")
        .agg(count_distinct("prey_name").alias("richness"))
    )
    probabilities = [percent / 100 for percent in percents]
    dataset_stats = richness.groupBy("dataset_name").agg(
        count("*").alias("n_predators"),
        percentile_approx("richness", probabilities, accuracy=1000).alias("quantiles"),
    )
    quantile_map = map_from_arrays(lit(list(percents)), "quantiles")
    return dataset_stats.select(
        "*", explode(quantile_map).alias("percent", "richness")
    ).select("dataset_name", "percent", "n_predators", "richness")


def approx_frequent_prey(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the heavy hitters: prey names in at least `min_share` of the export's feeding rows.

    A fixed-size Misra-Gries summary selects the candidates, and only those are counted by name.
    """
    prey = (
        orient_feeding_rows(read_export(spark, data_dir)).select("prey_name").dropna()
    )
    (candidates,) = prey.stat.freqItems(["prey_name"], support=min_share / 2).first()
    counts = prey.groupBy(
        when(col("prey_name").isin(candidates), col("prey_name"))
    ).count()
    counts = materialize(counts.toDF("prey_name", "approx_rows"), "suspects")
    total_rows = counts.agg(F.sum("approx_rows")).scalar()
    return counts.dropna().filter(col("approx_rows") / total_rows >= min_share)


def approx_similar_diets(
    spark: SparkSession,
    data_dir: str,
    min_prey: int = 10,
    min_jaccard: Fraction = Fraction(3, 10),
) -> DataFrame:
    """Find nearly all predator pairs with similar diets, at thresholds too low for an exact join.

    Uses MinHash LSH, so only diets that match in at least one band are compared. Reported
    similarities are exact, and identical diets are never missed.
    """
    links = food_web_links(read_export(spark, data_dir))
    return likely_similar_diets(links, min_prey, min_jaccard).drop("n_shared")
