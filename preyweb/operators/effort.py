"""Prey richness metrics that account for sampling effort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, ln

from preyweb.functions.dates import utc_year
from preyweb.operators.interactions import LINK_KEY
from preyweb.operators.relational import null_safe_join
from preyweb.scratch import materialize


def prey_accumulation(records: DataFrame) -> DataFrame:
    """Count records, new prey and cumulative prey per predator and year of `observed_at`."""
    link_years = records.select(
        *LINK_KEY, utc_year("observed_at").alias("observed_year")
    )
    first_seen = link_years.groupBy(*LINK_KEY).agg(F.min("observed_year"))
    yearly_counts = (
        link_years.withColumn("is_new", lit(False))
        .union(first_seen.withColumn("is_new", lit(True)))
        .groupBy("pred_name", "observed_year")
        .agg(
            expr("count_if(NOT is_new) AS n_records"),
            expr("count_if(is_new) AS n_new_prey"),
        )
    )
    year_window = Window.partitionBy("pred_name").orderBy("observed_year")
    return yearly_counts.withColumn(
        "n_known_prey", F.sum("n_new_prey").over(year_window)
    )


def rarefy(links: DataFrame, sample_size: int) -> DataFrame:
    """Compute the expected prey count in `sample_size` of a predator's records (Hurlbert 1971).

    Prey with the same record count are equally likely to be sampled, so they are grouped together.
    """
    abundances = links.groupBy("pred_name", col("n_records").alias("n")).agg(
        count("*").alias("n_alike")
    )
    totals = (
        abundances.groupBy("pred_name")
        .agg(expr("sum(n * n_alike) AS n_records"), expr("sum(n_alike) AS n_prey"))
        .filter(f"n_records >= {sample_size}")
    )
    log_miss_prob = " + ".join(
        f"log1p(-n / (n_records - {draw}))" for draw in range(sample_size)
    )
    inclusion_prob = f"IF(n_records - n < {sample_size}, 1D, -expm1({log_miss_prob}))"
    return (
        null_safe_join(abundances, totals, ["pred_name"])
        .groupBy("pred_name", "n_records", "n_prey")
        .agg(
            expr(
                f"least(sum(n_alike * {inclusion_prob}), {sample_size}D) AS expected_prey"
            )
        )
    )


def fit_richness(links: DataFrame) -> DataFrame:
    """Fit prey richness as a power law of record count and compare each predator with the fit."""
    predator_counts = materialize(
        links.groupBy("pred_name").agg(
            F.sum("n_records").alias("n_records"), count("*").alias("n_prey")
        ),
        "effort",
    )
    fit = predator_counts.selectExpr(
        "IF(min(n_records) < max(n_records), regr_slope(ln(n_prey), ln(n_records)), 0D) AS slope",
        "coalesce(avg(ln(n_records)), 0D) AS mean_effort",
        "coalesce(avg(ln(n_prey)), 0D) AS mean_richness",
    ).first()
    expected = exp(fit.mean_richness + fit.slope * (ln("n_records") - fit.mean_effort))
    return predator_counts.withColumns(
        {"slope": lit(fit.slope), "expected_prey": expected}
    ).withColumn("generalism", expr("n_prey / expected_prey"))
