"""Ecological analysis jobs: link evidence, diet metrics and sampling effort."""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from preyweb.operators import diets, effort, evidence
from preyweb.operators.interactions import (
    feeding_records,
    food_web_links,
    count_records_per_link,
    named_feeding_rows,
    orient_feeding_rows,
)
from preyweb.operators.relational import null_safe_join
from preyweb.operators.similarity import find_similar_diets
from preyweb.plans.inputs import read_export
from preyweb.plans.study import DietStudy
from preyweb.rules import FISH_STUDY
from preyweb.scratch import materialize
from preyweb.sources.schemas import PREDATOR_COLUMNS


def link_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the records, datasets, studies and years supporting each predator-prey link."""
    return evidence.summarize_links(named_feeding_rows(read_export(spark, data_dir)))


def dataset_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links and predators that are unique to each dataset."""
    return evidence.count_unique_contributions(
        named_feeding_rows(read_export(spark, data_dir))
    )


def top_prey_per_predator(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return each predator's most frequently recorded prey."""
    return diets.top_prey(count_records_per_link(read_export(spark, data_dir)), limit)


def diet_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diversity indices for how evenly each fish's prey spread over orders and classes."""
    ranks = DietStudy.from_tables(spark, data_dir).ranks
    return diets.diversity_indices(ranks.choices, ranks.winners)


def prey_group_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fish that eat each prey order and class, and those that eat it exclusively."""
    prey_groups = DietStudy.from_tables(spark, data_dir).ranks.names_eaten
    return diets.summarize_consumers(materialize(prey_groups, "names-eaten"))


def diet_overlap(
    spark: SparkSession,
    data_dir: str,
    min_prey: int = 5,
    min_jaccard: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Find all predator pairs whose diets largely overlap, making them likely competitors."""
    return find_similar_diets(
        food_web_links(read_export(spark, data_dir)), min_prey, min_jaccard
    )


def life_stage_diet_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the diet overlap between the juveniles and adults of each predator."""
    return diets.stage_overlap(
        feeding_records(read_export(spark, data_dir), "pred_stage")
    )


def breadth_by_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prey order counts by the ten-degree band of each fish's median latitude."""
    study = DietStudy.from_tables(
        spark, data_dir, replace(FISH_STUDY, ranks=("order",))
    )
    record_counts = (
        diets.with_latitude_band(orient_feeding_rows(read_export(spark, data_dir)))
        .groupBy(*PREDATOR_COLUMNS, "band")
        .agg(count_distinct("record_id").alias("n"))
    )
    is_fish = col("resolved_id").startswith(study.rules.predator_prefix)
    resolved = study.taxonomy.match(record_counts, PREDATOR_COLUMNS).filter(is_fish)
    bands = diets.median_bands(resolved, "resolved_id").toDF("pred_id", "band")
    return (
        null_safe_join(study.ranks.breadth, bands, ["pred_id"], "left")
        .groupBy("band")
        .agg(
            count("*").alias("n_fishes"),
            avg("n_ranks").alias("mean_ranks"),
            F.max("n_ranks").alias("max_ranks"),
        )
    )


def link_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative number of known prey per predator by year.

    Records with `observed_at` later than `indexed_at` have placeholder dates and are excluded.
    """
    valid_records = read_export(spark, data_dir).filter("observed_at <= indexed_at")
    return effort.prey_accumulation(feeding_records(valid_records, "observed_at"))


def rarefied_prey_richness(
    spark: SparkSession, data_dir: str, sample_size: int = 20
) -> DataFrame:
    """Compute the expected prey count in `sample_size` records, making predators comparable."""
    return effort.rarefy(
        count_records_per_link(read_export(spark, data_dir)), sample_size
    )


def richness_effort_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each predator's prey count with the count predicted from its number of records.

    A `generalism` above 1 indicates a true generalist rather than just a well-studied predator.
    """
    return effort.fit_richness(count_records_per_link(read_export(spark, data_dir)))
