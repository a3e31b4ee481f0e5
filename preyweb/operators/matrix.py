"""Classify prey by lineage and build the predator-by-prey-category presence matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, lit

from preyweb.functions.categories import category_mask, explode_categories, flag_columns
from preyweb.functions.identifiers import species_code
from preyweb.functions.lineage import delimited_path
from preyweb.operators.relational import null_safe_join, with_column_no_pushdown
from preyweb.rules import Category, StudyRules
from preyweb.sources.schemas import PREDATOR_COLUMNS, PREY_COLUMNS

SPECIES_COLUMNS = ("id", "name")


def add_category_mask(taxa: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Add `mask`, a bitmask of the categories that match each row's `path_names`."""
    delimited = with_column_no_pushdown(taxa, "_fenced", delimited_path("path_names"))
    return delimited.withColumn("mask", category_mask("_fenced", categories)).drop(
        "_fenced"
    )


def get_taxon_masks(
    taxa: DataFrame,
    categories: Sequence[Category],
    keys: Sequence[str] = ("taxon_id", "taxon_name"),
) -> DataFrame:
    """Return the distinct (`keys`, mask) rows, without shuffling the long lineage strings."""
    return add_category_mask(taxa, categories).select(*keys, "mask").distinct()


def add_species_columns(edges: DataFrame, rules: StudyRules) -> DataFrame:
    """Add the `id` and `name` that identify each edge's predator in the matrix."""
    return edges.withColumns(
        {"id": species_code("pred_id", rules.species_prefix), "name": col("pred_name")}
    )


def merge_masks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and combine the category masks with a bitwise OR."""
    return df.groupBy(*keys).agg(bit_or("mask").alias("mask"))


def aggregate_species_masks(edges: DataFrame, rules: StudyRules) -> DataFrame:
    """Combine the edge masks into one `mask` per species with a bitwise OR."""
    return merge_masks(
        add_species_columns(merge_masks(edges, PREDATOR_COLUMNS), rules),
        SPECIES_COLUMNS,
    )


def expand_mask_to_flags(masks: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Replace `mask` with a 0/1 column per category, plus total and matched category counts."""
    return masks.select(
        *(name for name in masks.columns if name != "mask"),
        *flag_columns("mask", categories),
        lit(len(categories)).alias("Categories_total"),
        bit_count("mask").alias("Categories_matched"),
    )


def count_cell_support(edges: DataFrame, rules: StudyRules) -> DataFrame:
    """Count the distinct prey terms per species and category set in their `mask`."""
    species_prey = (
        add_species_columns(edges, rules)
        .select(*SPECIES_COLUMNS, *PREY_COLUMNS, "mask")
        .distinct()
    )
    return (
        species_prey.select("*", explode_categories(rules.categories))
        .filter("getbit(mask, bit) = 1")
        .groupBy(*SPECIES_COLUMNS, "category")
        .agg(count("*").alias("n_prey"))
    )


def find_changed_cells(
    old: DataFrame, new: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Return the cells set in exactly one of two mask tables. A missing species has a null flag."""
    mask_diffs = (
        old.withColumnRenamed("mask", "old")
        .unionByName(new.withColumnRenamed("mask", "new"), allowMissingColumns=True)
        .groupBy(*SPECIES_COLUMNS)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .withColumn("changed", expr("coalesce(old, 0) ^ coalesce(new, 0)"))
    )
    return (
        mask_diffs.filter("changed != 0")
        .select("*", explode_categories(categories))
        .filter("getbit(changed, bit) = 1")
        .selectExpr(
            *SPECIES_COLUMNS,
            "category",
            "int(getbit(old, bit)) AS old_flag",
            "int(getbit(new, bit)) AS new_flag",
        )
    )


def find_input_errors(
    edges: DataFrame, prey_taxa: DataFrame, rules: StudyRules
) -> DataFrame:
    """Return the ids that would distort the matrix, with their (edge, prey taxon) pair counts.

    Each side is counted separately and the counts multiplied, so the pairs are never materialized.
    """
    prey_error_sql = """
        CASE WHEN path_names IS NULL THEN 'no_path'
             WHEN mask = 0 THEN 'no_category'
             ELSE 'several_categories' END
    """
    invalid_prey = (
        add_category_mask(prey_taxa, rules.categories)
        .filter("bit_count(mask) != 1")
        .selectExpr(
            *PREY_COLUMNS,
            f"{prey_error_sql} AS fault",
            "resolved_id AS taxon_id",
            "1L AS n_taxa",
        )
    )
    invalid_predators = (
        add_species_columns(edges, rules)
        .filter("id IS NULL")
        .selectExpr(
            *PREY_COLUMNS,
            "'bad_species_code' AS fault",
            "pred_id AS taxon_id",
            "n_copies",
        )
    )
    edges_per_prey = edges.groupBy(*PREY_COLUMNS).agg(
        F.sum("n_copies").alias("n_copies")
    )
    taxa_per_prey = prey_taxa.groupBy(*PREY_COLUMNS).agg(count("*").alias("n_taxa"))
    return (
        null_safe_join(invalid_prey, edges_per_prey, PREY_COLUMNS)
        .unionByName(null_safe_join(invalid_predators, taxa_per_prey, PREY_COLUMNS))
        .groupBy("fault", "taxon_id")
        .agg(expr("sum(n_copies * n_taxa) AS n_rows"))
    )
