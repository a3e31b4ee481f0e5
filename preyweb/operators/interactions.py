"""Extract interactions, predator-to-prey edges and feeding records from the wide export.

An edge connects two terms, each an (id, name) pair. A link connects two names and ignores the ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from preyweb.functions.text import blanks_as_null, sql_literal
from preyweb.rules import FISH_STUDY, StudyRules
from preyweb.sources.schemas import INTERACTION_COLUMNS, PREDATOR_COLUMNS, PREY_COLUMNS

LINK_KEY = ("pred_name", "prey_name")


def extract_interactions(export: DataFrame) -> DataFrame:
    """Select the five interaction columns, converting blanks to null and keeping duplicates."""
    return export.select(blanks_as_null(INTERACTION_COLUMNS))


def distinct_interactions(export: DataFrame) -> DataFrame:
    """Return deduplicated interactions of all types."""
    return extract_interactions(export).distinct()


def interaction_types(export: DataFrame) -> DataFrame:
    """Return the distinct interaction types, including null."""
    return export.select(blanks_as_null(["interaction_type"])).distinct()


def is_feeding(rules: StudyRules = FISH_STUDY) -> Column:
    """Return a filter for feeding interactions that supports Parquet predicate pushdown."""
    return col("interaction_type").isin(*rules.feeding_types)


def orient_feeding_rows(df: DataFrame, rules: StudyRules = FISH_STUDY) -> DataFrame:
    """Filter to feeding rows and add id, name and stage columns for the predator and prey.

    `is_inverse` flags rows whose source is the prey. Both directions are handled in a single scan.
    """
    role_cols = {
        f"{role}_{field}": expr(
            f"nullif(IF(is_inverse, {inverse_side}_{field}, {side}_{field}), '')"
        )
        for role, side, inverse_side in (
            ("pred", "source", "target"),
            ("prey", "target", "source"),
        )
        for field in ("id", "name", "stage")
        if f"{side}_{field}" in df.columns
    }
    return (
        df.filter(is_feeding(rules))
        .withColumn("is_inverse", col("interaction_type").isin(*rules.inverse_types))
        .withColumns(role_cols)
    )


def feeding_edges(interactions: DataFrame, rules: StudyRules = FISH_STUDY) -> DataFrame:
    """Return one predator-to-prey edge per feeding interaction, so a pair appears once per type."""
    return orient_feeding_rows(interactions, rules).select(
        *PREDATOR_COLUMNS, *PREY_COLUMNS
    )


def counted_edges(export: DataFrame, rules: StudyRules = FISH_STUDY) -> DataFrame:
    """Return the distinct edges, each with its number of distinct feeding types as `n_copies`.

    Most steps ignore edge multiplicity. Those that need it can use `explode_copies`.
    """
    type_flags = (
        f"max(int(interaction_type = {sql_literal(name)}))"
        for name in rules.feeding_types
    )
    grouped_edges = orient_feeding_rows(export, rules).groupBy(
        *PREDATOR_COLUMNS, *PREY_COLUMNS
    )
    return grouped_edges.agg(expr(" + ".join(type_flags)).alias("n_copies"))


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `n_copies` times and drop that column."""
    exploded = df.withColumn("n_copies", expr("explode(array_repeat(0, n_copies))"))
    return exploded.drop("n_copies")


def named_feeding_rows(export: DataFrame) -> DataFrame:
    """Return oriented feeding rows where both names are non-empty, keeping duplicate records."""
    return orient_feeding_rows(export.filter("source_name != '' AND target_name != ''"))


def feeding_records(export: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated feeding records with their link key and `extra_cols`.

    Rows with the same record id are duplicates, so only the selected columns need to be compared.
    """
    return (
        named_feeding_rows(export)
        .select("record_id", *LINK_KEY, *extra_cols)
        .distinct()
    )


def count_records_per_link(export: DataFrame) -> DataFrame:
    """Count the distinct feeding records per link."""
    return feeding_records(export).groupBy(*LINK_KEY).agg(count("*").alias("n_records"))


def food_web_links(export: DataFrame) -> DataFrame:
    """Return the distinct links, excluding self-loops."""
    return (
        named_feeding_rows(export.filter("source_name != target_name"))
        .select(*LINK_KEY)
        .distinct()
    )


def provided_terms(export: DataFrame) -> DataFrame:
    """Return the distinct source and target terms across all interaction types."""
    terms = export.selectExpr(
        "stack(2, source_id, source_name, target_id, target_name) AS (term_id, term_name)"
    )
    return terms.select(blanks_as_null(terms.columns)).distinct()
