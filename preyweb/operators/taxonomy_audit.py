"""Data quality checks for defects within each taxonomy and disagreements between taxonomies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, lit

from preyweb.functions.identifiers import id_scheme
from preyweb.operators.homonyms import find_ambiguous_ids
from preyweb.operators.lineage import get_ancestors_at_ranks
from preyweb.operators.relational import null_safe_join
from preyweb.scratch import materialize
from preyweb.sources.schemas import LINEAGE_COLUMNS

_SCHEME_PAIR_COLUMNS = ("rank_label", "scheme_a", "scheme_b")


def count_defects_by_scheme(taxa: DataFrame, term_map: DataFrame) -> DataFrame:
    """Count the ids with each type of defect, per taxonomy."""
    delimiter_counts = ", ".join(
        f"length({column}) - length(replace({column}, '|'))"
        for column in LINEAGE_COLUMNS
    )
    distinct_taxa = taxa.distinct()
    id_flags = distinct_taxa.groupBy("taxon_id").agg(
        expr("count(*) > 1 AS conflicting"),
        expr("bool_or(path_names IS NULL) AS no_path"),
        expr(
            f"bool_or(least({delimiter_counts}) != greatest({delimiter_counts})) AS uneven"
        ),
    )
    ambiguous_ids = find_ambiguous_ids(
        taxa.filter("taxon_name IS NOT NULL"), "taxon_id", "taxon_name"
    )
    reachable_ids = term_map.selectExpr("resolved_id AS taxon_id").distinct()
    for flag_col, flagged_ids in (
        ("shared_name", ambiguous_ids),
        ("reachable", reachable_ids),
    ):
        id_flags = id_flags.join(
            flagged_ids.withColumn(flag_col, lit(True)), "taxon_id", "left"
        )
    return id_flags.groupBy(id_scheme("taxon_id").alias("scheme")).agg(
        count("*").alias("n_ids"),
        *(
            count_if(defect).alias(f"n_{defect}")
            for defect in ("conflicting", "no_path", "uneven", "shared_name")
        ),
        expr("count_if(reachable IS NULL) AS n_unreachable"),
    )


def count_disagreements(taxa: DataFrame, ranks: Sequence[str]) -> DataFrame:
    """Count the shared names with no ancestor in common, per rank and pair of taxonomies.

    Taxa with the same name are deduplicated per taxonomy before the self-join to limit fan-out.
    """
    classifications = materialize(
        get_ancestors_at_ranks(taxa.filter("taxon_name IS NOT NULL"), ranks)
        .filter("rank_name IS NOT NULL")
        .select(
            "rank_label",
            "taxon_name",
            "rank_name",
            id_scheme("taxon_id").alias("scheme"),
        )
        .distinct(),
        "placings",
    )
    shared_names = _find_matching_scheme_pairs(
        classifications.drop("rank_name").distinct()
    )
    agreements = (
        _find_matching_scheme_pairs(classifications).drop("rank_name").distinct()
    )
    return (
        shared_names.withColumn("agreed", lit(False))
        .union(agreements.withColumn("agreed", lit(True)))
        .groupBy(*_SCHEME_PAIR_COLUMNS)
        .agg(
            expr("count_if(NOT agreed) AS n_shared"),
            expr("count_if(NOT agreed) - count_if(agreed) AS n_disagree"),
        )
        .withColumn("disagree_share", expr("n_disagree / n_shared"))
    )


def _find_matching_scheme_pairs(df: DataFrame) -> DataFrame:
    """Self-join on every column except `scheme` to find pairs of schemes with matching rows."""
    join_keys = [name for name in df.columns if name != "scheme"]
    left, right = (
        df.withColumnRenamed("scheme", name) for name in ("scheme_a", "scheme_b")
    )
    return null_safe_join(left, right, join_keys).filter("scheme_a < scheme_b")
