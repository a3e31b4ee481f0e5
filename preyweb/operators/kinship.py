"""Taxonomy-based diet analysis: imputation from relatives and taxonomic distinctness of prey."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    count,
    expr,
    getbit,
    lit,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from preyweb.functions.categories import explode_categories
from preyweb.functions.identifiers import id_scheme
from preyweb.functions.lineage import split_path, trimmed
from preyweb.operators.lineage import get_ancestors_at_ranks
from preyweb.operators.relational import null_safe_join
from preyweb.rules import Category
from preyweb.scratch import materialize

RANKS_CLOSEST_FIRST = ("genus", "family", "order")


def impute_diets_from_relatives(
    masks: DataFrame, taxa: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Compute the `share` of each `taxon_id`'s closest studied relatives that eat each category.

    `masks` holds the observed diets by `taxon_id`; those species use only their own data. Diets are
    pre-aggregated per ancestor, so a species joins to one row per rank instead of every relative.
    """
    lineages = (
        get_ancestors_at_ranks(taxa, RANKS_CLOSEST_FIRST)
        .groupBy("taxon_id")
        .pivot("rank_label", list(RANKS_CLOSEST_FIRST))
        .agg(F.min("rank_name"))
    )
    species = materialize(lineages.join(masks, "taxon_id", "left"), "species")
    n_eating = array(
        *(F.sum(getbit("mask", lit(bit))) for bit in range(len(categories)))
    )
    join_keys = {"observed": "taxon_id"} | {rank: rank for rank in RANKS_CLOSEST_FIRST}
    enriched = species
    for basis, join_key in join_keys.items():
        stats = struct(
            lit(basis).alias("basis"),
            count("*").alias("n_sources"),
            n_eating.alias("n_eating"),
        )
        totals = (
            species.dropna(subset=["mask", join_key])
            .groupBy(join_key)
            .agg(stats.alias(f"by_{basis}"))
        )
        enriched = null_safe_join(enriched, totals, [join_key], "left")
    closest_stats = coalesce(*(f"by_{basis}" for basis in join_keys)).alias("closest")
    return enriched.select(
        "taxon_id", closest_stats, explode_categories(categories)
    ).selectExpr(
        "taxon_id",
        "category",
        "coalesce(closest.basis, 'none') AS basis",
        "coalesce(closest.n_sources, 0) AS n_sources",
        "closest.n_eating[bit] / closest.n_sources AS share",
    )


def with_lineage(prey_taxa: DataFrame) -> DataFrame:
    """Add each `resolved_id`'s `scheme` and `lineage` of names, dropping rows with no lineage."""
    lineage = array_remove(transform(split_path("path_names"), trimmed), "")
    enriched = prey_taxa.withColumns(
        {"scheme": id_scheme("resolved_id"), "lineage": lineage}
    )
    return enriched.filter("size(lineage) > 0")


def taxonomic_distinctness(predator_prey: DataFrame) -> DataFrame:
    """Compute lineage count, tree node count and mean pairwise distance per `pred_id` and `scheme`.

    The branch above a node with c of n lineages lies on the path between c * (n - c) pairs. Summing
    this over all nodes gives the total distance without a self-join.
    """
    group_cols = ["pred_id", "scheme"]
    node_hashes = transform(
        "lineage", lambda _, depth: xxhash64(F.slice("lineage", 1, depth + 1))
    )
    return (
        predator_prey.select(*group_cols, "lineage")
        .distinct()
        .select(*group_cols, posexplode(node_hashes).alias("depth", "node"))
        .groupBy(*group_cols, "depth", "node")
        .agg(count("*").alias("c"))
        .groupBy(*group_cols)
        .agg(
            expr("sum(c) FILTER (WHERE depth = 0) AS n"),
            expr("count(*) AS n_nodes"),
            expr("sum(double(c)) AS total"),
            expr("sum(double(c) * c) AS squares"),
        )
        .selectExpr(
            *group_cols,
            "n AS n_lineages",
            "n_nodes",
            "try_divide(n * total - squares, n / 2 * (n - 1)) AS mean_distance",
        )
    )
