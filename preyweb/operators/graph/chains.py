"""Shortest food chains and triangle counts over deduplicated links without self-loops."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from preyweb.operators.interactions import LINK_KEY
from preyweb.operators.relational import null_safe_join
from preyweb.operators.salting import join_salted
from preyweb.scratch import IterationCheckpoint, materialize, materialize_with_metric


def prey_counts(links: DataFrame) -> DataFrame:
    """Return `n_prey` for every `taxon_name` in the links, with 0 for basal resources."""
    endpoints = links.selectExpr(
        "stack(2, pred_name, 1, prey_name, 0) AS (taxon_name, n_prey)"
    )
    return endpoints.groupBy("taxon_name").agg(F.sum("n_prey").alias("n_prey"))


def shortest_chains(links: DataFrame) -> DataFrame:
    """Return `prey_counts` with the `depth` and `basal_name` of the nearest basal resource, if any.

    Runs a multi-source breadth-first search from the basal resources. Each iteration writes only
    the newly visited taxa and the links of unvisited predators.
    """
    taxa = materialize(prey_counts(links), "taxa")
    levels = [
        taxa.filter("n_prey = 0").selectExpr(
            "taxon_name", "0 depth", "taxon_name basal_name"
        )
    ]
    remaining_links = links
    checkpoint = IterationCheckpoint("open-links")
    for depth in count(1):
        frontier = levels[-1].withColumnRenamed("taxon_name", "prey_name")
        next_level = (
            null_safe_join(remaining_links, frontier, ["prey_name"])
            .groupBy(col("pred_name").alias("taxon_name"))
            .agg(lit(depth).alias("depth"), F.min("basal_name").alias("basal_name"))
        )
        visited, n_visited = materialize_with_metric(next_level, "level", "count(*)")
        if not n_visited:
            return taxa.join(reduce(DataFrame.union, levels), "taxon_name", "left")
        levels.append(visited)
        visited_predators = visited.selectExpr("taxon_name AS pred_name")
        unvisited = null_safe_join(
            remaining_links, visited_predators, ["pred_name"], "left_anti"
        )
        remaining_links, _ = checkpoint.save(unvisited, "count(*)")


def shared_prey(links: DataFrame) -> DataFrame:
    """Return links whose endpoints share prey, with the count and its fraction of the prey's diet.

    Only the smaller of a link's two diets is expanded and semi-joined against the larger. This
    bounds the work at O(m^1.5) for m links, regardless of degree skew.
    """
    diet_sizes = links.groupBy("pred_name").count()
    with_sizes = null_safe_join(
        links, diet_sizes.toDF("prey_name", "n_of_prey"), ["prey_name"]
    )
    with_sizes = null_safe_join(
        with_sizes, diet_sizes.toDF("pred_name", "n_of_pred"), ["pred_name"]
    )
    oriented_links = with_sizes.selectExpr(
        *LINK_KEY,
        "n_of_prey",
        "IF(n_of_prey < n_of_pred, prey_name, pred_name) AS shorter",
        "IF(n_of_prey < n_of_pred, pred_name, prey_name) AS longer",
    )
    diets = links.toDF("shorter", "third")
    candidates = join_salted(materialize(oriented_links, "links"), diets, ["shorter"])
    return (
        null_safe_join(
            candidates, links.toDF("longer", "third"), ["longer", "third"], "left_semi"
        )
        .groupBy(*LINK_KEY, "n_of_prey")
        .agg(F.count("*").alias("n_shared"))
        .selectExpr(*LINK_KEY, "n_shared", "n_shared / n_of_prey AS shared_fraction")
    )
