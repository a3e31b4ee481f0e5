"""Trophic levels (propagated from prey to predator) and PageRank (from predator to prey).

Both solve the sparse linear system `x[target] = 1 + sum(weight * x[source])`.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from preyweb.operators.graph.chains import prey_counts, shortest_chains
from preyweb.operators.graph.nodes import index_inner_nodes, relabel
from preyweb.operators.relational import null_safe_join
from preyweb.scratch import IterationCheckpoint, materialize, materialize_with_metric

TOLERANCE = 1e-10

_STEPS_PER_EXTRAPOLATION = 8
_STEP_PAIRS = np.triu_indices(_STEPS_PER_EXTRAPOLATION)


def solve_trophic_levels(links: DataFrame) -> DataFrame:
    """Compute each taxon's trophic level as 1 plus the mean of its prey's non-null levels.

    The level is null for taxa with no path to a basal resource.
    """
    taxa = shortest_chains(links)
    unreachable = taxa.filter("depth IS NULL").selectExpr("taxon_name AS prey_name")
    reachable_links = null_safe_join(links, unreachable, ["prey_name"], "left_anti")
    levels = solve_flow(
        _with_diet_share(reachable_links).select("prey_name", "pred_name", "share")
    )
    return taxa.join(
        levels.toDF("taxon_name", "level"), "taxon_name", "left"
    ).selectExpr("taxon_name", "n_prey", "IF(n_prey = 0, 1D, level) AS trophic_level")


def compute_omnivory(links: DataFrame) -> DataFrame:
    """Compute each consumer's trophic level and `omnivory`, the variance of its prey's levels."""
    levels = (
        solve_trophic_levels(links)
        .dropna()
        .withColumnRenamed("taxon_name", "prey_name")
    )
    return (
        null_safe_join(links, levels, ["prey_name"])
        .groupBy(col("pred_name").alias("taxon_name"))
        .agg(
            expr("1 + avg(trophic_level) AS trophic_level"),
            expr("var_pop(trophic_level) AS omnivory"),
        )
    )


def page_rank(links: DataFrame, damping: float) -> DataFrame:
    """Compute each taxon's PageRank, where `damping` is the probability of following a link.

    Teleportation is uniform, so scores are proportional to the expected visits of random walks
    that start once from every node and terminate instead of teleporting.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = _with_diet_share(links).select(
        "pred_name", "prey_name", col("share") * damping
    )
    prey_visits = solve_flow(edges).toDF("taxon_name", "visits")
    taxa = (
        prey_counts(links)
        .join(prey_visits, "taxon_name", "left")
        .fillna({"visits": 1.0})
    )
    visits, total_visits = materialize_with_metric(
        taxa.drop("n_prey"), "visits", "sum(visits)"
    )
    return visits.select("taxon_name", (col("visits") / total_visits).alias("score"))


def solve_flow(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Solve for each target's value, given (source, target, weight) edges without self-loops.

    Only inner nodes are solved iteratively. Nodes with no incoming edges are fixed at 1, and nodes
    with no outgoing edges are computed in a final pass.
    """
    edges = materialize(edges.toDF("source", "target", "weight"), "arcs")
    node_index = index_inner_nodes(edges)
    # Each node's self-loop stores its constant term and carries its previous iterates forward.
    in_edges = relabel(edges, node_index, "left").filter("target IS NOT NULL")
    terms = in_edges.selectExpr(
        "coalesce(source, target) AS source", "target", "weight"
    ).union(node_index.selectExpr("number", "number", "1D"))
    system = terms.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    solution = _iterate_until_converged(materialize(system, "system"), tolerance).toDF(
        "number", "x"
    )
    values = node_index.join(solution, "number").selectExpr("node AS source", "x")
    return (
        null_safe_join(edges, values, ["source"], "left")
        .groupBy("target")
        .agg(expr("1 + sum(weight * coalesce(x, 1D)) AS x"))
    )


def _with_diet_share(links: DataFrame) -> DataFrame:
    shares = links.groupBy("pred_name").agg(expr("1 / count(*) AS share"))
    return null_safe_join(links, shares, ["pred_name"])


def _iterate_until_converged(system: DataFrame, tolerance: float) -> DataFrame:
    """Run fixed-point iteration until the maximum relative change is within `tolerance`.

    Cycles slow convergence, so reduced rank extrapolation periodically combines recent iterates
    into a better estimate. Only the inner products of their deltas are collected to the driver.
    """
    last_col = f"x{_STEPS_PER_EXTRAPOLATION}"
    deltas = [
        f"(x{n + 1} - x{n}) / greatest(abs({last_col}), 1D) AS d{n}"
        for n in range(_STEPS_PER_EXTRAPOLATION)
    ]
    products_sql = ", ".join(f"sum(d{i} * d{j})" for i, j in zip(*_STEP_PAIRS))
    metric_sql = f"struct(coalesce(max(abs(d{_STEPS_PER_EXTRAPOLATION - 1})), 0D), {products_sql})"

    values = system.filter("source = target").selectExpr("source", "weight AS x0")
    checkpoint = IterationCheckpoint("iterates")
    best_residual = math.inf
    while True:
        for step in range(_STEPS_PER_EXTRAPOLATION):
            values = _apply_equations(values, system, step)
        values, (max_delta, *inner_products) = checkpoint.save(
            values.selectExpr("*", *deltas), metric_sql
        )
        if max_delta <= tolerance:
            return values.select("source", last_col)

        extrapolated_sql, residual = _extrapolate_iterates(inner_products)
        # Fall back to plain iteration, which always converges, if extrapolation stalls.
        if residual < best_residual / 2:
            values = values.selectExpr("source", f"{extrapolated_sql} AS x0")
            best_residual = residual
        else:
            values = values.selectExpr("source", f"{last_col} AS x0")


def _apply_equations(values: DataFrame, system: DataFrame, step: int) -> DataFrame:
    prev_iterates = [expr(f"max(IF(own, x{i}, NULL)) AS x{i}") for i in range(step + 1)]
    return (
        null_safe_join(system, values, ["source"])
        .selectExpr(
            "target AS source", "source = target AS own", "weight", *values.columns[1:]
        )
        .groupBy("source")
        .agg(*prev_iterates, expr(f"sum(weight * IF(own, 1D, x{step})) AS x{step + 1}"))
    )


def _extrapolate_iterates(inner_products: Sequence[float]) -> tuple[str, float]:
    """Return SQL for the minimum-residual combination of the iterates, and its residual norm."""
    rows, columns = _STEP_PAIRS
    gram_matrix = np.zeros((_STEPS_PER_EXTRAPOLATION, _STEPS_PER_EXTRAPOLATION))
    gram_matrix[rows, columns] = gram_matrix[columns, rows] = inner_products

    # The deltas are nearly collinear and vary widely in magnitude, so rescale and add a ridge term.
    scale = 1 / np.sqrt(gram_matrix.diagonal())
    conditioned = gram_matrix * np.outer(scale, scale) + 1e-13 * np.eye(
        _STEPS_PER_EXTRAPOLATION
    )
    weights = scale * np.linalg.solve(conditioned, scale)
    total = weights.sum()
    corrections = (
        f"{weight / total:.17e} * (x{step + 1} - x{_STEPS_PER_EXTRAPOLATION})"
        for step, weight in enumerate(weights)
    )
    return " + ".join([f"x{_STEPS_PER_EXTRAPOLATION}", *corrections]), 1 / math.sqrt(
        abs(total)
    )
