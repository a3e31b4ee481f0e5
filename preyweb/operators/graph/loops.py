"""Strongly connected components by forward and backward label propagation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from preyweb.operators.graph.nodes import (
    inner_nodes,
    name_components,
    index_inner_nodes,
    relabel,
)
from preyweb.operators.relational import null_safe_join
from preyweb.scratch import IterationCheckpoint, materialize

_HOPS_PER_CHECKPOINT = 5

# A node's initial label. Hashing a single long is collision-free.
_RANDOM_LABEL_SQL = "xxhash64(abs(source))"

# Keep trimming while each iteration removes at least this fraction of the edges.
_TRIM_THRESHOLD = 0.4


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return each name on a directed cycle with its component's minimum name and size.

    Each node gets a unique random label, and minimum labels are propagated in both directions. A
    node with equal upstream and downstream minima is in the component where that label originated.
    Nodes in any other component share both minima, so only edges between such nodes are kept for
    the next pass.
    """
    links = links.toDF("source", "target")
    node_index = index_inner_nodes(links).toDF("name", "node")
    edges = relabel(links, node_index)
    checkpoint = IterationCheckpoint("open-links")
    assignments = [edges.filter("false").toDF("node", "label")]
    while (edges := _trim(edges, checkpoint)) is not None:
        labels = _propagate_min_labels(edges)
        assignments.append(
            labels.filter("upstream = downstream").select("node", "upstream")
        )
        unassigned = labels.filter("upstream != downstream")
        label_cols = ["upstream", "downstream"]
        candidate_edges = null_safe_join(
            edges, unassigned.toDF("source", *label_cols), ["source"]
        )
        edges = null_safe_join(
            candidate_edges,
            unassigned.toDF("target", *label_cols),
            ["target", *label_cols],
            "left_semi",
        ).drop(*label_cols)
    members = (
        reduce(DataFrame.union, assignments)
        .join(node_index, "node")
        .select("name", "label")
    )
    return name_components(members).filter("group_size > 1")


def _trim(edges: DataFrame, checkpoint: IterationCheckpoint) -> DataFrame | None:
    """Prune most edges that lack a predecessor or successor. Return None if no edges remain."""
    edges, n_edges = checkpoint.save(edges, "count(*)")
    while n_edges:
        n_before = n_edges
        inner_edges = relabel(edges, inner_nodes(edges).select("node", "node"))
        edges, n_edges = checkpoint.save(inner_edges, "count(*)")
        if n_edges > (1 - _TRIM_THRESHOLD) * n_before:
            return edges
    return None


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Compute the minimum upstream and downstream label for each node."""
    # Negated node ids encode the reversed graph, so one propagation covers both directions.
    # Self-loops let each node keep its label without an extra join.
    with_self_loops = edges.selectExpr(
        "stack(3, source, target, source, source, target, target) AS (source, target)"
    ).distinct()
    with_reversed = with_self_loops.selectExpr(
        "stack(2, source, target, -target, -source) AS (source, target)"
    )
    all_edges = materialize(with_reversed, "arcs")
    labels = all_edges.filter("source = target").selectExpr(
        "source", f"{_RANDOM_LABEL_SQL} AS label", "true AS new"
    )
    checkpoint = IterationCheckpoint("labels")
    n_updated = None
    while n_updated != 0:
        if n_updated:
            labels = _pointer_jump(labels)
        for _ in range(_HOPS_PER_CHECKPOINT):
            labels = _propagate_one_hop(labels, all_edges)
        labels, n_updated = checkpoint.save(labels, "count_if(new)")
    return labels.groupBy(F.abs("source").alias("node")).agg(
        expr("min(label) FILTER (WHERE source > 0) AS upstream"),
        expr("min(label) FILTER (WHERE source < 0) AS downstream"),
    )


def _propagate_one_hop(labels: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        null_safe_join(edges, labels, ["source"])
        .selectExpr("target AS source", "label", "new", "source = target AS own")
        .filter("new OR own")
        .groupBy("source")
        .agg(
            expr("min(label) AS label"),
            expr("min(label) < min(IF(own, label, NULL)) AS new"),
        )
    )


def _pointer_jump(labels: DataFrame) -> DataFrame:
    """Replace each label with its origin node's label, so long cycles take O(log n) iterations."""
    parents = labels.selectExpr(
        f"{_RANDOM_LABEL_SQL} AS label", "source < 0 AS mirrored", "label AS further"
    )
    children = labels.withColumn("mirrored", expr("source < 0"))
    return null_safe_join(children, parents, ["label", "mirrored"]).selectExpr(
        "source", "further AS label", "new OR further < label AS new"
    )
