"""Node and component helpers for graphs stored as (`source`, `target`) edge lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from preyweb.operators.relational import null_safe_join
from preyweb.scratch import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def inner_nodes(edges: DataFrame) -> DataFrame:
    """Return each `node` with both incoming and outgoing edges. Only these can relay values."""
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, is_source)"
    )
    roles = endpoints.groupBy("node").agg(
        expr("min(is_source) != max(is_source) AS is_inner")
    )
    return roles.filter("is_inner").select("node")


def index_inner_nodes(edges: DataFrame) -> DataFrame:
    """Assign each inner node a positive `number`. Iterating on ids is much faster than on names."""
    node_index = inner_nodes(edges).withColumn(
        "number", monotonically_increasing_id() + 1
    )
    return materialize(node_index, "inner-nodes")


def relabel(edges: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Replace both endpoints of each edge using a (node, label) lookup table."""
    for endpoint in ("source", "target"):
        labelled = null_safe_join(
            edges, labels.toDF(endpoint, "_label"), [endpoint], how
        )
        edges = labelled.withColumn(endpoint, col("_label")).drop("_label")
    return edges


def name_components(members: DataFrame) -> DataFrame:
    """Replace `label` with its component's minimum `name` and member count."""
    members = materialize(members, "members")
    components = members.groupBy("label").agg(
        F.min("name").alias("group_name"), count("*").alias("group_size")
    )
    return null_safe_join(members, components, ["label"]).drop("label")
