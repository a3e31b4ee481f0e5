"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from preyweb.operators.graph.nodes import symmetrize_edges, name_components, relabel
from preyweb.operators.relational import null_safe_join
from preyweb.scratch import IterationCheckpoint, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each name in a two-column edge list with its component's minimum name and size.

    A name paired only with null is an isolated node. Each iteration merges every node into itself
    or a neighbour at random, so the graph shrinks geometrically regardless of its diameter.
    """
    endpoints = edge_list.toDF("a", "b").selectExpr(
        "coalesce(a, b) AS source", "coalesce(b, a) AS target"
    )
    edges = endpoints.dropna()
    checkpoint = IterationCheckpoint("ties")
    merges: list[DataFrame] = []
    n_edges = None
    while n_edges != 0:
        merges.append(materialize(_choose_merges(edges, seed=len(merges)), "merges"))
        contracted = relabel(edges, merges[-1]).filter("source != target")
        canonical_edges = contracted.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges, n_edges = checkpoint.save(canonical_edges.distinct(), "count(*)")

    labels = merges.pop()
    for prev_labels in reversed(merges):
        labels = null_safe_join(
            prev_labels, labels.toDF("label", "later"), ["label"], "left"
        ).selectExpr("name", "coalesce(later, label) AS label")
    return name_components(labels)


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    source_key, target_key = (
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS name)"
        for endpoint in ("source", "target")
    )
    return (
        symmetrize_edges(edges)
        .groupBy(col("source").alias("name"))
        .agg(expr(f"min(least({source_key}, {target_key})).name AS label"))
    )
