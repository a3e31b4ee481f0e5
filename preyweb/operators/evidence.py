"""Evidence and dataset coverage metrics for feeding links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from preyweb.operators.interactions import LINK_KEY


def summarize_links(feeding_rows: DataFrame) -> DataFrame:
    """Aggregate oriented feeding rows per link: record, dataset and citation counts, time range."""
    dataset_stats = feeding_rows.groupBy(*LINK_KEY, "dataset_name").agg(
        count_distinct("record_id").alias("n_records"),
        expr("bool_or(is_inverse) AS inverse"),
        expr("bool_or(NOT is_inverse) AS forward"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )
    link_stats = dataset_stats.groupBy(*LINK_KEY).agg(
        F.sum("n_records").alias("n_records"),
        count("*").alias("n_datasets"),
        expr("bool_or(inverse) AND bool_or(forward) AS both_directions"),
        F.min("first_observed").alias("first_observed"),
        F.max("last_observed").alias("last_observed"),
    )
    # Count citations separately so these long strings go through one shuffle instead of three.
    citation_counts = feeding_rows.groupBy(*LINK_KEY).agg(
        expr("count(DISTINCT nullif(citation, '')) AS n_citations")
    )
    count_cols = ["n_records", "n_datasets", "n_citations"]
    return link_stats.join(citation_counts, list(LINK_KEY)).select(
        *LINK_KEY, *count_cols, "both_directions", "first_observed", "last_observed"
    )


def count_unique_contributions(feeding_rows: DataFrame) -> DataFrame:
    """Count each dataset's links and predators, and how many are exclusive to that dataset."""
    # Represent each predator as a link with null prey so both counts share the same shuffles.
    contributions = feeding_rows.selectExpr(
        "dataset_name", "pred_name", "explode(array(prey_name, NULL)) AS prey_name"
    ).distinct()
    unique_contributions = (
        contributions.groupBy(*LINK_KEY)
        .agg(
            count("*").alias("n_datasets"), F.min("dataset_name").alias("dataset_name")
        )
        .filter("n_datasets = 1")
    )
    return (
        contributions.selectExpr(
            "dataset_name", "prey_name IS NOT NULL AS link", "false AS sole"
        )
        .union(
            unique_contributions.selectExpr(
                "dataset_name", "prey_name IS NOT NULL", "true"
            )
        )
        .groupBy("dataset_name")
        .agg(
            expr("count_if(link AND NOT sole) AS n_links"),
            expr("count_if(link AND sole) AS n_sole_links"),
            expr("count_if(NOT link AND NOT sole) AS n_predators"),
            expr("count_if(NOT link AND sole) AS n_sole_predators"),
        )
    )


def web_structure(feeding_rows: DataFrame) -> DataFrame:
    """Compute each dataset's food web size, connectance and counts of basal and top taxa."""
    links = (
        feeding_rows.filter("pred_name != prey_name")
        .select("dataset_name", *LINK_KEY)
        .distinct()
    )
    endpoints = links.selectExpr(
        "*", "stack(2, pred_name, true, prey_name, false) AS (name, eats)"
    )
    degrees = endpoints.groupBy("dataset_name", "name").agg(
        expr("count_if(eats) AS n_prey"), expr("count_if(NOT eats) AS n_predators")
    )
    return degrees.groupBy("dataset_name").agg(
        expr("count(*) AS n_taxa"),
        expr("sum(n_prey) AS n_links"),
        expr("avg(n_prey) / (count(*) - 1) AS connectance"),
        expr("count_if(n_prey = 0) AS n_basal"),
        expr("count_if(n_predators = 0) AS n_top"),
    )
