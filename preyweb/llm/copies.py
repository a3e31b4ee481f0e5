"""Deterministic salting of duplicate rows, so large groups can be spread across tasks.

Hashing cannot separate identical rows, and a random salt would change on task retry. Instead,
duplicates are counted, which Spark partially aggregates before the shuffle, and then regenerated
from that count, each with its own index.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit

from preyweb.operators.relational import null_safe_join
from preyweb.scratch import materialize_with_metric
from preyweb.session import get_shuffle_partitions


def number_copies(df: DataFrame, id_column: str, max_alike: int = 16) -> DataFrame:
    """Add a `copy` salt column so that no row occurs more than `max_alike` times.

    Only rows whose id occurs more than `max_alike` times are shuffled; the rest get 0. Skew
    detection reads only the id column and treats null as a regular id.
    """
    id_counts = df.groupBy(id_column).count()
    skewed_ids = id_counts.filter(col("count") > max_alike).select(id_column)
    skewed_ids, n_skewed = materialize_with_metric(
        skewed_ids, "crowded-ids", "count(*)"
    )
    unsalted = df.withColumn("copy", lit(0).cast("long"))
    if not n_skewed:
        return unsalted
    duplicate_groups = null_safe_join(df, skewed_ids, [id_column], "left_semi").groupBy(
        *df.columns
    )
    salted = expand_copies(duplicate_groups.agg(count("*").alias("copies"))).drop(
        "copies"
    )
    return null_safe_join(unsalted, skewed_ids, [id_column], "left_anti").unionByName(
        salted
    )


def expand_copies(row_counts: DataFrame, per_bundle: int = 10_000) -> DataFrame:
    """Replicate each row `copies` times (must be at least 1), adding a zero-based `copy` index.

    Copies are generated in batches of up to `per_bundle`, which are repartitioned before exploding.
    """
    batch_starts = explode(expr(f"sequence(0L, copies - 1, {per_bundle})"))
    batches = row_counts.withColumn("first_copy", batch_starts)
    repartitioned = batches.repartition(
        get_shuffle_partitions(row_counts.sparkSession), *batches.columns
    )
    copy_indices = expr(
        f"sequence(first_copy, least(first_copy + {per_bundle}, copies) - 1)"
    )
    return repartitioned.withColumn("copy", explode(copy_indices)).drop("first_copy")
