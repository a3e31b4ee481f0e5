"""Co-occurrence statistics for prey categories.

Diets are first aggregated by bitmask. The combinations per mask are bounded by the number of
categories and pre-aggregated before the shuffle, so later steps don't scale with the diet count.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_sort, col, count, expr, getbit, lit

from preyweb.functions.categories import explode_categories
from preyweb.operators.lineage import get_ancestors_at_ranks
from preyweb.operators.relational import null_safe_join
from preyweb.rules import Category
from preyweb.scratch import materialize


def count_diet_patterns(masks: DataFrame, *group_cols: str) -> DataFrame:
    """Count diets per distinct mask, optionally grouped by `group_cols`."""
    return masks.groupBy(*group_cols, "mask").agg(count("*").alias("n_diets"))


def combination_counts(masks: DataFrame, n_categories: int, max_size: int) -> DataFrame:
    """Count the diets containing each observed `combination` of up to `max_size` categories.

    Combinations are also encoded as bitmasks. The empty combination, 0, counts all diets.
    """
    bits_sql = (
        f"transform(sequence(0, {n_categories - 1}), bit -> mask & shiftleft(1L, bit))"
    )
    itemsets = count_diet_patterns(masks).selectExpr(
        "n_diets", "0L AS combination", f"array_remove({bits_sql}, 0L) AS rest"
    )
    for _ in range(max_size):
        # Extend each combination by one remaining bit, or terminate it with the trailing 0.
        itemsets = itemsets.selectExpr(
            "*", "posexplode(rest || array(0L)) AS (place, bit)"
        ).selectExpr(
            "n_diets",
            "combination | bit AS combination",
            "slice(rest, place + 2, 64) AS rest",
        )
    return itemsets.groupBy("combination").agg(F.sum("n_diets").alias("n_diets"))


def cooccurrence(masks: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Compute the individual diet counts, joint diet count and lift for each category pair."""
    zero_count_row = masks.sparkSession.sql("SELECT 0L AS mask, 0L AS n_diets")
    return (
        count_diet_patterns(masks)
        .union(zero_count_row)
        .select("*", explode_categories(categories))
        .withColumnsRenamed({"bit": "bit_a", "category": "category_a"})
        .select("*", explode_categories(categories))
        .filter("category_a < category")
        .groupBy("category_a", col("category").alias("category_b"))
        .agg(
            expr("sum(n_diets * getbit(mask, bit_a)) AS n_a"),
            expr("sum(n_diets * getbit(mask, bit)) AS n_b"),
            expr("sum(n_diets * getbit(mask, bit_a) * getbit(mask, bit)) AS n_both"),
            expr("double(sum(n_diets)) AS n_all"),
        )
        .withColumn("lift", expr("try_divide(n_both * n_all, double(n_a) * n_b)"))
        .drop("n_all")
    )


def association_rules(
    masks: DataFrame,
    categories: Sequence[Category],
    min_support: Fraction = Fraction(1, 10),
    min_confidence: Fraction = Fraction(6, 10),
    max_antecedent: int = 3,
) -> DataFrame:
    """Mine single-consequent association rules. Both thresholds use exact integer arithmetic."""
    counts = materialize(
        combination_counts(masks, len(categories), max_antecedent + 1), "combinations"
    )
    n_all = counts.filter("combination = 0").select("n_diets").scalar()
    category_names = lit([category.name for category in categories])
    antecedent = F.filter(category_names, lambda _, bit: getbit("premise", bit) == 1)
    return (
        counts.withColumn("n_all", n_all)
        .filter(_min_share_sql("n_diets", min_support, "n_all"))
        .select("*", explode_categories(categories))
        .filter("bit_count(combination) > 1 AND getbit(combination, bit) = 1")
        .withColumn("conclusion", expr("shiftleft(1L, bit)"))
        .withColumn("premise", expr("combination ^ conclusion"))
        .join(counts.toDF("premise", "n_premise"), "premise")
        .filter(_min_share_sql("n_diets", min_confidence, "n_premise"))
        .join(counts.toDF("conclusion", "n_conclusion"), "conclusion")
        .select(
            array_join(array_sort(antecedent), "|").alias("antecedent"),
            col("category").alias("consequent"),
            "n_diets",
            expr("n_diets / n_premise AS confidence"),
            expr("n_diets / n_premise / (n_conclusion / n_all) AS lift"),
        )
    )


def shares_by_lineage(
    masks: DataFrame, taxa: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Compute the share of diets with each category by `pred_order`, `pred_class` and overall.

    Each `pred_id`'s class and order are looked up in `taxa`. Conflicts resolve to the minimum.
    """
    lineages = (
        get_ancestors_at_ranks(taxa, ["class", "order"])
        .groupBy(col("taxon_id").alias("pred_id"))
        .agg(
            expr("min(rank_name) FILTER (WHERE rank_label = 'class') AS pred_class"),
            expr("min(rank_name) FILTER (WHERE rank_label = 'order') AS pred_order"),
        )
    )
    group_cols = ["category", "pred_class", "pred_order"]
    order_counts = (
        count_diet_patterns(
            null_safe_join(masks, lineages, ["pred_id"]), "pred_class", "pred_order"
        )
        .select("*", explode_categories(categories))
        .groupBy(*group_cols)
        .agg(
            expr("sum(n_diets) AS n_fishes"),
            expr("sum(n_diets * getbit(mask, bit)) AS n"),
        )
    )
    grain_sql = "CASE grouping_id() WHEN 0 THEN 'order' WHEN 1 THEN 'class' ELSE 'all' END AS grain"
    return (
        order_counts.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            expr(grain_sql),
            F.sum("n_fishes").alias("n_fishes"),
            F.sum("n").alias("n_eating"),
        )
        .selectExpr(
            "grain",
            "pred_class",
            "pred_order",
            "category",
            "n_fishes",
            "n_eating",
            "n_eating / n_fishes AS share",
        )
    )


def _min_share_sql(count_col: str, min_share: Fraction, total_col: str) -> str:
    return (
        f"{count_col} * {min_share.denominator} >= {total_col} * {min_share.numerator}"
    )
