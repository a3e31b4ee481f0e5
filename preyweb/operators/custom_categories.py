"""User-defined prey categories. Rules are supplied as a table, so their number is unbounded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count, explode

from preyweb.functions.lineage import split_path, trimmed
from preyweb.operators.relational import null_safe_join
from preyweb.operators.salting import SaltedTable
from preyweb.sources.schemas import PREDATOR_COLUMNS


def count_rule_matches(
    predator_prey: DataFrame, prey_taxa: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count the distinct matching prey `resolved_id`s per predator and rule.

    Lineages are looked up in `prey_taxa`. A rule with no includes or excludes matches on its
    category name.
    """
    matches = _matching_rules(
        prey_taxa.select("resolved_id", "path_names").distinct(), rules
    )
    salted_prey = SaltedTable(
        predator_prey.select(*PREDATOR_COLUMNS, "resolved_id").distinct(),
        ["resolved_id"],
        "meals",
    )
    counts = (
        salted_prey.join(matches)
        .groupBy(*PREDATOR_COLUMNS, "rule_id")
        .agg(count("*").alias("n_prey"))
    )
    return null_safe_join(counts, rules, ["rule_id"]).select(
        *PREDATOR_COLUMNS, "rule_id", "rule_set", "category", "n_prey"
    )


def _matching_rules(paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the distinct (resolved_id, rule_id) matches by joining path tokens to rule tokens."""
    normalized_rules = rules.selectExpr(
        "rule_id",
        "category",
        "array_compact(coalesce(includes, array())) AS includes",
        "array_compact(coalesce(excludes, array())) AS excludes",
    )
    tokens_sql = (
        "IF(size(includes) + size(excludes) = 0, array(category), includes || excludes)"
    )
    rule_tokens = (
        normalized_rules.selectExpr(
            "rule_id", "excludes", f"explode({tokens_sql}) AS token"
        )
        .filter("token != ''")
        .selectExpr("rule_id", "token", "array_contains(excludes, token) AS bars")
    )
    raw_tokens = paths.withColumn("token", explode(split_path("path_names")))
    path_tokens = raw_tokens.withColumn("token", trimmed("token"))
    return (
        null_safe_join(path_tokens, rule_tokens, ["token"])
        .groupBy("resolved_id", "path_names", "rule_id")
        .agg(bool_or("bars").alias("barred"))
        .filter("NOT barred")
        .select("resolved_id", "rule_id")
        .distinct()
    )
