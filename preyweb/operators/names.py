"""Repair names that match no taxon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, posexplode_outer

from preyweb.functions.text import split_name_words
from preyweb.operators.relational import null_safe_join


def repair_names(
    names: DataFrame, corrections: DataFrame, non_taxon_words: DataFrame
) -> DataFrame:
    """Return each distinct `term_name` with its `new_name` and the repair `method` used.

    An unambiguous curated correction takes precedence. Otherwise non-taxon words are removed.
    """
    unambiguous_corrections = (
        corrections.filter("corrected_name != ''")
        .groupBy(col("written_name").alias("term_name"))
        .agg(
            F.min("corrected_name").alias("corrected"),
            F.max("corrected_name").alias("rival"),
        )
        .filter("corrected = rival")
    )
    return (
        _remove_words(names, non_taxon_words)
        .join(unambiguous_corrections, "term_name", "left")
        .selectExpr(
            "term_name",
            "coalesce(corrected, nullif(cleaned, '')) AS new_name",
            "IF(corrected IS NULL, 'cleaning', 'correction') AS method",
        )
    )


def _remove_words(names: DataFrame, stop_words: DataFrame) -> DataFrame:
    tokens = names.select(
        "term_name",
        posexplode_outer(split_name_words("term_name")).alias("place", "piece"),
    ).withColumn("word", lower("piece"))
    stop_word_flags = stop_words.selectExpr(
        "lower(word) AS word", "true AS unwanted"
    ).distinct()
    valid_tokens_sql = (
        "collect_list(struct(place, piece)) FILTER (WHERE unwanted IS NULL)"
    )
    return (
        null_safe_join(tokens, stop_word_flags, ["word"], "left")
        .groupBy("term_name")
        .agg(expr(f"array_join(sort_array({valid_tokens_sql}).piece, ' ') AS cleaned"))
    )
