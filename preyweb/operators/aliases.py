"""Normalize order and class names that are spelled differently across taxonomies."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr, lit, when

from preyweb.functions.text import contains_any, sql_literal, rewrite
from preyweb.operators.relational import with_column_no_pushdown
from preyweb.rules import Aliases
from preyweb.sources.schemas import PREDATOR_COLUMNS, PREY_COLUMNS

ANCESTOR_COLUMNS = ("rank_id", "rank_name")
DIET_COLUMNS = (*PREDATOR_COLUMNS, *PREY_COLUMNS, *ANCESTOR_COLUMNS)

_STEM_LENGTH = 5


def apply_aliases(
    df: DataFrame, aliases: Mapping[str, Aliases], columns: Sequence[str]
) -> DataFrame:
    """Rewrite `columns` using the aliases for each row's `rank_label`. May produce duplicates."""
    if not aliases or not columns:
        return df
    is_affected = col("_affected")
    rewritten = {
        name: coalesce(when(is_affected, _aliased(name, aliases)), name)
        for name in columns
    }
    return _mark_affected(df, aliases, columns).withColumns(rewritten).drop("_affected")


def may_merge(columns: Sequence[str], aliases: Mapping[str, Aliases]) -> Column:
    """Build a predicate for rows that may change or become duplicates when `columns` are aliased.

    These rows contain an old or a new spelling. The predicate matches on prefixes, which many
    spellings share, so it has a few false positives.
    """
    spellings = (name for pairs in aliases.values() for pair in pairs for name in pair)
    return contains_any(columns, sorted({name[:_STEM_LENGTH] for name in spellings}))


def count_alias_rewrites(diet: DataFrame, aliases: Mapping[str, Aliases]) -> DataFrame:
    """Return each value changed by the aliases, per column, with its distinct row count."""
    old_spellings = [old for pairs in aliases.values() for old, _ in pairs]
    return (
        diet.filter(contains_any(DIET_COLUMNS, old_spellings))
        .distinct()
        .unpivot("rank_label", list(DIET_COLUMNS), "column_name", "old_value")
        .groupBy("rank_label", "column_name", "old_value")
        .agg(
            _aliased("old_value", aliases).alias("new_value"),
            count("*").alias("n_rows"),
        )
        .filter("new_value != old_value")
    )


def _mark_affected(
    df: DataFrame, aliases: Mapping[str, Aliases], columns: Sequence[str]
) -> DataFrame:
    """Flag rows containing an alias. Few do, and one search per row is far cheaper than a rewrite."""
    rank_matches = _alias_columns_by_rank(
        aliases, lambda pairs: contains_any(["_text"], [old for old, _ in pairs])
    )
    with_text = df.withColumn("_text", concat_ws("\t", *columns))
    return with_column_no_pushdown(
        with_text, "_affected", coalesce(*rank_matches, lit(False))
    ).drop("_text")


def _aliased(column: str, aliases: Mapping[str, Aliases]) -> Column:
    return coalesce(*_alias_columns_by_rank(aliases, partial(rewrite, column)), column)


def _alias_columns_by_rank(
    aliases: Mapping[str, Aliases], build_expr: Callable[[Aliases], Column]
) -> list[Column]:
    """Return one column per rank: `build_expr` of its aliases for rows of that rank, else null."""
    return [
        when(expr(f"rank_label = {sql_literal(rank)}"), build_expr(pairs))
        for rank, pairs in aliases.items()
    ]
