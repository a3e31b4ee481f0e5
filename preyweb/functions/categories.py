"""Prey categories encoded as a bitmask.

Bit `i` represents the `i`-th category. Joins carry a single long instead of one column per
category, and `bit_or` partially aggregates a diet's categories before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, posexplode

from preyweb.functions.lineage import has_token_sql
from preyweb.functions.text import quote_identifier
from preyweb.rules import Category

MAX_CATEGORIES = 63


def category_mask(delimited_col: str, categories: Sequence[Category]) -> Column:
    """Return the bitmask of categories matching a `delimited_path`, or 0 if the path is null.

    A category matches if the path contains at least one included token and no excluded token.
    """
    if len(categories) > MAX_CATEGORIES:
        raise ValueError(
            f"a mask holds {MAX_CATEGORIES} categories; put more in a rule table"
        )
    bit_exprs = (
        f"IF({_has_any_token_sql(delimited_col, category.admitted_by)}"
        f" AND NOT {_has_any_token_sql(delimited_col, category.excludes)}, {1 << bit}L, 0L)"
        for bit, category in enumerate(categories)
    )
    return expr(" | ".join(["0L", *bit_exprs]))


def flag_columns(mask_col: str, categories: Sequence[Category]) -> list[Column]:
    """Return one 0/1 indicator column per category, named after the category."""
    return [
        expr(
            f"int(getbit({quote_identifier(mask_col)}, {bit})) AS {quote_identifier(category.name)}"
        )
        for bit, category in enumerate(categories)
    ]


def flag_vector(mask_col: str, n_categories: int) -> Column:
    """Convert the bitmask to an array of 0.0 and 1.0 values."""
    flags = ", ".join(
        f"double(getbit({quote_identifier(mask_col)}, {bit}))"
        for bit in range(n_categories)
    )
    return expr(f"array({flags})")


def explode_categories(categories: Sequence[Category]) -> Column:
    """Explode into one row per category, with its index as `bit` and its name as `category`."""
    return posexplode(lit([category.name for category in categories])).alias(
        "bit", "category"
    )


def _has_any_token_sql(delimited_col: str, tokens: Sequence[str]) -> str:
    return (
        "("
        + " OR ".join(
            [has_token_sql(delimited_col, token) for token in tokens] or ["false"]
        )
        + ")"
    )
