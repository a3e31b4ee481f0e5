"""Column expressions for lineages: pipe-delimited lists of a taxon's ancestors, root first.

Trimming strips spaces and control characters (U+0000 to U+0020) from tokens. Non-breaking spaces
are treated as part of the name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, regexp_replace, split

from preyweb.functions.text import sql_literal, quote_identifier

_PADDING = "".join(chr(code) for code in range(0x21))
_PADDED_SEPARATOR = r"[\x00-\x20]*+\|[\x00-\x20]*+"


def split_path(path_col: str) -> Column:
    """Split a lineage into untrimmed tokens, keeping empty ones so parallel lineages align."""
    return split(path_col, r"\|")


def trimmed(token: Column | str) -> Column:
    """Strip leading and trailing padding from a token."""
    return btrim(token, lit(_PADDING))


def delimited_path(path_col: str) -> Column:
    """Trim each lineage token and enclose it in pipes, e.g. `|Animalia|Mollusca|`.

    This allows whole-token matching with a plain substring search, without building an array.
    """
    return regexp_replace(
        expr(f"'|' || {quote_identifier(path_col)} || '|'"), _PADDED_SEPARATOR, "|"
    )


def has_token_sql(delimited_col: str, token: str) -> str:
    """Build a SQL predicate that checks whether a `delimited_path` contains the token."""
    if "|" in token:
        raise ValueError(f"{token!r} can't be a token of a lineage")
    return f"contains({quote_identifier(delimited_col)}, {sql_literal(f'|{token}|')})"


def token_index(delimited_col: str, token: str) -> Column:
    """Return the token's first zero-based index in a `delimited_path`, or null if absent."""
    prefix_sql = f"substring_index({quote_identifier(delimited_col)}, {sql_literal(f'|{token}|')}, 1)"
    n_delimiters = (
        f"octet_length({prefix_sql}) - octet_length(replace({prefix_sql}, '|'))"
    )
    return expr(f"IF({has_token_sql(delimited_col, token)}, {n_delimiters}, NULL)")
