"""Column expressions for plain text."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, col, expr, split

from preyweb.rules import Aliases


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def blanks_as_null(columns: Iterable[str]) -> list[Column]:
    """Convert empty strings to null, since inputs use both for missing values."""
    return [
        expr(f"nullif({quote_identifier(name)}, '') AS {quote_identifier(name)}")
        for name in columns
    ]


def contains_any(columns: Iterable[str], substrings: Sequence[str]) -> Column:
    """Check whether any column contains any of the substrings. Nulls never match."""
    predicates = [
        f"contains({quote_identifier(name)}, {sql_literal(substring)})"
        for name in columns
        for substring in substrings
    ]
    return expr(f"({' OR '.join(predicates or ['false'])}) IS TRUE")


def rewrite(column: str, aliases: Aliases) -> Column:
    """Replace all occurrences of each alias in order, including matches inside longer words."""
    if not aliases:
        return col(column)
    # Nested `replace` calls would generate a method too large for the JVM to compile.
    pairs = ", ".join(
        f"array({sql_literal(old)}, {sql_literal(new)})" for old, new in aliases
    )
    replace_lambda = "(text, pair) -> replace(text, pair[0], pair[1])"
    return expr(
        f"aggregate(array({pairs}), {quote_identifier(column)}, {replace_lambda})"
    )


def split_name_words(name: Column | str) -> Column:
    """Split a name into words on regular and non-breaking spaces."""
    return array_remove(split(name, "[ \N{NO-BREAK SPACE}]+"), "")
