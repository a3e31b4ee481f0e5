"""Reference DuckDB SQL queries for independently validating job results. They assume unique ids."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

NEAR_DUPLICATE_GROUPS_SQL = (_SQL_DIR / "near_copy_groups.sql").read_text(
    encoding="utf-8"
)
REPEATED_PASSAGES_SQL = (_SQL_DIR / "repeated_passages.sql").read_text(encoding="utf-8")
