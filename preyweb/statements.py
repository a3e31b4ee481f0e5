"""Reference queries in plain DuckDB SQL, used to independently validate the Spark jobs.

The statements are stored in the `sql` folders next to the jobs. They reference input tables by
name and declare dependencies on other statements in a `-- uses:` line.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("plans", "streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_statement_names() -> set[str]:
    """Return the names of all statements, for both jobs and shared intermediate steps."""
    return set(_texts())


def get_statement(name: str) -> str:
    """Return the named statement with its dependencies included as CTEs."""
    return prepend_dependencies(_texts()[name])


def prepend_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            if name not in dependencies:
                _collect_dependencies(_texts()[name], dependencies)
                dependencies[name] = _texts()[name]


@cache
def _texts() -> dict[str, str]:
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for sql_file in (files("preyweb") / package / "sql").iterdir()
    }
