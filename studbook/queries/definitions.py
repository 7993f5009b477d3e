"""Load the reference SQL definitions in ``sql/`` that the Spark queries are tested against.

A definition is one DuckDB ``SELECT`` over the input tables. A line ``-- uses: a, b`` declares
dependencies on other definitions, which are included as CTEs; ``a as t`` substitutes ``a`` for the
input table ``t`` in the definitions that follow.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates, samples and ML models do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the query ``name``."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, alias: str | None = None) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(*dependency.split(" as "))
    return ctes | {alias or name: sql}
