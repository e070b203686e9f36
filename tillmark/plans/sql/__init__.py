"""DuckDB SQL reference implementations of the plans with exactly defined results.

The queries favor clarity over performance, using self-joins and whole-table windows, so they
share no optimizations with the Spark plans. The tests compare the results of both.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL file exists for the named result."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_sql_query(name: str) -> str:
    """Build a single query over the input tables, with its ``uses`` dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _steps(dependency)
    return ctes | {name: sql}
