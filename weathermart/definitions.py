"""Reference SQL implementations of the queries.

Each package has one DuckDB SQL file per result in its ``sql`` directory. They favour clarity over
performance, and the tests compare the Spark output against them. A file can reference other
results by name after declaring them in a ``-- uses:`` line. It can also inline one with a
``${name}`` placeholder, to recompute it over tables that the file has redefined.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Estimates and models do not."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement that computes the result ``name`` from the raw tables."""
    ctes: dict[str, str] = {}
    _add_step_with_dependencies(name, ctes)
    # Without MATERIALIZED, DuckDB reorders the joins and matches sales to weather on date alone.
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _add_step_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    body = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(body):
        for dependency in line.split(","):
            _add_step_with_dependencies(dependency.strip(), ctes)
    ctes[name] = _PLACEHOLDER_PATTERN.sub(
        lambda match: build_sql_definition(match[1]), body
    )
