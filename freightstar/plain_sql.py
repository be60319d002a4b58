"""Plain SQL versions of the queries, for cross-checking results with a second engine (DuckDB).

Each ``.sql`` file is stored next to the equivalent PySpark code and named for what it computes. A
``-- uses: a, b`` line declares dependencies on other files, which it can then query as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the named SQL file as a single statement that depends only on the raw tables."""
    return inline_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def load_statements() -> dict[str, str]:
    """Load all statements, keyed by name."""
    return {name: load_statement(name) for name in _find_sql_files()}


def inline_dependencies(sql: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs in a ``WITH`` clause."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{text})" for name, text in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for name in (
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ):
        if name not in dependencies:
            text = _find_sql_files()[name].read_text(encoding="utf-8")
            _collect_dependencies(text, dependencies)
            dependencies[name] = text


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
