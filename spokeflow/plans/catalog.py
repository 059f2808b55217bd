"""Look up queries and their SQL equivalents by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from spokeflow.plans import (
    clustering,
    diagnostics,
    exploration,
    features,
    geography,
    ingestion,
    models,
    preparation,
    streams,
)

_QUERY_MODULES = (
    ingestion,
    preparation,
    exploration,
    geography,
    features,
    clustering,
    models,
    diagnostics,
    streams,
)
_SQL_DIR = resources.files("spokeflow.plans") / "sql"
_USES_PREFIX = "-- uses:"


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a query has a SQL equivalent, which requires an exactly defined result."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_equivalent_sql(name: str) -> str:
    """Build a naive DuckDB equivalent of a query that reads from views of the input tables.

    A ``-- uses:`` first line lists SQL file dependencies, which become common table expressions.
    """
    *dependencies, query_name = dict.fromkeys(_resolve_sql_dependencies(name))
    if not dependencies:
        return _read_sql(query_name)
    ctes = ",\n".join(f"{dep} AS (\n{_read_sql(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(query_name)})"


def _resolve_sql_dependencies(name: str) -> list[str]:
    first_line = _read_sql(name).partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).split()
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    return [
        *(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_sql_dependencies(direct_dep)
        ),
        name,
    ]


def _read_sql(name: str) -> str:
    sql_dir = _SQL_DIR if has_sql(name) else _SQL_DIR / "shared"
    return (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
