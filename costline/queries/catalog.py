"""Look up predefined queries and their reference SQL by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query subpackages, keyed by name."""
    subpackages = [
        info.name for info in pkgutil.iter_modules([str(_QUERIES_DIR)]) if info.ispkg
    ]
    return {
        name: function
        for module in (
            import_module(f"{__package__}.{subpackage}") for subpackage in subpackages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str | None:
    """Return a query's reference SQL as one DuckDB statement over the input tables, or None.

    Each SQL file declares its dependencies in ``-- uses:`` lines, which are resolved to CTEs.
    An entry ``a of b``, referenced as ``a_of_b``, runs ``a`` on ``b`` instead of the raw reports.
    """
    sql_paths = {path.stem: path for path in _QUERIES_DIR.glob("*/*.sql")}

    def collect_ctes(entry: str, ctes: dict[str, str]) -> dict[str, str]:
        query_name, _, source_name = entry.partition(" of ")
        if source_name:
            collect_ctes(source_name, ctes)
            sql = build_statement(
                query_name, {"raw_telemetry": f"SELECT * FROM {source_name}"}
            )
        else:
            sql = sql_paths[entry].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    if dependency not in ctes:
                        collect_ctes(dependency, ctes)
        ctes[entry.replace(" ", "_")] = sql
        return ctes

    def build_statement(query_name: str, initial_ctes: dict[str, str]) -> str:
        clauses = [
            f"{cte_name} AS (\n{sql}\n)"
            for cte_name, sql in collect_ctes(query_name, initial_ctes).items()
        ]
        return f"WITH {', '.join(clauses)}\nSELECT * FROM {query_name}"

    return build_statement(name, {}) if name in sql_paths else None
