"""Catalog of the built-in queries, with reference SQL for most of them."""

import inspect
import re
from collections.abc import Callable, Sequence
from functools import cache
from graphlib import TopologicalSorter
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "warehouse",
    "reports",
    "quality",
    "mining",
    "models",
    "streaming",
    "sources",
    "operators",
    "functions",
)
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY_PLACEHOLDER = re.compile(r"\$([a-z_]+)")


def all_queries(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Collect the public functions of each ``queries`` module. All take (spark, data_dir)."""
    queries = {}
    for package in packages:
        module = import_module(f"tallystar.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (resources.files(f"tallystar.{package}") / "sql" for package in PACKAGES)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Approximate and model-based queries do not."""
    return name in _load_sql_files()


def _get_dependencies(name: str) -> list[str]:
    directive = _USES_DIRECTIVE.search(_load_sql_files()[name])
    return directive.group(1).split(", ") if directive else []


def get_reference_sql(name: str) -> str:
    """Build the DuckDB statement over the source tables that is equivalent to the named query.

    The statements serve as test oracles and are written for clarity, not speed. A SQL file
    declares its CTE dependencies in a ``-- uses:`` line and inlines a subquery with ``$name``.
    """
    dependencies = {}
    pending = _get_dependencies(name)
    while pending:
        dep = pending.pop()
        dependencies[dep] = _get_dependencies(dep)
        pending += dependencies[dep]
    files = _load_sql_files()
    body = _SUBQUERY_PLACEHOLDER.sub(
        lambda match: get_reference_sql(match[1]), files[name]
    )
    ctes = [
        f"{dep} AS (\n{files[dep]})"
        for dep in TopologicalSorter(dependencies).static_order()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body
