"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "loads",
    "cycles",
    "streams",
    "restarts",
    "quality",
    "integrity",
    "faults",
    "history",
    "reconciliation",
    "network",
    "estimates",
    "steps",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of all topic modules, keyed by name."""
    modules = [import_module(f"{__package__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it cannot be expressed in SQL."""
    sql_module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(sql_module_name), query.__name__.upper(), None)
        if find_spec(sql_module_name)
        else None
    )
