"""Registry of named queries: every public function in a package's ``queries`` or ``extracts`` module.

Each query takes a SparkSession and the folder of input tables, and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "sources.queries",
    "events.queries",
    "events.extracts",
    "summaries.queries",
    "summaries.extracts",
    "analytics.queries",
    "models.queries",
    "streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"playtally.{name}") for name in _QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
