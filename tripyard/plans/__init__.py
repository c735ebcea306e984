"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that can be expressed in plain SQL have a DuckDB reference query over the same tables,
defined alongside them as `<NAME>_SQL`. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Query(NamedTuple):
    """A query function with its one-line description and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def catalog() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and inspect.signature(function).return_annotation is DataFrame:
                purpose = inspect.getdoc(function).splitlines()[0]
                queries[name] = Query(
                    function, purpose, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
