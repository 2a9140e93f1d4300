"""Predefined queries. Each takes a SparkSession and the directory of a `Dataset`.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and never modify their
input. Each module has a ``<module>_sql`` counterpart with reference implementations in plain DuckDB
SQL, which are not designed to scale. The tests compare the query results against them.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    modules = [
        import_module(f".{name}", __name__)
        for _, name, _ in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
