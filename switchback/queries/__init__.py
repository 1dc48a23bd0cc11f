"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a job give it a new output directory under the session's shared directory.

Where a result can be expressed in SQL, a constant next to the query holds a simple DuckDB reference query
that is not designed to scale. Tests compare each query with its reference SQL, which reads the input tables
as views of the same name.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
