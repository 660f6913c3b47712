"""Predefined queries over an archive folder. Each plan takes ``(spark, folder)`` and returns a DataFrame.

Plans only connect tables to operators and jobs. Plans that write or stream use a new workspace under
``spark.checkpoint.dir`` and return the final contents of their sink. ``sql/`` contains independent DuckDB
reference queries that define the expected results for most plans.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "jobs",
    "ingestion",
    "detection",
    "correlation",
    "triage",
    "intelligence",
    "hunts",
    "graphs",
    "statistics",
    "streams",
    "rules",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _MODULES)
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
