"""Predefined queries that run the library on a directory of input tables.

Every query takes a SparkSession and the data directory and returns a DataFrame. Queries that write
tables use a new store under the scratch directory. To keep the tables, pass a `location` where
supported, or use `courseloom.plans`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courseloom.queries import analytics, ingest, recommend, search, serving, streaming


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (ingest, serving, search, analytics, recommend, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
