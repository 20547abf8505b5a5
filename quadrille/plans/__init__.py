"""Named queries, each a function that takes a SparkSession and a data folder.

Queries connect the tables in :mod:`quadrille.sources.tables` to operators, jobs and streams. Any
output a query writes goes to a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide equivalent DuckDB SQL to validate the results independently.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = ("loads", "words", "links", "readings", "ratings", "factor_models")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _QUERY_MODULES]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
