"""Discovery of named queries for the CLI and tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackpulse import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the ``queries`` modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg:
            module = importlib.import_module(
                f"{plans.__name__}.{module_info.name}.queries"
            )
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries
