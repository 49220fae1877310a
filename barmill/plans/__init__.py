"""Named queries. Each takes ``(spark, data_dir)``, reads the input tables and returns a DataFrame.

Queries that write tables use a scratch database and return the data read back from it. Each module
has a companion ``<module>_sql.py`` that defines the equivalent DuckDB SQL as ``<QUERY>_SQL``. The
tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "ingestion",
    "extraction",
    "cleaning",
    "metrics",
    "loading",
    "reports",
    "archive",
    "series",
    "market",
    "insights",
    "streams",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
