"""Discovery of built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PREFIX = "query_"


def discover_queries() -> dict[str, Query]:
    """Return the library's ``query_<name>(spark, data_dir)`` functions, keyed by ``<name>``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name.removeprefix(_QUERY_PREFIX): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_QUERY_PREFIX)
    }
