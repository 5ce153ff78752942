"""Registry of built-in queries. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "operators",
    "quality",
    "catalog",
    "reports",
    "matching",
    "models",
    "steps",
)

Query = Callable[[SparkSession, str], DataFrame]


def queries_in(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    modules = (import_module(f"shelfwatch.{package}.queries") for package in PACKAGES)
    return {
        name: query for module in modules for name, query in queries_in(module).items()
    }
