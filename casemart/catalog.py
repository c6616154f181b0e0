"""Catalog of built-in queries: functions in each package's `queries` module that take a session and a data folder."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = tuple(
    f"casemart.{name}"
    for name in (
        "sources",
        "staging",
        "dimensions",
        "plans",
        "quality",
        "reports",
        "analytics",
    )
)


def discover_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
