"""Discovery of the built-in queries, each of which takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("reports", "quality", "plans", "analytics", "models", "streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        import_module(f"tillworks.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
