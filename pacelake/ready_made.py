"""Registry of predefined queries from all packages, keyed by name. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "models",
    "dashboard",
    "quality",
    "analytics",
    "plans",
    "streaming",
    "ml",
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (import_module(f"pacelake.{package}.queries") for package in PACKAGES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
