"""Registry of jobs that need only a data directory: the public functions of the `queries` modules, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "marts",
    "quality",
    "finance",
    "fleet",
    "ridership",
    "streaming",
    "network",
    "models",
)


def all_queries() -> dict[str, Query]:
    modules = [import_module(f"farelake.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
