"""All ready-made queries by name: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "operators",
    "sources",
    "plans",
    "marts",
    "quality",
    "governance",
    "analytics",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function that turns a session and a data folder into a result."""
    modules = (import_module(f"tillhouse.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
