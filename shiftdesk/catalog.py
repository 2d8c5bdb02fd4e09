"""Catalog of the built-in queries across all domains."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

DOMAINS = (
    "workforce",
    "incidents",
    "workbooks",
    "mail",
    "tickets",
    "tasks",
    "extracts",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each domain's `queries` module, keyed by name.

    Each function takes a SparkSession and a table directory.
    """
    modules = (import_module(f"shiftdesk.plans.{domain}.queries") for domain in DOMAINS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
