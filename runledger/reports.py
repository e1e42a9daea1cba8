"""Registry of built-in reports. Each takes a Spark session and its source tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

_PACKAGES = (
    "ingest",
    "streaming",
    "lineage",
    "quality",
    "maintenance",
    "analytics",
    "models",
)

Report = Callable[..., DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Report]:
    """Return the public functions defined in a module that take `spark` as their first parameter."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }


def reports() -> dict[str, Report]:
    modules = (import_module(f"runledger.{package}.queries") for package in _PACKAGES)
    return {
        name: report
        for module in modules
        for name, report in discover_queries(module).items()
    }
