"""Registry of the built-in queries that run on a dataset directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "jobs",
    "operators",
    "analytics",
    "maintenance",
    "streaming",
    "graph",
    "estimates",
    "learning",
)


@dataclass(frozen=True)
class Query:
    package: str
    run: Callable[..., DataFrame]

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run)


def discover_queries() -> dict[str, Query]:
    """Collect the public functions of each package's ``queries`` module. Each takes a session and a dataset path."""
    modules = {
        package: import_module(f"kithgraph.{package}.queries") for package in PACKAGES
    }
    return {
        name: Query(package, function)
        for package, module in modules.items()
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
