"""The list of ready-to-run queries: every public function of a `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "reports",
    "quality",
    "changes",
    "analytics",
    "matching",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Query name -> function of a session and an input folder, grouped by area."""
    modules = [import_module(f"tillwise.{area}.queries") for area in QUERY_PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
