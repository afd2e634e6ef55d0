"""Registry of named queries: functions in each package's ``queries`` module that take a session and a data directory."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "loading",
    "models",
    "quality",
    "dashboard",
    "analytics",
    "learning",
    "pages",
    "streaming",
)

Query = Callable[..., DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return one package's queries, keyed by name, in definition order."""
    module = importlib.import_module(f"plaintmart.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
