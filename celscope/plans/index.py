"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from celscope.plans import (
    cleaning,
    exploration,
    feeds,
    insights,
    loading,
    models,
    presets,
    statistics,
    steps,
    streams,
)

QUERY_MODULES = (
    loading,
    cleaning,
    exploration,
    statistics,
    presets,
    insights,
    feeds,
    streams,
    models,
    steps,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
