"""Registry for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.queries import (
    deliveries,
    evaluation,
    features,
    interactions,
    profiles,
    recommendations,
    sessions,
    streams,
    training,
)

_MODULES = (
    features,
    interactions,
    training,
    evaluation,
    recommendations,
    profiles,
    sessions,
    deliveries,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
