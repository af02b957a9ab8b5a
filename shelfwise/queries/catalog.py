"""Query lookup by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfwise.queries import (
    baselines,
    evaluation,
    models,
    preparation,
    profiles,
    reviews,
    search,
    words,
)

QUERY_MODULES = (
    words,
    search,
    reviews,
    profiles,
    preparation,
    evaluation,
    baselines,
    models,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
