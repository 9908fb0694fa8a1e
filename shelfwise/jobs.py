"""Registry of the jobs by name, each a function of (spark, folder of tables)."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import analysis, catalogue, changes, decisions, quality
from shelfwise.streaming import jobs as streaming


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that reads a folder of tables, by name."""
    modules = (decisions, catalogue, changes, quality, analysis, streaming)
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in modules:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                    found[name] = fn
    return dict(sorted(found.items()))
