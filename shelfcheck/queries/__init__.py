"""Predefined queries: each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

They connect the operators, jobs and models to a source, and also serve as usage examples.
Queries that write output do so in a new temporary folder, then read it back and return it.

Where a query can be expressed in SQL, a `*_SQL` constant next to it holds the DuckDB equivalent, using the
default arguments and the raw tables. The tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcheck.queries import (
    catalog,
    checks,
    drilldown,
    exceptions,
    integrity,
    listings,
    loads,
    models,
    reports,
    search,
    trends,
)

_MODULES = (
    catalog,
    checks,
    drilldown,
    exceptions,
    integrity,
    listings,
    loads,
    models,
    reports,
    search,
    trends,
)


def by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
