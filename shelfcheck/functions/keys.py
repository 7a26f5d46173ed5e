"""Predicates and sort keys for nullable key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

# Part of the storage layout: changing the shard count requires rebuilding existing tables.
_STORE_SHARDS = 16


def all_not_null(columns: Sequence[str]) -> str:
    """Return a predicate requiring all columns to be non-null. Unlike `dropna`, it can be pushed down."""
    return (
        f"({' AND '.join(f'`{column}` IS NOT NULL' for column in columns) or 'true'})"
    )


def null_safe_join_condition(
    left_alias: str, right_alias: str, columns: Sequence[str]
) -> Column:
    """Return a null-safe equality condition for joining two aliased DataFrames."""
    return expr(
        " AND ".join(
            f"{left_alias}.`{column}` <=> {right_alias}.`{column}`"
            for column in columns
        )
    )


def nulls_last(*columns: str) -> str:
    """Return struct fields that sort by the given columns in order, with nulls last."""
    return ", ".join(f"{column} IS NULL, {column}" for column in columns)


def latest_record_sort_key(*tie_breakers: str) -> str:
    """Return a struct that sorts by `loaded_at` descending, then by the tie breakers ascending, nulls last.

    It includes the tie breakers and `loaded_at`, so `min` returns all their values from the same row.
    """
    return f"struct(-unix_micros(loaded_at), {nulls_last(*tie_breakers)}, loaded_at)"


def store_shard() -> Column:
    """Return the hash partition of `online_store`, for tables with no date column to partition by."""
    return pmod(F.hash("online_store"), lit(_STORE_SHARDS))
