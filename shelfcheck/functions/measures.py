"""Measures: conditional aggregates over a subset of a group's rows.

A measure maps a SQL predicate to a SQL aggregate expression. This lets a single aggregation compute
both today's and yesterday's values, instead of aggregating twice and joining.
"""

from __future__ import annotations

from collections.abc import Callable

Measure = Callable[[str], str]


def count(value: str) -> Measure:
    """Count non-null values."""
    return lambda predicate: f"count({value}) FILTER (WHERE {predicate})"


def count_distinct(value: str) -> Measure:
    """Compute the exact count of distinct non-null values."""
    return count(f"DISTINCT {value}")


def total(value: str) -> Measure:
    """Sum non-null values, returning null if there are none."""
    return lambda predicate: f"sum({value}) FILTER (WHERE {predicate})"


def mean(value: str) -> Measure:
    """Average non-null values, returning null if there are none."""
    return lambda predicate: f"avg({value}) FILTER (WHERE {predicate})"


def minimum(value: str) -> Measure:
    """Compute the minimum non-null value, returning null if there are none."""
    return lambda predicate: f"min({value}) FILTER (WHERE {predicate})"


def pooled_mean(partial_sum: str, partial_count: str) -> Measure:
    """Compute the overall mean from partial sums and counts."""
    return (
        lambda predicate: f"try_divide({total(partial_sum)(predicate)}, {total(partial_count)(predicate)})"
    )


def round_to_integer(measure: Measure) -> Measure:
    """Round `measure` to the nearest integer, with ties rounded away from zero."""
    return lambda predicate: f"bigint(round({measure(predicate)}))"
