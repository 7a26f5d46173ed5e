"""Helpers for comparing Spark results with DuckDB results and with each other, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcheck.schemas import ALL_TABLES


def run_sql(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def _strip_timezones(table: pa.Table) -> pa.Table:
    """Make timestamps timezone-naive, since Spark's are tagged as UTC and the stored ones are naive."""
    fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted row tuples, sorting by floating-point columns last so rounding errors do not affect the order."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same column names, types and rows, including duplicates."""
    actual, expected = (
        _strip_timezones(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def read_pandas(query: str, folder: str) -> pd.DataFrame:
    return run_sql(query, folder).to_pandas()
