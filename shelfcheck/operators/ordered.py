"""Window computations over ordered rows: running totals and runs of consecutive days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lag,
    lit,
    shiftright,
    struct,
    when,
)

from shelfcheck.operators.frames import shared

_BAND_BITS = 12


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_columns: Sequence[str],
    band: Column | None = None,
) -> DataFrame:
    """Add `<column>_so_far`, the cumulative sum per key including the current row, and `<column>_total`.

    To avoid sorting a whole key in one task, rows are split into range buckets (`band`) along
    `order_by`. A row's running total is its cumulative sum within the bucket plus the totals of all
    preceding buckets. By default `order_by` must hold integers that are unique per key, and a bucket
    spans 4096 values. Null keys are treated like any other key.
    """
    band = shiftright(order_by, _BAND_BITS) if band is None else band
    banded = shared(df).withColumn(
        "band", struct(struct(*keys).alias("key"), band.alias("number"))
    )

    key_window = Window.partitionBy("band.key")
    preceding_window = key_window.orderBy("band.number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    band_sums = banded.groupBy("band").agg(
        *(F.sum(column).alias(column) for column in value_columns)
    )
    offsets = band_sums.select(
        "band",
        *(
            F.sum(column).over(preceding_window).alias(f"{column}_before")
            for column in value_columns
        ),
        *(
            F.sum(column).over(key_window).alias(f"{column}_total")
            for column in value_columns
        ),
    )

    band_window = (
        Window.partitionBy("band")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sums = {
        f"{column}_so_far": F.sum(column).over(band_window)
        + coalesce(f"{column}_before", lit(0))
        for column in value_columns
    }
    temp_columns = ("band", *(f"{column}_before" for column in value_columns))
    return banded.join(offsets, "band").withColumns(cumulative_sums).drop(*temp_columns)


def consecutive_runs(
    df: DataFrame, keys: Sequence[str], date_column: str, split_on: Sequence[str] = ()
) -> DataFrame:
    """Collapse one row per key and day into maximal runs of consecutive calendar days (gaps and islands).

    A change in any `split_on` column also ends a run. Returns the keys, `first_date`, `last_date`, the
    `split_on` columns and `n_days`.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_column)
    continues_run = (
        lag(date_column).over(date_window).eqNullSafe(date_sub(date_column, 1))
    )
    for column in split_on:
        continues_run &= lag(column).over(date_window).eqNullSafe(col(column))
    return (
        df.withColumn("start", when(~continues_run, col(date_column)))
        .withColumn(
            "first_date",
            F.max("start").over(date_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "first_date", *split_on)
        .agg(
            F.max(date_column).alias("last_date"),
            count("*").cast("int").alias("n_days"),
        )
        .select(*keys, "first_date", "last_date", *split_on, "n_days")
    )
