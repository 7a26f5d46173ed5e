"""Day-over-day comparison of any measure by any grouping keys, used by the checks."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shelfcheck.dates import DateRange, get_comparison_date_range
from shelfcheck.functions.codes import normalise_region_codes
from shelfcheck.functions.comparison import Comparison
from shelfcheck.functions.keys import all_not_null
from shelfcheck.functions.measures import Measure, total
from shelfcheck.operators.joins import semi_join

Regions = Collection[str] | DataFrame | None


def filter_by_regions(df: DataFrame, regions: Regions) -> DataFrame:
    """Filter to `regions`, given as codes or as a DataFrame's `region` column. None keeps all rows."""
    if regions is None:
        return df
    if isinstance(regions, DataFrame):
        return semi_join(df, regions, ["region"])
    return df.filter(col("region").isin(normalise_region_codes(regions)))


def explode_run_dates(df: DataFrame, run_dates: date | DateRange) -> DataFrame:
    """Emit each row once per `run_date` equal to its report date or the next day, dropping other rows.

    Unlike `lag`, grouping by `run_date` detects keys that disappear and never compares across a date gap.
    """
    dates = DateRange.of(run_dates)
    df = df.filter(get_comparison_date_range(dates).covers())
    if len(dates) == 1:
        return df.selectExpr("*", f"DATE '{dates.first}' AS run_date")
    run_date_expr = "explode(array(report_date, date_add(report_date, 1)))"
    return df.selectExpr("*", f"{run_date_expr} AS run_date").filter(
        dates.covers("run_date")
    )


def day_over_day_aggregates(
    measure: Measure, where: str = "true", prefix: str = ""
) -> list[Column]:
    """Build the `<prefix>tday` and `<prefix>yday` aggregates over `explode_run_dates` rows matching `where`."""
    predicates = {
        "tday": f"report_date = run_date AND ({where})",
        "yday": f"report_date < run_date AND ({where})",
    }
    return [
        expr(f"{measure(predicate)} AS {prefix}{name}")
        for name, predicate in predicates.items()
    ]


def aggregate_day_pairs(
    df: DataFrame, keys: Sequence[str], measure: Measure, run_dates: date | DateRange
) -> DataFrame:
    """Aggregate `measure` by `run_date` and `keys` into `tday` and `yday`. A day with no value is null."""
    if len(DateRange.of(run_dates)) > 1:
        # Each day contributes to two run dates, so pre-aggregate to avoid doubling the input rows.
        grouped = df.filter(get_comparison_date_range(run_dates).covers()).groupBy(
            "report_date", *keys
        )
        df = grouped.agg(expr(f"{measure('true')} AS daily_value"))
        measure = total("daily_value")
    return (
        explode_run_dates(df, run_dates)
        .groupBy("run_date", *keys)
        .agg(*day_over_day_aggregates(measure))
    )


def day_over_day(
    df: DataFrame,
    keys: Sequence[str],
    measure: Measure,
    run_dates: date | DateRange,
    where: Column | str | None = None,
) -> DataFrame:
    """Compare `measure` on the run date with the previous calendar day, in one scan and one shuffle.

    Returns the keys with `tday`, `yday`, `nom_diff`, `abs_diff`, `dec_diff` and `change`, for every
    key that has rows on either day. Rows with a null key are dropped, and a missing daily value
    defaults to 0. Given a range of run dates, compares each one and adds a `run_date` column.
    """
    if where is not None:
        df = df.filter(where)
    aggregated_df = aggregate_day_pairs(
        df.filter(all_not_null(keys)), keys, measure, run_dates
    )
    key_columns = (
        ["run_date", *keys] if isinstance(run_dates, DateRange) else list(keys)
    )
    return aggregated_df.selectExpr(*key_columns, *Comparison().columns())
