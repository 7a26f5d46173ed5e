"""Check product counts against baselines that are more stable than the previous day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    map_from_entries,
    map_values,
    struct,
)

from shelfcheck.dates import DateRange
from shelfcheck.functions.comparison import DEFAULT_THRESHOLDS, Comparison, Thresholds
from shelfcheck.functions.keys import all_not_null
from shelfcheck.schemas import FEED

MEDIAN_DAYS = 7


def _count_series(product_history: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return one row per feed, with a `counts` map from date to listing count.

    Feeds whose count never exceeds the minimum reportable change cannot shift, and are filtered out.
    """
    valid_rows = product_history.filter(all_not_null(FEED))
    daily_counts = valid_rows.groupBy(*FEED, "report_date").agg(
        count("trusted_rpc").alias("rpc")
    )
    series = daily_counts.groupBy(*FEED).agg(
        map_from_entries(collect_list(struct("report_date", "rpc"))).alias("counts")
    )
    return series.filter(array_max(map_values("counts")) > thresholds.shift_min_move)


def _count_on(date_sql: str) -> str:
    return f"coalesce(try_element_at(counts, {date_sql}), 0)"


def rolling_count_outliers(
    product_history: DataFrame,
    loaded_dates: DateRange,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the days on which a feed's count shifts from its median over the previous seven days.

    Every day in `loaded_dates` after the first seven is checked, and a day without rows counts as 0.
    """
    # Only a day with rows, or in the week after one, can differ from its baseline.
    weeks_sql = f"transform(map_keys(counts), day -> sequence(day, date_add(day, {MEDIAN_DAYS})))"
    lagged_counts_sql = ", ".join(
        _count_on(f"date_sub(report_date, {offset + 1})")
        for offset in range(MEDIAN_DAYS)
    )
    return (
        _count_series(product_history, thresholds)
        .selectExpr(
            "*", f"explode(array_distinct(flatten({weeks_sql}))) AS report_date"
        )
        .filter(loaded_dates.without_first_days(MEDIAN_DAYS).covers())
        .selectExpr(
            "report_date",
            *FEED,
            f"{_count_on('report_date')} AS rpc",
            f"sort_array(array({lagged_counts_sql}))[{MEDIAN_DAYS // 2}] AS baseline",
        )
        .filter(thresholds.is_shift(Comparison("rpc", "baseline")))
    )


def last_good_baseline(
    product_history: DataFrame,
    last_day: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the days up to `last_day` on which a feed's count shifts from its last known good count.

    A feed's first day is assumed good. Each later day's status depends on the earlier ones, so the days
    are folded in date order. An outage is reported until it ends, and the recovery triggers no alert.
    """
    first_day_sql = "array_min(map_keys(counts))"
    days_sql = f"""transform(
        sequence({first_day_sql}, DATE '{last_day}'), day -> struct(day AS report_date, {_count_on("day")} AS rpc))"""
    # Collect the last good day as of each day. A good day is its own baseline.
    last_good_days_sql = f"""aggregate(
        slice(days, 2, size(days)),
        slice(days, 1, 1),
        (good, day) -> array_append(good, if(
            {thresholds.is_shift(Comparison("day.rpc", "element_at(good, -1).rpc"))}, element_at(good, -1), day)))"""
    return (
        _count_series(
            product_history.filter(col("report_date") <= last_day), thresholds
        )
        .selectExpr(*FEED, f"{days_sql} AS days")
        .selectExpr(
            *FEED, f"inline(arrays_zip(days, {last_good_days_sql})) AS (day, good)"
        )
        .filter("good.report_date < day.report_date")
        .selectExpr(
            "day.report_date",
            *FEED,
            "day.rpc",
            "good.report_date AS baseline_date",
            "good.rpc AS baseline",
        )
    )
