"""Forecast each feed's product count with a prediction interval, as an alternative to fixed thresholds.

Several forecasting rules are backtested on every earlier day, across all feeds, and the best one
produces the forecast. The interval spans all the rules' forecasts, so that it also covers a feed
recovering from a bad day, plus a margin calibrated in the backtest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    datediff,
    expr,
    get,
    greatest,
    lit,
    percentile_approx,
    sort_array,
    sqrt,
)

from shelfcheck.functions.keys import all_not_null
from shelfcheck.schemas import FEED
from shelfcheck.workspace import checkpoint

# A rule maps the lagged daily counts, most recent first, to a forecast.
ForecastRule = Callable[[Sequence[Column]], Column]

_LOOKBACK_DAYS = 3

# Share of backtest days on which a rule or margin must hold. Over a long history, none holds every day.
_TYPICAL_DAY_QUANTILE = 0.9

# Expands a feed's sparse `days` into a dense array of counts indexed by age in days. Gaps are filled
# with 0, and the days before the feed's first day are padded with that day's count.
_DAILY_COUNTS_SQL = f"""concat(
    flatten(transform(days, (day, i) ->
        array_append(array_repeat(0L, day.age - coalesce(get(days, i - 1).age + 1, 0)), day.n))),
    array_repeat(element_at(days, -1).n, {_LOOKBACK_DAYS}))"""

# The naive forecast (repeat the last count) comes first, as the baseline the other rules must beat.
_FORECAST_RULES: tuple[ForecastRule, ...] = (
    lambda lags: lags[0],
    lambda lags: lags[0] + (lags[1] - lags[0]) / 4,
    lambda lags: sort_array(array(*lags))[_LOOKBACK_DAYS // 2],
)


def listing_count_forecast(
    product_history: DataFrame, run_date: date, coverage: float = 0.95
) -> DataFrame:
    """Forecast the run date from earlier days only, with an interval targeting a `coverage` share of the feeds."""
    feeds = checkpoint(
        product_history.filter(col("report_date") <= run_date)
        .filter(all_not_null(FEED))
        .groupBy(*FEED, datediff(lit(run_date), "report_date").alias("age"))
        .agg(count("trusted_rpc").alias("n"))
        .groupBy(*FEED)
        .agg(
            F.max("age").alias("feed_age"),
            expr("sort_array(collect_list(struct(age, n)))").alias("days"),
        )
        .filter("feed_age > 0")
        .selectExpr(*FEED, "feed_age", f"{_DAILY_COUNTS_SQL} AS counts")
    )
    best_rule_index, width = _backtest_rules(feeds, coverage)
    margin = width * col("usual_error")
    intervals = _with_forecasts(feeds.withColumn("age", lit(0))).select(
        *FEED,
        "actual",
        get("forecasts", best_rule_index).alias("forecast"),
        greatest(array_min("forecasts") - margin, lit(0.0)).alias("low"),
        (array_max("forecasts") + margin).alias("high"),
    )
    return intervals.withColumn("is_outlier", expr("actual NOT BETWEEN low AND high"))


def _with_forecasts(feeds: DataFrame) -> DataFrame:
    """Add the actual count and every rule's forecast for the date `age` days before the run date.

    Listings are added and removed individually, so `usual_error` scales with the square root of feed size.
    """
    actual, *lags = (expr(f"counts[age + {lag}]") for lag in range(_LOOKBACK_DAYS + 1))
    forecasts = array(*(rule(lags).cast("double") for rule in _FORECAST_RULES))
    error_scale = sqrt(array_max(forecasts) + 1)
    return feeds.withColumns(
        {"actual": actual, "forecasts": forecasts, "usual_error": error_scale}
    )


def _backtest_rules(feeds: DataFrame, coverage: float) -> tuple[int, float]:
    """Return the best rule's index and the margin, in units of `usual_error`, that met `coverage` on typical days.

    A few large faults dominate a day's mean absolute error, so a rule replaces the naive baseline
    only if it was at least as accurate on nearly every day.
    """
    feed_days = feeds.filter("feed_age > 1").selectExpr(
        "*", "explode(sequence(1, feed_age - 1)) AS age"
    )
    mae_sql = ", ".join(
        f"avg(abs(actual - forecasts[{i}]))" for i in range(len(_FORECAST_RULES))
    )
    excess = expr(
        "greatest(array_min(forecasts) - actual, actual - array_max(forecasts), 0) / usual_error"
    )
    daily_metrics = (
        _with_forecasts(feed_days)
        .groupBy("age")
        .agg(
            expr(f"array({mae_sql})").alias("errors"),
            percentile_approx(excess, coverage).alias("width"),
        )
        .collect()
    )
    if not daily_metrics:
        return 0, 1.0
    errors = np.array([row.errors for row in daily_metrics])
    is_eligible = (errors <= errors[:, :1]).mean(axis=0) >= _TYPICAL_DAY_QUANTILE
    width = np.quantile(
        [row.width for row in daily_metrics], _TYPICAL_DAY_QUANTILE, method="higher"
    )
    return int(np.argmin(np.where(is_eligible, errors.sum(axis=0), np.inf))), float(
        width
    )
