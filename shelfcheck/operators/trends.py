"""Listing count and availability trends across dates and aggregation levels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    grouping,
    isnotnull,
    try_divide,
    when,
)

from shelfcheck.dates import DateRange
from shelfcheck.functions import measures
from shelfcheck.functions.comparison import (
    DEFAULT_THRESHOLDS,
    Comparison,
    Thresholds,
    ratio_or_zero,
)
from shelfcheck.functions.keys import all_not_null
from shelfcheck.operators.checks import void_spike_customer
from shelfcheck.operators.compare import aggregate_day_pairs
from shelfcheck.operators.tallies import (
    MEAN_PRICE_CHANGE,
    MEAN_RATING,
    sum_daily_tallies,
    product_tallies,
)
from shelfcheck.schemas import FEED, STORE_KEY

TODAY_LABEL = "TDAY"
_LISTING_COUNTS = ("n_rpc", "n_void", "n_unknown")


def listing_count_sql(day: date) -> str:
    """Return a SQL aggregate that counts rows with a non-null `trusted_rpc` on the given day."""
    return measures.count("trusted_rpc")(f"report_date = DATE '{day}'")


def store_count_trend(
    product_history: DataFrame, run_date: date, lookback_days: int = 7
) -> DataFrame:
    """Count listings per store on the run date and on each of the preceding `lookback_days` days."""
    recent_df = product_history.filter(
        DateRange.of(run_date).with_days_before(lookback_days).covers()
    )
    counts_df = recent_df.groupBy("report_date", *STORE_KEY).agg(
        count("trusted_rpc").alias("rpc")
    )
    report_date = col("report_date")
    label = when(report_date == run_date, TODAY_LABEL).otherwise(
        report_date.cast("string")
    )
    return counts_df.select(label.alias("day_label"), *STORE_KEY, "rpc")


def daily_feed_sums(product_history: DataFrame) -> DataFrame:
    """Sum `product_tallies` by day and feed."""
    return sum_daily_tallies(product_tallies(product_history), FEED)


def daily_metrics(feed_sums: DataFrame) -> DataFrame:
    """Compute the check metrics per day and feed from one or more `daily_feed_sums` results."""
    return feed_sums.groupBy("report_date", *FEED).agg(
        *(F.sum(name).alias(name) for name in (*_LISTING_COUNTS, "reviews")),
        expr(MEAN_RATING("true")).alias("mean_rating"),
        expr(MEAN_PRICE_CHANGE("true")).alias("mean_price_change"),
    )


def availability_rollup(product_history: DataFrame) -> DataFrame:
    """Return daily void and unknown counts per feed, rolled up by store, by region and overall."""
    grouping_sets = [["report_date", *FEED[:depth]] for depth in range(len(FEED) + 1)]
    level = (
        when(grouping("region") == 1, "all")
        .when(grouping("online_store") == 1, "region")
        .when(grouping("customers_id") == 1, "store")
        .otherwise("customer")
    )
    totals_df = (
        daily_feed_sums(product_history)
        .groupingSets(grouping_sets, "report_date", *FEED)
        .agg(
            level.alias("level"), *(F.sum(name).alias(name) for name in _LISTING_COUNTS)
        )
    )
    void_share = try_divide("n_void", "n_rpc").alias("void_share")
    return totals_df.select("report_date", "level", *FEED, *_LISTING_COUNTS, void_share)


def geo_availability_change(
    product_history: DataFrame,
    run_date: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare listing counts and shares day over day, per region and availability state.

    `is_shift` applies the store-level availability rule to the whole region. Comparing
    `n_stores_shifted` with `n_stores` distinguishes a regional event from a failure at one large store.
    Rows with a null store are included in the region's totals, but not in its store counts.
    """
    valid_df = product_history.filter(all_not_null(("region", "availability")))
    stores_df = aggregate_day_pairs(
        valid_df, (*STORE_KEY, "availability"), measures.count("trusted_rpc"), run_date
    )
    is_shift = expr(thresholds.is_shift(Comparison()))
    regions_df = stores_df.groupBy("region", "availability").agg(
        F.sum("tday").alias("tday"),
        F.sum("yday").alias("yday"),
        expr("sum(tday - yday)").alias("nom_diff"),
        count("online_store").alias("n_stores"),
        count_if(is_shift & isnotnull("online_store")).alias("n_stores_shifted"),
    )
    shares = [
        f"{ratio_or_zero(day, f'sum({day}) OVER (PARTITION BY region)')} AS {day}_share"
        for day in ("tday", "yday")
    ]
    comparison_df = regions_df.selectExpr("*", *shares)
    return comparison_df.withColumns(
        {"share_diff": expr("tday_share - yday_share"), "is_shift": is_shift}
    )


def availability_week_over_week(
    product_history: DataFrame,
    run_date: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return feeds whose listing count for an availability state shifted week over week.

    `gradual` is true if no day-over-day change in that week qualified as a shift.
    """
    keys = (*FEED, "availability")
    week = DateRange.of(run_date).with_days_before(7)
    day_cols = ["week_ago", *(f"day_{offset}" for offset in range(1, 7)), "tday"]
    counts_df = (
        product_history.filter(week.covers())
        .filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            *(
                expr(f"{listing_count_sql(day)} AS {name}")
                for day, name in zip(week, day_cols)
            )
        )
    )
    any_daily_shift = " OR ".join(
        thresholds.is_shift(Comparison(*pair)) for pair in pairwise(reversed(day_cols))
    )
    shifted_df = counts_df.filter(thresholds.is_shift(Comparison("tday", "week_ago")))
    return shifted_df.selectExpr(
        *keys, "tday", "week_ago", f"NOT ({any_daily_shift}) AS gradual"
    )


def threshold_sweep(
    product_history: DataFrame,
    run_dates: DateRange,
    min_rises: Sequence[int] = (5, 10, 20, 50),
    min_percents: Sequence[int] = (5, 20, 100),
) -> DataFrame:
    """Count `void_spike_customer` alerts and affected customers for each pair of thresholds.

    The check runs once with the lowest thresholds; the other pairs are applied as filters on that result.
    """

    def build_thresholds(rise: int, percent: int) -> Thresholds:
        return Thresholds(spike_min_rise=rise, spike_min_fraction=percent / 100)

    min_thresholds = build_thresholds(min(min_rises), min(min_percents))
    alerts_df = void_spike_customer(
        product_history, run_dates, thresholds=min_thresholds
    )
    customer_aggs, total_exprs = [], []
    for index, (rise, percent) in enumerate(product(min_rises, min_percents)):
        name = f"alerts_{index}"
        customer_aggs.append(
            expr(
                f"count_if({build_thresholds(rise, percent).is_spike(Comparison())}) AS {name}"
            )
        )
        total_exprs.append(
            f"""struct({rise:d} AS min_rise, {percent:d} AS min_percent,
                       coalesce(sum({name}), 0) AS n_exceptions, count_if({name} > 0) AS n_customers)"""
        )
    customer_counts_df = alerts_df.groupBy("customers_id").agg(*customer_aggs)
    return customer_counts_df.selectExpr(
        f"array({', '.join(total_exprs)}) AS totals"
    ).selectExpr("inline(totals)")
