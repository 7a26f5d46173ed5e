"""Queries on listing counts and availability over several days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.dates import get_loaded_date_range
from shelfcheck.operators import baselines, trends
from shelfcheck.operators.exceptions import get_checkable_dates
from shelfcheck.queries import sql
from shelfcheck.queries.inputs import RUN_DATE, product_history

_FIRST_DAY = "(SELECT min(report_date) FROM rpt_product_hist)"
_LAST_DAY = "(SELECT max(report_date) FROM rpt_product_hist)"


def _dense_daily_counts_sql(keys: str, first: str, last: str) -> str:
    """Build a subquery of daily listing counts per key from `first` to `last`, zero-filling missing days."""
    return f"""(
        SELECT report_date, {keys}, count(trusted_rpc) AS rpc
        FROM (SELECT {keys}, unnest(generate_series({first}, {last}, INTERVAL 1 DAY))::DATE AS report_date
              FROM {sql.PRODUCT} p WHERE {sql.all_not_null(keys)} GROUP BY {keys})
        LEFT JOIN {sql.PRODUCT} USING (report_date, {keys}) GROUP BY ALL)"""


def store_count_trend(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily product counts per store for the run date and the previous seven days."""
    return trends.store_count_trend(product_history(spark, folder), run_date)


STORE_COUNT_TREND_SQL = f"""
    SELECT CASE report_date WHEN {sql.TODAY} THEN 'TDAY' ELSE report_date::TEXT END AS day_label,
           {sql.STORE_KEY}, count(trusted_rpc) AS rpc
    FROM {sql.PRODUCT} WHERE {sql.TODAY} - report_date BETWEEN 0 AND 7 GROUP BY ALL"""


def availability_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily void and unknown counts per feed, with subtotals per store, per region and overall."""
    return trends.availability_rollup(product_history(spark, folder))


AVAILABILITY_ROLLUP_SQL = f"""
    SELECT report_date, ['customer', 'store', 'region', 'all'][bit_count(grouping({sql.FEED_KEY})) + 1] AS level,
           {sql.FEED_KEY}, count(trusted_rpc) AS n_rpc,
           count(trusted_rpc) FILTER (availability = 'void') AS n_void,
           count(trusted_rpc) FILTER (availability = 'unknown') AS n_unknown,
           n_void / nullif(n_rpc, 0) AS void_share
    FROM {sql.PRODUCT} GROUP BY report_date, ROLLUP ({sql.FEED_KEY})"""


def geo_availability_change(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each region's day-over-day change in availability distribution and the number of stores affected."""
    return trends.geo_availability_change(product_history(spark, folder), run_date)


GEO_AVAILABILITY_CHANGE_SQL = f"""
    WITH regions AS (
        FROM {sql.compare_day_over_day(sql.PRODUCT, "region, availability", "count(trusted_rpc)")}),
    stores AS (
        SELECT run_date, region, availability, count(*) AS n_stores,
               count(*) FILTER ({sql.shift_condition()}) AS n_stores_shifted
        FROM {sql.compare_day_over_day(sql.PRODUCT, f"{sql.STORE_KEY}, availability", "count(trusted_rpc)")} GROUP BY ALL)
    SELECT region, availability, tday, yday, tday - yday AS nom_diff,
           coalesce(n_stores, 0) AS n_stores, coalesce(n_stores_shifted, 0) AS n_stores_shifted,
           tday / greatest(sum(tday) OVER (PARTITION BY region), 1) AS tday_share,
           yday / greatest(sum(yday) OVER (PARTITION BY region), 1) AS yday_share,
           tday_share - yday_share AS share_diff, {sql.shift_condition()} AS is_shift
    FROM regions LEFT JOIN stores USING (run_date, region, availability) WHERE run_date = {sql.TODAY}"""


def availability_week_over_week(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare availability week over week to detect gradual drift that the daily checks miss."""
    return trends.availability_week_over_week(product_history(spark, folder), run_date)


AVAILABILITY_WEEK_OVER_WEEK_SQL = f"""
    SELECT {sql.FEED_KEY}, availability, arg_max(rpc, report_date) AS tday, arg_min(rpc, report_date) AS week_ago,
           NOT bool_or({sql.shift_condition("rpc", "previous")}) AS gradual
    FROM (SELECT *, lag(rpc) OVER (PARTITION BY {sql.FEED_KEY}, availability ORDER BY report_date) AS previous
          FROM {_dense_daily_counts_sql(f"{sql.FEED_KEY}, availability", f"{sql.TODAY} - 7", sql.TODAY)})
    GROUP BY ALL HAVING {sql.shift_condition("tday", "week_ago")}"""


def rolling_count_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find product count outliers relative to the rolling median of the previous seven days."""
    history = product_history(spark, folder)
    return baselines.rolling_count_outliers(history, get_loaded_date_range(history))


ROLLING_COUNT_OUTLIERS_SQL = f"""
    SELECT *, median(rpc) OVER (
        PARTITION BY {sql.FEED_KEY} ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)::BIGINT AS baseline
    FROM {_dense_daily_counts_sql(sql.FEED_KEY, _FIRST_DAY, _LAST_DAY)}
    QUALIFY report_date >= {_FIRST_DAY} + 7 AND {sql.shift_condition("rpc", "baseline")}"""


def last_good_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Find product count outliers relative to the last day that passed the check."""
    history = product_history(spark, folder)
    return baselines.last_good_baseline(history, get_loaded_date_range(history).last)


LAST_GOOD_BASELINE_SQL = f"""
    WITH RECURSIVE counts AS MATERIALIZED (FROM {_dense_daily_counts_sql(sql.FEED_KEY, "min(p.report_date)", _LAST_DAY)}),
    walk AS (
        SELECT *, report_date AS baseline_date, rpc AS baseline FROM counts
        QUALIFY report_date = min(report_date) OVER (PARTITION BY {sql.FEED_KEY})
        UNION ALL
        SELECT c.*, if({sql.shift_condition("c.rpc", "w.baseline")}, w.baseline_date, c.report_date),
               if({sql.shift_condition("c.rpc", "w.baseline")}, w.baseline, c.rpc)
        FROM walk w JOIN counts c ON {sql.null_safe_equal("w", "c", sql.FEED_KEY)} AND c.report_date = w.report_date + 1)
    SELECT * FROM walk WHERE baseline_date < report_date"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts the customer void check would have raised for each of twelve threshold pairs."""
    history = product_history(spark, folder)
    return trends.threshold_sweep(history, get_checkable_dates(history))


THRESHOLD_SWEEP_SQL = f"""
    WITH voids AS (
        FROM {sql.compare_day_over_day(sql.PRODUCT, sql.NAMED_FEED_KEY, "count(trusted_rpc)", "availability = 'void'")}
        WHERE run_date > {_FIRST_DAY} AND run_date <= {_LAST_DAY})
    SELECT min_rise, min_percent, count(run_date) AS n_exceptions, count(DISTINCT customers_id) AS n_customers
    FROM (SELECT min_rise, unnest([5, 20, 100]) AS min_percent FROM unnest([5, 10, 20, 50]) rises(min_rise))
    LEFT JOIN voids ON tday - yday > min_rise AND (yday = 0 OR (tday - yday) / yday > min_percent / 100)
    GROUP BY ALL"""
