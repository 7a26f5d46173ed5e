"""Queries on the search history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.operators import search
from shelfcheck.plans.incremental import store_product_sketches
from shelfcheck.queries import sql
from shelfcheck.queries.inputs import RUN_DATE, search_history
from shelfcheck.workspace import scratch_folder

_TERM = "market, online_store, search_term"


def share_of_search_shift(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the day-over-day change in each customer's share of products per store and search term."""
    return search.share_of_search_shift(search_history(spark, folder), run_date)


SHARE_OF_SEARCH_SHIFT_SQL = sql.filter_to_run_date(f"""
    SELECT *, tday / greatest(sum(tday) OVER term, 1) AS tday_share,
           yday / greatest(sum(yday) OVER term, 1) AS yday_share, tday_share - yday_share AS share_diff
    FROM {sql.compare_day_over_day(sql.SEARCH, f"{_TERM}, customers_id", "count(DISTINCT trusted_rpc)", "trusted_rpc IS NOT NULL")}
    WINDOW term AS (PARTITION BY run_date, {_TERM})""")


def score_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the day-over-day drift in each store's search score distribution across the full history."""
    return search.score_distribution_drift(search_history(spark, folder))


SCORE_DISTRIBUTION_DRIFT_SQL = f"""
    SELECT run_date AS report_date, market, online_store, n_tday, n_yday,
           max(abs(tday_below / n_tday - yday_below / n_yday)) AS distance
    FROM (
        SELECT *, sum(tday) OVER store::BIGINT AS n_tday, sum(tday) OVER (store ORDER BY score) AS tday_below,
               sum(yday) OVER store::BIGINT AS n_yday, sum(yday) OVER (store ORDER BY score) AS yday_below
        FROM {sql.compare_day_over_day(sql.SEARCH, "market, online_store, score", "count(*)")}
        WINDOW store AS (PARTITION BY run_date, market, online_store))
    WHERE n_tday > 0 AND n_yday > 0 GROUP BY ALL"""


def search_term_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Find search terms with case or trailing-space variants that exact matching treats as distinct."""
    return search.search_term_spellings(search_history(spark, folder))


_TERM_COUNTS = f"""(
    SELECT market, search_term, count(*) AS n FROM {sql.SEARCH}
    WHERE {sql.all_not_null("market, search_term")} GROUP BY ALL)"""

SEARCH_TERM_SPELLINGS_SQL = f"""
    SELECT market, lower(rtrim(search_term, ' ')) AS term, count(*) AS n_spellings, sum(n)::BIGINT AS n_rows,
           first(search_term ORDER BY n DESC, search_term) AS top_spelling, max(n) AS top_rows
    FROM {_TERM_COUNTS} GROUP BY ALL HAVING n_spellings > 1"""


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the search terms estimated to account for at least 1% of their market's rows."""
    return search.frequent_terms(search_history(spark, folder))


APPROX_FREQUENT_TERMS_SQL = f"""
    SELECT market, search_term, n AS est_rows, sum(n) OVER (PARTITION BY market)::BIGINT AS market_rows
    FROM {_TERM_COUNTS} QUALIFY 100 * est_rows >= market_rows"""


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lower, middle and upper search score quantiles per store and day."""
    return search.score_quantiles(search_history(spark, folder))


def approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sketch per store and day, then use them to estimate one-day and eight-day distinct product counts."""
    sketches = store_product_sketches(
        search_history(spark, folder), scratch_folder(spark, "sketches")
    )
    return search.distinct_products_trend(sketches.read())
