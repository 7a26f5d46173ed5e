"""Drill-down queries that identify the listings behind the run date's exceptions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.operators import checks, drilldown
from shelfcheck.queries import sql
from shelfcheck.queries.checks import (
    PRICE_CHANGE_DROP_SQL,
    RATING_SHIFT_SQL,
    REVIEW_COUNT_DROP_SQL,
    SEARCH_SCORE_DROP_SQL,
    SEARCH_TERM_COVERAGE_SHIFT_SQL,
    VOID_SPIKE_STORE_SQL,
)
from shelfcheck.queries.inputs import (
    RUN_DATE,
    histories,
    product_history,
    search_history,
)

_OWNED_LISTING = f"{sql.NAMED_FEED_KEY}, trusted_rpc"
_MARKET_FEED = "market, online_store, customers_id, brand_owner"
_TERM = f"{_MARKET_FEED}, search_term"


def _top_drops_sql(
    drops_sql: str,
    table: str,
    keys: str,
    item_col: str,
    mean_expr: str,
    where: str = "true",
) -> str:
    def daily_means_sql(date_expr: str, alias: str) -> str:
        return f"""(SELECT {keys}, {item_col}, {mean_expr} AS {alias} FROM {table}
                    WHERE report_date = {date_expr} AND {item_col} IS NOT NULL AND {where} GROUP BY ALL)"""

    return f"""
        SELECT {keys}, if(tday IS NULL, 'vanished', 'fell') AS kind,
               row_number() OVER (PARTITION BY {keys}, kind ORDER BY coalesce(tday, 0) - yday, {item_col})::INT AS position,
               {item_col}, tday, yday, yday - tday AS lost
        FROM {daily_means_sql(sql.YESTERDAY, "yday")} LEFT JOIN {daily_means_sql(sql.TODAY, "tday")} USING ({keys}, {item_col})
        SEMI JOIN ({drops_sql}) USING ({keys})
        WHERE yday IS NOT NULL AND (tday < yday) IS NOT false QUALIFY position <= 5"""


def listing_churn(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the listings that were added, removed or duplicated since yesterday."""
    return drilldown.listing_churn(product_history(spark, folder), run_date)


LISTING_CHURN_SQL = sql.filter_to_run_date(
    f"""
    SELECT *, CASE 0 WHEN yday THEN 'added' WHEN tday THEN 'removed' ELSE 'repeated' END AS kind
    FROM {sql.compare_day_over_day(sql.PRODUCT, sql.LISTING_KEY, "count(*)")} WHERE tday <> yday"""
)


def void_spike_listings(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the newly void listings at stores with a void spike, along with yesterday's status."""
    history = product_history(spark, folder)
    return drilldown.void_spike_listings(
        history, checks.void_spike_store(history, run_date), run_date
    )


VOID_SPIKE_LISTINGS_SQL = f"""
    SELECT {sql.LISTING_KEY}, y.report_date IS NOT NULL AS listed_yday, y.availability AS yday_status
    FROM (FROM {sql.DAILY_STATUS} WHERE report_date = {sql.TODAY} AND availability = 'void')
    JOIN ({VOID_SPIKE_STORE_SQL}) USING ({sql.STORE_KEY})
    LEFT JOIN (FROM {sql.DAILY_STATUS} WHERE report_date = {sql.YESTERDAY}) y USING ({sql.LISTING_KEY})
    WHERE y.availability IS DISTINCT FROM 'void'"""


def review_drop_top_listings(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the five products that lost the most reviews for each review count exception."""
    history = product_history(spark, folder)
    return drilldown.review_drop_top_listings(
        history, checks.review_count_drop(history, run_date), run_date
    )


REVIEW_DROP_TOP_LISTINGS_SQL = f"""
    SELECT {sql.NAMED_FEED_KEY},
           row_number() OVER (PARTITION BY {sql.NAMED_FEED_KEY} ORDER BY tday - yday, trusted_rpc)::INT AS position,
           trusted_rpc, tday, yday, yday - tday AS lost
    FROM {sql.compare_day_over_day(sql.PRODUCT, _OWNED_LISTING, "sum(number_of_customer_reviews)::BIGINT")}
    SEMI JOIN ({REVIEW_COUNT_DROP_SQL}) USING ({sql.NAMED_FEED_KEY})
    WHERE run_date = {sql.TODAY} AND tday < yday QUALIFY position <= 5"""


def price_drop_top_listings(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """For each price exception, return the top five products by drop in price change and up to five now missing."""
    history = product_history(spark, folder)
    return drilldown.price_drop_top_listings(
        history, checks.price_change_drop(history, run_date), run_date
    )


PRICE_DROP_TOP_LISTINGS_SQL = _top_drops_sql(
    PRICE_CHANGE_DROP_SQL,
    sql.PRODUCT,
    sql.NAMED_FEED_KEY,
    "trusted_rpc",
    "avg(change_on_last_period)",
    "availability <> 'void'",
)


def score_drop_top_terms(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """For each search score exception, return the top five terms by drop in mean score and up to five now missing."""
    history = search_history(spark, folder)
    return drilldown.score_drop_top_terms(
        history, checks.search_score_drop(history, run_date), run_date
    )


SCORE_DROP_TOP_TERMS_SQL = _top_drops_sql(
    SEARCH_SCORE_DROP_SQL,
    sql.SEARCH,
    _MARKET_FEED,
    "search_term",
    "round(avg(score))::BIGINT",
)


def rating_shift_like_for_like(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare like-for-like ratings for each rating exception to separate rating changes from product mix changes."""
    history = product_history(spark, folder)
    return drilldown.rating_shift_like_for_like(
        history, checks.rating_shift(history, run_date), run_date
    )


RATING_SHIFT_LIKE_FOR_LIKE_SQL = f"""
    WITH ratings AS (
        SELECT report_date, {_OWNED_LISTING}, avg(normalised_ratings) AS rating FROM {sql.PRODUCT}
        WHERE availability <> 'void' AND normalised_ratings IS NOT NULL GROUP BY ALL),
    pairs AS (
        SELECT {sql.NAMED_FEED_KEY}, t.rating AS later, y.rating AS earlier
        FROM ratings t JOIN ratings y USING ({_OWNED_LISTING})
        WHERE t.report_date = {sql.TODAY} AND y.report_date = {sql.YESTERDAY})
    SELECT {sql.NAMED_FEED_KEY}, tday, yday,
           count(later) AS n_matched, avg(later) AS matched_tday, avg(earlier) AS matched_yday
    FROM ({RATING_SHIFT_SQL}) LEFT JOIN pairs USING ({sql.NAMED_FEED_KEY}) GROUP BY ALL"""


def search_coverage_products(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the products lost or gained for each search term exception, and whether they are still listed."""
    product_df, search_df = histories(spark, folder)
    coverage_shifts_df = checks.search_term_coverage_shift(search_df, run_date)
    return drilldown.search_coverage_products(
        product_df, search_df, coverage_shifts_df, run_date
    )


SEARCH_COVERAGE_PRODUCTS_SQL = f"""
    SELECT s.*, EXISTS (
        FROM {sql.PRODUCT} p WHERE p.report_date = {sql.TODAY} AND p.availability <> 'void' AND p.region = s.market
        AND {sql.null_safe_equal("p", "s", "online_store, customers_id, trusted_rpc")}) AS listed_today
    FROM (
        SELECT {_TERM}, trusted_rpc, if(min(report_date) = {sql.TODAY}, 'gained', 'lost') AS kind
        FROM {sql.SEARCH} SEMI JOIN ({SEARCH_TERM_COVERAGE_SHIFT_SQL}) USING ({_TERM})
        WHERE report_date IN ({sql.TODAY}, {sql.YESTERDAY}) AND trusted_rpc IS NOT NULL
        GROUP BY {_TERM}, trusted_rpc HAVING count(DISTINCT report_date) = 1) s"""


def listing_audit_sample(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a deterministic sample of 20 void and 20 unknown listings per store for manual review."""
    return drilldown.listing_audit_sample(product_history(spark, folder), run_date)
