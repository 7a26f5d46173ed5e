"""Shared fragments for building the SQL equivalents of the queries."""

from __future__ import annotations

from shelfcheck.queries.inputs import RUN_DATE

TODAY = f"DATE '{RUN_DATE}'"
YESTERDAY = f"({TODAY} - 1)"

STORE_KEY = "region, online_store"
FEED_KEY = f"{STORE_KEY}, customers_id"
NAMED_FEED_KEY = f"{FEED_KEY}, brand_owner"
LISTING_KEY = f"{FEED_KEY}, trusted_rpc"


def all_not_null(columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns.split(", "))


def null_safe_equal(left: str, right: str, columns: str) -> str:
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}"
        for column in columns.split(", ")
    )


def shift_condition(current: str = "tday", previous: str = "yday") -> str:
    ratio = f"{current} / {previous}"
    return f"(abs({current} - {previous}) > 10 AND ({previous} = 0 OR {ratio} <= 0.8 OR {ratio} >= 1.2))"


def compare_day_over_day(
    table: str, keys: str, agg_expr: str, where: str = "true"
) -> str:
    """Build a subquery that joins each day's aggregate per key (`tday`) to the previous day's (`yday`)."""
    daily_sql = f"SELECT report_date, {keys}, {agg_expr} AS v FROM {table} WHERE {all_not_null(keys)} AND {where} GROUP BY ALL"
    return f"""(
        SELECT run_date, {keys}, coalesce(tday, 0) AS tday, coalesce(yday, 0) AS yday
        FROM (SELECT report_date AS run_date, {keys}, v AS tday FROM ({daily_sql}))
        FULL JOIN (SELECT report_date + 1 AS run_date, {keys}, v AS yday FROM ({daily_sql}))
        USING (run_date, {keys}))"""


def filter_to_run_date(query: str) -> str:
    return f"SELECT * EXCLUDE (run_date) FROM ({query}) WHERE run_date = {TODAY}"


PRODUCT = """(
    SELECT * REPLACE (upper(rtrim(region, ' ')) AS region, lower(rtrim(availability, ' ')) AS availability)
    FROM rpt_product_hist)"""
SEARCH = "(SELECT * REPLACE (upper(rtrim(market, ' ')) AS market) FROM rpt_share_of_search_hist)"
SEARCH_BY_REGION = f"(SELECT * RENAME (market AS region) FROM {SEARCH})"
BOTH_HISTORIES = f"""(
    SELECT 'product' AS source, * FROM {PRODUCT}
    UNION ALL BY NAME SELECT 'search' AS source, * FROM {SEARCH_BY_REGION})"""
LISTING_ROWS = f"(SELECT * FROM {PRODUCT} WHERE {all_not_null(LISTING_KEY)})"
DAILY_STATUS = f"""(
    SELECT {LISTING_KEY}, report_date, availability FROM {LISTING_ROWS}
    QUALIFY row_number() OVER (
        PARTITION BY {LISTING_KEY}, report_date ORDER BY loaded_at DESC, availability NULLS LAST) = 1)"""
