"""Queries for data integrity issues that day-over-day thresholds cannot detect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.operators import identity, integrity, repeats
from shelfcheck.queries import sql
from shelfcheck.queries.inputs import (
    FIRST_RUN_TIME,
    RUN_DATE,
    histories,
    product_history,
    tables,
)
from shelfcheck.schemas import ALL_TABLES, CUSTOMERS

_OBSERVED = "availability, number_of_customer_reviews, normalised_ratings, change_on_last_period"


def stores_not_loaded(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the stores that delivered product or search snapshots yesterday but none today."""
    return integrity.stores_not_loaded(*histories(spark, folder), run_date)


STORES_NOT_LOADED_SQL = f"""
    SELECT source, {sql.STORE_KEY}, count(*) AS yday_rows, count(DISTINCT customers_id) AS yday_customers
    FROM {sql.BOTH_HISTORIES}
    ANTI JOIN (FROM {sql.BOTH_HISTORIES} WHERE report_date = {sql.TODAY}) USING (source, {sql.STORE_KEY})
    WHERE report_date = {sql.YESTERDAY} AND {sql.all_not_null(sql.STORE_KEY)} GROUP BY ALL"""


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer IDs, store IDs and store names with no match in the customer and store tables."""
    source = tables(spark, folder)
    return integrity.referential_integrity(
        {table.name: source.read_raw(table) for table in ALL_TABLES}
    )


REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::TEXT AS bad_value, count(*) AS n_rows
        FROM {table} WHERE NOT EXISTS (FROM {parent_table} WHERE {parent_column} = {column}) GROUP BY {column}"""
    for table, column, parent_table, parent_column in (
        ("products", "customer_id", "customers", "id"),
        ("customers_reports", "customer_id", "customers", "id"),
        ("rpt_product_hist", "customers_id", "customers", "id"),
        ("rpt_share_of_search_hist", "customers_id", "customers", "id"),
        ("products", "online_store_id", "online_stores", "id"),
        ("rpt_product_hist", "online_store", "online_stores", "name"),
        ("rpt_share_of_search_hist", "online_store", "online_stores", "name"),
    )
)


def duplicate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate loads by store and day, distinguishing exact duplicates from conflicting versions."""
    return repeats.duplicate_snapshots(product_history(spark, folder))


DUPLICATE_SNAPSHOTS_SQL = f"""
    SELECT report_date, {sql.STORE_KEY}, count(*) AS n_listings, count(*) FILTER (n > 1) AS n_repeated,
           (sum(n) - count(*))::BIGINT AS n_extra_rows, count(*) FILTER (versions > 1) AS n_conflicting
    FROM (SELECT report_date, {sql.LISTING_KEY}, count(*) AS n, count(DISTINCT ({_OBSERVED})) AS versions
          FROM {sql.LISTING_ROWS} GROUP BY ALL)
    GROUP BY ALL HAVING n_repeated > 0"""


def frozen_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale feed snapshots that are identical to the previous day's."""
    return repeats.frozen_feeds(product_history(spark, folder))


FROZEN_FEEDS_SQL = f"""
    WITH days AS (
        SELECT report_date, {sql.FEED_KEY}, count(DISTINCT trusted_rpc) AS n_listings,
               list_sort(list(DISTINCT (trusted_rpc, {_OBSERVED}))) AS content
        FROM {sql.LISTING_ROWS} GROUP BY ALL)
    SELECT t.report_date, {sql.FEED_KEY}, t.n_listings FROM days t JOIN days y USING ({sql.FEED_KEY})
    WHERE t.report_date = y.report_date + 1 AND t.content IS NOT DISTINCT FROM y.content AND t.n_listings >= 10"""


def null_rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily null rate per store and column, alongside the previous day's rate."""
    return integrity.null_rate_profile(product_history(spark, folder))


_NULL_RATES = " UNION ALL ".join(
    f"""SELECT report_date, {sql.STORE_KEY}, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_null, n_null / n_rows AS null_rate
        FROM {sql.PRODUCT} GROUP BY report_date, {sql.STORE_KEY}"""
    for column in f"customers_id, brand_owner, brand, trusted_rpc, {_OBSERVED}".split(
        ", "
    )
)

NULL_RATE_PROFILE_SQL = f"""
    WITH rates AS ({_NULL_RATES})
    SELECT t.*, y.null_rate AS yday_rate FROM rates t LEFT JOIN rates y
    ON t.report_date = y.report_date + 1 AND {sql.null_safe_equal("t", "y", f"{sql.STORE_KEY}, column_name")}"""


def load_progress(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each store's row count at the first daily run with its typical count at that time."""
    return integrity.load_progress(*histories(spark, folder), run_date, FIRST_RUN_TIME)


LOAD_PROGRESS_SQL = f"""
    WITH arrived AS (
        SELECT source, {sql.STORE_KEY}, {sql.TODAY} - report_date AS age, count(*) AS total,
               count(*) FILTER (loaded_at < report_date + INTERVAL 7 HOUR) AS n
        FROM {sql.BOTH_HISTORIES} WHERE age BETWEEN 0 AND 7 AND {sql.all_not_null(sql.STORE_KEY)} GROUP BY ALL)
    SELECT source, {sql.STORE_KEY}, max(coalesce(n, 0)) FILTER (age = 0) AS n_rows,
           (median(coalesce(n, 0)) FILTER (age > 0))::BIGINT AS usual_rows,
           (median(coalesce(total, 0)) FILTER (age > 0))::BIGINT AS usual_total,
           n_rows / nullif(usual_rows, 0) AS progress, 5 * n_rows < 4 * usual_rows AS is_behind,
           5 * n_rows < 4 * usual_total AS is_loading
    FROM (SELECT DISTINCT source, {sql.STORE_KEY}, unnest(range(8)) AS age FROM arrived)
    LEFT JOIN arrived USING (source, {sql.STORE_KEY}, age) GROUP BY source, {sql.STORE_KEY}"""


def load_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each store's snapshot load latency to help schedule the checks."""
    return integrity.load_lateness(*histories(spark, folder))


LOAD_LATENESS_SQL = f"""
    SELECT source, {sql.STORE_KEY}, count(*) AS n_rows, count(*) FILTER (delay >= 86400) AS n_late,
           list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_delay,
           list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay, max(delay) AS max_delay
    FROM (SELECT *, floor((epoch_us(loaded_at) - epoch_us(report_date)) / 1e6)::BIGINT AS delay
          FROM {sql.BOTH_HISTORIES})
    GROUP BY source, {sql.STORE_KEY}"""


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer IDs that are linked by renames or shared names."""
    return identity.customer_identity_groups(
        *histories(spark, folder), tables(spark, folder).read(CUSTOMERS)
    )


CUSTOMER_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE pairs AS MATERIALIZED (
        FROM (SELECT id, name FROM customers UNION SELECT customers_id, brand_owner FROM {sql.BOTH_HISTORIES})
        WHERE id IS NOT NULL AND name IS NOT NULL),
    reach (origin, id) AS (
        SELECT id, id FROM pairs
        UNION SELECT origin, b.id FROM reach r JOIN pairs a ON a.id = r.id JOIN pairs b ON b.name = a.name)
    SELECT origin AS customers_id, min(id) AS group_id, count(DISTINCT id) AS n_ids,
           count(DISTINCT name) AS n_names, n_ids = 1 AND n_names = 1 AS one_to_one
    FROM reach JOIN pairs USING (id) GROUP BY origin"""
