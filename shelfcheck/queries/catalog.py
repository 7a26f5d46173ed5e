"""Queries on the catalogue and the report schedule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.operators import catalog, schedule
from shelfcheck.plans.report import read_catalog
from shelfcheck.queries import sql
from shelfcheck.queries.inputs import RUN_DATE, histories, product_history, tables
from shelfcheck.schemas import ONLINE_STORES, PRODUCT_HISTORY, PRODUCTS, SCHEDULE


def _is_due_sql(day: str) -> str:
    frequency = "lower(rtrim(frequency, ' '))"
    return f"({frequency} = 'daily' OR {frequency} = 'weekly' AND lower(rtrim(day, ' ')) = lower(dayname({day})))"


def customers_due(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the customers whose report is due on the run date."""
    return schedule.customers_due(tables(spark, folder).read(SCHEDULE), run_date)


CUSTOMERS_DUE_SQL = f"SELECT DISTINCT customer_id AS customers_id FROM customers_reports WHERE {_is_due_sql(sql.TODAY)}"


def scheduled_reports_without_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates on which a customer's report was due but its product or search snapshots were missing."""
    schedule_df = tables(spark, folder).read(SCHEDULE)
    return schedule.scheduled_reports_without_data(
        schedule_df, *histories(spark, folder)
    )


SCHEDULED_REPORTS_WITHOUT_DATA_SQL = f"""
    WITH due AS (
        SELECT DISTINCT report_date, customer_id AS customers_id
        FROM (SELECT DISTINCT report_date FROM {sql.BOTH_HISTORIES})
        JOIN customers_reports ON customer_id IS NOT NULL AND {_is_due_sql("report_date")})
    SELECT report_date, customers_id, count(*) FILTER (source = 'product') AS product_rows,
           count(*) FILTER (source = 'search') AS search_rows
    FROM due LEFT JOIN {sql.BOTH_HISTORIES} USING (report_date, customers_id)
    GROUP BY ALL HAVING product_rows = 0 OR search_rows = 0"""


def catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count catalogue entries per customer and store, and flag whether any of them is active."""
    return read_catalog(tables(spark, folder))


CATALOG_COUNTS_SQL = """
    SELECT right(c.name, 2) AS region, c.id AS customers_id, s.id AS online_store_id,
           s.name AS online_store, c.name AS brand_owner, count(p.rpc) AS rpc,
           CASE WHEN count(*) FILTER (p.active = 1) > 0 THEN 'CPC' ELSE 'NOT IN CPC' END AS status
    FROM products p JOIN customers c ON c.id = p.customer_id JOIN online_stores s ON s.id = p.online_store_id
    GROUP BY c.id, c.name, s.id, s.name"""


def discover_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the regions to report on from the customer name suffixes in the catalogue."""
    return catalog.discover_regions(catalog_counts(spark, folder))


DISCOVER_REGIONS_SQL = f"""
    SELECT DISTINCT upper(c.region) AS region FROM ({CATALOG_COUNTS_SQL}) c
    WHERE c.region NOT IN ('al', 'rd', 'pe')"""


def catalog_reconciliation(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile catalogue counts with today's and yesterday's snapshot counts."""
    return catalog.catalog_reconciliation(
        catalog_counts(spark, folder), product_history(spark, folder), run_date
    )


CATALOG_RECONCILIATION_SQL = f"""
    WITH catalogued AS (
        SELECT upper(rtrim(c.region, ' ')) AS region, online_store, customers_id,
               sum(rpc) FILTER (status = 'CPC') AS cpc, sum(rpc) FILTER (status <> 'CPC') AS not_in_cpc
        FROM ({CATALOG_COUNTS_SQL}) c WHERE {sql.all_not_null(sql.FEED_KEY)} GROUP BY ALL),
    listed AS (
        SELECT * FROM {sql.compare_day_over_day(sql.PRODUCT, sql.FEED_KEY, "count(trusted_rpc)")} WHERE run_date = {sql.TODAY})
    SELECT {sql.FEED_KEY}, coalesce(cpc, 0)::BIGINT AS cpc, coalesce(not_in_cpc, 0)::BIGINT AS not_in_cpc,
           coalesce(tday, 0) AS tday, coalesce(yday, 0) AS yday
    FROM catalogued FULL JOIN listed USING ({sql.FEED_KEY})"""


def catalog_listing_gaps(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return active products missing from today's snapshot, and listings without an active catalogue entry."""
    read_table = tables(spark, folder).read
    return catalog.catalog_listing_gaps(
        read_table(PRODUCTS),
        read_table(ONLINE_STORES),
        read_table(PRODUCT_HISTORY),
        run_date,
    )


CATALOG_ITEMS_SQL = """
    SELECT customer_id AS customers_id, name AS online_store, rpc, count(*) FILTER (active = 1) > 0 AS is_active
    FROM products JOIN online_stores ON id = online_store_id GROUP BY ALL"""

CATALOG_LISTING_GAPS_SQL = f"""
    WITH listed AS (
        SELECT DISTINCT customers_id, online_store, trusted_rpc AS rpc, true AS is_listed
        FROM rpt_product_hist WHERE report_date = {sql.TODAY})
    SELECT customers_id, online_store, rpc,
           CASE is_active WHEN true THEN 'not_listed' WHEN false THEN 'inactive' ELSE 'not_catalogued' END AS gap
    FROM ({CATALOG_ITEMS_SQL}) FULL JOIN listed USING (customers_id, online_store, rpc)
    WHERE {sql.all_not_null("customers_id, online_store, rpc")}
      AND coalesce(is_active, false) <> coalesce(is_listed, false)"""
