"""Queries that track individual listings across the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.operators import listings
from shelfcheck.queries import sql
from shelfcheck.queries.inputs import product_history


def availability_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's runs of consecutive days with the same availability status."""
    return listings.availability_spells(product_history(spark, folder))


AVAILABILITY_SPELLS_SQL = f"""
    SELECT {sql.LISTING_KEY}, min(report_date) AS first_date, max(report_date) AS last_date,
           availability, count(*)::INT AS n_days
    FROM (
        SELECT *, report_date
                  - row_number() OVER (PARTITION BY {sql.LISTING_KEY}, availability ORDER BY report_date)::INT AS anchor
        FROM {sql.DAILY_STATUS})
    GROUP BY {sql.LISTING_KEY}, availability, anchor"""


def availability_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the counts and rates of day-over-day availability transitions for each store."""
    return listings.availability_transitions(product_history(spark, folder))


AVAILABILITY_TRANSITIONS_SQL = f"""
    SELECT {sql.STORE_KEY}, a.availability AS from_status, b.availability AS to_status, count(*) AS n_moves,
           count(*) / sum(count(*)) OVER (PARTITION BY {sql.STORE_KEY}, a.availability) AS share
    FROM {sql.DAILY_STATUS} a JOIN {sql.DAILY_STATUS} b USING ({sql.LISTING_KEY})
    WHERE b.report_date = a.report_date + 1 AND a.availability IS NOT NULL AND b.availability IS NOT NULL
    GROUP BY {sql.STORE_KEY}, a.availability, b.availability"""


def unknown_last_known_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last known status and its age in days for each listing with unknown availability."""
    return listings.unknown_last_known_status(product_history(spark, folder))


UNKNOWN_LAST_KNOWN_STATUS_SQL = f"""
    SELECT u.report_date, u.region, u.online_store, u.customers_id, u.trusted_rpc,
           k.report_date AS last_known_date, k.availability AS last_known_status,
           (u.report_date - k.report_date)::INT AS age_days
    FROM (FROM {sql.DAILY_STATUS} WHERE availability = 'unknown') u
    ASOF LEFT JOIN (FROM {sql.DAILY_STATUS} WHERE availability <> 'unknown') k
    USING ({sql.LISTING_KEY}, report_date)"""
