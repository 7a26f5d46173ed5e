"""Summaries of the monitored product catalogue and its reconciliation against the snapshots."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, isnull, lit, upper, when

from shelfcheck.dates import get_comparison_date_range
from shelfcheck.functions.codes import upper_code
from shelfcheck.functions.keys import all_not_null
from shelfcheck.schemas import FEED

# Catalogue status: active if at least one entry is active, otherwise inactive.
ACTIVE_STATUS = "CPC"
INACTIVE_STATUS = "NOT IN CPC"

# Customer name suffixes that are not region codes, e.g. from "Global", "Standard" and "Europe".
INVALID_REGION_SUFFIXES = ("al", "rd", "pe")

#: Columns that identify a catalogue entry in the history tables. Region is not part of the key.
ITEM_KEY = ("customers_id", "online_store", "trusted_rpc")


def _store_names(online_stores: DataFrame) -> DataFrame:
    return online_stores.selectExpr("id AS online_store_id", "name AS online_store")


def catalog_counts(
    products: DataFrame, online_stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count entries per known customer and store, deriving the region from the customer name suffix."""
    counts = products.groupBy(
        col("customer_id").alias("customers_id"), "online_store_id"
    ).agg(
        count("rpc").alias("rpc"),
        when(bool_or(col("active") == 1), ACTIVE_STATUS)
        .otherwise(INACTIVE_STATUS)
        .alias("status"),
    )
    owners = customers.selectExpr(
        "id AS customers_id", "name AS brand_owner", "right(name, 2) AS region"
    )
    return (
        counts.join(_store_names(online_stores), "online_store_id")
        .join(owners, "customers_id")
        .select(
            "region",
            "customers_id",
            "online_store_id",
            "online_store",
            "brand_owner",
            "rpc",
            "status",
        )
    )


def discover_regions(
    catalog: DataFrame, exclude: Iterable[str] = INVALID_REGION_SUFFIXES
) -> DataFrame:
    """Return the sorted, distinct regions in the output of `catalog_counts`.

    Invalid suffixes are filtered out before upper-casing, so "Europe" is not mistaken for Peru's "PE".
    """
    valid_df = catalog.filter(
        col("region").isNotNull() & ~col("region").isin(list(exclude))
    )
    return valid_df.select(upper("region").alias("region")).distinct().orderBy("region")


def catalog_reconciliation(
    catalog: DataFrame, product_history: DataFrame, run_date: date
) -> DataFrame:
    """Return each feed's `catalog_counts` alongside its listing counts for today and yesterday."""
    catalog_df = catalog.select(
        upper_code("region").alias("region"),
        "online_store",
        "customers_id",
        when(col("status") == ACTIVE_STATUS, "cpc")
        .otherwise("not_in_cpc")
        .alias("label"),
        col("rpc").alias("n"),
    )
    listings_df = product_history.filter(
        get_comparison_date_range(run_date).covers()
    ).select(
        *FEED,
        when(col("report_date") == run_date, "tday").otherwise("yday").alias("label"),
        col("trusted_rpc").isNotNull().cast("bigint").alias("n"),
    )
    labels = ("cpc", "not_in_cpc", "tday", "yday")
    totals = [expr(f"sum(if(label = '{label}', n, 0)) AS {label}") for label in labels]
    return (
        catalog_df.unionByName(listings_df)
        .filter(all_not_null(FEED))
        .groupBy(*FEED)
        .agg(*totals)
    )


def catalog_entries(products: DataFrame, online_stores: DataFrame) -> DataFrame:
    """Return the `ITEM_KEY` columns and `is_active` for each catalogue row. Keys may be duplicated."""
    entries = products.join(_store_names(online_stores), "online_store_id").selectExpr(
        "customer_id AS customers_id",
        "online_store",
        "rpc AS trusted_rpc",
        "active <=> 1 AS is_active",
    )
    return entries.filter(all_not_null(ITEM_KEY))


def catalog_listing_gaps(
    products: DataFrame,
    online_stores: DataFrame,
    product_history: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return products that are active but not listed today, or listed without an active entry."""
    listings_df = (
        product_history.filter(col("report_date") == run_date)
        .filter(all_not_null(ITEM_KEY))
        .select(*ITEM_KEY)
    )
    items = (
        catalog_entries(products, online_stores)
        .unionByName(
            listings_df.withColumn("is_listed", lit(True)), allowMissingColumns=True
        )
        .groupBy(*ITEM_KEY)
        .agg(
            bool_or("is_active").alias("is_active"),
            bool_or("is_listed").alias("is_listed"),
        )
    )
    gap_type = (
        when(isnull("is_active"), "not_catalogued")
        .when(col("is_listed") & ~col("is_active"), "inactive")
        .when(isnull("is_listed") & col("is_active"), "not_listed")
    )
    gaps = items.select(
        "customers_id",
        "online_store",
        col("trusted_rpc").alias("rpc"),
        gap_type.alias("gap"),
    )
    return gaps.filter("gap IS NOT NULL")
