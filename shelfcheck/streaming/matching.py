"""Streaming jobs that reconcile incoming snapshots against the catalogue and each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnotnull, xxhash64

from shelfcheck.functions.codes import IS_VOID
from shelfcheck.functions.keys import all_not_null
from shelfcheck.operators.catalog import ITEM_KEY, catalog_entries
from shelfcheck.operators.frames import aggregate_in_balanced_partitions
from shelfcheck.operators.tallies import rename_market_to_region
from shelfcheck.schemas import LISTING
from shelfcheck.sources.keyed import DEFAULT_BUCKETS, KeyedTable
from shelfcheck.streaming.job import StreamJob
from shelfcheck.workspace import checkpoint

_UNCATALOGUED_SCHEMA = """
    customers_id bigint, online_store string, trusted_rpc string, catalogued boolean,
    first_date date, last_date date, n_rows bigint
"""


def uncatalogued_listings(
    product_stream: DataFrame,
    products: DataFrame,
    online_stores: DataFrame,
    folder: str,
    n_buckets: int = DEFAULT_BUCKETS,
) -> StreamJob:
    """Maintain a table of products that appear in snapshots but have no active catalogue entry.

    The catalogue is written to a bucketed table on the first run, and each batch reads only the
    buckets it needs. Active products are filtered out after the join, so no state is kept for them.
    """
    spark = product_stream.sparkSession
    catalog_items = (
        catalog_entries(products, online_stores)
        .groupBy(*ITEM_KEY)
        .agg(bool_or("is_active").alias("is_active"))
    )
    catalog_table = KeyedTable(
        spark, f"{folder}/catalog", catalog_items.schema, ITEM_KEY, n_buckets
    )
    uncatalogued_table = KeyedTable(
        spark,
        f"{folder}/uncatalogued_listings",
        _UNCATALOGUED_SCHEMA,
        ITEM_KEY,
        n_buckets,
    )
    item_stream = product_stream.filter(all_not_null(ITEM_KEY)).selectExpr(
        *ITEM_KEY,
        "false AS catalogued",
        "report_date AS first_date",
        "report_date AS last_date",
        "1L AS n_rows",
    )

    def aggregate_by_item(df: DataFrame) -> DataFrame:
        return df.groupBy(*ITEM_KEY).agg(
            bool_or("catalogued").alias("catalogued"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_rows").alias("n_rows"),
        )

    def merge_uncatalogued_items(batch_df: DataFrame, batch_name: str) -> None:
        catalog_table.append(catalog_items, "catalog")
        joined_df = aggregate_by_item(batch_df).join(
            catalog_table.read(catalog_table.parts_of(batch_df)), list(ITEM_KEY), "left"
        )
        uncatalogued_df = joined_df.filter("is_active IS NOT true").withColumn(
            "catalogued", isnotnull("is_active")
        )
        uncatalogued_table.merge(
            checkpoint(uncatalogued_df), aggregate_by_item, batch_name
        )

    return StreamJob(
        item_stream, "append", merge_uncatalogued_items, uncatalogued_table.read, folder
    )


def search_listing_mismatch(
    product_stream: DataFrame,
    search_stream: DataFrame,
    folder: str,
    n_buckets: int = DEFAULT_BUCKETS,
) -> StreamJob:
    """Track products found in search on a day when their listing is missing or void.

    The streams are unioned and aggregated into one stored row per listing and day instead of being joined.
    Either side can therefore arrive first or arbitrarily late, and duplicates cause no join fan-out.
    Rows are aggregated in slices of the table's partitions, so the same tasks can also write them.
    """
    keys = ("report_date", *LISTING)
    is_live_expr = f"({IS_VOID}) IS NOT true AS is_live"
    listing_stream = product_stream.selectExpr(
        *keys, "true AS is_listed", is_live_expr, "0L AS n_hits"
    )
    combined_stream = listing_stream.union(
        rename_market_to_region(search_stream).selectExpr(*keys, "false", "false", "1L")
    ).filter(all_not_null(keys))
    table = KeyedTable(
        combined_stream.sparkSession,
        f"{folder}/listing_days",
        combined_stream.schema,
        keys,
        n_buckets,
    )

    def aggregate_by_listing_day(df: DataFrame) -> DataFrame:
        flags = (bool_or(flag).alias(flag) for flag in ("is_listed", "is_live"))
        return df.groupBy(*keys, "slice").agg(*flags, F.sum("n_hits").alias("n_hits"))

    def merge_listing_days(batch_df: DataFrame, batch_name: str) -> None:
        partition_hash = xxhash64("report_date", table.bucket())
        table.merge(
            batch_df,
            lambda df: aggregate_in_balanced_partitions(
                df, partition_hash, keys, aggregate_by_listing_day
            ),
            batch_name,
            regroup=False,
        )

    def read_mismatches() -> DataFrame:
        mismatches = table.read().filter("n_hits > 0 AND NOT is_live")
        return mismatches.selectExpr(
            *keys, "if(is_listed, 'void', 'not_listed') AS problem", "n_hits"
        )

    return StreamJob(
        combined_stream, "append", merge_listing_days, read_mismatches, folder
    )
