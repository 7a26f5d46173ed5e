"""Duplicate data in the product history: duplicate loads, superseded rows and replayed days."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfcheck.functions.keys import all_not_null
from shelfcheck.operators.frames import repartition_by_key_range, key_bucket
from shelfcheck.operators.joins import Lookup, find_hot_keys
from shelfcheck.operators.listings import (
    LISTING_RANGE_KEY,
    LISTING_SORT_KEY,
    filter_valid_listings,
)
from shelfcheck.schemas import FEED, LISTING, PRODUCT_HISTORY, STORE_KEY
from shelfcheck.workspace import checkpoint

# A listing's observed values. Rows that match on these columns are considered equivalent.
_OBSERVED = (
    "availability",
    "number_of_customer_reviews",
    "normalised_ratings",
    "change_on_last_period",
)
_FINGERPRINT_SEEDS = 12


class CompactionResult(NamedTuple):
    """The kept and removed rows, which together make up the full input history."""

    kept: DataFrame
    removed: DataFrame


def compact(product_history: DataFrame) -> CompactionResult:
    """Deduplicate to one whole row per listing and day: the latest loaded, with ties broken by smallest values.

    Rows with an incomplete listing key are all kept. A single shuffle by listing and day flags the rows
    for both outputs. Keys in hot buckets are salted, and only the top-ranked row per key and salt goes
    through a second, much smaller ranking pass.
    """
    columns = PRODUCT_HISTORY.columns
    keys = (*LISTING_RANGE_KEY, "report_date")
    is_listing = expr(all_not_null(LISTING))
    bucket = key_bucket(keys)
    hot_buckets = find_hot_keys(
        filter_valid_listings(product_history).select(bucket.alias("cell")), ["cell"]
    )
    is_hot = is_listing & xxhash64(bucket).isin(list(hot_buckets))
    sort_order = [
        desc("loaded_at"),
        *map(asc_nulls_last, (*_OBSERVED, "brand_owner", "brand")),
    ]

    def flag_rows_to_keep(df: DataFrame, *partition_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*sort_order)
        )
        return df.withColumn("wins", ~is_listing | (row_number == 1))

    salted = product_history.select(
        *columns, when(is_hot | ~is_listing, spark_partition_id()).alias("share")
    )
    partitioned = repartition_by_key_range(
        salted, ("report_date", *LISTING_RANGE_KEY, "share")
    )
    first_pass = checkpoint(flag_rows_to_keep(partitioned, *keys, "share"))
    needs_rerank = is_hot & col("wins")
    flagged = first_pass.filter(~needs_rerank).union(
        flag_rows_to_keep(first_pass.filter(needs_rerank), *keys)
    )
    return CompactionResult(
        flagged.filter("wins").select(*columns),
        flagged.filter("NOT wins").select(*columns),
    )


def duplicate_snapshots(product_history: DataFrame) -> DataFrame:
    """Find stores and days with duplicate listings, and count the listings with conflicting values."""
    observed = struct(*_OBSERVED)
    listing_counts = (
        filter_valid_listings(product_history)
        .groupBy(*LISTING_SORT_KEY, "report_date")
        .agg(
            count("*").alias("n_rows"),
            (F.min(observed) != F.max(observed)).alias("disagree"),
        )
    )
    store_counts = listing_counts.groupBy("report_date", *STORE_KEY).agg(
        count("*").alias("n_listings"),
        count_if(col("n_rows") > 1).alias("n_repeated"),
        F.sum(col("n_rows") - 1).alias("n_extra_rows"),
        count_if("disagree").alias("n_conflicting"),
    )
    return store_counts.filter("n_repeated > 0")


def frozen_feeds(product_history: DataFrame, min_listings: int = 10) -> DataFrame:
    """Find feeds and days whose set of observations is identical to the previous day's.

    Equal sets have the same MinHash signature, which takes only one small shuffle to check.
    Only days with matching signatures are then compared value by value.
    """
    content_columns = ("trusted_rpc", *_OBSERVED)
    listings = filter_valid_listings(product_history).select(
        "report_date", *FEED, *content_columns
    )
    minhash_sql = ", ".join(
        f"min(xxhash64({seed}, digest))" for seed in range(_FINGERPRINT_SEEDS)
    )
    fingerprints = (
        listings.withColumn("digest", xxhash64(*content_columns))
        .groupBy(*FEED, "report_date")
        .agg(
            expr(f"array({minhash_sql})").alias("fingerprint"),
            count("*").alias("n_rows"),
        )
    )
    previous = lag(struct("report_date", "fingerprint")).over(
        Window.partitionBy(*FEED).orderBy("report_date")
    )
    candidates = (
        fingerprints.filter(col("n_rows") >= min_listings)
        .withColumn("previous", previous)
        .filter(
            "previous.fingerprint = fingerprint AND datediff(report_date, previous.report_date) = 1"
        )
        .selectExpr(
            *FEED,
            "report_date AS suspect_date",
            "explode(array(report_date, previous.report_date)) AS report_date",
        )
    )
    observations = (
        Lookup(candidates, [*FEED, "report_date"])
        .join(listings)
        .groupBy("suspect_date", *FEED, *content_columns)
        .agg((F.min("report_date") != F.max("report_date")).alias("on_both_days"))
    )
    verified = observations.groupBy(
        col("suspect_date").alias("report_date"), *FEED
    ).agg(
        bool_and("on_both_days").alias("is_frozen"),
        count_distinct("trusted_rpc").alias("n_listings"),
    )
    return verified.filter(col("is_frozen") & (col("n_listings") >= min_listings)).drop(
        "is_frozen"
    )
