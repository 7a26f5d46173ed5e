"""Queries that load or maintain a stored table and return its resulting contents."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shelfcheck.dates import DateRange
from shelfcheck.operators.integrity import VALID, column_profile
from shelfcheck.plans import loads
from shelfcheck.plans.incremental import DailyMetrics, LatestListings
from shelfcheck.queries import sql
from shelfcheck.queries.inputs import RUN_DATE, first_run_timestamp, product_history
from shelfcheck.schemas import METADATA_TABLES, SEARCH_HISTORY
from shelfcheck.sources import ParquetSource
from shelfcheck.sources.keyed import compute_bucket_counts
from shelfcheck.workspace import scratch_folder


def _backlog_cutoff(run_date: date) -> datetime:
    """Return midnight UTC three days before the run date. Rows that arrived earlier form one backlog batch."""
    return datetime.combine(run_date - timedelta(days=3), time(), UTC)


def _split_by_load_time(df: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split rows by `loaded_at`: before the first cutoff, between consecutive cutoffs, and at or after the last."""
    loaded_at = col("loaded_at")
    range_filters = [
        (loaded_at >= start) & (loaded_at < end) for start, end in pairwise(cutoffs)
    ]
    return [
        df.filter(condition)
        for condition in (
            loaded_at < cutoffs[0],
            *range_filters,
            loaded_at >= cutoffs[-1],
        )
    ]


def product_history_load(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the full product history partitioned by day, then reload the run date."""
    source = ParquetSource(spark, folder)
    target = scratch_folder(spark, "load")
    loads.load_product_history(source, target)
    return loads.load_product_history(source, target, DateRange.of(run_date)).read()


PRODUCT_HISTORY_LOAD_SQL = f"SELECT * FROM {sql.PRODUCT}"


def search_history_load(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the search history in two batches, replaying the second to exercise idempotency."""
    raw_df = ParquetSource(spark, folder).read_raw(SEARCH_HISTORY)
    target = scratch_folder(spark, "load")
    backlog_df, recent_df = _split_by_load_time(raw_df, _backlog_cutoff(run_date))
    loads.load_search_delivery(backlog_df, "backlog", target)
    loads.load_search_delivery(recent_df, "recent", target)
    return loads.load_search_delivery(recent_df, "recent", target).read()


SEARCH_HISTORY_LOAD_SQL = f"SELECT * FROM {sql.SEARCH}"


def metadata_load(spark: SparkSession, folder: str) -> DataFrame:
    """Read and conform the four metadata tables, then profile each column."""
    return column_profile(ParquetSource(spark, folder).read_metadata())


_FOLDED = {"frequency": "lower(rtrim(frequency, ' '))", "day": "lower(rtrim(day, ' '))"}

METADATA_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_null, count(DISTINCT {_FOLDED.get(column, column)}) AS n_distinct
        FROM {table.name}"""
    for table in METADATA_TABLES
    for column in table.columns
)


def history_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and quarantined product snapshots separately, then count rows by day and verdict."""
    outputs = loads.quarantine_history(
        ParquetSource(spark, folder), scratch_folder(spark, "quarantine")
    )
    combined_df = (
        outputs.history.read()
        .withColumn("verdict", lit(VALID))
        .unionByName(outputs.set_aside.read())
    )
    return combined_df.groupBy("report_date", "verdict").agg(count("*").alias("n_rows"))


HISTORY_QUARANTINE_SQL = f"""
    SELECT report_date,
           CASE WHEN NOT ({sql.all_not_null(sql.NAMED_FEED_KEY)}) THEN 'missing_key'
                WHEN trusted_rpc IS NULL THEN 'missing_code'
                WHEN availability IS NULL THEN 'missing_availability'
                WHEN number_of_customer_reviews < 0 THEN 'negative_reviews'
                WHEN normalised_ratings < 0 OR normalised_ratings > 5 THEN 'rating_out_of_range'
                ELSE 'valid' END AS verdict,
           count(*) AS n_rows
    FROM rpt_product_hist GROUP BY ALL"""


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the product history, deduplicated to one row per listing and day."""
    return loads.compact_history(
        ParquetSource(spark, folder), scratch_folder(spark, "compaction")
    ).history.read()


HISTORY_COMPACTION_SQL = f"""
    SELECT * FROM {sql.PRODUCT}
    QUALIFY NOT ({sql.all_not_null(sql.LISTING_KEY)}) OR row_number() OVER (
        PARTITION BY {sql.LISTING_KEY}, report_date
        ORDER BY loaded_at DESC, availability, number_of_customer_reviews, normalised_ratings,
                 change_on_last_period, brand_owner, brand) = 1"""


def daily_metrics_incremental(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the daily metrics table from three batches, the last containing the run date's late-arriving rows."""
    batches = _split_by_load_time(
        product_history(spark, folder),
        _backlog_cutoff(run_date),
        first_run_timestamp(run_date),
    )
    metrics = DailyMetrics(spark, scratch_folder(spark, "metrics"))
    for batch_df, batch_id in zip(batches, ("backlog", "recent", "late")):
        metrics.apply(batch_df, batch_id)
    return metrics.read()


DAILY_METRICS_INCREMENTAL_SQL = f"""
    SELECT report_date, {sql.FEED_KEY}, count(trusted_rpc) AS n_rpc,
           count(trusted_rpc) FILTER (availability = 'void') AS n_void,
           count(trusted_rpc) FILTER (availability = 'unknown') AS n_unknown,
           sum(number_of_customer_reviews)::BIGINT AS reviews,
           avg(normalised_ratings) FILTER (availability <> 'void') AS mean_rating,
           avg(change_on_last_period) FILTER (availability <> 'void') AS mean_price_change
    FROM {sql.PRODUCT} GROUP BY ALL"""


def listing_latest_upsert(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert two batches into the table that holds each listing's latest state."""
    history = product_history(spark, folder)
    # With one row per listing, the table is about as large as one day of the history.
    bucket_counts = compute_bucket_counts(
        history.filter(DateRange.of(run_date).covers())
    )
    listings = LatestListings(
        spark, scratch_folder(spark, "listings"), bucket_counts.overall
    )
    for batch_df in _split_by_load_time(history, _backlog_cutoff(run_date)):
        listings.apply(batch_df)
    return listings.read()


LISTING_LATEST_UPSERT_SQL = f"""
    SELECT {sql.LISTING_KEY}, min(report_date) OVER listing AS first_seen, report_date AS last_seen,
           availability, number_of_customer_reviews, normalised_ratings
    FROM {sql.LISTING_ROWS} WINDOW listing AS (PARTITION BY {sql.LISTING_KEY})
    QUALIFY row_number() OVER (listing ORDER BY
        report_date DESC, loaded_at DESC, availability, number_of_customer_reviews, normalised_ratings) = 1"""
