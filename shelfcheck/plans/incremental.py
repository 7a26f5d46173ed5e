"""Summary tables that are updated incrementally, without rescanning the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.dates import DateRange
from shelfcheck.operators.listings import latest_states, to_listing_states
from shelfcheck.operators.search import product_sketches
from shelfcheck.operators.trends import daily_feed_sums, daily_metrics
from shelfcheck.schemas import LISTING
from shelfcheck.sources.keyed import DEFAULT_BUCKETS, KeyedTable
from shelfcheck.sources.tables import DeliveryTable, PartitionedTable

_FEED_DAY_COUNTS = """
    report_date date, region string, online_store string, customers_id bigint,
    n_rpc bigint, n_void bigint, n_unknown bigint, reviews bigint
"""
_FEED_SUMS_SCHEMA = f"{_FEED_DAY_COUNTS}, rating_sum double, n_ratings bigint, price_change_sum double, n_price_changes bigint"
_METRICS_SCHEMA = f"{_FEED_DAY_COUNTS}, mean_rating double, mean_price_change double"
_LISTING_STATE_SCHEMA = """
    region string, online_store string, customers_id bigint, trusted_rpc string,
    first_seen date, last_seen date, availability string, number_of_customer_reviews bigint,
    normalised_ratings double, loaded_at timestamp
"""
_SKETCH_SCHEMA = "report_date date, market string, online_store string, sketch binary"


class DailyMetrics:
    """Maintains the check metrics per day and feed in the `daily_metrics` table under `folder`.

    Each delivery's partial aggregates are stored in a separate table, and the affected date partitions are
    recomputed from all their partial aggregates. Nothing is incremented in place, so a failed run is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._sums = DeliveryTable(
            spark, f"{folder}/daily_metric_sums", _FEED_SUMS_SCHEMA
        )
        self.table = PartitionedTable(spark, f"{folder}/daily_metrics", _METRICS_SCHEMA)

    def apply(self, product_rows: DataFrame, delivery_id: str) -> None:
        """Merge a delivery into the metrics, skipping it if it has already been processed."""
        if self._sums.is_done(delivery_id):
            return
        affected_dates = self._sums.write(daily_feed_sums(product_rows), delivery_id)
        self.table.replace(daily_metrics(self._sums.read(affected_dates)))
        self._sums.mark_done(delivery_id)

    def read(self) -> DataFrame:
        return self.table.read()


class LatestListings:
    """Maintains the latest state of each listing in the `latest_listings` table under `folder`.

    Applying a delivery reads and rewrites only the buckets that contain its listings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        self.table = KeyedTable(
            spark,
            f"{folder}/latest_listings",
            _LISTING_STATE_SCHEMA,
            LISTING,
            n_buckets,
        )

    def apply(self, product_rows: DataFrame) -> None:
        """Upsert listing states. Out-of-order and duplicate deliveries are safe to apply."""
        self.table.merge(to_listing_states(product_rows), latest_states)

    def read(self) -> DataFrame:
        return self.table.read().drop("loaded_at")


def store_product_sketches(
    search_history: DataFrame, folder: str, days: DateRange | None = None
) -> PartitionedTable:
    """Write the daily `product_sketches` for `days` (default: all), which can be merged over any date range."""
    table = PartitionedTable(
        search_history.sparkSession, f"{folder}/product_sketches", _SKETCH_SCHEMA
    )
    search_df = search_history if days is None else search_history.filter(days.covers())
    table.replace(product_sketches(search_df), days or ())
    return table
