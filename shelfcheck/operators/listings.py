"""Track the status and state of individual listings over time.

Duplicate loads and corrections can give a listing several rows per day. Its status is the
availability of the latest loaded row; ties are broken by the smallest value, nulls last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    struct,
    when,
)

from shelfcheck.functions.codes import IS_UNKNOWN, UNKNOWN
from shelfcheck.functions.keys import latest_record_sort_key, all_not_null
from shelfcheck.operators.frames import aggregate_by_key_range
from shelfcheck.operators.ordered import consecutive_runs
from shelfcheck.schemas import FEED, LISTING, STORE_KEY

# Spark resolves most sort comparisons on a prefix of the first sort key, so the product code goes first.
LISTING_SORT_KEY = ("trusted_rpc", *FEED)

# This order co-locates a feed's listings, which share most of their string values.
LISTING_RANGE_KEY = ("customers_id", *STORE_KEY, "trusted_rpc")

_STATE_VALUES = ("availability", "number_of_customer_reviews", "normalised_ratings")
_STATE_COLUMNS = (*LISTING, "first_seen", "last_seen", *_STATE_VALUES, "loaded_at")


def filter_valid_listings(product_history: DataFrame) -> DataFrame:
    """Return the rows with no nulls in the listing key."""
    return product_history.filter(all_not_null(LISTING))


def aggregate_listing_min_max(
    df: DataFrame, *group_by: str, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Group by listing and `group_by`, applying `F.min` or `F.max` to each column named by a keyword.

    The output partitions are bounded in size, and `listing_date_window` needs no further shuffle.
    """
    aggs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    listings = filter_valid_listings(df).select(*LISTING, *group_by, *agg_funcs)
    return aggregate_by_key_range(
        listings,
        LISTING_RANGE_KEY,
        lambda df: df.groupBy(*LISTING, *group_by).agg(*aggs),
    )


def listing_date_window() -> WindowSpec:
    """Return a window partitioned by listing and ordered by date. Aggregate duplicate rows before using it."""
    return Window.partitionBy(*LISTING_SORT_KEY).orderBy("report_date")


def daily_status(
    product_history: DataFrame, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Return one row per listing and `report_date`, with that day's status in `availability` and its `loaded_at`.

    A hash aggregation first collapses any number of duplicates, leaving each availability reported
    for a day with its latest load time. `listing_date_window` needs no further sort on the result.

    Each keyword maps an extra column to `F.min` or `F.max`, applied over all of the listing's rows.
    """
    statuses = aggregate_listing_min_max(
        product_history, "report_date", "availability", loaded_at=F.max, **agg_funcs
    )
    dedup_window = listing_date_window().orderBy(
        "report_date", desc("loaded_at"), asc_nulls_last("availability")
    )
    listing_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        statuses.withColumns(
            {
                name: agg_func(name).over(listing_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .withColumn("day_above", lag("report_date").over(dedup_window))
        .filter("day_above IS DISTINCT FROM report_date")
        .select(*LISTING, "report_date", "availability", "loaded_at", *agg_funcs)
    )


def with_previous_status(product_history: DataFrame) -> DataFrame:
    """Pair each non-null daily status with the listing's previous non-null status, even across date gaps."""
    statuses = daily_status(product_history).filter("availability IS NOT NULL")
    transitions = statuses.select(
        *LISTING,
        "report_date",
        lag("report_date").over(listing_date_window()).alias("previous_date"),
        lag("availability").over(listing_date_window()).alias("from_status"),
        col("availability").alias("to_status"),
    )
    return transitions.filter("previous_date IS NOT NULL")


def status_changes(product_history: DataFrame) -> DataFrame:
    """Return the rows of `with_previous_status` where the status changed."""
    return with_previous_status(product_history).filter("from_status != to_status")


def availability_spells(product_history: DataFrame) -> DataFrame:
    """Return each listing's periods of unchanged status. A day without rows ends a period."""
    periods = consecutive_runs(
        daily_status(product_history), LISTING_SORT_KEY, "report_date", ["availability"]
    )
    return periods.select(*LISTING, "first_date", "last_date", "availability", "n_days")


def availability_transitions(product_history: DataFrame) -> DataFrame:
    """Count day-over-day status transitions per store, including those where the status is unchanged."""
    transitions = with_previous_status(product_history).filter(
        "datediff(report_date, previous_date) = 1"
    )
    counts = transitions.groupBy(*STORE_KEY, "from_status", "to_status").agg(
        count("*").alias("n_moves")
    )
    from_status_total = F.sum("n_moves").over(
        Window.partitionBy(*STORE_KEY, "from_status")
    )
    return counts.withColumn("share", col("n_moves") / from_status_total)


def unknown_last_known_status(product_history: DataFrame) -> DataFrame:
    """Return the last known status for every listing and day whose status is unknown."""
    known = when(col("availability") != UNKNOWN, struct("report_date", "availability"))
    fill_window = listing_date_window().rowsBetween(Window.unboundedPreceding, 0)
    statuses = daily_status(product_history).withColumn(
        "known", last(known, ignorenulls=True).over(fill_window)
    )
    return statuses.filter(IS_UNKNOWN).selectExpr(
        "report_date",
        *LISTING,
        "known.report_date AS last_known_date",
        "known.availability AS last_known_status",
        "datediff(report_date, known.report_date) AS age_days",
    )


def to_listing_states(product_history: DataFrame) -> DataFrame:
    """Convert each valid listing row to a state record for that single observation."""
    return filter_valid_listings(product_history).selectExpr(
        *LISTING,
        "report_date AS first_seen",
        "report_date AS last_seen",
        *_STATE_VALUES,
        "loaded_at",
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Merge `to_listing_states` records into each listing's first and last seen dates and latest values.

    The latest row is selected by its content alone, so the merge is order-independent and
    idempotent.
    """
    return aggregate_by_key_range(
        states.select(*_STATE_COLUMNS), LISTING_RANGE_KEY, _merge_states
    )


def _merge_states(states: DataFrame) -> DataFrame:
    latest = expr(
        f"min(struct(-unix_date(last_seen), {latest_record_sort_key(*_STATE_VALUES)} AS state)).state"
    )
    merged = states.groupBy(*LISTING_SORT_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        latest.alias("newest"),
    )
    value_columns = (f"newest.{column}" for column in (*_STATE_VALUES, "loaded_at"))
    return merged.select(*LISTING, "first_seen", "last_seen", *value_columns)
