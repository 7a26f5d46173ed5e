"""Streaming jobs that build the product history and its availability change log from snapshots.

The state these jobs need is as large as the history itself, so they read it from stored
tables instead of keeping streaming state.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    isnotnull,
    last,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from shelfcheck.operators.frames import (
    count_rows_per_bucket,
    aggregate_by_key_range,
    key_bucket,
    empty_dataframe,
    union_by_name,
)
from shelfcheck.operators.joins import semi_join
from shelfcheck.operators.listings import (
    LISTING_RANGE_KEY,
    daily_status,
    listing_date_window,
    filter_valid_listings,
    status_changes,
)
from shelfcheck.schemas import LISTING, PRODUCT_HISTORY
from shelfcheck.sources.keyed import DEFAULT_BUCKETS, KeyedTable
from shelfcheck.sources.parquet import table_path
from shelfcheck.sources.tables import DeliveryTable
from shelfcheck.streaming.job import StreamJob
from shelfcheck.workspace import checkpoint

# Include every column so distinct rows can be spread across partitions even if their listing columns are all null.
_WHOLE_ROW_KEY = tuple(
    dict.fromkeys(("report_date", *LISTING_RANGE_KEY, *PRODUCT_HISTORY.columns))
)

# In the change log, `since` is a listing's earliest incoming date and `logged_until` its latest stored date.
_IS_LATE = "(since < logged_until) IS true"

# A day with no status change only matters if it may retract a previously logged change.
_AFFECTS_CHANGE_LOG = (
    "report_date >= since AND (from_status != to_status OR report_date <= logged_until)"
)


def history_ingest(product_stream: DataFrame, folder: str) -> StreamJob:
    """Append incoming snapshots to the date-partitioned history table, dropping exact duplicates."""
    spark = product_stream.sparkSession
    table = DeliveryTable(
        spark, table_path(folder, PRODUCT_HISTORY), PRODUCT_HISTORY.schema, bulk=True
    )

    def append_new_rows(batch_df: DataFrame, batch_name: str) -> None:
        report_dates, load_time_filter, batch_bucket_counts = _collect_batch_stats(
            batch_df
        )
        if not report_dates:
            return
        # Duplicates share a load time, so Parquet statistics let the scan skip most stored rows.
        stored_df = table.read_others(batch_name, report_dates).filter(load_time_filter)
        flagged_df = batch_df.withColumn("is_new", lit(True))
        if stored_bucket_counts := count_rows_per_bucket(stored_df, _WHOLE_ROW_KEY):
            flagged_df = flagged_df.unionByName(
                stored_df.withColumn("is_new", lit(False))
            )
        deduplicated_df = aggregate_by_key_range(
            flagged_df,
            _WHOLE_ROW_KEY,
            _deduplicate_rows,
            batch_bucket_counts + stored_bucket_counts,
        )
        table.write(deduplicated_df.filter("is_new"), batch_name)

    return StreamJob(product_stream, "append", append_new_rows, table.read, folder)


def _collect_batch_stats(
    batch_df: DataFrame,
) -> tuple[list[date], Column, Counter[int]]:
    """Compute a batch's report dates, load time range predicate and row counts per bucket in one pass."""
    load_time = unix_micros("loaded_at")
    stats = (
        batch_df.withColumn("cell", key_bucket(_WHOLE_ROW_KEY))
        .groupingSets([["report_date"], ["cell"]], "report_date", "cell")
        .agg(
            count("*").alias("n_rows"),
            F.min(load_time).alias("earliest"),
            F.max(load_time).alias("latest"),
        )
        .collect()
    )
    report_dates = [row.report_date for row in stats if row.report_date is not None]
    load_times = [
        micros
        for row in stats
        for micros in (row.earliest, row.latest)
        if micros is not None
    ]
    bounds = (
        timestamp_micros(lit(bound_fn(load_times, default=None)))
        for bound_fn in (min, max)
    )
    bucket_counts = Counter(
        {row.cell: row.n_rows for row in stats if row.cell is not None}
    )
    return report_dates, col("loaded_at").between(*bounds), bucket_counts


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PRODUCT_HISTORY.columns).agg(
        bool_and("is_new").alias("is_new")
    )


def listing_changes(
    product_stream: DataFrame,
    folder: str,
    n_buckets: int = DEFAULT_BUCKETS,
    n_log_buckets: int | None = None,
) -> StreamJob:
    """Maintain a log of each listing's `status_changes`, correcting it when late rows arrive.

    Rows on or after a listing's latest date need only its tail: the status on that date and the last
    non-null status before it. The full status history is also stored, but is read only for buckets
    containing listings with late rows. The log is rewritten from a listing's earliest incoming date onward.
    It is also partitioned by date, so it can use fewer buckets (`n_log_buckets`) than the other tables.
    """
    spark = product_stream.sparkSession
    status_stream = filter_valid_listings(product_stream).select(
        *LISTING, "report_date", "availability", "loaded_at"
    )
    status_table = KeyedTable(
        spark, f"{folder}/statuses", status_stream.schema, LISTING, n_buckets
    )
    tail_table = KeyedTable(
        spark, f"{folder}/tails", status_stream.schema, LISTING, n_buckets
    )
    log_schema = status_changes(empty_dataframe(spark, status_stream.schema)).schema
    log_keys = (*LISTING, "report_date")
    log_table = KeyedTable(
        spark,
        f"{folder}/listing_changes",
        log_schema,
        log_keys,
        n_log_buckets or n_buckets,
    )

    def update_log(batch_df: DataFrame, batch_name: str) -> None:
        is_initial_load = tail_table.is_empty()
        buckets = [] if is_initial_load else tail_table.parts_of(batch_df)
        if not (is_initial_load or buckets):
            return
        report_date = col("report_date")
        recent_transitions = _daily_status_transitions(
            tail_table.read(buckets).withColumn("logged_until", report_date),
            batch_df.withColumn("since", report_date),
        )
        # A listing with late rows needs its full history, so keep only one marker row for it here.
        transitions = checkpoint(
            recent_transitions.filter(
                f"if({_IS_LATE}, report_date = since, {_AFFECTS_CHANGE_LOG} OR is_in_tail)"
            )
        )
        if not is_initial_load:
            transitions = _recompute_late_listings(transitions, status_table, batch_df)

        log_table.upsert(
            transitions.filter(_AFFECTS_CHANGE_LOG), keep="from_status != to_status"
        )
        # Write the tails last: once they advance, replaying this batch requires its statuses to be stored.
        status_table.append_bulk(batch_df, batch_name)
        tail_table.replace(transitions.filter("is_in_tail"), buckets)

    return StreamJob(status_stream, "append", update_log, log_table.read, folder)


def _daily_status_transitions(*rows: DataFrame) -> DataFrame:
    """Union the inputs and compute daily status transitions, with each listing's `since` and `logged_until`."""
    return _with_status_transitions(
        daily_status(union_by_name(rows), since=F.min, logged_until=F.max)
    )


def _recompute_late_listings(
    transitions: DataFrame, status_table: KeyedTable, batch_df: DataFrame
) -> DataFrame:
    """Replace each late listing's marker row with transitions recomputed from its full history."""
    late_listings = checkpoint(transitions.filter(_IS_LATE))
    if not (partitions := status_table.parts_of(late_listings)):
        return transitions
    recomputed_df = _daily_status_transitions(
        _get_late_listing_statuses(
            union_by_name([status_table.read(partitions), batch_df]), late_listings
        ),
        late_listings,
    )
    recomputed_df = checkpoint(
        recomputed_df.filter(_IS_LATE).filter(f"{_AFFECTS_CHANGE_LOG} OR is_in_tail")
    )
    return union_by_name([transitions.filter(f"NOT ({_IS_LATE})"), recomputed_df])


def _get_late_listing_statuses(
    statuses: DataFrame, late_listings: DataFrame
) -> DataFrame:
    """Return the statuses of the listings in `late_listings`.

    The join key is a hash, so even millions of listings can be broadcast without shuffling the statuses.
    Hash collisions are harmless: a listing matched by mistake has no row marking it as late.
    """
    join_key = xxhash64(*LISTING).alias("key")
    return checkpoint(
        semi_join(
            statuses.select("*", join_key), late_listings.select(join_key), ["key"]
        ).drop("key")
    )


def _with_status_transitions(statuses: DataFrame) -> DataFrame:
    """Add each day's transition from the previous non-null status, and the `is_in_tail` flag."""
    non_null_status = when(
        isnotnull("availability"), struct("report_date", "availability")
    )
    previous_status = last(non_null_status, ignorenulls=True).over(
        listing_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    unbounded_window = listing_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tail_dates = (
        F.max(date_col).over(unbounded_window)
        for date_col in ("report_date", "previous.report_date")
    )
    return statuses.withColumn("previous", previous_status).select(
        *statuses.columns,
        col("previous.report_date").alias("previous_date"),
        col("previous.availability").alias("from_status"),
        col("availability").alias("to_status"),
        col("report_date").isin(*tail_dates).alias("is_in_tail"),
    )
