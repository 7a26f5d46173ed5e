"""Streaming aggregations: listings per store, products per search term, and load sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, unix_micros, window

from shelfcheck.functions.keys import all_not_null, store_shard
from shelfcheck.schemas import MARKET_STORE_KEY, STORE_KEY
from shelfcheck.sources.keyed import DEFAULT_BUCKETS, KeyedTable
from shelfcheck.sources.tables import PartitionedTable
from shelfcheck.streaming.job import StreamJob
from shelfcheck.workspace import checkpoint


def store_counts(product_stream: DataFrame, folder: str) -> StreamJob:
    """Maintain row and listing counts per day, store and availability status, including null keys."""
    keys = ("report_date", *STORE_KEY, "availability")
    counts = product_stream.groupBy(*keys).agg(
        count("*").alias("n_rows"), count("trusted_rpc").alias("rpc")
    )
    table = KeyedTable(
        counts.sparkSession, f"{folder}/store_counts", counts.schema, keys, n_buckets=1
    )
    return StreamJob(
        counts,
        "update",
        lambda updated_counts, _: table.upsert(updated_counts),
        table.read,
        folder,
    )


def find_unseen_keys(df: DataFrame, seen_table: KeyedTable) -> DataFrame:
    """Return the distinct keys of `df` that are not in `seen_table`.

    Keys must be non-null. Only the table partitions for those keys are read.
    """
    keys_df = df.select(*seen_table.keys)
    stored_df = seen_table.read(
        () if seen_table.is_empty() else seen_table.parts_of(keys_df)
    )
    return checkpoint(keys_df.distinct().join(stored_df, seen_table.keys, "left_anti"))


def search_coverage(
    search_stream: DataFrame, folder: str, n_buckets: int = DEFAULT_BUCKETS
) -> StreamJob:
    """Maintain an exact distinct count of products found per day, store, customer and search term.

    Previously seen product codes are stored in a table to avoid unbounded streaming state.
    Each batch appends its new codes and increments the counts for their keys.
    """
    spark = search_stream.sparkSession
    keys = ("report_date", *MARKET_STORE_KEY, "customers_id", "search_term")
    hits = search_stream.select(*keys, "trusted_rpc").filter(
        all_not_null((*keys, "trusted_rpc"))
    )
    count_exprs = (*keys, "1L AS n_products")
    codes_table = KeyedTable(
        spark, f"{folder}/found_codes", hits.schema, hits.columns, n_buckets
    )
    coverage_table = KeyedTable(
        spark,
        f"{folder}/search_coverage",
        hits.selectExpr(*count_exprs).schema,
        keys,
        n_buckets,
    )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("n_products").alias("n_products"))

    def update_counts(batch_df: DataFrame, batch_name: str) -> None:
        new_codes = find_unseen_keys(batch_df, codes_table)
        # Write the counts first: if only the codes were written, a replay would skip them as already seen.
        coverage_table.merge(new_codes.selectExpr(*count_exprs), sum_counts, batch_name)
        codes_table.append(new_codes, batch_name)

    return StreamJob(hits, "append", update_counts, coverage_table.read, folder)


def load_sessions(
    product_stream: DataFrame, folder: str, max_gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Maintain each store's load sessions: sequences of rows loaded at most `max_gap` apart.

    The stream only pre-aggregates into tumbling windows of length `max_gap`, whose rows always share
    a session. Sessionizing these time slots avoids sorting a large store's rows, and a late row
    can still merge two sessions.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    slots = (
        product_stream.filter(all_not_null(STORE_KEY))
        .groupBy(*STORE_KEY, window("loaded_at", f"{gap_micros} microseconds"))
        .agg(
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
            count("*").alias("n_rows"),
            F.min("report_date").alias("oldest_date"),
        )
        .drop("window")
        .withColumn("shard", store_shard())
    )
    table = PartitionedTable(
        slots.sparkSession, f"{folder}/load_sessions", slots.schema, "shard"
    )

    def write_sessions(all_slots: DataFrame, _: str) -> None:
        table.replace(_sessionize_slots(all_slots, gap_micros))

    return StreamJob(
        slots, "complete", write_sessions, lambda: table.read().drop("shard"), folder
    )


def _sessionize_slots(slots: DataFrame, gap_micros: int) -> DataFrame:
    store_window = Window.partitionBy(*STORE_KEY).orderBy("first_loaded")
    idle_micros = unix_micros("first_loaded") - unix_micros(
        lag("last_loaded").over(store_window)
    )
    return (
        slots.withColumn("follows_pause", idle_micros > gap_micros)
        .withColumn("session", count_if("follows_pause").over(store_window))
        .groupBy(*STORE_KEY, "shard", "session")
        .agg(
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
            F.sum("n_rows").alias("n_rows"),
            F.min("oldest_date").alias("oldest_date"),
        )
    )
