"""Jobs that load raw snapshots into date-partitioned tables.

Each job writes `<table>.parquet` under the given folder, so that folder can serve as the
`ParquetSource` for the checks, which then read only the partitions they compare.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.dates import DateRange, get_loaded_date_range
from shelfcheck.operators.integrity import VALID, with_verdict
from shelfcheck.operators.repeats import compact
from shelfcheck.schemas import PRODUCT_HISTORY, SEARCH_HISTORY
from shelfcheck.sources import Source, conform
from shelfcheck.sources.parquet import table_path
from shelfcheck.sources.tables import DeliveryTable, PartitionedTable
from shelfcheck.sources.writers import repartition_by_day_if_needed


class SplitHistory(NamedTuple):
    """The cleaned product history table and the table of rows excluded from it."""

    history: PartitionedTable
    set_aside: PartitionedTable


def load_product_history(
    source: Source, folder: str, days: DateRange | None = None
) -> PartitionedTable:
    """Load the conformed product snapshots for `days` (default: all), overwriting only those partitions."""
    product_df = source.read(PRODUCT_HISTORY, days)
    table = _product_table(source.spark, folder)
    table.replace(repartition_by_day_if_needed(product_df, days), days or ())
    return table


def load_search_delivery(
    search_rows: DataFrame, delivery_id: str, folder: str
) -> DeliveryTable:
    """Conform and append a delivery of search snapshots, skipping it if it has already been loaded."""
    path = table_path(folder, SEARCH_HISTORY)
    table = DeliveryTable(
        search_rows.sparkSession, path, SEARCH_HISTORY.schema, bulk=True
    )
    if not table.is_done(delivery_id):
        table.write(repartition_by_day_if_needed(conform(search_rows)), delivery_id)
        table.mark_done(delivery_id)
    return table


def quarantine_history(
    source: Source, folder: str, days: DateRange | None = None
) -> SplitHistory:
    """Load the valid product snapshots and write invalid ones to `quarantine` with their verdict."""
    raw_df = source.read_raw(PRODUCT_HISTORY, days)
    checked_df = with_verdict(raw_df)
    valid_df = checked_df.filter(checked_df.verdict == VALID)
    invalid_df = checked_df.filter(checked_df.verdict != VALID)
    return _write_split_history(
        repartition_by_day_if_needed(valid_df, days),
        invalid_df,
        folder,
        "quarantine",
        days or get_loaded_date_range(raw_df),
    )


def compact_history(
    source: Source, folder: str, days: DateRange | None = None
) -> SplitHistory:
    """Load the product snapshots deduplicated by listing and day, and write the duplicates to `superseded`."""
    product_df = source.read(PRODUCT_HISTORY, days)
    return _write_split_history(
        *compact(product_df),
        folder,
        "superseded",
        days or get_loaded_date_range(product_df),
    )


def _product_table(spark: SparkSession, folder: str) -> PartitionedTable:
    return PartitionedTable(
        spark, table_path(folder, PRODUCT_HISTORY), PRODUCT_HISTORY.schema, bulk=True
    )


def _write_split_history(
    retained: DataFrame,
    excluded: DataFrame,
    folder: str,
    excluded_name: str,
    days: DateRange,
) -> SplitHistory:
    """Overwrite the date partitions in both tables, so that a rerun also clears previously excluded rows."""
    spark = retained.sparkSession
    history_table = _product_table(spark, folder)
    excluded_table = PartitionedTable(
        spark, f"{folder}/{excluded_name}", excluded.schema
    )
    excluded_table.replace(excluded, days)
    history_table.replace(retained, days)
    return SplitHistory(history_table, excluded_table)
