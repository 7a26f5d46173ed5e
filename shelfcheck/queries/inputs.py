"""Input tables and the default run date shared by the predefined queries."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.schemas import PRODUCT_HISTORY, SEARCH_HISTORY
from shelfcheck.sources import ParquetSource

#: The last complete day of the sample tables. For any other data, pass a run date.
RUN_DATE = date(2024, 3, 1)

#: Time of the first daily run, as an offset from midnight UTC. Rows loaded at or after it are late-arriving.
FIRST_RUN_TIME = timedelta(hours=7)


def first_run_timestamp(run_date: date) -> datetime:
    return datetime.combine(run_date, time(), UTC) + FIRST_RUN_TIME


def tables(spark: SparkSession, folder: str) -> ParquetSource:
    """Return the Parquet source for read-only queries, with schema validation disabled."""
    return ParquetSource(spark, folder, check_schema=False)


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).read(PRODUCT_HISTORY)


def search_history(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).read(SEARCH_HISTORY)


def histories(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return product_history(spark, folder), search_history(spark, folder)
