"""Helpers for writing partitioned output without first sorting each task's rows by partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from shelfcheck.dates import DateRange
from shelfcheck.operators.frames import UNBUFFERED_PARTITIONS

#: A task that reaches this many output partitions falls back to sorting its remaining rows.
MAX_OPEN_FILES = 64

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Reference count per session: streams write from separate threads, so only the last to finish may unset the config.
_running_writes: Counter[SparkSession] = Counter()
_lock = Lock()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so each task writes directly to one open file per partition.

    By default, a task buffers all its rows uncompressed in order to sort them. If the session already
    sets its own limit on open files, that limit is preserved.
    """
    with _lock:
        manages_conf = (
            spark in _running_writes or spark.conf.get(_MAX_WRITERS_CONF_KEY) == "0"
        )
        if manages_conf:
            spark.conf.set(_MAX_WRITERS_CONF_KEY, MAX_OPEN_FILES)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if manages_conf:
            with _lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_MAX_WRITERS_CONF_KEY)


def repartition_by_day_if_needed(
    df: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Rebalance `df` by `report_date` if any task would have too many distinct dates for `unsorted_writes`.

    Such a task would sort the rest of its input split. Rebalancing splits large date partitions
    across tasks and only coalesces small ones.

    Scans the dates eagerly, unless `date_range`, which must cover all rows, is already below the limit.
    """
    limit = int(df.sparkSession.conf.get(_MAX_WRITERS_CONF_KEY)) or MAX_OPEN_FILES
    if date_range is not None and len(date_range) < limit:
        return df
    task_dates_df = df.select(
        spark_partition_id().alias("task"), "report_date"
    ).distinct()
    if task_dates_df.groupBy("task").count().filter(col("count") >= limit).isEmpty():
        return df
    return df.hint("rebalance", UNBUFFERED_PARTITIONS, "report_date")
