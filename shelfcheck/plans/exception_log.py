"""The persisted exceptions table, partitioned by run date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.dates import DateRange
from shelfcheck.functions.comparison import DEFAULT_THRESHOLDS, Thresholds
from shelfcheck.operators.exceptions import (
    EXCEPTION_SCHEMA,
    get_checkable_dates,
    daily_exceptions,
)
from shelfcheck.operators.triage import exception_outcomes
from shelfcheck.sources.tables import PartitionedTable
from shelfcheck.workspace import checkpoint


class ExceptionLog:
    """Maintains the `exceptions` table under `folder`. A run overwrites only the partitions for its run dates."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        self.table = PartitionedTable(
            spark, f"{folder}/exceptions", EXCEPTION_SCHEMA, "run_date"
        )
        self.thresholds = thresholds

    def record(
        self,
        product_history: DataFrame,
        search_history: DataFrame,
        run_dates: date | DateRange | None = None,
    ) -> None:
        """Check the run dates in one pass and write the exceptions; by default, backfill all checkable dates."""
        if run_dates is None:
            run_dates = get_checkable_dates(product_history, search_history)
        exceptions_df = daily_exceptions(
            product_history, search_history, run_dates, thresholds=self.thresholds
        )
        self.table.replace(exceptions_df, DateRange.of(run_dates))

    def rerun(
        self, product_history: DataFrame, search_history: DataFrame, run_date: date
    ) -> DataFrame:
        """Reprocess a date with late-arriving data, overwrite its partition and return its `exception_outcomes`."""
        previous_df = checkpoint(self.table.read([run_date]))
        self.record(product_history, search_history, run_date)
        return checkpoint(exception_outcomes(previous_df, self.table.read([run_date])))

    def read(self) -> DataFrame:
        return self.table.read()
