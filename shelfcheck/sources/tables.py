"""Result tables stored as plain partitioned Parquet that any Spark job can read.

All writes go through Spark's writer, which stages its output and commits partitions once all
tasks have succeeded, so an executor failure leaves the table unchanged. Each table supports one
writer at a time and must be re-read after a write.

Partitions are always derived from other tables, so a job that fails during the commit can be rerun.
For tables that are updated from their own rows, use `shelfcheck.sources.keyed`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfcheck.operators.frames import empty_dataframe
from shelfcheck.sources.folders import Folder
from shelfcheck.sources.writers import unsorted_writes

Partition = date | int


class _StoredTable:
    """Base table that rebalances rows into well-sized files on write, splitting large partitions across tasks.

    A `bulk` table, comparable in size to a history table, skips that shuffle because each task
    already has enough rows to fill its own files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str = "report_date",
        bulk: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.bulk = bulk

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A table that was never written reads as empty."""
        return self._scan(self.schema, partitions).selectExpr(*self.schema.fieldNames())

    def stored_days(self, having: str = "") -> list[date]:
        """List date partitions from their directory names, optionally only those with the subdirectory `having`."""
        folders = self.folder.glob(f"{self.partition_by}=*{having}")
        return sorted(
            date.fromisoformat(re.split("[=/]", folder)[1]) for folder in folders
        )

    def _folders_of(self, partitions: Iterable[Partition]) -> list[str]:
        """Return the directory names of the given partitions, omitting any that do not exist."""
        requested = {f"{self.partition_by}={value}" for value in partitions}
        return (
            sorted(requested.intersection(self.folder.glob(f"{self.partition_by}=*")))
            if requested
            else []
        )

    def _scan(
        self, schema: StructType, partitions: Iterable[Partition] | None
    ) -> DataFrame:
        # Read explicit partition paths; with a filter, Spark would first list every file in the table.
        names = [""] if partitions is None else self._folders_of(partitions)
        if not names:
            return empty_dataframe(self.spark, schema)
        paths = (f"{self.folder.path}/{name}" for name in names)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _write_partitions(self, df: DataFrame, *subpartition_cols: str) -> None:
        if not self.bulk:
            df = df.hint("rebalance", self.partition_by)
        writer = df.selectExpr(*self.schema.fieldNames(), *subpartition_cols).write
        with unsorted_writes(df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.folder.path,
                mode="overwrite",
                partitionBy=[self.partition_by, *subpartition_cols],
            )


class PartitionedTable(_StoredTable):
    """A table updated by dynamic partition overwrite."""

    def replace(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged.

        Any partition listed in `partitions` that has no rows in `df` is truncated.
        """
        previous_files = {
            name: self.folder.last_match(f"{name}/*.parquet")
            for name in self._folders_of(partitions)
        }
        self._write_partitions(df)
        # File names are unique per write, so if an old file still exists, its partition was not overwritten.
        for name, file_name in previous_files.items():
            if file_name is not None and self.folder.exists(f"{name}/{file_name}"):
                self.read([]).drop(self.partition_by).write.parquet(
                    f"{self.folder.path}/{name}", mode="overwrite"
                )


class DeliveryTable(_StoredTable):
    """A date-partitioned table loaded incrementally in named deliveries.

    Each date is subpartitioned by delivery, which makes writes idempotent: rewriting a delivery after
    a failure or a streaming batch replay overwrites its rows instead of duplicating them.
    """

    def write(self, df: DataFrame, delivery: str) -> list[date]:
        """Write a delivery and return the dates it has rows for."""
        self._write_partitions(
            df.withColumn("delivery", lit(_validate_delivery_name(delivery))),
            "delivery",
        )
        return self.stored_days(having=f"/delivery={delivery}")

    def read_others(self, delivery: str, dates: Iterable[date]) -> DataFrame:
        """Read the rows for `dates`, excluding those from `delivery`."""
        df = self._scan(StructType(list(self.schema)).add("delivery", "string"), dates)
        return df.filter(col("delivery") != delivery).selectExpr(
            *self.schema.fieldNames()
        )

    def is_done(self, delivery: str) -> bool:
        return self.folder.exists(f"_done/{_validate_delivery_name(delivery)}")

    def mark_done(self, delivery: str) -> None:
        """Write a marker telling later runs that the delivery and all its downstream outputs are stored."""
        self.folder.touch(f"_done/{_validate_delivery_name(delivery)}")


def _validate_delivery_name(delivery: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", delivery):
        raise ValueError(
            f"a delivery's name may hold only letters, digits, '_', '.' and '-': {delivery!r}"
        )
    return delivery
