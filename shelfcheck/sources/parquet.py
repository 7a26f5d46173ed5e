"""Batch and streaming readers for input tables stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.dates import DateRange
from shelfcheck.schemas import Table
from shelfcheck.sources.base import Source, validate_schema, conform

# Load timestamps may be stored without a time zone. The declared schema then reads them as UTC.
_COMPATIBLE_TYPES = {"timestamp": ("timestamp_ntz",)}


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


@dataclass(frozen=True)
class ParquetSource(Source):
    """A directory with one `<table>.parquet` file or (partitioned) subdirectory per table.

    Schema validation runs a small Spark job per read. Keep it enabled for jobs that store or publish
    results; analyses of tables already validated at ingestion can disable it.
    """

    spark: SparkSession
    folder: str
    check_schema: bool = True

    def read_raw(self, table: Table, date_range: DateRange | None = None) -> DataFrame:
        path = table_path(self.folder, table)
        if self.check_schema:
            validate_schema(
                table, self.spark.read.parquet(path).schema, _COMPATIBLE_TYPES
            )
        df = (
            self.spark.read.schema(table.schema)
            .parquet(path)
            .selectExpr(*table.columns)
        )
        return df if date_range is None else df.filter(date_range.covers())


def read_stream(
    spark: SparkSession,
    table: Table,
    landing_folder: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under `landing_folder`, normalizing code columns."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return conform(reader.parquet(landing_folder))
