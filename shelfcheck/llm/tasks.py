"""Helpers for running this package's Python code on Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from shelfcheck.workspace import ship_package

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Wrap `func` as a scalar Arrow UDF. It must return an array of the same length as its inputs."""
    _configure_session(SparkSession.active())
    return arrow_udf(func, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It may yield any number of output batches."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must ensure that group sizes are bounded."""
    _configure_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)


def iter_values(values: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects to avoid holding two copies of a batch in memory."""
    return (value.as_py() for value in values)


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to executors and, unless already configured, cap the Arrow batch size to limit off-heap memory."""
    ship_package(spark.sparkContext)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")
