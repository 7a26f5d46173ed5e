"""Shared storage for intermediate results and code, accessible to all executors and tolerant of executor loss."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return a process-local temporary directory that lasts until the process exits."""
    return tempfile.TemporaryDirectory(prefix="shelfcheck-", ignore_cleanup_errors=True)


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _local_folder().name
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory (`spark.checkpoint.dir`)."""
    return f"{_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


@cache
def ship_package(context: SparkContext) -> None:
    """Distribute this package so Python tasks can import it on executors that do not have it installed."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # The package was imported from an archive, which Spark already distributes.
    archive_path = Path(
        _local_folder().name, f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    context.addPyFile(str(archive_path))
