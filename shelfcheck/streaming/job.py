"""Streaming job definition: a streaming DataFrame, a micro-batch writer and a result reader."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcheck.workspace import scratch_folder


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that checkpoints under `folder` and resumes from there on restart.

    After a failure, Spark replays the last batch under the same name, so `store_batch`
    must be idempotent. `read` returns the result as of the last batch.
    """

    rows: DataFrame
    output_mode: str
    store_batch: Callable[[DataFrame, str], None]
    read: Callable[[], DataFrame]
    folder: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger such as `processingTime="5 minutes"`."""
        spark = self.rows.sparkSession
        batch_path = scratch_folder(spark, "batch")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.output_mode != "append":
                # Materialize the aggregate once. Otherwise every action on it would update the
                # streaming state again and run without adaptive query execution.
                batch_df.write.parquet(batch_path, mode="overwrite")
                batch_df = spark.read.schema(batch_df.schema).parquet(batch_path)
            self.store_batch(batch_df, f"batch-{batch_id}")

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
