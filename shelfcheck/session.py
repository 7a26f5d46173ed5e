"""SparkSession builders with the configuration the jobs are tuned for.

Results do not depend on these settings, so any other session works too.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default INT96 timestamps have no statistics, which prevents data skipping on `loaded_at`.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in its own session. These settings let it reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The streaming jobs accept arbitrarily late data, so their state must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master set by `spark-submit`. `extra_conf` overrides the defaults."""
    builder = SparkSession.builder.appName("shelfcheck")
    return builder.config(
        map={**_DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()


def local_session(
    cores: int, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with parallelism and task memory tuned for small tables."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Just under a power of two: the garbage collector would allocate twice the space for a slightly larger page.
        "spark.buffer.pageSize": "1000k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return build_session({**local_conf, **(extra_conf or {})})


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
