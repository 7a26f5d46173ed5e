"""Result tables updated by key, at a cost that scales with the size of the update rather than the table."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfcheck.functions.keys import null_safe_join_condition
from shelfcheck.operators.frames import empty_dataframe, union_by_name
from shelfcheck.sources.folders import Folder
from shelfcheck.sources.writers import MAX_OPEN_FILES, unsorted_writes

#: Enough for a few gigabytes. Use `compute_bucket_counts` to size the buckets for a given history table.
DEFAULT_BUCKETS = 8

#: Target snapshot rows per partition, roughly 100 MB of Parquet.
ROWS_PER_PART = 8_000_000


class BucketCounts(NamedTuple):
    """Bucket counts for tables partitioned by bucket only (`overall`) and by date and bucket (`per_day`)."""

    overall: int
    per_day: int


def compute_bucket_counts(
    *history_dfs: DataFrame, rows_per_part: int = ROWS_PER_PART
) -> BucketCounts:
    """Return the minimum bucket counts that keep partitions within `rows_per_part`, with at least one per core.

    Larger partitions make small updates expensive, while smaller ones make every update write many small files.
    Only `report_date` is read.
    """
    daily_counts = (
        union_by_name(df.select("report_date") for df in history_dfs)
        .groupBy("report_date")
        .count()
    )
    [(n_days, n_rows, max_daily_rows)] = (
        daily_counts.selectExpr("count(*)", "sum(count)", "max(count)")
        .fillna(0)
        .collect()
    )
    n_cores = daily_counts.sparkSession.sparkContext.defaultParallelism
    return BucketCounts(
        overall=math.ceil(max(n_rows / rows_per_part, n_cores)),
        per_day=math.ceil(
            max(max_daily_rows / rows_per_part, n_cores / max(n_days, 1))
        ),
    )


class KeyedTable:
    """A Parquet table partitioned by a hash of `keys`, and also by date if `report_date` is a key.

    Each commit writes the affected partitions to a new directory, then publishes a versioned index
    of each partition's current directories. No file is ever overwritten, so commits are atomic even
    if the job is interrupted. Concurrent writers are not supported.

    A write is skipped if its optional `commit_id` matches the last recorded one, as when a stream
    replays a batch. The bucket count is stored with the table, so `n_buckets` only applies to new tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        n_buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._first_index = {
            "number": 0,
            "change": None,
            "n_buckets": n_buckets,
            "parts": {},
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later commits do not affect the result."""
        paths = [
            f"{self.folder.path}/{folder}"
            for folder in self._current_folders(partitions)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the keys in `df` map to."""
        return sorted(
            partition for (partition,) in df.select(self._part()).distinct().collect()
        )

    def bucket(self) -> Column:
        """Return an expression that hashes a row's keys to its bucket."""
        return pmod(xxhash64(*self.keys), lit(self._index()["n_buckets"]))

    def is_empty(self) -> bool:
        """Return whether the table is empty, so callers can skip scanning new rows for affected partitions."""
        return not self._index()["parts"]

    def ends_with(self, commit_id: str | None) -> bool:
        """Return whether `commit_id` matches the last recorded commit ID."""
        return commit_id is not None and self._index()["change"] == commit_id

    def append(
        self, df: DataFrame, commit_id: str | None = None, regroup: bool = True
    ) -> None:
        self.replace(df, (), commit_id, regroup)

    def append_bulk(self, df: DataFrame, commit_id: str | None = None) -> None:
        """Append rarely read rows, skipping the shuffle if a task can keep a file open for every partition."""
        has_many_partitions = (
            "report_date" in self.keys or self._index()["n_buckets"] >= MAX_OPEN_FILES
        )
        self.replace(df, (), commit_id, regroup=has_many_partitions)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str],
        commit_id: str | None = None,
        regroup: bool = True,
    ) -> None:
        """Atomically truncate `partitions` and append `df`. Without `regroup`, each task writes its own files."""
        if self.ends_with(commit_id):
            return
        index, version, truncated = self._index(), uuid.uuid4().hex, set(partitions)
        partitioned_df = df.select(
            *self.schema.fieldNames(), self._part().alias("part")
        )
        if regroup:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        with unsorted_writes(partitioned_df.sparkSession):
            partitioned_df.write.parquet(
                f"{self.folder.path}/{version}", partitionBy="part"
            )

        active_versions = {
            partition: versions
            for partition, versions in index["parts"].items()
            if partition not in truncated
        }
        for folder in self.folder.glob(f"{version}/part=*"):
            partition = folder.partition("=")[2]
            active_versions[partition] = [*active_versions.get(partition, ()), version]
        index = index | {
            "number": index["number"] + 1,
            "change": commit_id or index["change"],
            "parts": active_versions,
        }
        self.folder.write_text(f"_index/{index['number']:012}.json", json.dumps(index))

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        commit_id: str | None = None,
        regroup: bool = True,
    ) -> None:
        """Merge `df` into the affected partitions, using `combine` to reduce rows by key. `df` is scanned twice.

        `regroup` is unnecessary if `combine` already colocates each partition's rows.
        """
        if self.is_empty():
            self.append(
                combine(df.select(*self.schema.fieldNames())), commit_id, regroup
            )
        elif not self.ends_with(commit_id) and (partitions := self.parts_of(df)):
            existing_df = self.read(partitions)
            self.replace(
                combine(existing_df.union(df.select(*existing_df.columns))),
                partitions,
                commit_id,
                regroup,
            )

    def upsert(self, df: DataFrame, keep: str = "true") -> None:
        """Upsert `df` into the table, matching keys with null-safe equality.

        A row that fails the `keep` predicate acts as a delete for its key. `df` is scanned several times.
        """
        if self.is_empty():
            self.append(df.filter(keep))
        elif partitions := self.parts_of(df):
            existing_df = self.read(partitions).alias("stored")
            unchanged_df = existing_df.join(
                df.alias("changes"),
                null_safe_join_condition("stored", "changes", self.keys),
                "left_anti",
            )
            self.replace(
                unchanged_df.union(df.filter(keep).select(*existing_df.columns)),
                partitions,
            )

    def compact(self) -> None:
        """Compact each partition fragmented by appends into a single directory."""
        partitions = [
            partition
            for partition, versions in self._index()["parts"].items()
            if len(versions) > 1
        ]
        self.replace(self.read(partitions), partitions)

    def superseded_paths(self) -> list[str]:
        """List unreferenced directories and old indexes, which a retention job may delete while no write is running."""
        folders = set(self.folder.glob("*/part=*")).difference(self._current_folders())
        return sorted(folders) + sorted(self.folder.glob("_index/*.json"))[:-1]

    def _current_folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        active_versions = self._index()["parts"]
        selected = active_versions if partitions is None else partitions
        return [
            f"{version}/part={partition}"
            for partition in selected
            for version in active_versions.get(partition, ())
        ]

    def _index(self) -> dict:
        latest_file = self.folder.last_match("_index/*.json")
        return (
            json.loads(self.folder.read_text(f"_index/{latest_file}"))
            if latest_file
            else self._first_index
        )

    def _part(self) -> Column:
        return concat_ws(
            "_", *(key for key in self.keys if key == "report_date"), self.bucket()
        )
