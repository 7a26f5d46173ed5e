"""DataFrame utilities for shuffle reuse, unions, partition sizing and safe column naming."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

#: Target rows per task. This many snapshot rows use about 100 MB in a sort or hash table.
ROWS_PER_TASK = 500_000

#: Lower than `ROWS_PER_TASK` because partial and final aggregation each keep a hash table of a slice's keys.
ROWS_PER_SLICE = 200_000

#: Spark's default bypass merge threshold: up to this many partitions, a shuffle writes rows without buffering.
UNBUFFERED_PARTITIONS = 200

# Number of hash buckets for row counts, since per-key counts could be as large as the table itself.
_KEY_CELLS = 4096


def shared(aggregated_df: DataFrame) -> DataFrame:
    """Add an optimisation barrier so that all downstream branches reuse one scan and shuffle.

    Spark only reuses a shuffle between identical subplans, but predicate pushdown and column pruning
    make each branch's subplan different. Wrapping every row in a single-element array and exploding
    it blocks both and leaves the rows unchanged. Unlike caching, this holds no memory and needs no
    unpersist. Apply any filters common to all branches before this call.
    """
    return aggregated_df.selectExpr("inline(array(struct(*)))")


def repartition_by_key_range(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Range-partition by `keys`, scaling the partition count to about `ROWS_PER_TASK` rows each.

    Aggregations and windows on these keys, or a superset, then need no shuffle. Use this when keys are
    nearly unique within a file, where partial aggregation would buffer a whole input split for no benefit.
    Unlike hash partitioning, it co-locates similar rows, so shuffle and output files compress well.

    Eagerly counts `df` unless `n_rows` is given. Spark scans it once more to sample the range bounds.
    """
    n_partitions = math.ceil((df.count() if n_rows is None else n_rows) / ROWS_PER_TASK)
    return df.repartitionByRange(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def aggregate_by_key_range(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
    bucket_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Aggregate `df` after partitioning it with `repartition_by_key_range`.

    `agg_func` must group by `keys` or a superset, and support re-aggregating its own output.
    Skewed keys that would overload a task are pre-aggregated before repartitioning.
    Pass an existing `count_rows_per_bucket` result as `bucket_counts` to avoid an extra scan.
    """
    bucket_counts = (
        count_rows_per_bucket(df, keys) if bucket_counts is None else bucket_counts
    )
    return agg_func(
        repartition_by_key_range(
            _preaggregate_skewed_keys(df, keys, agg_func, bucket_counts),
            keys,
            sum(bucket_counts.values()),
        )
    )


def aggregate_in_balanced_partitions(
    df: DataFrame,
    part: Column,
    keys: Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate in evenly sized partitions, splitting large `part` groups and combining small ones.

    `part` must be a non-null integer determined by `keys`. `agg_func` must group by `keys` and the
    added `slice` column, and support re-aggregating its own output. Eagerly counts `df`, then
    shuffles it once. Skewed keys are pre-aggregated before repartitioning.
    """
    df = df.withColumn("part", part)
    grouped = df.withColumn("cell", key_bucket(keys)).groupingSets(
        [["part"], ["cell"]], "part", "cell"
    )
    counts = grouped.count().collect()
    bucket_counts = {row.cell: row["count"] for row in counts if row.part is None}
    part_counts = dict(
        sorted((row.part, row["count"]) for row in counts if row.cell is None)
    )
    n_rows = sum(part_counts.values())
    n_partitions = _slice_count(n_rows)

    # Assign parts consecutive offset ranges, hash each key into its part's range, then split the offsets evenly.
    part_ranges = {
        "part": list(part_counts),
        "size": list(part_counts.values()),
        "end": list(accumulate(part_counts.values())),
    }
    part_ranges = df.sparkSession.createDataFrame(
        pa.table(part_ranges), "part bigint, size bigint, end bigint"
    )
    offset = col("end") - 1 - pmod(xxhash64(*keys), col("size"))
    sliced_df = df.join(broadcast(part_ranges), "part").withColumn(
        "slice", (offset * n_partitions / n_rows).cast("int")
    )
    sliced_df = _preaggregate_skewed_keys(
        sliced_df.drop(*part_ranges.columns), keys, agg_func, bucket_counts
    )
    return agg_func(sliced_df.repartitionById(n_partitions, "slice")).drop("slice")


def _slice_count(n_rows: int) -> int:
    """Return the partition count, allowing up to `ROWS_PER_TASK` rows each only if that avoids shuffle buffering."""
    n_partitions = max(math.ceil(n_rows / ROWS_PER_SLICE), 1)
    return (
        min(n_partitions, UNBUFFERED_PARTITIONS)
        if n_rows <= UNBUFFERED_PARTITIONS * ROWS_PER_TASK
        else n_partitions
    )


def _preaggregate_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
    bucket_counts: Mapping[int, int],
) -> DataFrame:
    """Pre-aggregate each `key_bucket` whose row count in `bucket_counts` would overload a task."""
    skew_threshold = ROWS_PER_TASK + 2 * sum(bucket_counts.values()) / _KEY_CELLS
    if not (
        skewed_buckets := [
            bucket for bucket, count in bucket_counts.items() if count > skew_threshold
        ]
    ):
        return df
    is_skewed = key_bucket(keys).isin(skewed_buckets)
    return df.filter(~is_skewed).unionByName(agg_func(df.filter(is_skewed)))


def key_bucket(keys: Sequence[str]) -> Column:
    """Hash `keys` into one of a fixed number of buckets. A skewed key shows up as an oversized bucket."""
    return pmod(xxhash64(*keys), lit(_KEY_CELLS))


def count_rows_per_bucket(df: DataFrame, keys: Sequence[str]) -> Counter[int]:
    """Return the row count of each non-empty `key_bucket`."""
    return Counter(dict(df.groupBy(key_bucket(keys)).count().collect()))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimiser recognises as empty."""
    return (
        spark.range(0)
        .selectExpr(
            *(
                f"{field.dataType.simpleString()}(NULL) AS {field.name}"
                for field in schema
            )
        )
        .limit(0)
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain dots, spaces or backticks."""
    return "`" + column.replace("`", "``") + "`"
