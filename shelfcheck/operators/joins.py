"""Skew-aware joins between a large DataFrame and a smaller lookup table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from shelfcheck.operators.frames import quoted, unique_column_name
from shelfcheck.session import shuffle_partitions
from shelfcheck.workspace import checkpoint

# Size is measured as JSON, which repeats the column names in every row and therefore overestimates.
MAX_BROADCAST_BYTES = 64 << 20

# Any key ranked below this limit holds under 0.4% of the rows, which adaptive query execution can split.
_MAX_HOT_KEYS = 256


class Lookup:
    """A lookup table with few rows per key, checkpointed and sized once for use in joins.

    A small table is broadcast to avoid shuffling the other side. Otherwise both sides are shuffled
    and any detected hot keys are salted. If the table already has a column with the row count per
    key, pass its name as `weight` to skip the counting pass.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], weight: str | None = None
    ):
        self.table = checkpoint(table)
        self._keys = list(keys)
        self._weight = weight
        [(n_bytes,)] = self.table.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).collect()
        self.is_empty = n_bytes == 0
        self.is_small = n_bytes <= MAX_BROADCAST_BYTES

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the table (inner, left, semi or anti). The columns of `df` come first, in order."""
        if self.is_small:
            joined = df.join(broadcast(self.table), self._keys, how)
        else:
            hot_keys = find_hot_keys(
                self.table if self._weight else df, self._keys, self._weight
            )
            joined = salted_join(df, self.table, self._keys, hot_keys, how)
        return joined.selectExpr(
            *map(quoted, dict.fromkeys([*df.columns, *joined.columns]))
        )


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose join key exists in `lookup_df`."""
    return Lookup(lookup_df.selectExpr(*keys), keys).join(df, "left_semi")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None, min_share: int = 1
) -> dict[int, int]:
    """Find keys that exceed the target rows per partition, and map each key's hash to the partitions it needs."""
    weighted = df.select(
        xxhash64(*keys).alias("key"), (col(weight) if weight else lit(1)).alias("n")
    )
    top_keys = (
        weighted.rollup("key")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"))
        .limit(_MAX_HOT_KEYS + 1)
    )
    key_counts = dict(top_keys.collect())
    target_rows = max(
        key_counts.pop(None, 0) / shuffle_partitions(df.sparkSession), min_share
    )
    return {
        key: math.ceil(n_rows / target_rows)
        for key, n_rows in key_counts.items()
        if n_rows > target_rows
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, int],
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join that replicates only the lookup rows for `hot_keys`, once per salt.

    A row's salt is derived from its input partition id. This spreads even exact duplicates, and a
    retried task assigns the same salts as its first attempt.
    """
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    salt_column = unique_column_name("salt", df, lookup_df)
    salt_counts = expr(
        f"map({', '.join(f'{key}L, {n_salts}' for key, n_salts in hot_keys.items())})"
    )
    n_salts = coalesce(try_element_at(salt_counts, xxhash64(*keys)), lit(1))
    salted_df = df.withColumn(salt_column, spark_partition_id() % n_salts)
    salted_lookup_df = lookup_df.withColumn(
        salt_column, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*keys, salt_column], how).drop(salt_column)
