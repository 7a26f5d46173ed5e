"""Sharding by jump consistent hashing (Lamping and Veach, 2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from shelfcheck.llm.tasks import batch_udf
from shelfcheck.operators.frames import quoted, unique_column_name
from shelfcheck.operators.joins import find_hot_keys
from shelfcheck.session import shuffle_partitions
from shelfcheck.workspace import checkpoint

# The multiplier of the paper's 64-bit linear congruential generator.
_JUMP_HASH_MULTIPLIER = np.uint64(2862933555777941757)

_BANDS_PER_TASK = 16
_MIN_ROWS_PER_TASK = 10_000


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key: its last pseudo-random jump destination below `n_shards`."""
    shards = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_idx):
        states = states * _JUMP_HASH_MULTIPLIER + np.uint64(1)
        next_shards = np.floor(
            (shards[active_idx] + 1.0) * (2.0**31 / ((states >> np.uint64(33)) + 1.0))
        )
        in_range = next_shards < n_shards
        active_idx = active_idx[in_range]
        states = states[in_range]
        shards[active_idx] = next_shards[in_range]
    return shards


def shard_for_key(key: str, n_shards: int) -> Column:
    """Return the zero-based shard for `key`. Adding a shard moves only that shard's proportional share of keys.

    Keys are hashed as strings, so widening an integer column preserves assignments. Null is a valid key.
    """
    if not 0 < n_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer, not {n_shards}"
        )

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return batch_udf(jump_hash_batch, "int")(xxhash64(col(key).cast("string")))


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", id_col: str = "doc_id"
) -> DataFrame:
    """Add `shard`, derived from `key`, and `slot`, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of `id_col`, giving a deterministic pseudo-random order. The hash range
    is split into bands, and a slot is the rank within its band plus the row count of preceding bands.
    Rows are shuffled only once, and no single task ranks an entire shard or all rows of a hot key.

    Every row gets a unique slot, including duplicates. Rows with the same id (or a null id) get
    consecutive slots ordered by content hash, unless there are too many for one task, in which
    case they are spread across their shard. Texts are passed through unchanged.
    """
    hash_col, band_col, offset_col = (
        unique_column_name(prefix, df) for prefix in ("place", "band", "rows_before")
    )
    band_bits = max(
        (
            _BANDS_PER_TASK * shuffle_partitions(df.sparkSession) // max(n_shards, 1)
        ).bit_length(),
        1,
    )
    sharded_df = _with_shuffle_hash(df, id_col, hash_col).withColumn(
        "shard", shard_for_key(key, n_shards)
    )
    banded_df = sharded_df.withColumn(
        band_col, struct("shard", shiftright(hash_col, 64 - band_bits).alias("number"))
    )

    preceding_bands = (
        Window.partitionBy(f"{band_col}.shard")
        .orderBy(f"{band_col}.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_counts = banded_df.groupBy(band_col).count()
    offsets = band_counts.select(
        band_col,
        coalesce(F.sum("count").over(preceding_bands), lit(0)).alias(offset_col),
    )

    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    rank = row_number().over(
        Window.partitionBy(band_col).orderBy(hash_col, xxhash64(*hashable_cols))
    )
    ranked_df = banded_df.withColumn("slot", rank - 1).join(offsets, band_col, "left")
    return ranked_df.withColumn("slot", col(offset_col) + col("slot")).drop(
        hash_col, band_col, offset_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard with files sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_shuffle_hash(df: DataFrame, id_col: str, hash_col: str) -> DataFrame:
    """Add the hash used to order slots: a hash of the id, or of the row position for hot ids."""
    hashed_df = df.withColumn(
        hash_col, xxhash64(lit("slot"), col(id_col).cast("string"))
    )
    if not (hot_keys := find_hot_keys(df, [id_col], min_share=_MIN_ROWS_PER_TASK)):
        return hashed_df
    is_hot = xxhash64(id_col).isin(list(hot_keys))
    # Checkpoint so that the band counts and the ranking see the same row positions.
    salted_df = checkpoint(
        df.filter(is_hot).withColumn(hash_col, xxhash64(monotonically_increasing_id()))
    )
    return hashed_df.filter(~is_hot).union(salted_df)
