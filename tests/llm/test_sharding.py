from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from shelfcheck.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    value_counts,
    make_documents_df,
    make_edge_case_rows,
)


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_shard_positions(sharded):
    slot_counts = value_counts(sharded, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in slot_counts.elements())
    assert slot_counts == Counter(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )


@pytest.mark.parametrize("n_shards", [1, 8, 1000, 2**31 - 1])
def test_vectorised_jump_hash_matches_scalar_reference(n_shards):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 300)
    assert jump_hash(keys, n_shards).tolist() == [
        reference_jump_hash(key % 2**64, n_shards) for key in keys.tolist()
    ]


def test_adding_shard_rebalances_evenly_with_minimal_key_movement():
    keys = np.random.default_rng(1).integers(0, 2**63, 90_000)
    before = jump_hash(keys, 8)
    after = jump_hash(keys, 9)
    assert set(after[before != after]) == {8}
    assert np.bincount(after) == pytest.approx([10_000] * 9, rel=0.05)


def test_assigns_slots_to_all_edge_case_rows(odd_docs, either_size):
    sharded = assign_shards(odd_docs.withColumn("slot", odd_docs.text), 3)
    assert value_counts(sharded, "doc_id", "text", "source") == Counter(
        make_edge_case_rows()
    )
    assert_contiguous_shard_positions(sharded)
    assert_extra_columns_preserved(sharded)


def test_slots_are_independent_of_partitioning(spark, settings):
    docs = make_documents_df(
        spark, [(number % 400, str(number)) for number in range(500)]
    )
    expected = value_counts(assign_shards(docs, 8), "text", "shard", "slot")
    settings({"spark.sql.shuffle.partitions": "13"})
    assert (
        value_counts(assign_shards(docs.repartition(5), 8), "text", "shard", "slot")
        == expected
    )


def test_rows_with_same_key_are_assigned_to_same_shard(spark):
    docs = make_documents_df(
        spark, [(doc_id, "", "hot" if doc_id % 2 else None) for doc_id in range(200)]
    )
    sharded = assign_shards(docs, 8, key="source")
    assert len(value_counts(sharded, "source", "shard")) == 2
    assert_contiguous_shard_positions(sharded)


def test_skewed_null_ids_are_interleaved_within_shard(spark):
    sharded = assign_shards(
        spark.range(18_000).selectExpr("if(id % 3 = 0, id, NULL) AS doc_id"), 1
    )
    assert_contiguous_shard_positions(sharded)
    assert (
        len(
            value_counts(
                sharded.filter("doc_id IS NOT NULL").selectExpr("slot DIV 1000"), "*"
            )
        )
        == 18
    )


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded = assign_shards(make_documents_df(spark, make_edge_case_rows()), 4)
    write_shards(sharded, str(tmp_path / "shards"))
    assert value_counts(
        spark.read.parquet(str(tmp_path / "shards")), *sharded.columns
    ) == value_counts(sharded, "*")


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(no_docs, 0)
