from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcheck.llm.columns import word_count
from shelfcheck.llm.mixing import allocate_capped_targets, mix_sources, plan_mix
from shelfcheck.llm.queries import source_weights
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    value_counts,
    make_edge_case_rows,
)

WEIGHTS = {"large": 1, "middle": 4, "small": 5, None: 1}


@pytest.fixture(scope="module")
def sized(spark):
    """Return documents with long-tailed word counts, a third of which share the same source and size."""
    rng = np.random.default_rng(0)
    sources = (
        ["large"] * 500
        + ["middle"] * 400
        + ["small"] * 20
        + [None] * 100
        + ["unwanted"] * 10
    )
    rows = [(source, int(rng.lognormal(4, 1))) for source in sources] + [
        ("large", 40)
    ] * 500
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, source string, words long",
    )


@pytest.fixture(scope="module")
def plan(sized):
    return (
        plan_mix(sized, WEIGHTS, col("words"))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )


def test_redistributes_excess_until_targets_are_within_caps():
    assert allocate_capped_targets(
        np.array([5.0, 2, 1, 0]), np.array([10.0, 50, 100, 100]), 100
    ).tolist() == [10, 50, 40, 0]


def test_sampling_rates_match_bisection_reference(plan):
    assert plan.groupby("source", dropna=False).target.first().sum() == pytest.approx(
        plan.words.sum()
    )
    for _, source in plan[plan.source != "unwanted"].groupby("source", dropna=False):
        low, high = -2.0, 2.0
        for _ in range(80):
            rates = np.exp(np.minimum((low + high) / 2 * source.words, math.log(3)))
            is_below_target = rates @ source.words < source.target.iloc[0]
            low, high = (
                ((low + high) / 2, high) if is_below_target else (low, (low + high) / 2)
            )
        assert source.rate.tolist() == pytest.approx(rates.tolist(), abs=1e-4)


def test_copy_counts_are_rounded_rates_that_meet_targets(plan):
    assert plan.copies.between(np.floor(plan.rate), np.ceil(plan.rate)).all()
    assert set(plan[plan.source == "small"].copies) == {3} and set(
        plan[plan.source == "unwanted"].copies
    ) == {0}
    for _, source in plan.groupby("source", dropna=False):
        assert source.copies @ source.words == pytest.approx(
            source.target.iloc[0], abs=10
        )


def test_mix_is_independent_of_partitioning(sized, plan, as_if_large):
    mixed = mix_sources(sized.repartition(7), WEIGHTS, col("words"))
    assert mixed.columns == sized.columns
    assert value_counts(mixed, "doc_id") == Counter(
        {(doc_id,): n for doc_id, n in zip(plan.doc_id, plan.copies)}
    )


def test_meets_targets_with_duplicate_rows(sized):
    mix_plan = plan_mix(sized.union(sized), WEIGHTS, col("words")).toPandas()
    for _, source in mix_plan.groupby("source", dropna=False):
        assert source.copies @ source.words == pytest.approx(
            source.target.iloc[0], abs=20
        )


def test_handles_edge_case_rows(odd_docs):
    mix_plan = plan_mix(
        odd_docs.withColumn("size", odd_docs.text), source_weights, word_count("text")
    )
    rows = mix_plan.collect()
    assert Counter(row[:3] for row in rows) == Counter(make_edge_case_rows())
    assert all(
        row.size == len((row.text or "").split()) and 0 <= row.copies <= 3
        for row in rows
    )
    assert {row.copies for row in rows if row.size == 0} == {1}
    assert len({row.copies for row in rows if row.doc_id == 25}) == 1
    assert {(row.source_size, row.target) for row in rows if row.source is None} == {
        (1, 3)
    }
    assert_extra_columns_preserved(mix_plan)


def test_handles_empty_input_and_invalid_word_counts(spark, no_docs):
    assert mix_sources(no_docs, source_weights, word_count("text")).collect() == []
    invalid_df = spark.createDataFrame(
        [(1, None, None), (2, None, -4)], "doc_id long, source string, words long"
    )
    assert value_counts(
        plan_mix(invalid_df, source_weights, col("words")), "size", "target", "copies"
    ) == {(0, 0, 1): 2}


def test_rejects_negative_weights(sized):
    with pytest.raises(ValueError):
        plan_mix(sized, {"large": -1}, col("words"))
