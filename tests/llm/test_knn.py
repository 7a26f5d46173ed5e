from __future__ import annotations

import operator
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcheck.llm import knn
from shelfcheck.llm.knn import quantise, top_inner_products
from tests.llm.corpus import value_counts, with_conflicting_columns


def search(spark, rows, k: int) -> Counter:
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )
    return value_counts(top_inner_products(vectors, col("vec_id") % 5 == 0, k), "*")


def brute_force_knn(rows, k: int) -> Counter:
    neighbours = Counter()
    for index, (query_id, query) in enumerate(rows):
        if query_id is not None and query_id % 5 == 0:
            candidates = rows[:index] + rows[index + 1 :]
            top_k = sorted(
                (-sum(map(operator.mul, query, vector)), n is None, n)
                for n, vector in candidates
            )[:k]
            neighbours.update(
                (query_id, rank, n, -score)
                for rank, (score, _, n) in enumerate(top_k, 1)
            )
    return neighbours


@pytest.fixture
def tiles(monkeypatch):
    """Capture the DataFrames returned by `knn._tiles` during a test."""
    captured, original_tiles = [], knn._tiles
    monkeypatch.setattr(
        knn,
        "_tiles",
        lambda *args: captured.append(original_tiles(*args)) or captured[-1],
    )
    return captured


def test_clustered_search_is_exact_with_limited_replication(spark, tiles):
    rng = np.random.default_rng(0)
    vectors = 100 * np.eye(8, dtype=int)[rng.integers(0, 8, 900)] + rng.integers(
        -6, 7, (900, 8)
    )
    rows = list(enumerate(vectors.tolist()))
    assert search(spark, rows, 5) == brute_force_knn(rows, 5)
    group_sizes = value_counts(tiles[0].filter("NOT is_query"), "group")
    assert (
        len(group_sizes) >= 4 and group_sizes.total() < len(rows) * len(group_sizes) / 2
    )


def test_handles_widely_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (rng.normal(size=(500, 2)) * rng.lognormal(5, 1, (500, 1)))
            .astype(int)
            .tolist()
        )
    )
    assert search(spark, rows, 3) == brute_force_knn(rows, 3)


def test_skewed_vectors_are_split_into_bounded_tiles(
    spark, monkeypatch, tiles, as_if_large
):
    monkeypatch.setattr(knn, "_MATRIX_VALUES", 64 * 20)
    vectors = np.random.default_rng(2).integers(-2, 3, (450, 3))
    vectors[::3] = 2
    rows = list(enumerate(vectors.tolist()))
    assert search(spark, rows, 4) == brute_force_knn(rows, 4)
    assert (
        max(value_counts(tiles[0], "group", "part", "slice", "is_query").values()) < 50
    )


@pytest.mark.parametrize("k", [2, 20])
def test_handles_edge_case_rows(spark, k):
    valid_rows = [
        (0, [0, 0]),
        (5, [1, 2]),
        (5, [1, 2]),
        (None, [1, 2]),
        (10, []),
        (11, [-3]),
        (12, [1, 1, 9]),
    ]
    valid_rows += [
        (15, [2_000_000_001, 1]),
        (16, [2_000_000_001, 2]),
        (17, [2_000_000_001, 3]),
    ]
    invalid_rows = [(20, None), (25, [1, None]), (30, [2**62, 0])]
    assert search(spark, valid_rows + invalid_rows, k) == brute_force_knn(valid_rows, k)


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(0, [0])]])
def test_returns_empty_without_queries_or_candidates(spark, rows):
    assert not search(spark, rows, 3)


def test_quantise_floors_values_and_returns_null_for_invalid_values(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, float("nan"), float("-inf"), None, 3e38],)],
        "vector array<float>",
    )
    assert df.select(quantise("vector", 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]
