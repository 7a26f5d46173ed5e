"""Test retries by failing each Python task once after it processes its input, simulating executor loss."""

from __future__ import annotations

import pytest

from shelfcheck.llm import queries
from tests.compare import assert_same_rows
from tests.test_task_failures import fail_first_attempt


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.nearest_embeddings,
    ],
)
def test_task_retries_do_not_change_results(spark, data_root, monkeypatch, query):
    expected = query(spark, f"{data_root}/sf0.001")
    df_class = type(expected)
    map_in_arrow = type(expected).mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, fn, schema: map_in_arrow(df, fail_first_attempt(fn), schema),
    )
    assert_same_rows(query(spark, f"{data_root}/sf0.001"), expected)
