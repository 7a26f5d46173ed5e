"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from shelfcheck.dates import DateRange
from shelfcheck.operators import search
from shelfcheck.plans.incremental import store_product_sketches
from shelfcheck.queries import sql
from shelfcheck.queries.search import approx_distinct_products, approx_score_quantiles
from tests.compare import collect_sorted_rows, run_sql
from tests.made_up import TODAY, day

STORE_DAY_KEY = "report_date, market, online_store"


def index_by_store_day(table):
    return {row[:3]: row[3:] for row in zip(*table.to_pydict().values())}


def many_hits(spark):
    """Generate ten days of hits with 50,000 products and scores per day; half of each day's products are new."""
    return spark.range(500_000).selectExpr(
        f"date_add(DATE '{TODAY}', int(id DIV 50000)) AS report_date",
        "'UK' AS market",
        "'Shop' AS online_store",
        "string(id % 50000 + id DIV 50000 * 25000) AS trusted_rpc",
        "id * 7919 % 50000 AS score",
    )


def test_approx_distinct_products_are_close_to_exact_counts(spark, folder):
    query = f"""
        WITH found AS (
            SELECT DISTINCT {STORE_DAY_KEY}, trusted_rpc FROM {sql.SEARCH} WHERE trusted_rpc IS NOT NULL)
        SELECT d.report_date, market, online_store, count(*) FILTER (f.report_date = d.report_date),
               count(DISTINCT trusted_rpc)
        FROM (SELECT DISTINCT {STORE_DAY_KEY} FROM found) d JOIN found f USING (market, online_store)
        WHERE d.report_date - f.report_date BETWEEN 0 AND 7 GROUP BY d.report_date, market, online_store"""
    exact = index_by_store_day(run_sql(query, folder))
    estimated = index_by_store_day(approx_distinct_products(spark, folder).toArrow())
    assert estimated == {
        key: pytest.approx(counts, rel=0.03, abs=1) for key, counts in exact.items()
    }


def test_large_stored_sketches_merge_over_any_date_range(spark, tmp_path):
    sketches = store_product_sketches(many_hits(spark), str(tmp_path)).read()
    trend = collect_sorted_rows(
        search.distinct_products_trend(sketches), "report_date", "n_day", "n_eight_days"
    )
    assert [row[1] for row in trend] == pytest.approx([50_000] * 10, rel=0.03)
    assert [row[2] for row in trend] == pytest.approx(
        [50_000 + 25_000 * min(n, 7) for n in range(10)], rel=0.03
    )
    [(estimate,)] = collect_sorted_rows(
        search.distinct_products(sketches, DateRange(day(2), day(4))), "n_products"
    )
    assert estimate == pytest.approx(100_000, rel=0.03)


def test_score_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    query = f"""
        SELECT {STORE_DAY_KEY}, list(score ORDER BY score) FROM {sql.SEARCH}
        WHERE {sql.all_not_null("market, online_store, score")} GROUP BY ALL"""
    exact = index_by_store_day(run_sql(query, folder))
    estimated = index_by_store_day(approx_score_quantiles(spark, folder).toArrow())
    assert estimated.keys() == exact.keys()
    for key, (n_scores, *quantiles) in estimated.items():
        [scores] = exact[key]
        assert n_scores == len(scores) and quantiles == sorted(quantiles)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            assert value in scores
            assert bisect_left(scores, value) <= (probability + 0.01) * n_scores + 1
            assert bisect_right(scores, value) >= (probability - 0.01) * n_scores - 1


def test_quantiles_of_large_groups_stay_within_half_a_percent(spark):
    for quantiles in collect_sorted_rows(
        search.score_quantiles(many_hits(spark).repartition(9)), "p05", "p50", "p95"
    ):
        assert quantiles == pytest.approx((2_500, 25_000, 47_500), abs=250)
