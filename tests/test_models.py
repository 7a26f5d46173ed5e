"""Model tests using dense reference solutions, simple baselines on held-out dates and injected anomalies."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from shelfcheck.models.anomalies import feed_anomaly_scores
from shelfcheck.models.clusters import feed_behaviour_clusters
from shelfcheck.models.effects import store_customer_effects
from shelfcheck.models.forecast import listing_count_forecast
from shelfcheck.models.void_risk import VoidRiskModel
from shelfcheck.queries import models, sql
from shelfcheck.queries.inputs import product_history
from shelfcheck.schemas import FEED, LISTING
from tests.compare import assert_same_rows, read_pandas, collect_sorted_rows, run_sql
from tests.made_up import TODAY, day, hit, hits_of, product, products_of

SHARES = ["void_share", "unknown_share", "unrated_share"]
FIRST_HELD_OUT_DAY = day(-4)

VOID_EXAMPLES_SQL = f"""
    WITH days AS (
        SELECT report_date, {sql.LISTING_KEY}, count(*) FILTER (availability = 'void') > 0 AS is_void,
               count(*) FILTER (availability = 'in stock') > 0 AS in_stock
        FROM {sql.LISTING_ROWS} GROUP BY ALL)
    SELECT a.report_date, {sql.LISTING_KEY}, b.is_void AS went_void, a.in_stock
    FROM days a JOIN days b USING ({sql.LISTING_KEY}) WHERE b.report_date = a.report_date + 1 AND NOT a.is_void"""

FEED_COUNTS_SQL = f"""
    SELECT {sql.FEED_KEY}, count(trusted_rpc) FILTER (report_date = {sql.TODAY}) AS actual,
           count(trusted_rpc) FILTER (report_date = {sql.YESTERDAY}) AS last_count
    FROM {sql.PRODUCT} WHERE {sql.all_not_null(sql.FEED_KEY)} GROUP BY ALL HAVING min(report_date) < {sql.TODAY}"""


def fit_dense_ridge_effects(folder):
    """Solve the ridge regression in closed form, with one design matrix column per store and per customer."""
    void_counts_sql = sql.compare_day_over_day(
        sql.PRODUCT, sql.FEED_KEY, "count(trusted_rpc) FILTER (availability = 'void')"
    )
    feeds = run_sql(
        sql.filter_to_run_date(f"FROM {void_counts_sql}"), folder
    ).to_pylist()
    features_per_feed = [
        {
            ("store", feed["region"], feed["online_store"], None),
            ("customer", None, None, feed["customers_id"]),
        }
        for feed in feeds
    ]
    features = list(set().union(*features_per_feed))
    design = np.array(
        [[feature in active for feature in features] for active in features_per_feed],
        float,
    ).reshape(len(feeds), len(features))
    y = np.log([(feed["tday"] + 1) / (feed["yday"] + 1) for feed in feeds])
    coefficients = np.linalg.solve(
        design.T @ design + np.eye(len(features)), design.T @ y
    )
    return {
        feature: (pytest.approx(np.exp(coefficient), rel=1e-3), n_feeds)
        for feature, coefficient, n_feeds in zip(
            features, coefficients, design.sum(axis=0)
        )
    }


def test_effects_match_dense_solution(spark, folder):
    effects = collect_sorted_rows(models.store_customer_effects(spark, folder))
    assert {row[:4]: row[4:] for row in effects} == fit_dense_ridge_effects(folder)


@pytest.mark.usefixtures("as_if_large")
def test_distributed_effects_converge_to_dense_solution(spark, awkward_folder):
    effects = collect_sorted_rows(
        store_customer_effects(product_history(spark, awkward_folder), TODAY)
    )
    assert {row[:4]: row[4:] for row in effects} == fit_dense_ridge_effects(
        awkward_folder
    )


def test_void_risk_scores_exactly_the_held_out_examples(spark, folder):
    predictions = models.void_risk_model(spark, folder).toArrow()
    examples = run_sql(
        f"{VOID_EXAMPLES_SQL} AND a.report_date >= '{FIRST_HELD_OUT_DAY}'", folder
    )
    assert_same_rows(
        predictions.drop_columns("p_void"), examples.drop_columns("in_stock")
    )
    assert all(0 < probability < 1 for probability in predictions["p_void"].to_pylist())


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_void_risk_outperforms_stock_status_baseline_on_held_out_days(
    spark, data_root, size
):
    examples = read_pandas(VOID_EXAMPLES_SQL, f"{data_root}/{size}")
    train_groups = (
        examples[examples.report_date < FIRST_HELD_OUT_DAY]
        .groupby("in_stock")
        .went_void
    )
    predictions = (
        models.void_risk_model(spark, f"{data_root}/{size}")
        .drop("went_void")
        .toArrow()
        .to_pandas()
    )
    held_out = examples.merge(predictions, on=["report_date", *LISTING])

    def log_loss(probabilities):
        return -np.log(
            np.where(held_out.went_void, probabilities, 1 - probabilities)
        ).mean()

    assert log_loss(held_out.p_void) < log_loss(
        held_out.in_stock.map((train_groups.sum() + 1) / (train_groups.size() + 2))
    )


def test_void_risk_does_not_leak_future_data(spark, awkward_folder):
    def predict_first_held_out_day(history):
        predictions = VoidRiskModel.fit(history, FIRST_HELD_OUT_DAY).predict(
            history, FIRST_HELD_OUT_DAY
        )
        return predictions.where(col("report_date") == FIRST_HELD_OUT_DAY).drop(
            "went_void"
        )

    history = product_history(spark, awkward_folder)
    truncated_history = history.where(col("report_date") <= FIRST_HELD_OUT_DAY)
    assert_same_rows(
        predict_first_held_out_day(truncated_history),
        predict_first_held_out_day(history),
    )


def test_every_known_feed_has_forecast_within_prediction_interval(spark, folder):
    forecasts = models.listing_count_forecast(spark, folder).toArrow()
    assert_same_rows(
        forecasts.select([*FEED, "actual"]),
        run_sql(FEED_COUNTS_SQL, folder).drop_columns("last_count"),
    )
    for feed in forecasts.to_pylist():
        assert 0 <= feed["low"] <= feed["forecast"] <= feed["high"]
        assert feed["is_outlier"] == (not feed["low"] <= feed["actual"] <= feed["high"])


def test_forecast_is_accurate_on_held_out_day_without_leakage(spark, data_root):
    history = product_history(spark, f"{data_root}/sf0.1")
    forecasts = listing_count_forecast(history, TODAY)
    feeds = (
        forecasts.toArrow()
        .to_pandas()
        .merge(read_pandas(FEED_COUNTS_SQL, f"{data_root}/sf0.1"))
    )
    assert 0.01 < feeds.is_outlier.mean() < 0.12
    assert (feeds.actual - feeds.forecast).abs().mean() <= 1.1 * (
        feeds.actual - feeds.last_count
    ).abs().mean()
    forecasts_without_today = listing_count_forecast(
        history.where(col("report_date") < TODAY), TODAY
    )
    assert_same_rows(
        *(
            df.drop("actual", "is_outlier")
            for df in (forecasts_without_today, forecasts)
        )
    )


def test_forecast_is_robust_to_one_day_outages(spark):
    rows = [
        product(day(-days_ago), customers_id=feed)
        for feed in range(5)
        for days_ago in range(15)
        if days_ago % 5 != feed
    ]
    forecasts = listing_count_forecast(products_of(spark, rows * 20), TODAY)
    assert collect_sorted_rows(forecasts, "customers_id", "forecast") == [
        (feed, 20.0) for feed in range(5)
    ]


def test_older_volatility_widens_prediction_interval(spark):
    stable_rows = [product(day(-days_ago)) for days_ago in range(15) for _ in range(20)]
    volatile_rows = [
        product(day(-days_ago))
        for days_ago in range(15, 40)
        for _ in range(20 + 9 * (days_ago % 5))
    ]
    forecasts = (
        listing_count_forecast(products_of(spark, rows), TODAY).first()
        for rows in (stable_rows, stable_rows + volatile_rows)
    )
    stable_width, volatile_width = (
        forecast.high - forecast.low for forecast in forecasts
    )
    assert stable_width == 0 and volatile_width > 9


def assert_clusters_converged(clusters):
    feeds = clusters.toArrow().to_pandas()
    assert sorted(set(feeds.cluster)) == list(
        range(min(5, len(feeds[SHARES].drop_duplicates())))
    )
    if len(feeds):
        centroids = feeds.groupby("cluster")[SHARES].mean().to_numpy()
        distances = np.linalg.norm(
            feeds[SHARES].to_numpy()[:, None] - centroids, axis=2
        )
        assert feeds.distance.to_numpy() == pytest.approx(
            distances[np.arange(len(feeds)), feeds.cluster]
        )
        assert (feeds.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.99


def test_clusters_converge_and_are_independent_of_partitioning(spark, folder):
    query = f"""
        SELECT {sql.FEED_KEY}, count(*) FILTER (availability = 'void') / count(*) AS void_share,
               count(*) FILTER (availability = 'unknown') / count(*) AS unknown_share,
               1 - count(normalised_ratings) / count(*) AS unrated_share
        FROM {sql.PRODUCT} WHERE {sql.all_not_null(sql.FEED_KEY)} GROUP BY ALL"""
    clusters = models.feed_behaviour_clusters(spark, folder)
    assert_same_rows(clusters.select(*FEED, *SHARES), run_sql(query, folder))
    assert_clusters_converged(clusters)
    assert collect_sorted_rows(
        feed_behaviour_clusters(product_history(spark, folder).repartition(7))
    ) == collect_sorted_rows(clusters)


@pytest.mark.parametrize("voids", [[0, 0, 0], [0, 1, 1, 400], [0, 1, 2, 3, 4, 5, 6, 6]])
def test_no_empty_clusters_with_few_or_near_identical_points(spark, voids):
    rows = [
        product(customers_id=feed, availability="void" if i < n_void else "in stock")
        for feed, n_void in enumerate(voids)
        for i in range(500)
    ]
    assert_clusters_converged(feed_behaviour_clusters(products_of(spark, rows)))


def test_all_current_feeds_are_ranked_by_anomaly_score(spark, folder):
    anomalies = models.feed_anomaly_scores(spark, folder).toArrow()
    feeds_sql = sql.filter_to_run_date(
        f"FROM {sql.compare_day_over_day(sql.BOTH_HISTORIES, sql.FEED_KEY, 'count(*)')}"
    )
    assert_same_rows(anomalies.select(FEED), run_sql(feeds_sql, folder).select(FEED))
    scores = pd.Series(anomalies["anomaly_score"].to_numpy())
    assert np.isfinite(scores).all()
    assert (
        anomalies["anomaly_rank"].to_pylist()
        == scores.rank(method="min", ascending=False).tolist()
    )


def test_anomaly_baseline_includes_history_older_than_one_month(spark):
    def compute_anomaly_score(ratings):
        rows = [
            product(day(-days_ago), normalised_ratings=rating)
            for days_ago, rating in enumerate(ratings)
        ]
        return (
            feed_anomaly_scores(products_of(spark, rows), hits_of(spark, []), TODAY)
            .first()
            .anomaly_score
        )

    recent_ratings = [3.0, *[4.0] * 32]
    assert (
        compute_anomaly_score([*recent_ratings, *[3.0, 4.0] * 10])
        < 3
        < 10
        < compute_anomaly_score([*recent_ratings, *[4.0] * 20])
    )


def test_injected_outlier_and_correlation_break_rank_above_correlated_change(spark):
    rng = random.Random(7)
    product_rows = []
    hit_rows = []
    # Listing and search hit counts are perfectly correlated, except today for feed 2.
    today_overrides = {0: (30, 30, 9.0), 1: (40, 40, 4.0), 2: (40, 22, 4.0)}
    for feed in range(30):
        for days_ago in range(10):
            baseline_count = 30 if days_ago == 1 else rng.randrange(20, 41)
            n_listings = baseline_count
            n_hits = baseline_count
            rating = rng.gauss(4, 0.1)
            if days_ago == 0 and feed in today_overrides:
                n_listings, n_hits, rating = today_overrides[feed]
            product_rows += [
                product(day(-days_ago), customers_id=feed, normalised_ratings=rating)
            ] * n_listings
            hit_rows += [hit(day(-days_ago), customers_id=feed, score=500)] * n_hits
    scores = feed_anomaly_scores(
        products_of(spark, product_rows), hits_of(spark, hit_rows), TODAY
    )
    scores_by_feed = {row.customers_id: row for row in scores.collect()}
    assert {scores_by_feed[0].anomaly_rank, scores_by_feed[2].anomaly_rank} == {1, 2}
    assert scores_by_feed[0].main_signal == "rating_change"
    assert scores_by_feed[1].anomaly_score < 4
