"""Queries that fit a model to the history and apply it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.models import anomalies, clusters, effects, forecast
from shelfcheck.models.void_risk import VoidRiskModel
from shelfcheck.queries.inputs import RUN_DATE, histories, product_history

_HELD_OUT = timedelta(days=4)


def store_customer_effects(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Decompose the day-over-day change in voids into per-store and per-customer factors."""
    return effects.store_customer_effects(product_history(spark, folder), run_date)


def void_risk_model(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Train the void risk model on earlier dates and return holdout predictions with the actual outcomes."""
    history = product_history(spark, folder)
    cutoff = run_date - _HELD_OUT
    return (
        VoidRiskModel.fit(history, before=cutoff)
        .predict(history, since=cutoff)
        .filter("went_void IS NOT NULL")
    )


def listing_count_forecast(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast each feed's product count and expected range, flagging run date counts outside that range."""
    return forecast.listing_count_forecast(product_history(spark, folder), run_date)


def feed_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the feeds into five groups by their proportions of void, unknown and unrated rows."""
    return clusters.feed_behaviour_clusters(product_history(spark, folder))


def feed_anomaly_scores(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank the feeds by the combined anomaly score of their changes on the run date."""
    return anomalies.feed_anomaly_scores(*histories(spark, folder), run_date)
