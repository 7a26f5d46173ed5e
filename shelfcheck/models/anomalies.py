"""Multivariate anomaly detection that ranks feeds by their day-over-day changes.

Each feed has one vector of changes per day. The mean and covariance are fitted on all days before
the run date, and a feed's score is its Mahalanobis distance from that mean. Correlated changes are
not double-counted, and a change that breaks the usual correlation scores higher.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from shelfcheck.dates import DateRange, get_loaded_date_range
from shelfcheck.functions import measures
from shelfcheck.functions.comparison import double
from shelfcheck.functions.keys import all_not_null
from shelfcheck.operators.compare import day_over_day_aggregates, explode_run_dates
from shelfcheck.operators.ordered import running_totals
from shelfcheck.operators.tallies import (
    MEAN_PRICE_CHANGE,
    MEAN_RATING,
    MEAN_SCORE,
    sum_daily_tallies,
    product_tallies,
    search_tallies,
)
from shelfcheck.schemas import FEED
from shelfcheck.workspace import checkpoint

_MEASURES = {
    "listings": measures.total("n_rpc"),
    "voids": measures.total("n_void"),
    "unknowns": measures.total("n_unknown"),
    "reviews": measures.total("reviews"),
    "rating": MEAN_RATING,
    "price": MEAN_PRICE_CHANGE,
    "hits": measures.total("n_scores"),
    "score": MEAN_SCORE,
}

# SQL for each signal's level on a `{day}`; the change is today's level minus yesterday's. Log transforms
# stop a single outlier from dominating the fit, and the smoothing constants damp noise in very small feeds.
# A mean that is null on either day is treated as unchanged.
_LEVELS = {
    "listing_change": "ln(coalesce(listings_{day}, 0) + 10)",
    "void_share_change": "coalesce(voids_{day} / (listings_{day} + 10), 0)",
    "unknown_share_change": "coalesce(unknowns_{day} / (listings_{day} + 10), 0)",
    "review_change": "ln(greatest(reviews_{day}, 0) + 100)",
    "rating_change": "sign(rating_{day}) * log1p(abs(rating_{day}))",
    "price_change": "sign(price_{day}) * log1p(abs(price_{day}) / 5)",
    "search_hit_change": "ln(coalesce(hits_{day}, 0) + 10)",
    "search_score_change": "sign(score_{day}) * log1p(abs(score_{day}) / 100)",
}
SIGNALS = tuple(_LEVELS)

# Added to every variance, so that a constant signal does not produce infinite scores.
_VARIANCE_FLOOR = 1e-4

# Rows that score above this in the initial fit are treated as faults and excluded from the refit.
_FAULT_SCORE = 5.0


@dataclass(frozen=True)
class SignalDistribution:
    """The mean and covariance of the `SIGNALS`."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, changes: DataFrame) -> SignalDistribution:
        n_signals = len(SIGNALS)
        products = [
            f"{left} * {right}"
            for left, right in combinations_with_replacement(SIGNALS, 2)
        ]
        [moments] = changes.selectExpr(
            *(f"coalesce(avg({term}), 0)" for term in (*SIGNALS, *products))
        ).collect()
        mean = np.array(moments[:n_signals])
        upper = np.zeros((n_signals, n_signals))
        upper[np.triu_indices(n_signals)] = moments[n_signals:]
        covariance = upper + np.triu(upper, 1).T - np.outer(mean, mean)
        return cls(mean, covariance + _VARIANCE_FLOOR * np.eye(n_signals))

    def score(self) -> Column:
        """Return the Mahalanobis distance, computed as the norm of the whitened deviations."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        deviations = self._deviations()
        components = (
            " + ".join(
                f"{double(weight)} * {deviation}"
                for weight, deviation in zip(row[: i + 1], deviations)
            )
            for i, row in enumerate(whitening)
        )
        return sqrt(
            F.expr(" + ".join(f"pow({component}, 2)" for component in components))
        )

    def main_signal(self) -> Column:
        """Return the name of the signal with the largest absolute z-score."""
        stddevs = np.sqrt(np.diag(self.covariance))
        z_scores = (
            f"struct(abs({deviation}) / {double(stddev)} AS size, '{signal}' AS name)"
            for signal, deviation, stddev in zip(SIGNALS, self._deviations(), stddevs)
        )
        return F.expr(f"greatest({', '.join(z_scores)}).name")

    def _deviations(self) -> list[str]:
        return [
            f"({signal} - {double(mean)})" for signal, mean in zip(SIGNALS, self.mean)
        ]


def feed_changes(
    product_history: DataFrame, search_history: DataFrame, run_dates: DateRange
) -> DataFrame:
    """Compute the `SIGNALS` for each run date and each feed with rows on that date or the previous day."""
    totals = sum_daily_tallies(product_tallies(product_history), FEED).unionByName(
        sum_daily_tallies(search_tallies(search_history), FEED),
        allowMissingColumns=True,
    )
    agg_exprs = [
        expr
        for name, measure in _MEASURES.items()
        for expr in day_over_day_aggregates(measure, prefix=f"{name}_")
    ]
    change_exprs = (
        f"coalesce({level.format(day='tday')} - {level.format(day='yday')}, 0) AS {signal}"
        for signal, level in _LEVELS.items()
    )
    metrics = (
        explode_run_dates(totals.filter(all_not_null(FEED)), run_dates)
        .groupBy("run_date", *FEED)
        .agg(*agg_exprs)
    )
    return metrics.selectExpr("run_date", *FEED, *change_exprs)


def feed_anomaly_scores(
    product_history: DataFrame, search_history: DataFrame, run_date: date
) -> DataFrame:
    """Return each feed's `anomaly_score`, `anomaly_rank` (1 is the most anomalous), `main_signal` and changes."""
    # Skip the first day of the history, on which every feed would look new.
    first_day = min(
        get_loaded_date_range(product_history, search_history)
        .without_first_days(1)
        .first,
        run_date,
    )
    changes = checkpoint(
        feed_changes(product_history, search_history, DateRange(first_day, run_date))
    )

    training = changes.filter(col("run_date") < run_date)
    model = SignalDistribution.fit(
        training.filter(SignalDistribution.fit(training).score() <= _FAULT_SCORE)
    )
    scored = checkpoint(
        changes.filter(col("run_date") == run_date).withColumns(
            {
                "order": F.round(model.score() * -1000).cast("bigint"),
                "main_signal": model.main_signal(),
            }
        )
    )
    counts = scored.groupBy("run_date", "order").agg(count("*").alias("n"))
    ranks = running_totals(counts, ["run_date"], "order", ["n"]).selectExpr(
        "order", "n_so_far - n + 1 AS anomaly_rank"
    )
    score = (-col("order") / 1000).alias("anomaly_score")
    return scored.join(ranks, "order").select(
        *FEED, score, "anomaly_rank", "main_signal", *SIGNALS
    )
