"""Predict the probability that a listing is void tomorrow, to distinguish expected voids from faults.

The model is a lookup table of void rates keyed by a few daily listing features. Rates are smoothed
hierarchically: each feature refines the rate of the preceding features, using it as a prior. A rare
combination therefore shrinks towards the broader rate, and training is a single aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnull,
    lead,
    lit,
    when,
)

from shelfcheck.functions.codes import IN_STOCK, OUT_OF_STOCK, UNKNOWN, VOID
from shelfcheck.functions.comparison import double
from shelfcheck.operators.listings import listing_date_window, aggregate_listing_min_max
from shelfcheck.schemas import LISTING

# In priority order: a listing's daily state is the first that any of its rows has, or else a catch-all.
_STATES = (VOID, IN_STOCK, OUT_OF_STOCK, UNKNOWN, None)
_VOID_STATE = _STATES.index(VOID)

# Features and their cardinalities, from coarsest to finest.
_FEATURES = {"in_stock": 2, "state": len(_STATES) + 1, "yesterday": 4}

# Pseudo-count: the number of examples at which a combination's observed rate weighs as much as its prior.
_PRIOR_WEIGHT = 200


def void_examples(product_history: DataFrame) -> DataFrame:
    """Build one example per listing and day without a void row, with its encoded features (`cell`) and label.

    The label `went_void` is null if the listing has no rows on the next day. The features use only
    the current and previous day.
    """
    state = coalesce(
        *(
            when(col("availability").eqNullSafe(name), index)
            for index, name in enumerate(_STATES)
        ),
        lit(len(_STATES)),
    )
    daily_states = aggregate_listing_min_max(
        product_history.withColumn("state", state), "report_date", state=F.min
    )
    adjacent_states = {
        name: when(
            lead("report_date", offset).over(listing_date_window())
            == date_add("report_date", offset),
            lead("state", offset).over(listing_date_window()),
        )
        for name, offset in (("state_before", -1), ("state_after", 1))
    }
    features = {
        "in_stock": (col("state") == _STATES.index(IN_STOCK)).cast("int"),
        "state": col("state"),
        "yesterday": when(isnull("state_before"), 0)
        .when(col("state_before") == _VOID_STATE, 1)
        .when(col("state_before") == col("state"), 2)
        .otherwise(3),
    }
    cell = lit(0)
    for name, cardinality in _FEATURES.items():
        cell = cell * cardinality + features[name]
    went_void = col("state_after") == _VOID_STATE
    examples = daily_states.withColumns(adjacent_states).filter(
        col("state") != _VOID_STATE
    )
    return examples.select(
        "report_date", *LISTING, went_void.alias("went_void"), cell.alias("cell")
    )


@dataclass(frozen=True)
class VoidRiskModel:
    """The probability of going void for each feature combination, strictly between 0 and 1."""

    rates: tuple[float, ...]

    @classmethod
    def fit(cls, product_history: DataFrame, before: date) -> VoidRiskModel:
        """Fit on examples dated earlier than `before`. Rows on that date only supply the last labels."""
        examples = void_examples(product_history.filter(col("report_date") <= before))
        shape = tuple(_FEATURES.values())
        n_examples = np.zeros(shape)
        n_voids = np.zeros(shape)
        counts = examples.groupBy("cell").agg(count("went_void"), count_if("went_void"))
        for cell, labelled, voids in counts.collect():
            n_examples.flat[cell], n_voids.flat[cell] = labelled, voids

        rates, prior_weight = 0.5, 2
        for depth in range(1, len(shape) + 1):
            finer_axes = tuple(range(depth, len(shape)))
            voids = n_voids.sum(finer_axes, keepdims=True)
            labelled = n_examples.sum(finer_axes, keepdims=True)
            rates = (voids + prior_weight * rates) / (labelled + prior_weight)
            prior_weight = _PRIOR_WEIGHT
        return cls(tuple(rates.ravel().tolist()))

    def predict(self, product_history: DataFrame, since: date) -> DataFrame:
        """Predict `p_void` for examples on or after `since`, alongside `went_void` where already known."""
        recent = product_history.filter(col("report_date") >= since - timedelta(days=1))
        examples = void_examples(recent).filter(col("report_date") >= since)
        return examples.selectExpr(
            "* EXCEPT (cell)",
            f"array({', '.join(map(double, self.rates))})[cell] AS p_void",
        )
