"""Attribute a spike in voids to stores or customers.

Each feed's day-over-day change y = ln((tday + 1) / (yday + 1)) is modelled as a store effect plus
a customer effect, fitted by least squares with a unit ridge penalty on every effect.

Given the store effects, a customer's optimal effect is the sum of its feeds' residuals divided by
(feed count + 1). The number of customers grows with the data while the number of stores barely does,
so the customer effects are eliminated. The reduced system over the stores is solved by conjugate
gradients. Its matrix is never materialized: each matrix-vector product is one Spark pass over the customers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, count, exp, expr, lit

from shelfcheck.functions import measures
from shelfcheck.operators.compare import day_over_day
from shelfcheck.operators.tallies import product_tallies
from shelfcheck.schemas import FEED, STORE_KEY
from shelfcheck.workspace import checkpoint

#: Limit on the number of stores, as the solver keeps a few values per store on the driver and broadcasts them.
MAX_STORES = 1_000_000

# The matrix has no eigenvalue below 1, so this residual norm bounds the error of every store effect.
_TOLERANCE = 2e-4


def store_customer_effects(product_history: DataFrame, run_date: date) -> DataFrame:
    """Return one row per store and per customer, with `factor` = exp(effect)."""
    spark = product_history.sparkSession
    voids = day_over_day(
        product_tallies(product_history), FEED, measures.total("n_void"), run_date
    )
    feeds = checkpoint(voids.selectExpr(*FEED, "ln((tday + 1) / (yday + 1)) AS y"))
    by_store = feeds.groupBy(*STORE_KEY).agg(
        count("*").alias("n_feeds"), F.sum("y").alias("y_sum")
    )
    totals = by_store.limit(MAX_STORES + 1).toArrow()
    if len(totals) > MAX_STORES:
        raise ValueError(f"there are more than {MAX_STORES} stores")

    def create_stores_df(column_name: str, values: np.ndarray) -> DataFrame:
        return spark.createDataFrame(
            totals.drop_columns("y_sum").append_column(column_name, [values])
        )

    indexed_feeds = feeds.join(
        broadcast(create_stores_df("number", np.arange(len(totals)))), list(STORE_KEY)
    )
    by_customer = checkpoint(
        indexed_feeds.groupBy("customers_id").agg(
            collect_list("number").alias("stores"), F.sum("y").alias("y_sum")
        )
    )
    diagonal = totals["n_feeds"].to_numpy() + 1
    rhs = totals["y_sum"].to_numpy() - _sum_customer_contributions(
        by_customer, np.zeros(len(totals)), y_weight=1
    )
    effects = _conjugate_gradients(
        lambda x: diagonal * x - _sum_customer_contributions(by_customer, x),
        rhs,
        diagonal,
    )

    stores = create_stores_df("value", effects)
    customers = (
        feeds.join(broadcast(stores), list(STORE_KEY))
        .groupBy("customers_id")
        .agg(
            expr("sum(y - value) / (count(*) + 1)").alias("value"),
            count("*").alias("n_feeds"),
        )
    )
    all_effects = stores.withColumn("kind", lit("store")).unionByName(
        customers.withColumn("kind", lit("customer")), allowMissingColumns=True
    )
    return all_effects.select("kind", *FEED, exp("value").alias("factor"), "n_feeds")


def _sum_customer_contributions(
    by_customer: DataFrame, store_values: np.ndarray, y_weight: int = 0
) -> np.ndarray:
    """Sum the contributions of each store's customers.

    A customer contributes (sum of its stores' values + `y_weight` * its `y_sum`) / (its feed count + 1).
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(len(store_values))
        for batch in batches:
            stores = batch["stores"].flatten().to_numpy()
            customers = batch["stores"].value_parent_indices().to_numpy()
            customer_sums = (
                np.bincount(customers, store_values[stores])
                + y_weight * batch["y_sum"].to_numpy()
            )
            np.add.at(
                partial_sums,
                stores,
                (customer_sums / (np.bincount(customers) + 1))[customers],
            )
        yield pa.record_batch(
            {
                "store": np.flatnonzero(partial_sums),
                "amount": partial_sums[partial_sums != 0],
            }
        )

    sums = (
        by_customer.mapInArrow(aggregate_partition, "store bigint, amount double")
        .groupBy("store")
        .sum("amount")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in sums), minlength=len(store_values)
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs`, using an approximation of the matrix diagonal as a Jacobi preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    while np.linalg.norm(residual) > _TOLERANCE:
        rho = residual @ (residual / diagonal)
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
    return solution
