"""Convert history rows to additive measures (tallies).

Every check is defined on tallies, so it gives the same result on individual rows, daily aggregates
and streaming aggregates. Means are represented as a sum and a count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfcheck.functions import measures
from shelfcheck.functions.codes import IS_LIVE, IS_UNKNOWN, IS_VOID
from shelfcheck.schemas import NAMED_FEED_KEY

_ADDITIVE_COLUMNS = {
    "n_rpc",
    "n_void",
    "n_unknown",
    "reviews",
    "rating_sum",
    "n_ratings",
    "price_change_sum",
    "n_price_changes",
    "score_sum",
    "n_scores",
}

MEAN_RATING = measures.pooled_mean("rating_sum", "n_ratings")
MEAN_PRICE_CHANGE = measures.pooled_mean("price_change_sum", "n_price_changes")
MEAN_SCORE = measures.pooled_mean("score_sum", "n_scores")


def rename_market_to_region(search_history: DataFrame) -> DataFrame:
    """Rename `market` to `region` to match the product history schema."""
    return search_history.withColumnRenamed("market", "region")


def union_histories(
    product_history: DataFrame, search_history: DataFrame, *columns: str
) -> DataFrame:
    """Union the given columns of both history tables, tagging each row with its `source`."""
    product_df = product_history.select(lit("product").alias("source"), *columns)
    return product_df.union(
        rename_market_to_region(search_history).select(lit("search"), *columns)
    )


def product_tallies(product_history: DataFrame) -> DataFrame:
    """Return one tally per row. Product counts require a product code; ratings and prices use only live rows."""
    return product_history.selectExpr(
        "report_date",
        *NAMED_FEED_KEY,
        "brand",
        "availability",
        "if(trusted_rpc IS NOT NULL, 1, 0) AS n_rpc",
        f"if(trusted_rpc IS NOT NULL AND {IS_VOID}, 1, 0) AS n_void",
        f"if(trusted_rpc IS NOT NULL AND {IS_UNKNOWN}, 1, 0) AS n_unknown",
        "number_of_customer_reviews AS reviews",
        f"if({IS_LIVE}, normalised_ratings, NULL) AS rating_sum",
        f"if({IS_LIVE} AND normalised_ratings IS NOT NULL, 1, 0) AS n_ratings",
        f"if({IS_LIVE}, change_on_last_period, NULL) AS price_change_sum",
        f"if({IS_LIVE} AND change_on_last_period IS NOT NULL, 1, 0) AS n_price_changes",
    )


def search_tallies(search_history: DataFrame) -> DataFrame:
    """Return one tally per search row. The product code stays a key because distinct counts are not additive."""
    return rename_market_to_region(search_history).selectExpr(
        "report_date",
        *NAMED_FEED_KEY,
        "search_term",
        "trusted_rpc",
        "score AS score_sum",
        "if(score IS NOT NULL, 1, 0) AS n_scores",
    )


def sum_daily_tallies(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the tallies per day and key, keeping null keys."""
    sums = [
        expr(f"sum({name}) AS {name}")
        for name in tallies.columns
        if name in _ADDITIVE_COLUMNS
    ]
    return tallies.groupBy("report_date", *keys).agg(*sums)
