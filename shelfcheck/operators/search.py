"""Search history analyses: share of search, score distributions, search terms and distinct products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcheck.dates import DateRange
from shelfcheck.functions import measures
from shelfcheck.functions.codes import lower_code
from shelfcheck.functions.comparison import ratio_or_zero
from shelfcheck.functions.keys import all_not_null
from shelfcheck.operators.compare import day_over_day
from shelfcheck.operators.frames import shared
from shelfcheck.operators.ordered import running_totals
from shelfcheck.schemas import MARKET_STORE_KEY

_STORE_DAY_KEY = ("report_date", *MARKET_STORE_KEY)

# 2 ** 14 registers give a standard error of about 0.8% and use at most 16 KB per sketch.
_SKETCH_BITS = 14


def share_of_search_shift(search_history: DataFrame, run_date: date) -> DataFrame:
    """Compare each customer's share of the products found per store and search term, day over day."""
    term_keys = [*MARKET_STORE_KEY, "search_term"]
    keys = [*term_keys, "customers_id"]
    search_results = search_history.filter("trusted_rpc IS NOT NULL").select(
        "report_date", *keys, "trusted_rpc"
    )
    counts = day_over_day(
        search_results.distinct(), keys, measures.count("trusted_rpc"), run_date
    )
    counts = shared(counts.select(*keys, "tday", "yday"))
    # Use a join, not a window: a common term has a row for most customers, and only a join can split that skew.
    totals = counts.groupBy(*term_keys).agg(
        F.sum("tday").alias("tday_all"), F.sum("yday").alias("yday_all")
    )
    share_exprs = [
        f"{ratio_or_zero(day, f'{day}_all')} AS {day}_share" for day in ("tday", "yday")
    ]
    shares = counts.join(totals, term_keys).selectExpr(
        *keys, "tday", "yday", *share_exprs
    )
    return shares.withColumn("share_diff", col("tday_share") - col("yday_share"))


def _filter_scored_rows(search_history: DataFrame) -> DataFrame:
    return search_history.filter(all_not_null((*MARKET_STORE_KEY, "score")))


def score_distribution_drift(search_history: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each store's scores on consecutive days."""
    histogram = (
        _filter_scored_rows(search_history)
        .groupBy(*_STORE_DAY_KEY, "score")
        .agg(count("*").alias("n"))
    )
    stack_days_sql = "stack(2, report_date, n, 0L, date_add(report_date, 1), 0L, n)"
    aligned_histograms = (
        histogram.selectExpr(
            *MARKET_STORE_KEY, "score", f"{stack_days_sql} AS (report_date, tday, yday)"
        )
        .groupBy(*_STORE_DAY_KEY, "score")
        .agg(F.sum("tday").alias("tday"), F.sum("yday").alias("yday"))
    )
    cdf_diff = F.abs(
        try_divide("tday_so_far", "tday_total")
        - try_divide("yday_so_far", "yday_total")
    )
    return (
        running_totals(aligned_histograms, _STORE_DAY_KEY, "score", ["tday", "yday"])
        .groupBy(*_STORE_DAY_KEY)
        .agg(
            F.sum("tday").alias("n_tday"),
            F.sum("yday").alias("n_yday"),
            F.max(cdf_diff).alias("distance"),
        )
        .filter("n_tday > 0 AND n_yday > 0")
    )


def score_quantiles(search_history: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the 5th, 50th and 95th score percentiles per store and day."""
    quantiles = percentile_approx("score", [0.05, 0.5, 0.95], int(1 / rank_error))
    return (
        _filter_scored_rows(search_history)
        .groupBy(*_STORE_DAY_KEY)
        .agg(count("*").alias("n_scores"), quantiles.alias("q"))
        .selectExpr(
            *_STORE_DAY_KEY, "n_scores", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )


def _term_counts(search_history: DataFrame) -> DataFrame:
    keys = ("market", "search_term")
    return (
        search_history.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(count("*").alias("n_rows"))
    )


def frequent_terms(search_history: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the terms that account for at least `min_percent` of their market's rows.

    The counts are exact. With map-side aggregation, the shuffle scales with the number of terms, not rows.
    """
    counts = shared(_term_counts(search_history))
    totals = counts.groupBy("market").agg(F.sum("n_rows").alias("market_rows"))
    frequent = counts.join(totals, "market").filter(
        100 * col("n_rows") >= min_percent * col("market_rows")
    )
    return frequent.selectExpr(
        "market", "search_term", "n_rows AS est_rows", "market_rows"
    )


def search_term_spellings(search_history: DataFrame) -> DataFrame:
    """Find terms with multiple spellings that differ only in case or trailing spaces."""
    top_spelling = F.min(struct(-col("n_rows"), "search_term"))["search_term"]
    terms = (
        _term_counts(search_history)
        .groupBy("market", lower_code("search_term").alias("term"))
        .agg(
            count("*").alias("n_spellings"),
            F.sum("n_rows").alias("n_rows"),
            top_spelling.alias("top_spelling"),
            F.max("n_rows").alias("top_rows"),
        )
    )
    return terms.filter("n_spellings > 1")


def product_sketches(search_history: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the products found per store and day."""
    # Hash the product codes first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("trusted_rpc"), _SKETCH_BITS)
    search_results = search_history.filter(
        all_not_null((*MARKET_STORE_KEY, "trusted_rpc"))
    )
    return search_results.groupBy(*_STORE_DAY_KEY).agg(sketch.alias("sketch"))


def distinct_products(sketches: DataFrame, date_range: DateRange) -> DataFrame:
    """Estimate each store's distinct product count over `date_range`, from `product_sketches`."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.filter(date_range.covers())
        .groupBy(*MARKET_STORE_KEY)
        .agg(estimate.alias("n_products"))
    )


def distinct_products_trend(sketches: DataFrame) -> DataFrame:
    """Estimate each store's distinct product count per day and over the rolling eight days ending on that day."""
    rolling_sketches = sketches.selectExpr(
        *MARKET_STORE_KEY,
        "sketch",
        "hll_sketch_estimate(sketch) AS n_day",
        "posexplode(sequence(report_date, date_add(report_date, 7))) AS (age, report_date)",
    )
    estimates = rolling_sketches.groupBy(*_STORE_DAY_KEY).agg(
        F.max(when(col("age") == 0, col("n_day"))).alias("n_day"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_eight_days"),
    )
    return estimates.filter("n_day IS NOT NULL")
