"""Data quality issues the daily checks skip silently: invalid rows, nulls, orphaned ids, late or missing loads."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    isnull,
    lag,
    lit,
    try_divide,
    when,
)

from shelfcheck.dates import DateRange, get_comparison_date_range
from shelfcheck.functions.keys import all_not_null
from shelfcheck.operators.frames import union_by_name
from shelfcheck.operators.ordered import running_totals
from shelfcheck.operators.tallies import union_histories
from shelfcheck.schemas import (
    CUSTOMERS,
    NAMED_FEED_KEY,
    ONLINE_STORES,
    PRODUCT_HISTORY,
    PRODUCTS,
    SCHEDULE,
    SEARCH_HISTORY,
    STORE_KEY,
)

VALID = "valid"
MAX_RATING = 5
_SECONDS_PER_DAY = 86_400

# Load delay in whole seconds, from the start of `report_date` (UTC) to `loaded_at`.
_LOAD_DELAY_SQL = (
    f"unix_seconds(loaded_at) - bigint(unix_date(report_date)) * {_SECONDS_PER_DAY}"
)

_CUSTOMER_ID = f"{CUSTOMERS.name}.id"
_STORE_ID = f"{ONLINE_STORES.name}.id"
_STORE_NAME = f"{ONLINE_STORES.name}.name"

# Maps each table's foreign key columns to the columns they reference.
_FOREIGN_KEYS = {
    PRODUCT_HISTORY.name: {"customers_id": _CUSTOMER_ID, "online_store": _STORE_NAME},
    SEARCH_HISTORY.name: {"customers_id": _CUSTOMER_ID, "online_store": _STORE_NAME},
    PRODUCTS.name: {"customer_id": _CUSTOMER_ID, "online_store_id": _STORE_ID},
    SCHEDULE.name: {"customer_id": _CUSTOMER_ID},
}


def with_verdict(product_history: DataFrame) -> DataFrame:
    """Add `verdict`: the first reason the checks would skip or miscount a row, or `VALID`."""
    verdict = (
        when(~expr(all_not_null(NAMED_FEED_KEY)), "missing_key")
        .when(isnull("trusted_rpc"), "missing_code")
        .when(isnull("availability"), "missing_availability")
        .when(col("number_of_customer_reviews") < 0, "negative_reviews")
        .when(~col("normalised_ratings").between(0, MAX_RATING), "rating_out_of_range")
        .otherwise(VALID)
    )
    return product_history.withColumn("verdict", verdict)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, null and distinct counts for every column of the given tables."""
    profiles = []
    for table_name, df in tables.items():
        counts_sql = ", ".join(
            f"""struct('{table_name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
                       count_if(`{column}` IS NULL) AS n_null, count(DISTINCT `{column}`) AS n_distinct)"""
            for column in df.columns
        )
        profiles.append(
            df.selectExpr(f"array({counts_sql}) AS counts").selectExpr("inline(counts)")
        )
    return union_by_name(profiles)


def referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find orphaned customer ids, store ids and store names. Expects all six tables, keyed by name."""
    foreign_key_counts = []
    for table_name, foreign_keys in _FOREIGN_KEYS.items():
        stack_args = ", ".join(
            f"'{column}', '{target}', string({column})"
            for column, target in foreign_keys.items()
        )
        unpivot_sql = (
            f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, target, value)"
        )
        counts = (
            tables[table_name].groupBy(*foreign_keys).agg(count("*").alias("n_rows"))
        )
        foreign_key_counts.append(
            counts.selectExpr(f"'{table_name}' AS table_name", unpivot_sql, "n_rows")
        )
    parent_keys = []
    for target in (_CUSTOMER_ID, _STORE_ID, _STORE_NAME):
        table_name, column = target.split(".")
        parent_keys.append(
            tables[table_name].selectExpr(
                f"'{target}' AS target", f"string({column}) AS value"
            )
        )
    return (
        union_by_name(foreign_key_counts)
        .groupBy("table_name", "column_name", "target", "value")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(union_by_name(parent_keys), ["target", "value"], "left_anti")
        .selectExpr("table_name", "column_name", "value AS bad_value", "n_rows")
    )


def null_rate_profile(product_history: DataFrame) -> DataFrame:
    """Return each store's daily null rate per column, along with the previous calendar day's rate."""
    keys = ["report_date", *STORE_KEY]
    columns = [
        column
        for column in PRODUCT_HISTORY.columns
        if column not in (*keys, "loaded_at")
    ]
    rates = (
        product_history.groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            *(count_if(isnull(name)).alias(name) for name in columns),
        )
        .unpivot([*keys, "n_rows"], columns, "column_name", "n_null")
        .selectExpr(
            *keys, "column_name", "n_rows", "n_null", "n_null / n_rows AS null_rate"
        )
    )
    date_window = Window.partitionBy(*STORE_KEY, "column_name").orderBy("report_date")
    is_consecutive = lag("report_date").over(date_window) == date_sub("report_date", 1)
    return rates.withColumn(
        "yday_rate", when(is_consecutive, lag("null_rate").over(date_window))
    )


def stores_not_loaded(
    product_history: DataFrame, search_history: DataFrame, run_date: date
) -> DataFrame:
    """Find stores that have rows in a history table for the day before `run_date` but none for `run_date`."""
    history = union_histories(
        product_history, search_history, "report_date", *STORE_KEY, "customers_id"
    )
    stores = (
        history.filter(get_comparison_date_range(run_date).covers())
        .filter(all_not_null(STORE_KEY))
        .groupBy("source", *STORE_KEY)
        .agg(
            F.max("report_date").alias("last_day"),
            count("*").alias("yday_rows"),
            count_distinct("customers_id").alias("yday_customers"),
        )
    )
    return stores.filter(col("last_day") < run_date).drop("last_day")


def load_progress(
    product_history: DataFrame,
    search_history: DataFrame,
    run_date: date,
    time_of_day: timedelta,
    min_progress: float = 0.8,
) -> DataFrame:
    """Return each store's load progress as of `time_of_day` (UTC) on the run date.

    `usual_rows` is the median row count loaded by the same time over the previous seven days, and
    `usual_total` is the median of their final row counts. A store flagged `is_behind` will produce
    exceptions that only mean it is still loading. So may one flagged `is_loading`: it has not yet
    loaded most of its usual total, even if only because it always loads later in the day.
    """
    date_range = DateRange.of(run_date).with_days_before(7)
    history = union_histories(
        product_history, search_history, *STORE_KEY, "report_date", "loaded_at"
    )
    *baseline_filters, run_date_filter = (
        f"report_date = DATE '{day}'" for day in date_range
    )
    cutoff_filter = f"{_LOAD_DELAY_SQL} < {time_of_day // timedelta(seconds=1)}"

    def median_count_sql(condition: str) -> str:
        return f"sort_array(array({', '.join(f'count_if({day} AND {condition})' for day in baseline_filters)}))[3]"

    counts = (
        history.filter(date_range.covers())
        .filter(all_not_null(STORE_KEY))
        .groupBy("source", *STORE_KEY)
        .agg(
            expr(f"count_if({run_date_filter} AND {cutoff_filter})").alias("n_rows"),
            expr(median_count_sql(cutoff_filter)).alias("usual_rows"),
            expr(median_count_sql("true")).alias("usual_total"),
        )
    )
    progress, completion = (
        try_divide("n_rows", baseline) for baseline in ("usual_rows", "usual_total")
    )
    is_behind, is_loading = (
        coalesce(ratio < min_progress, lit(False)) for ratio in (progress, completion)
    )
    return counts.withColumns(
        {"progress": progress, "is_behind": is_behind, "is_loading": is_loading}
    )


def load_lateness(product_history: DataFrame, search_history: DataFrame) -> DataFrame:
    """Compute exact load delay quantiles per source and store, in seconds since the start of `report_date`.

    The quantiles come from a histogram with one-second bins, which avoids sorting the input rows.
    """
    keys = ("source", *STORE_KEY)
    history = union_histories(
        product_history, search_history, *STORE_KEY, "report_date", "loaded_at"
    )
    histogram = history.groupBy(*keys, expr(_LOAD_DELAY_SQL).alias("delay")).agg(
        count("*").alias("n")
    )
    return (
        running_totals(histogram, keys, "delay", ["n"])
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_rows"),
            expr(f"sum(if(delay >= {_SECONDS_PER_DAY}, n, 0))").alias("n_late"),
            expr("min(delay) FILTER (WHERE 100 * n_so_far >= 50 * n_total)").alias(
                "median_delay"
            ),
            expr("min(delay) FILTER (WHERE 100 * n_so_far >= 95 * n_total)").alias(
                "p95_delay"
            ),
            F.max("delay").alias("max_delay"),
        )
    )
