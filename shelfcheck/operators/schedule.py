"""Determine which customers are scheduled to receive a report on each day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count_if, date_format, explode, lit

from shelfcheck.operators.tallies import union_histories


def _is_due_on(report_date: Column) -> Column:
    is_weekly_due = (col("frequency") == "weekly") & (
        col("day") == date_format(report_date, "EEEE")
    )
    return (col("frequency") == "daily") | is_weekly_due


def customers_due(schedule: DataFrame, run_date: date) -> DataFrame:
    """Return the customers with a daily report, or a weekly report on the run date's weekday."""
    return (
        schedule.filter(_is_due_on(lit(run_date)))
        .selectExpr("customer_id AS customers_id")
        .distinct()
    )


def scheduled_reports_without_data(
    schedule: DataFrame, product_history: DataFrame, search_history: DataFrame
) -> DataFrame:
    """Find loaded dates on which a customer was due a report but is missing from at least one history table."""
    history = union_histories(
        product_history, search_history, "report_date", "customers_id"
    )
    loaded_dates = (
        history.select("report_date")
        .distinct()
        .agg(collect_list("report_date"))
        .scalar()
    )
    due_reports = (
        schedule.withColumn("calendar", loaded_dates)
        .withColumn("report_date", explode("calendar"))
        .filter(col("customer_id").isNotNull() & _is_due_on(col("report_date")))
        .selectExpr(
            "'schedule' AS source", "report_date", "customer_id AS customers_id"
        )
    )
    source_counts = [
        count_if(col("source") == source).alias(f"{source}_rows")
        for source in ("schedule", "product", "search")
    ]
    return (
        history.unionByName(due_reports)
        .groupBy("report_date", "customers_id")
        .agg(*source_counts)
        .filter("schedule_rows > 0 AND (product_rows = 0 OR search_rows = 0)")
        .drop("schedule_rows")
    )
