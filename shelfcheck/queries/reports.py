"""Queries that publish the report pages and the customer export."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfcheck.dates import DateRange
from shelfcheck.operators import pages
from shelfcheck.operators.exceptions import EXCEPTION_SUBJECT, SECTIONS
from shelfcheck.plans import export
from shelfcheck.plans.report import ReportJob
from shelfcheck.queries import sql
from shelfcheck.queries.catalog import (
    CUSTOMERS_DUE_SQL,
    DISCOVER_REGIONS_SQL,
    customers_due,
    discover_regions,
)
from shelfcheck.queries.exceptions import (
    DAILY_EXCEPTIONS_SQL,
    EXCEPTIONS_OF_EVERY_DAY_SQL,
    daily_exceptions,
)
from shelfcheck.queries.inputs import RUN_DATE, tables
from shelfcheck.schemas import SEARCH_HISTORY
from shelfcheck.sources import ParquetSource
from shelfcheck.sources.customer_csv import read_customer_csv
from shelfcheck.workspace import scratch_folder

_HEADINGS = ", ".join(f"'{section.heading}'" for section in SECTIONS)


def morning_report_job(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full daily job and return the sections parsed from the written pages."""
    job = ReportJob(ParquetSource(spark, folder), scratch_folder(spark, "pages"))
    job.run(run_date)
    return pages.parse_page_sections(job.pages.read_lines()).drop("run_date")


MORNING_REPORT_JOB_SQL = f"""
    SELECT region, section, [{_HEADINGS}][section] AS heading,
           count(check_name) AS n_rows, count(check_name) = 0 AS no_change
    FROM (SELECT region, unnest(range(1, 12))::INT AS section FROM ({DISCOVER_REGIONS_SQL}))
    LEFT JOIN ({DAILY_EXCEPTIONS_SQL}) USING (region, section)
    GROUP BY region, section"""


def uk_report_job(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job for the UK only and return each exception with its section and position on the page."""
    job = ReportJob(
        ParquetSource(spark, folder), scratch_folder(spark, "pages"), regions=["UK"]
    )
    job.run(run_date, list_customers_due=False)
    exceptions_df = pages.parse_page_exceptions(job.pages.read_lines())
    return exceptions_df.select(
        "section", "position", *EXCEPTION_SUBJECT, "tday", "yday"
    ).drop("region")


UK_REPORT_JOB_SQL = f"""
    SELECT section,
           row_number() OVER (PARTITION BY section ORDER BY
               online_store NULLS FIRST, CASE WHEN section IN (8, 9, 10) THEN brand_owner END,
               customers_id NULLS FIRST, brand_owner NULLS FIRST, availability, search_term) AS position,
           online_store, customers_id, brand_owner, availability, search_term, tday, yday
    FROM ({DAILY_EXCEPTIONS_SQL}) WHERE region = 'UK'"""


def report_job_restart(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Interrupt a three-day report job after the first day, resume it and summarise the written pages."""
    run_dates = DateRange.of(run_date).with_days_before(2)
    job = ReportJob(ParquetSource(spark, folder), scratch_folder(spark, "pages"))
    first_attempt = job.resume_stepwise(run_dates)
    next(first_attempt, None)
    first_attempt.close()
    job.resume(run_dates)
    sections_by_page = pages.parse_page_sections(job.pages.read_lines()).groupBy(
        *pages.PAGE_KEY
    )
    return sections_by_page.agg(
        count("*").cast("int").alias("n_sections"),
        F.sum("n_rows").alias("n_exceptions"),
    )


REPORT_JOB_RESTART_SQL = f"""
    SELECT run_date, region, 11 AS n_sections, count(check_name) AS n_exceptions
    FROM (SELECT region, {sql.TODAY} - unnest([0, 1, 2]) AS run_date FROM ({DISCOVER_REGIONS_SQL}))
    LEFT JOIN ({EXCEPTIONS_OF_EVERY_DAY_SQL}) USING (run_date, region)
    GROUP BY run_date, region"""


def region_reports(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Render each region's exceptions as one HTML page with eleven titled sections."""
    exceptions_df = daily_exceptions(spark, folder, run_date)
    return pages.region_reports(
        exceptions_df, discover_regions(spark, folder), run_date
    )


def _previous_month_range(run_date: date) -> DateRange:
    month_end = run_date.replace(day=1) - timedelta(days=1)
    return DateRange(month_end.replace(day=1), month_end)


def customer_search_extract(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the previous month's raw search history for customers due a report on the run date."""
    raw_df = tables(spark, folder).read_raw(SEARCH_HISTORY)
    return export.customer_search_extract(
        raw_df, customers_due(spark, folder, run_date), _previous_month_range(run_date)
    )


CUSTOMER_SEARCH_EXTRACT_SQL = f"""
    SELECT * FROM rpt_share_of_search_hist
    WHERE date_diff('month', report_date, {sql.TODAY}) = 1 AND customers_id IN ({CUSTOMERS_DUE_SQL})"""


def customer_search_export(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the customer search extract as one compressed CSV file per customer and read the files back."""
    customers_df = customers_due(spark, folder, run_date)
    target = scratch_folder(spark, "export")
    path = export.export_search_history(
        ParquetSource(spark, folder),
        customers_df,
        _previous_month_range(run_date),
        target,
    )
    return read_customer_csv(spark, path, SEARCH_HISTORY.schema)


CUSTOMER_SEARCH_EXPORT_SQL = f"""
    SELECT * REPLACE (
        nullif(market, '') AS market, nullif(online_store, '') AS online_store,
        nullif(brand_owner, '') AS brand_owner, nullif(search_term, '') AS search_term,
        nullif(trusted_rpc, '') AS trusted_rpc)
    FROM ({CUSTOMER_SEARCH_EXTRACT_SQL})"""
