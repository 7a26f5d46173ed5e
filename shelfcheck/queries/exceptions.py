"""Queries on the exceptions from all eleven checks, for one run date or the full history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcheck.operators import exceptions, triage
from shelfcheck.plans.exception_log import ExceptionLog
from shelfcheck.queries import sql
from shelfcheck.queries.catalog import CUSTOMERS_DUE_SQL, customers_due
from shelfcheck.queries.checks import FINDINGS_SQL
from shelfcheck.queries.inputs import RUN_DATE, histories, first_run_timestamp
from shelfcheck.queries.loads import HISTORY_COMPACTION_SQL
from shelfcheck.workspace import scratch_folder

_SUBJECT = f"{sql.NAMED_FEED_KEY}, availability, search_term"
_KEY = f"section, {_SUBJECT}"


def _exceptions_sql(section_4_check: str, section_6_check: str) -> str:
    check_names = (
        "product_count_change",
        "unknown_availability",
        "void_spike_store",
        section_4_check,
        "availability_shift_store",
        section_6_check,
        "search_term_coverage_shift",
        "search_score_drop",
        "review_count_drop",
        "rating_shift",
        "price_change_drop",
    )
    sections_sql = " UNION ALL BY NAME ".join(
        f"SELECT {section} AS section, '{check_name}' AS check_name, * FROM ({FINDINGS_SQL[check_name]})"
        for section, check_name in enumerate(check_names, 1)
    )
    return f"""
        SELECT run_date, section, check_name, {_SUBJECT}, tday, yday, nom_diff, abs_diff, dec_diff
        FROM ({sections_sql})"""


EXCEPTIONS_OF_EVERY_DAY_SQL = _exceptions_sql(
    "void_spike_customer_mean", "availability_shift_attributed"
)


def _compute_all_daily_exceptions(
    product_df: DataFrame, search_df: DataFrame
) -> DataFrame:
    return exceptions.daily_exceptions(
        product_df, search_df, exceptions.get_checkable_dates(product_df, search_df)
    )


def daily_exceptions(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the findings of all eleven checks across all regions as one DataFrame."""
    return exceptions.daily_exceptions(*histories(spark, folder), run_date)


DAILY_EXCEPTIONS_SQL = f"{EXCEPTIONS_OF_EVERY_DAY_SQL} WHERE run_date = {sql.TODAY}"


def daily_exceptions_per_customer(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the daily exceptions with the two customer sections (4 and 6) computed per customer."""
    return exceptions.daily_exceptions(
        *histories(spark, folder), run_date, per_customer=True
    )


DAILY_EXCEPTIONS_PER_CUSTOMER_SQL = f"{_exceptions_sql('void_spike_customer', 'availability_shift_customer')} WHERE run_date = {sql.TODAY}"


def regions_with_exceptions(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the exception count for each region with exceptions on the run date."""
    return triage.regions_with_exceptions(daily_exceptions(spark, folder, run_date))


REGIONS_WITH_EXCEPTIONS_SQL = f"SELECT region, count(*) AS n_exceptions FROM ({DAILY_EXCEPTIONS_SQL}) GROUP BY ALL"


def due_customer_exceptions(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise the exceptions, if any, for each customer due a report on the run date."""
    exceptions_df = daily_exceptions_per_customer(spark, folder, run_date)
    return triage.due_customer_exceptions(
        customers_due(spark, folder, run_date), exceptions_df
    )


DUE_CUSTOMER_EXCEPTIONS_SQL = f"""
    SELECT customers_id, count(section) AS n_exceptions, count(DISTINCT online_store) AS n_stores,
           coalesce(array_to_string(list_sort(list_distinct(list(section))), ','), '') AS sections
    FROM ({CUSTOMERS_DUE_SQL}) LEFT JOIN ({DAILY_EXCEPTIONS_PER_CUSTOMER_SQL}) USING (customers_id)
    WHERE customers_id IS NOT NULL GROUP BY ALL"""


def exceptions_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the exception log by run date over the full history and read it back."""
    exception_log = ExceptionLog(spark, scratch_folder(spark, "backfill"))
    exception_log.record(*histories(spark, folder))
    return exception_log.read()


EXCEPTIONS_BACKFILL_SQL = f"""
    {EXCEPTIONS_OF_EVERY_DAY_SQL}
    WHERE run_date > (SELECT min(report_date) FROM {sql.BOTH_HISTORIES})
      AND run_date <= (SELECT max(report_date) FROM {sql.BOTH_HISTORIES})"""


def exceptions_rerun_merge(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Record the first run, rerun with late-arriving rows and label each exception as raised, cleared or kept."""
    full_histories = histories(spark, folder)
    on_time = (
        history.filter(col("loaded_at") < first_run_timestamp(run_date))
        for history in full_histories
    )
    exception_log = ExceptionLog(spark, scratch_folder(spark, "rerun"))
    exception_log.record(*on_time, run_date)
    return exception_log.rerun(*full_histories, run_date)


def _run_date_exceptions_sql(
    product_sql: str, search_sql: str = "FROM rpt_share_of_search_hist"
) -> str:
    """Build the daily exceptions SQL with the given queries substituted for the two history tables."""
    return f"""
        WITH other_product AS ({product_sql}), other_search AS ({search_sql})
        FROM (WITH rpt_product_hist AS (FROM other_product), rpt_share_of_search_hist AS (FROM other_search)
              {DAILY_EXCEPTIONS_SQL})"""


def _outcomes_sql(first_run_sql: str, second_run_sql: str) -> str:
    return f"""
        SELECT {_KEY}, CASE sum(run) WHEN 1 THEN 'cleared' WHEN 2 THEN 'raised' ELSE 'kept' END AS outcome,
               max(r.tday) FILTER (run = 1) AS first_tday, max(r.yday) FILTER (run = 1) AS first_yday,
               max(r.tday) FILTER (run = 2) AS tday, max(r.yday) FILTER (run = 2) AS yday
        FROM (SELECT 1 AS run, * FROM ({first_run_sql}) UNION ALL SELECT 2, * FROM ({second_run_sql})) r
        GROUP BY {_KEY}"""


_ON_TIME = f"WHERE loaded_at < {sql.TODAY} + INTERVAL 7 HOUR"

EXCEPTIONS_RERUN_MERGE_SQL = _outcomes_sql(
    _run_date_exceptions_sql(
        f"FROM rpt_product_hist {_ON_TIME}", f"FROM rpt_share_of_search_hist {_ON_TIME}"
    ),
    DAILY_EXCEPTIONS_SQL,
)


def double_load_exceptions(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the exceptions that are caused solely by duplicate loads or masked by them."""
    return triage.double_load_exceptions(*histories(spark, folder), run_date)


DOUBLE_LOAD_EXCEPTIONS_SQL = f"{_outcomes_sql(DAILY_EXCEPTIONS_SQL, _run_date_exceptions_sql(HISTORY_COMPACTION_SQL))} HAVING outcome <> 'kept'"


def exception_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the consecutive days each exception was reported, to distinguish new from persistent issues."""
    return triage.exception_streaks(
        _compute_all_daily_exceptions(*histories(spark, folder))
    )


EXCEPTION_STREAKS_SQL = f"""
    SELECT {_KEY}, min(run_date) AS first_date, max(run_date) AS last_date, count(*)::INT AS n_days,
           row_number() OVER (PARTITION BY {_KEY} ORDER BY anchor)::INT AS streak_no
    FROM (SELECT *, run_date - row_number() OVER (PARTITION BY {_KEY} ORDER BY run_date)::INT AS anchor
          FROM ({EXCEPTIONS_BACKFILL_SQL}))
    GROUP BY {_KEY}, anchor"""


def store_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the stores in each region by exceptions per thousand rows delivered."""
    product_df, search_df = histories(spark, folder)
    return triage.store_scorecard(
        product_df, search_df, _compute_all_daily_exceptions(product_df, search_df)
    )


STORE_SCORECARD_SQL = f"""
    SELECT *, rank() OVER (PARTITION BY region ORDER BY per_thousand DESC)::INT AS rank_in_region
    FROM (
        SELECT {sql.STORE_KEY}, n_rows, count(run_date) AS n_exceptions, count(DISTINCT run_date) AS n_bad_days,
               1000 * count(run_date) / n_rows AS per_thousand
        FROM (SELECT {sql.STORE_KEY}, count(*) AS n_rows FROM {sql.BOTH_HISTORIES} GROUP BY ALL)
        LEFT JOIN ({EXCEPTIONS_BACKFILL_SQL}) USING ({sql.STORE_KEY})
        WHERE {sql.all_not_null(sql.STORE_KEY)} GROUP BY {sql.STORE_KEY}, n_rows)"""


def incident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group each customer's related exceptions into incidents so that each issue is investigated once."""
    return triage.incident_clusters(
        _compute_all_daily_exceptions(*histories(spark, folder))
    )


INCIDENT_CLUSTERS_SQL = f"""
    WITH RECURSIVE found AS MATERIALIZED (
        SELECT row_number() OVER () AS id, * FROM ({EXCEPTIONS_BACKFILL_SQL}) WHERE section >= 7),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM found a JOIN found b USING (customers_id)
        WHERE {sql.null_safe_equal("a", "b", sql.STORE_KEY)} AND abs(a.run_date - b.run_date) <= 1
           OR {sql.null_safe_equal("a", "b", "section, run_date")}),
    reach (id, origin) AS (
        SELECT id, id FROM found UNION SELECT other, origin FROM reach JOIN links USING (id) WHERE origin < other)
    SELECT customers_id, min(run_date) AS first_date, first(section ORDER BY run_date, section) AS first_section,
           max(run_date) AS last_date, count(*) AS n_exceptions, count(DISTINCT ({sql.STORE_KEY})) AS n_stores,
           count(DISTINCT section)::INT AS n_sections
    FROM found JOIN (SELECT id, min(origin) AS incident FROM reach GROUP BY id) USING (id)
    GROUP BY customers_id, incident"""
