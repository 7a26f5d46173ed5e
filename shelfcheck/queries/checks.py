"""Queries that run individual checks for one run date, across all regions and with the default thresholds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.functions import measures
from shelfcheck.operators import checks, compare
from shelfcheck.queries import sql
from shelfcheck.queries.inputs import RUN_DATE, product_history, search_history
from shelfcheck.schemas import FEED

_LISTINGS = "count(trusted_rpc)"
_VOID = "availability = 'void'"
_LIVE = "availability <> 'void'"
_SPIKE = "tday - yday > 20 AND (yday = 0 OR (tday - yday) / yday > 0.05)"

_VOIDS_PER_OWNER = f"""(
    SELECT report_date, {sql.STORE_KEY}, brand_owner, {_LISTINGS} AS n FROM {sql.PRODUCT} WHERE {_VOID} GROUP BY ALL)"""
_LABELLED_STORE_COUNTS = f"""(
    SELECT report_date, {sql.NAMED_FEED_KEY}, availability, {_LISTINGS} OVER state AS n FROM {sql.PRODUCT}
    WINDOW state AS (PARTITION BY report_date, {sql.STORE_KEY}, availability)
    QUALIFY row_number() OVER (state ORDER BY customers_id NULLS LAST, brand_owner NULLS LAST) = 1)"""


def _check_sql(
    relation: str, keys: str, measure: str, rule: str, where: str = "true"
) -> str:
    return f"SELECT * FROM {sql.compare_day_over_day(relation, keys, measure, where)} WHERE {rule}"


def _measure_checks_sql(keys: str) -> dict[str, str]:
    return {
        "review_count_drop": _check_sql(
            sql.PRODUCT,
            keys,
            "sum(number_of_customer_reviews)::BIGINT",
            "tday + 10 < yday",
        ),
        "rating_shift": _check_sql(
            sql.PRODUCT,
            keys,
            "avg(normalised_ratings)",
            "abs(tday - yday) > 0.8",
            _LIVE,
        ),
        "price_change_drop": f"""
            SELECT *, tday - yday AS nom_diff, abs(nom_diff) AS abs_diff,
                   CASE yday WHEN 0 THEN 'inf'::DOUBLE ELSE abs_diff / yday END AS dec_diff
            FROM {sql.compare_day_over_day(sql.PRODUCT, keys, "avg(change_on_last_period)", _LIVE)}
            WHERE nom_diff < 0 AND abs_diff > 5 AND dec_diff > 0.05""",
    }


#: SQL for each check's findings across all run dates, with `market` aliased as `region`.
FINDINGS_SQL = {
    "product_count_change": f"""
        SELECT *, tday - yday AS nom_diff FROM {sql.compare_day_over_day(sql.PRODUCT, sql.FEED_KEY, _LISTINGS)}
        WHERE tday <> yday""",
    "unknown_availability": f"""
        SELECT report_date AS run_date, {sql.NAMED_FEED_KEY}, {_LISTINGS} AS tday
        FROM {sql.PRODUCT} WHERE availability = 'unknown' GROUP BY ALL""",
    "void_spike_store": _check_sql(
        sql.PRODUCT, sql.STORE_KEY, _LISTINGS, _SPIKE, _VOID
    ),
    "void_spike_customer": _check_sql(
        sql.PRODUCT, sql.NAMED_FEED_KEY, _LISTINGS, _SPIKE, _VOID
    ),
    "void_spike_customer_mean": _check_sql(
        _VOIDS_PER_OWNER, sql.STORE_KEY, "avg(n)", _SPIKE
    ),
    "availability_shift_store": _check_sql(
        sql.PRODUCT, f"{sql.STORE_KEY}, availability", _LISTINGS, sql.shift_condition()
    ),
    "availability_shift_customer": _check_sql(
        sql.PRODUCT,
        f"{sql.NAMED_FEED_KEY}, availability",
        _LISTINGS,
        sql.shift_condition(),
    ),
    "availability_shift_attributed": _check_sql(
        _LABELLED_STORE_COUNTS,
        f"{sql.NAMED_FEED_KEY}, availability",
        "max(n)",
        sql.shift_condition(),
    ),
    "search_term_coverage_shift": _check_sql(
        sql.SEARCH_BY_REGION,
        f"{sql.NAMED_FEED_KEY}, search_term",
        "count(DISTINCT trusted_rpc)",
        sql.shift_condition(),
    ),
    "search_score_drop": _check_sql(
        sql.SEARCH_BY_REGION,
        sql.NAMED_FEED_KEY,
        "round(avg(score))::BIGINT",
        "yday - tday > 50 AND (yday = 0 OR (yday - tday) / yday > 0.05)",
    ),
    **_measure_checks_sql(sql.NAMED_FEED_KEY),
}


def day_over_day(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each feed's total review count day over day, including all differences and ratios."""
    total_reviews = measures.total("number_of_customer_reviews")
    return compare.day_over_day(
        product_history(spark, folder), FEED, total_reviews, run_date
    )


DAY_OVER_DAY_SQL = sql.filter_to_run_date(
    f"""
    SELECT *, tday - yday AS nom_diff, abs(nom_diff) AS abs_diff,
           CASE WHEN tday <> 0 OR yday <> 0 THEN abs_diff::DOUBLE / yday END AS dec_diff,
           CASE WHEN tday <> 0 OR yday <> 0 THEN tday::DOUBLE / yday END AS change
    FROM {sql.compare_day_over_day(sql.PRODUCT, sql.FEED_KEY, "sum(number_of_customer_reviews)::BIGINT")}"""
)


def product_count_change(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers whose listing count at a store changed."""
    return checks.product_count_change(product_history(spark, folder), run_date)


PRODUCT_COUNT_CHANGE_SQL = sql.filter_to_run_date(FINDINGS_SQL["product_count_change"])


def unknown_availability(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the run date's listings with unknown availability per store and customer."""
    return checks.unknown_availability(product_history(spark, folder), run_date)


UNKNOWN_AVAILABILITY_SQL = sql.filter_to_run_date(
    f"SELECT * RENAME (tday AS rpc) FROM ({FINDINGS_SQL['unknown_availability']})"
)


def void_spike_store(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return stores whose void listing count spiked."""
    return checks.void_spike_store(product_history(spark, folder), run_date)


VOID_SPIKE_STORE_SQL = sql.filter_to_run_date(FINDINGS_SQL["void_spike_store"])


def void_spike_customer_mean(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return stores whose mean void listing count per brand owner spiked."""
    return checks.void_spike_customer_mean(product_history(spark, folder), run_date)


VOID_SPIKE_CUSTOMER_MEAN_SQL = sql.filter_to_run_date(
    FINDINGS_SQL["void_spike_customer_mean"]
)


def void_spike_customer(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers whose void listing count at a store spiked."""
    return checks.void_spike_customer(product_history(spark, folder), run_date)


VOID_SPIKE_CUSTOMER_SQL = sql.filter_to_run_date(FINDINGS_SQL["void_spike_customer"])


def availability_shift_store(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return stores whose listing count for an availability state changed by 20% or more."""
    return checks.availability_shift_store(product_history(spark, folder), run_date)


AVAILABILITY_SHIFT_STORE_SQL = sql.filter_to_run_date(
    FINDINGS_SQL["availability_shift_store"]
)


def availability_shift_attributed(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return store-level availability shifts, each attributed to one of the store's customers."""
    return checks.availability_shift_attributed(
        product_history(spark, folder), run_date
    )


AVAILABILITY_SHIFT_ATTRIBUTED_SQL = sql.filter_to_run_date(
    FINDINGS_SQL["availability_shift_attributed"]
)


def availability_shift_customer(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers whose listing count for an availability state at a store changed by 20% or more."""
    return checks.availability_shift_customer(product_history(spark, folder), run_date)


AVAILABILITY_SHIFT_CUSTOMER_SQL = sql.filter_to_run_date(
    FINDINGS_SQL["availability_shift_customer"]
)


def search_term_coverage_shift(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return search terms for which a customer's distinct product count changed by 20% or more."""
    return checks.search_term_coverage_shift(search_history(spark, folder), run_date)


SEARCH_TERM_COVERAGE_SHIFT_SQL = sql.filter_to_run_date(
    f"SELECT * RENAME (region AS market) FROM ({FINDINGS_SQL['search_term_coverage_shift']})"
)


def search_score_drop(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers whose mean search score at a store dropped by more than 50 points and more than 5%."""
    return checks.search_score_drop(search_history(spark, folder), run_date)


SEARCH_SCORE_DROP_SQL = sql.filter_to_run_date(
    f"SELECT * RENAME (region AS market) FROM ({FINDINGS_SQL['search_score_drop']})"
)


def review_count_drop(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers whose total review count at a store dropped by more than 10."""
    return checks.review_count_drop(product_history(spark, folder), run_date)


REVIEW_COUNT_DROP_SQL = sql.filter_to_run_date(FINDINGS_SQL["review_count_drop"])


def rating_shift(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers whose mean rating at a store changed by more than 0.8."""
    return checks.rating_shift(product_history(spark, folder), run_date)


RATING_SHIFT_SQL = sql.filter_to_run_date(FINDINGS_SQL["rating_shift"])


def price_change_drop(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers whose mean price change at a store dropped by more than 5 points."""
    return checks.price_change_drop(product_history(spark, folder), run_date)


PRICE_CHANGE_DROP_SQL = sql.filter_to_run_date(FINDINGS_SQL["price_change_drop"])


def status_spike(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return stores outside China whose listing count for any availability state spiked."""
    return checks.status_spike(product_history(spark, folder), run_date)


STATUS_SPIKE_SQL = sql.filter_to_run_date(
    _check_sql(
        sql.PRODUCT,
        f"availability, {sql.STORE_KEY}",
        _LISTINGS,
        _SPIKE,
        "region <> 'CN'",
    )
)


def brand_measure_shifts(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the review, rating and price checks per brand."""
    return checks.brand_measure_shifts(product_history(spark, folder), run_date)


BRAND_MEASURE_SHIFTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, {sql.NAMED_FEED_KEY}, brand, tday, yday FROM ({sql.filter_to_run_date(statement)})"
    for name, statement in _measure_checks_sql(f"{sql.NAMED_FEED_KEY}, brand").items()
)
