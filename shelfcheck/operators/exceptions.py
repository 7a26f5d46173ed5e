"""Combine the results of all eleven checks into a single exceptions table."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfcheck.dates import DateRange, get_comparison_date_range, get_loaded_date_range
from shelfcheck.functions.comparison import DEFAULT_THRESHOLDS, Thresholds
from shelfcheck.operators import checks
from shelfcheck.operators.compare import Regions, filter_by_regions
from shelfcheck.operators.evaluation import Check, evaluate_checks
from shelfcheck.operators.frames import shared
from shelfcheck.operators.tallies import (
    sum_daily_tallies,
    product_tallies,
    search_tallies,
)
from shelfcheck.schemas import NAMED_FEED_KEY

EXCEPTION_SCHEMA = """
    run_date date, section int, check_name string, region string, online_store string,
    customers_id bigint, brand_owner string, availability string, search_term string,
    tday double, yday double, nom_diff double, abs_diff double, dec_diff double
"""
EXCEPTION_SUBJECT = (*NAMED_FEED_KEY, "availability", "search_term")
EXCEPTION_KEY = ("section", *EXCEPTION_SUBJECT)
EXCEPTION_VALUES = ("tday", "yday", "nom_diff", "abs_diff", "dec_diff")


@dataclass(frozen=True)
class Section:
    """A section of the daily report.

    Two sections have customer-level headings but have always been computed per store.
    For those, `per_customer` is the customer-level check that matches the heading.
    """

    number: int
    heading: str
    standard: Check
    per_customer: Check | None = None
    ordered_by_owner: bool = False

    def check(self, per_customer: bool = False) -> Check:
        return (
            self.per_customer if per_customer and self.per_customer else self.standard
        )


# Report sections in display order, with the headings that report users already know.
SECTIONS = (
    Section(1, "Change in RPCs:", checks.product_count_change),
    Section(2, "Unknowns Found:", checks.unknown_availability),
    Section(3, "Void Exceptions per store", checks.void_spike_store),
    Section(
        4,
        "Void Exceptions per Customer",
        checks.void_spike_customer_mean,
        checks.void_spike_customer,
    ),
    Section(5, "Store Level Availability Exceptions", checks.availability_shift_store),
    Section(
        6,
        "Customer Level Availability Exceptions",
        checks.availability_shift_attributed,
        checks.availability_shift_customer,
    ),
    Section(7, "Search Terms Exceptions per RPC", checks.search_term_coverage_shift),
    Section(
        8, "Search Score Exceptions", checks.search_score_drop, ordered_by_owner=True
    ),
    Section(
        9,
        "Store Level Review Count Exceptions",
        checks.review_count_drop,
        ordered_by_owner=True,
    ),
    Section(
        10,
        "Store Level Average Ratings Exceptions",
        checks.rating_shift,
        ordered_by_owner=True,
    ),
    Section(
        11,
        "Average Price Change on last Period Store Level Exceptions",
        checks.price_change_drop,
    ),
)


class CheckInputs(NamedTuple):
    """Product and search tallies, with the keys and metrics that the report sections require."""

    product: DataFrame
    search: DataFrame


def check_inputs(
    product_history: DataFrame,
    search_history: DataFrame,
    run_dates: date | DateRange,
    regions: Regions = None,
) -> CheckInputs:
    """Build the tallies for the dates and regions to check. Supports streaming DataFrames."""
    date_filter = get_comparison_date_range(run_dates).covers()
    product_df = product_tallies(product_history.filter(date_filter)).drop(
        "n_void", "n_unknown"
    )
    search_df = search_tallies(search_history.filter(date_filter))
    return CheckInputs(
        filter_by_regions(product_df, regions), filter_by_regions(search_df, regions)
    )


def find_exceptions(
    inputs: CheckInputs,
    run_dates: date | DateRange,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    per_customer: bool = False,
    codes_counted: bool = False,
) -> DataFrame:
    """Return the exceptions for all sections, conforming to `EXCEPTION_SCHEMA`.

    The product tallies are scanned once and pre-aggregated to the finest grain any check needs. All
    product checks reuse that result, most of them in a single further aggregation. The two search checks
    each scan their own columns, which is cheaper than sharing an aggregate at the same grain as the input.

    Set `codes_counted` if the search tallies hold a distinct product count in `n_rpc` instead of product codes.
    """
    section_numbers = {
        section.check(per_customer): section.number for section in SECTIONS
    }
    if codes_counted:
        coverage_check = checks.search_term_coverage_shift
        section_numbers[replace(coverage_check, regroup=None)] = section_numbers.pop(
            coverage_check
        )
    product_sums = shared(
        sum_daily_tallies(inputs.product, (*NAMED_FEED_KEY, "availability"))
    )
    input_dfs = {product_tallies: product_sums, search_tallies: inputs.search}
    flagged_df = evaluate_checks(
        {check: input_dfs[check.tallies] for check in section_numbers},
        run_dates,
        thresholds,
    )
    when_clauses = " ".join(
        f"WHEN '{check.name}' THEN {number}"
        for check, number in section_numbers.items()
    )
    return flagged_df.selectExpr(
        "run_date",
        f"CASE check_name {when_clauses} END AS section",
        "check_name",
        *EXCEPTION_SUBJECT,
        *EXCEPTION_VALUES,
    )


def daily_exceptions(
    product_history: DataFrame,
    search_history: DataFrame,
    run_dates: date | DateRange,
    regions: Regions = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    per_customer: bool = False,
) -> DataFrame:
    """Run the eleven checks for one run date, or for a date range in a single pass.

    Columns that a check does not report are null, and the count of unknown listings is in `tday`.
    With `per_customer`, sections 4 and 6 are computed per customer instead of per store.
    """
    inputs = check_inputs(product_history, search_history, run_dates, regions)
    return find_exceptions(inputs, run_dates, thresholds, per_customer)


def get_checkable_dates(*histories: DataFrame) -> DateRange:
    """Return the loaded date range without its first day, which has no previous day to compare with."""
    return get_loaded_date_range(*histories).without_first_days(1)
