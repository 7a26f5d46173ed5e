"""Tests for the checks: threshold boundaries, nulls, duplicates and missing dates."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, lit

from shelfcheck.dates import DateRange
from shelfcheck.functions import measures
from shelfcheck.functions.comparison import Thresholds
from shelfcheck.operators import checks
from shelfcheck.operators.compare import day_over_day
from shelfcheck.operators.exceptions import daily_exceptions
from shelfcheck.queries.inputs import histories
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import TODAY, YESTERDAY, day, hit, hits_of, product, products_of


def listing_rows_factory(**overrides):
    return lambda on, n: [product(on, **overrides)] * n


def value_rows_factory(make_row, column):
    return lambda on, value: [make_row(on, **{column: value})]


def found_products(on, n):
    return [hit(on, trusted_rpc=f"p{i}") for i in range(n)] * 2


# (yesterday, today) pairs that are reported, and pairs that are not. None is a day without rows.
SPIKE_CASES = [(100, 121), (419, 440), (None, 21)], [
    (100, 120),
    (420, 441),
    (100, 10),
    (30, None),
]
SHIFT_CASES = [(100, 80), (100, 120), (None, 11), (11, None)], [
    (100, 81),
    (100, 119),
    (10, 20),
    (None, 10),
]
BOUNDARY_CASES = [
    (
        checks.product_count_change,
        products_of,
        listing_rows_factory(),
        [(5, 4), (None, 1), (1, None)],
        [(5, 5)],
    ),
    (
        checks.void_spike_store,
        products_of,
        listing_rows_factory(availability="void"),
        *SPIKE_CASES,
    ),
    (
        checks.void_spike_customer,
        products_of,
        listing_rows_factory(availability="void"),
        *SPIKE_CASES,
    ),
    (
        checks.void_spike_customer_mean,
        products_of,
        listing_rows_factory(availability="void"),
        *SPIKE_CASES,
    ),
    (
        checks.availability_shift_store,
        products_of,
        listing_rows_factory(),
        *SHIFT_CASES,
    ),
    (
        checks.availability_shift_customer,
        products_of,
        listing_rows_factory(),
        *SHIFT_CASES,
    ),
    (
        checks.availability_shift_attributed,
        products_of,
        listing_rows_factory(),
        *SHIFT_CASES,
    ),
    (checks.search_term_coverage_shift, hits_of, found_products, *SHIFT_CASES),
    (
        checks.search_score_drop,
        hits_of,
        value_rows_factory(hit, "score"),
        [(200, 149), (51, None), (0, -51)],
        [(200, 150), (1020, 969), (100, 300), (-1, -100)],
    ),
    (
        checks.review_count_drop,
        products_of,
        value_rows_factory(product, "number_of_customer_reviews"),
        [(100, 89), (11, None), (None, -11)],
        [(100, 90), (0, 500)],
    ),
    (
        checks.rating_shift,
        products_of,
        value_rows_factory(product, "normalised_ratings"),
        [(3.0, 4.0), (4.4, 3.6), (4.0, None)],
        [(4.0, 3.25), (4.0, 3.2)],
    ),
    (
        checks.price_change_drop,
        products_of,
        value_rows_factory(product, "change_on_last_period"),
        [(10.0, 4.0), (0.0, -6.0)],
        [(10.0, 5.0), (-1.0, -20.0), (200.0, 190.0), (4.0, 10.0)],
    ),
]


@pytest.mark.parametrize(
    ("check", "history_of", "rows_for", "reported", "silent"),
    BOUNDARY_CASES,
    ids=[case[0].name for case in BOUNDARY_CASES],
)
def test_threshold_boundaries(spark, check, history_of, rows_for, reported, silent):
    rows = [
        row | {"online_store": str(pair)}
        for pair in reported + silent
        for report_date, value in zip((YESTERDAY, TODAY), pair)
        if value is not None
        for row in rows_for(report_date, value)
    ]
    actual = collect_sorted_rows(
        check(history_of(spark, rows), TODAY), "online_store", "yday", "tday"
    )
    assert actual == sorted(
        (str(pair), pair[0] or 0, pair[1] or 0) for pair in reported
    )


def make_brand_owner_rows(availability, counts_by_customer):
    return [
        product(
            report_date,
            customers_id=customer_id,
            brand_owner=f"Owner {customer_id}",
            availability=availability,
        )
        for customer_id, daily_counts in counts_by_customer.items()
        for report_date, n in zip((YESTERDAY, TODAY), daily_counts)
        for _ in range(n)
    ]


def test_mean_across_brand_owners_can_mask_spike(spark):
    history = products_of(
        spark, make_brand_owner_rows("void", {1: (10, 50), 2: (10, 10)})
    )
    assert checks.void_spike_customer_mean(history, TODAY).isEmpty()
    assert collect_sorted_rows(
        checks.void_spike_customer(history, TODAY), "customers_id", "yday", "tday"
    ) == [(1, 10, 50)]
    assert collect_sorted_rows(
        checks.void_spike_store(history, TODAY), "yday", "tday"
    ) == [(20, 60)]


def test_mean_across_brand_owners_can_report_false_spike(spark):
    history = products_of(
        spark, make_brand_owner_rows("void", {1: (50, 50), 2: (2, 0)})
    )
    assert collect_sorted_rows(
        checks.void_spike_customer_mean(history, TODAY), "yday", "tday"
    ) == [(26.0, 50.0)]
    assert checks.void_spike_customer(history, TODAY).isEmpty()


def test_label_change_splits_attributed_count(spark):
    history = products_of(
        spark, make_brand_owner_rows("in stock", {1: (1, 0), 2: (30, 30)})
    )
    actual = collect_sorted_rows(
        checks.availability_shift_attributed(history, TODAY),
        "customers_id",
        "yday",
        "tday",
    )
    assert actual == [(1, 31, 0), (2, 0, 30)]
    assert checks.availability_shift_customer(history, TODAY).isEmpty()


def test_only_unknown_availability_keeps_null_keys_and_groups_without_product_codes(
    spark,
):
    rows = [
        product(availability="unknown", online_store=None),
        product(availability="UNKNOWN ", region="uk ", trusted_rpc=None),
        product(availability=" unknown", customers_id=None),
        product(YESTERDAY, availability="unknown", region=None),
    ]
    history = products_of(spark, rows)
    actual = collect_sorted_rows(
        checks.unknown_availability(history, TODAY), "region", "online_store", "rpc"
    )
    assert actual == [("UK", "Shop", 0), ("UK", None, 1)]
    assert checks.product_count_change(history, TODAY).isEmpty()


def test_mean_score_rounds_half_away_from_zero(spark):
    rows = [
        hit(YESTERDAY, score=102),
        hit(YESTERDAY, score=103),
        hit(score=-2),
        hit(score=-3),
        hit(score=None),
    ]
    assert collect_sorted_rows(
        checks.search_score_drop(hits_of(spark, rows), TODAY), "yday", "tday"
    ) == [(103, -3)]


def test_status_spike_filters_by_states_and_excluded_regions(spark):
    rows = [
        product(region=region, availability=state)
        for region in ("UK", "CN")
        for state in ("void", "unknown")
    ]
    history = products_of(spark, rows * 21)

    def collect_spikes(**kwargs):
        return collect_sorted_rows(
            checks.status_spike(history, TODAY, **kwargs), "availability", "region"
        )

    assert collect_spikes() == [("unknown", "UK"), ("void", "UK")]
    assert collect_spikes(states=["Void"], exclude_regions=["uk"]) == [("void", "CN")]
    assert len(collect_spikes(exclude_regions=[])) == 4


def test_division_by_zero_preserves_sign_and_never_returns_nan(spark):
    reviews_by_customer = {1: (0, 4), 2: (0, -4), 3: (0, 0), 4: (-2, 4)}
    rows = [
        product(
            report_date, customers_id=customer_id, number_of_customer_reviews=n_reviews
        )
        for customer_id, daily_counts in reviews_by_customer.items()
        for report_date, n_reviews in zip((YESTERDAY, TODAY), daily_counts)
    ]
    total_reviews = measures.total("number_of_customer_reviews")
    comparison_df = day_over_day(
        products_of(spark, rows), ["customers_id"], total_reviews, TODAY
    )
    assert collect_sorted_rows(comparison_df, "customers_id", "dec_diff", "change") == [
        (1, math.inf, math.inf),
        (2, math.inf, -math.inf),
        (3, None, None),
        (4, -3.0, -2.0),
    ]


def test_day_over_day_does_not_compare_across_date_gaps(spark):
    rows = [
        product(day(-3)),
        product(day(-3)),
        product(day(-1)),
        product(day(0), brand="Other"),
    ]
    product_count = measures.count_distinct("trusted_rpc")
    date_range = DateRange(day(-2), TODAY)
    comparison_df = day_over_day(
        products_of(spark, rows),
        ["region"],
        product_count,
        date_range,
        where=col("brand") == "Brand",
    )
    assert collect_sorted_rows(comparison_df, "run_date", "yday", "tday") == [
        (day(-2), 1, 0),
        (day(-1), 0, 1),
        (TODAY, 1, 0),
    ]


def test_identical_days_report_only_unknown_availability(spark, awkward_folder):
    def copy_today_to_yesterday(history):
        today_df = history.filter(col("report_date") == TODAY)
        return today_df.union(today_df.withColumn("report_date", lit(YESTERDAY)))

    exceptions_df = daily_exceptions(
        *map(copy_today_to_yesterday, histories(spark, awkward_folder)), TODAY
    )
    assert set(collect_sorted_rows(exceptions_df, "section")) == {(2,)}


def test_region_filter_matches_filtered_full_run(spark, awkward_folder):
    inputs = histories(spark, awkward_folder)
    expected = (
        daily_exceptions(*inputs, TODAY)
        .filter(col("region").isin("UK", "CN"))
        .toArrow()
    )
    regions_df = spark.sql("VALUES ('UK'), ('CN'), ('CN') AS regions (region)")
    assert_same_rows(daily_exceptions(*inputs, TODAY, regions=["uk ", "CN"]), expected)
    assert_same_rows(
        daily_exceptions(*(df.repartition(7) for df in inputs), TODAY, regions_df),
        expected,
    )


def test_custom_thresholds_propagate_to_all_sections(spark, awkward_folder):
    infinite_minimums = {
        name: math.inf for name in vars(Thresholds()) if "_min_" in name
    }
    exceptions_df = daily_exceptions(
        *histories(spark, awkward_folder),
        TODAY,
        thresholds=Thresholds(**infinite_minimums),
    )
    assert set(collect_sorted_rows(exceptions_df, "section")) == {(1,), (2,)}
