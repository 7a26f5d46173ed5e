"""Test operators on small datasets against hand-computed results, covering nulls, ties, duplicates and gaps."""

from __future__ import annotations

from datetime import timedelta

import pytest

from shelfcheck.dates import DateRange
from shelfcheck.operators import (
    catalog,
    checks,
    drilldown,
    integrity,
    listings,
    repeats,
    schedule,
    search,
    trends,
    triage,
)
from shelfcheck.operators.exceptions import EXCEPTION_SCHEMA
from shelfcheck.schemas import (
    CUSTOMERS,
    ONLINE_STORES,
    PRODUCT_HISTORY,
    PRODUCTS,
    SCHEDULE,
    SEARCH_HISTORY,
)
from tests.compare import collect_sorted_rows
from tests.made_up import (
    TODAY,
    YESTERDAY,
    utc_timestamp,
    day,
    make_df,
    hit,
    hits_of,
    product,
    products_of,
)


def make_df_from_tuples(spark, table, *rows):
    return make_df(
        spark, table, [dict(zip(table.columns, row, strict=True)) for row in rows]
    )


def make_exception_row(section, offset=0, **overrides):
    defaults = {"region": "UK", "online_store": "Shop", "customers_id": 1}
    return {"run_date": day(offset), "section": section} | defaults | overrides


def make_exceptions_df(spark, *rows):
    return spark.createDataFrame(list(rows), EXCEPTION_SCHEMA)


def make_day_over_day_rows(make_row, key_column, value_column, values_by_key):
    """Build rows from each key's (yesterday, today) values. A value of `...` omits that day's row."""
    return [
        make_row(report_date, **{key_column: key, value_column: value})
        for key, pair in values_by_key.items()
        for report_date, value in zip((YESTERDAY, TODAY), pair)
        if value is not ...
    ]


@pytest.fixture
def stores(spark):
    return make_df_from_tuples(
        spark, ONLINE_STORES, (1, "Shop"), (2, "Shop"), (3, None)
    )


@pytest.fixture
def counts(spark, stores):
    catalog_rows = [
        ("a", 1, 1, 0),
        ("a", 1, 1, 1),
        ("b", 1, 2, 2),
        (None, 1, 3, 1),
        ("c", 2, 1, None),
    ]
    orphan_rows = [("d", 9, 1, 1), ("e", 1, 9, 1), ("f", None, 1, 1)]
    customers_df = make_df_from_tuples(
        spark, CUSTOMERS, (1, "Maker uk"), (2, "Maker Global")
    )
    return catalog.catalog_counts(
        make_df_from_tuples(spark, PRODUCTS, *catalog_rows, *orphan_rows),
        stores,
        customers_df,
    )


def test_catalog_counts(counts):
    assert collect_sorted_rows(counts) == [
        ("al", 2, 1, "Shop", "Maker Global", 1, "NOT IN CPC"),
        ("uk", 1, 1, "Shop", "Maker uk", 2, "CPC"),
        ("uk", 1, 2, "Shop", "Maker uk", 1, "NOT IN CPC"),
        ("uk", 1, 3, None, "Maker uk", 0, "CPC"),
    ]


def test_catalog_reconciliation(spark, counts):
    rows = [
        product(),
        product(),
        product(trusted_rpc=None),
        product(YESTERDAY, customers_id=2),
        product(day(-2)),
    ]
    assert collect_sorted_rows(
        catalog.catalog_reconciliation(counts, products_of(spark, rows), TODAY)
    ) == [
        ("AL", "Shop", 2, 0, 1, 0, 0),
        ("UK", "Shop", 1, 2, 1, 2, 0),
        ("UK", "Shop", 2, 0, 0, 0, 1),
    ]


def test_catalog_listing_gaps(spark, stores):
    catalog_rows = [
        ("ok", 1, 1, 0),
        ("ok", 1, 2, 1),
        ("gone", 1, 1, 1),
        ("off", 1, 1, None),
        ("idle", 1, 1, 0),
    ]
    catalog_rows.append(("nameless store", 1, 3, 1))
    rows = [product(trusted_rpc=rpc) for rpc in ("ok", "off", "new", "new", None)]
    rows.append(product(YESTERDAY, trusted_rpc="gone"))
    gaps_df = catalog.catalog_listing_gaps(
        make_df_from_tuples(spark, PRODUCTS, *catalog_rows),
        stores,
        products_of(spark, rows),
        TODAY,
    )
    assert collect_sorted_rows(gaps_df, "rpc", "gap") == [
        ("gone", "not_listed"),
        ("new", "not_catalogued"),
        ("off", "inactive"),
    ]


def test_scheduled_reports_without_data(spark):
    schedule_rows = [
        (1, "daily", None),
        (1, "weekly", "Friday"),
        (2, "weekly", "Friday"),
        (3, "weekly", "Thursday"),
    ]
    schedule_df = make_df_from_tuples(
        spark, SCHEDULE, *schedule_rows, (None, "daily", None)
    )
    history_dfs = products_of(spark, [product()]), hits_of(
        spark, [hit(), hit(day(-2)), hit(day(-2))]
    )
    missing_df = schedule.scheduled_reports_without_data(schedule_df, *history_dfs)
    assert collect_sorted_rows(missing_df) == [(day(-2), 1, 0, 2), (TODAY, 2, 0, 0)]


def test_brand_measure_shifts(spark):
    review_counts = {
        "": (11, ...),
        "Brand": (50, 40),
        "BRAND": (50, 39),
        "Rising": (0, 900),
        None: (99, 0),
    }
    history_df = products_of(
        spark,
        make_day_over_day_rows(
            product, "brand", "number_of_customer_reviews", review_counts
        ),
    )
    shifts_df = checks.brand_measure_shifts(history_df, TODAY)
    assert collect_sorted_rows(shifts_df, "check_name", "brand", "tday", "yday") == [
        ("review_count_drop", "", 0, 11),
        ("review_count_drop", "BRAND", 39, 50),
    ]


def test_regions_with_exceptions(spark):
    exceptions_df = make_exceptions_df(
        spark,
        make_exception_row(1),
        make_exception_row(9),
        make_exception_row(2, region=None),
    )
    assert collect_sorted_rows(triage.regions_with_exceptions(exceptions_df)) == [
        ("UK", 2),
        (None, 1),
    ]


def test_due_customer_exceptions(spark):
    due_customer_rows = (
        make_exception_row(10),
        make_exception_row(9, region="FR"),
        make_exception_row(9),
        make_exception_row(2, online_store=None),
    )
    exceptions_df = make_exceptions_df(
        spark,
        *due_customer_rows,
        make_exception_row(3, customers_id=None),
        make_exception_row(1, customers_id=7),
    )
    due_customers_df = spark.createDataFrame([(1,), (2,), (None,)], "customers_id long")
    assert collect_sorted_rows(
        triage.due_customer_exceptions(due_customers_df, exceptions_df)
    ) == [(1, 4, 1, "2,9,10"), (2, 0, 0, "")]


def test_double_load_exceptions(spark):
    double_loaded_rows = [product(YESTERDAY), product(), product()]
    masked_drop_rows = [
        row | {"customers_id": 2}
        for row in (*double_loaded_rows, product(YESTERDAY, trusted_rpc="q"))
    ]
    outcomes_df = triage.double_load_exceptions(
        products_of(spark, double_loaded_rows + masked_drop_rows),
        hits_of(spark, []),
        TODAY,
    )
    assert collect_sorted_rows(outcomes_df, "section", "customers_id", "outcome") == [
        (1, 1, "cleared"),
        (1, 2, "raised"),
    ]


def test_exception_streaks(spark):
    exceptions_df = make_exceptions_df(
        spark,
        *(make_exception_row(2, offset, region=None) for offset in (-4, -3, -1)),
        make_exception_row(2, -2),
    )
    assert collect_sorted_rows(
        triage.exception_streaks(exceptions_df),
        "region",
        "first_date",
        "last_date",
        "n_days",
        "streak_no",
    ) == [
        ("UK", day(-2), day(-2), 1, 1),
        (None, day(-4), day(-3), 2, 1),
        (None, day(-1), day(-1), 1, 2),
    ]


def test_store_scorecard(spark):
    product_history_df = products_of(
        spark, [product(online_store=name) for name in ("A", "B", "B", "B", None)]
    )
    search_history_df = hits_of(spark, [hit(online_store=name) for name in "ABC"])
    exceptions_df = make_exceptions_df(
        spark,
        *(
            make_exception_row(section, online_store=name)
            for section, name in enumerate("ABB", 1)
        ),
    )
    assert collect_sorted_rows(
        triage.store_scorecard(
            product_history_df, search_history_df, exceptions_df
        ).drop("region")
    ) == [
        ("A", 2, 1, 1, 500, 1),
        ("B", 4, 2, 1, 500, 1),
        ("C", 1, 0, 0, 0, 3),
    ]


def test_incident_clusters(spark):
    connected_rows = (
        make_exception_row(9, -3),
        make_exception_row(8, -2),
        make_exception_row(8, -2, online_store="B"),
        make_exception_row(7, -1, online_store="B"),
    )
    exceptions_df = make_exceptions_df(
        spark, *connected_rows, make_exception_row(11, 0), make_exception_row(1, -1)
    )
    columns = (
        "first_date",
        "first_section",
        "last_date",
        "n_exceptions",
        "n_stores",
        "n_sections",
    )
    assert collect_sorted_rows(triage.incident_clusters(exceptions_df), *columns) == [
        (day(-3), 9, day(-1), 4, 2, 3),
        (TODAY, 11, TODAY, 1, 1, 1),
    ]


def test_availability_rollup(spark):
    rows = [
        product(availability="void"),
        product(availability="unknown"),
        product(customers_id=None, trusted_rpc=None),
    ]
    rollup_df = trends.availability_rollup(products_of(spark, rows))
    assert collect_sorted_rows(
        rollup_df, "level", "customers_id", "n_rpc", "n_void", "n_unknown", "void_share"
    ) == [
        ("all", None, 2, 1, 1, 0.5),
        ("customer", 1, 2, 1, 1, 0.5),
        ("customer", None, 0, 0, 0, None),
        ("region", None, 2, 1, 1, 0.5),
        ("store", None, 2, 1, 1, 0.5),
    ]


def test_geo_availability_change_counts_rows_with_null_store(spark):
    rows = [
        product(YESTERDAY),
        *[product()] * 12,
        *[product(online_store=None, availability="unknown")] * 12,
    ]
    changes_df = trends.geo_availability_change(
        products_of(spark, [*rows, product(region=None)]), TODAY
    )
    assert collect_sorted_rows(
        changes_df,
        "availability",
        "tday",
        "yday",
        "n_stores",
        "n_stores_shifted",
        "tday_share",
    ) == [
        ("in stock", 12, 1, 1, 1, 0.5),
        ("unknown", 12, 0, 0, 0, 0.5),
    ]


def test_availability_week_over_week(spark):
    daily_counts = {
        1: range(2, 18, 2),
        2: [0] * 7 + [11],
        3: [0] * 7 + [10],
        4: [20, 0, 0, 0, 0, 0, 0, 20],
    }
    rows = [
        product(day(i - 7), customers_id=customer_id)
        for customer_id in daily_counts
        for i, row_count in enumerate(daily_counts[customer_id])
        for _ in range(row_count)
    ]
    shifts_df = trends.availability_week_over_week(products_of(spark, rows), TODAY)
    assert collect_sorted_rows(
        shifts_df, "customers_id", "tday", "week_ago", "gradual"
    ) == [(1, 16, 2, True), (2, 11, 0, False)]


def test_threshold_sweep(spark):
    rows = [product(YESTERDAY)] * 11 + [product()] * 22 + [product(customers_id=2)] * 10
    history_df = products_of(spark, [row | {"availability": "void"} for row in rows])
    sweep_df = trends.threshold_sweep(
        history_df, DateRange.of(TODAY), (5, 10), (20, 100)
    )
    assert collect_sorted_rows(sweep_df) == [
        (5, 20, 2, 2),
        (5, 100, 1, 1),
        (10, 20, 1, 1),
        (10, 100, 0, 0),
    ]


def make_history_from_statuses(spark, statuses):
    return products_of(
        spark,
        [
            product(day(offset), availability=status)
            for offset, status in enumerate(statuses)
            if status is not ...
        ]
        * 2,
    )


def test_availability_transitions(spark):
    history_df = make_history_from_statuses(
        spark, ["a", "a", "b", ..., "a", None, "b", "a"]
    )
    transitions_df = listings.availability_transitions(history_df).drop(
        "region", "online_store"
    )
    assert collect_sorted_rows(transitions_df) == [
        ("a", "a", 1, 0.5),
        ("a", "b", 1, 0.5),
        ("b", "a", 1, 1),
    ]


def test_unknown_last_known_status(spark):
    last_known_df = listings.unknown_last_known_status(
        make_history_from_statuses(
            spark, ["unknown", "void", ..., None, "unknown", "a"]
        )
    )
    assert collect_sorted_rows(
        last_known_df, "report_date", "last_known_date", "last_known_status", "age_days"
    ) == [
        (day(0), None, None, None),
        (day(4), day(1), "void", 3),
    ]


def test_listing_churn(spark):
    rpcs_by_date = {
        YESTERDAY: ["same", "old", "twice"],
        TODAY: ["same", "new", "twice", "twice", None],
    }
    history_df = products_of(
        spark,
        [
            product(report_date, trusted_rpc=rpc)
            for report_date in rpcs_by_date
            for rpc in rpcs_by_date[report_date]
        ],
    )
    assert collect_sorted_rows(
        drilldown.listing_churn(history_df, TODAY),
        "trusted_rpc",
        "tday",
        "yday",
        "kind",
    ) == [
        ("new", 1, 0, "added"),
        ("old", 0, 1, "removed"),
        ("twice", 2, 1, "repeated"),
    ]


def test_void_spike_listings(spark):
    statuses = {
        "a": ("in stock", "void"),
        "b": (..., "void"),
        "c": (None, "void"),
        "d": ("void", "void"),
    }
    corrected_rows = [
        product(availability="void"),
        product(loaded_at=utc_timestamp(TODAY, 9)),
    ]
    other_store_row = product(online_store="Calm", availability="void")
    history_df = products_of(
        spark,
        [
            *make_day_over_day_rows(product, "trusted_rpc", "availability", statuses),
            *corrected_rows,
            other_store_row,
        ],
    )
    void_listings_df = drilldown.void_spike_listings(
        history_df, products_of(spark, [product()]), TODAY
    )
    assert collect_sorted_rows(
        void_listings_df, "trusted_rpc", "listed_yday", "yday_status"
    ) == [
        ("a", True, "in stock"),
        ("b", False, None),
        ("c", True, None),
    ]


def test_review_drop_top_listings(spark):
    review_counts = {
        "b": (30, 10),
        "a": (20, None),
        "c": (50, ...),
        "d": (5, 4),
        "e": (0, 9),
    }
    history_df = products_of(
        spark,
        make_day_over_day_rows(
            product, "trusted_rpc", "number_of_customer_reviews", review_counts
        ),
    )
    top_listings_df = drilldown.review_drop_top_listings(
        history_df, checks.review_count_drop(history_df, TODAY), TODAY, top=3
    )
    assert collect_sorted_rows(top_listings_df, "position", "trusted_rpc", "lost") == [
        (1, "c", 50),
        (2, "a", 20),
        (3, "b", 20),
    ]


def test_price_drop_top_listings_ranks_delisted_products_separately(spark):
    price_changes = {
        "a": (5.0, -10.0),
        "b": (5.0, 0.0),
        "new": (..., -1.0),
        **{f"x{i}": (90.0 + i, ...) for i in range(5)},
    }
    history_df = products_of(
        spark,
        make_day_over_day_rows(
            product, "trusted_rpc", "change_on_last_period", price_changes
        ),
    )
    top_listings_df = drilldown.price_drop_top_listings(
        history_df, checks.price_change_drop(history_df, TODAY), TODAY, top=2
    )
    assert collect_sorted_rows(
        top_listings_df, "kind", "position", "trusted_rpc", "tday", "lost"
    ) == [
        ("fell", 1, "a", -10, 15),
        ("fell", 2, "b", 0, 5),
        ("vanished", 1, "x4", None, None),
        ("vanished", 2, "x3", None, None),
    ]


def test_score_drop_top_terms_ranks_missing_terms_separately(spark):
    scores = {
        "cause": (500, 200),
        "rose": (1, 2),
        "unscored": (501, None),
        **{f"x{i}": (500, ...) for i in range(5)},
    }
    history_df = hits_of(
        spark, make_day_over_day_rows(hit, "search_term", "score", scores)
    )
    top_terms_df = drilldown.score_drop_top_terms(
        history_df, checks.search_score_drop(history_df, TODAY), TODAY
    )
    assert collect_sorted_rows(
        top_terms_df, "kind", "position", "search_term", "lost"
    ) == [
        ("fell", 1, "cause", 300),
        *(
            ("vanished", position, term, None)
            for position, term in enumerate(["unscored", "x0", "x1", "x2", "x3"], 1)
        ),
    ]


def test_rating_shift_like_for_like(spark):
    rows = make_day_over_day_rows(
        product,
        "trusted_rpc",
        "normalised_ratings",
        {"a": (5.0, 5.0), "b": (None, 1.0)},
    )
    history_df = products_of(
        spark, [*rows, product(YESTERDAY, customers_id=2, normalised_ratings=4.0)]
    )
    comparison_df = drilldown.rating_shift_like_for_like(
        history_df, checks.rating_shift(history_df, TODAY), TODAY
    )
    assert collect_sorted_rows(
        comparison_df,
        "customers_id",
        "n_matched",
        "tday",
        "yday",
        "matched_tday",
        "matched_yday",
    ) == [
        (1, 1, 3, 5, 5, 5),
        (2, 0, 0, 4, None, None),
    ]


def test_search_coverage_products(spark):
    search_rows = make_day_over_day_rows(
        hit,
        "trusted_rpc",
        "score",
        {"kept": (1, 1), "p": (1, ...), "dead": (1, ...), "new": (..., 1)},
    )
    product_history_df = products_of(
        spark, [product(), product(), product(trusted_rpc="dead", availability="void")]
    )
    changes_df = drilldown.search_coverage_products(
        product_history_df, hits_of(spark, search_rows), hits_of(spark, [hit()]), TODAY
    )
    assert collect_sorted_rows(changes_df, "trusted_rpc", "kind", "listed_today") == [
        ("dead", "lost", False),
        ("new", "gained", False),
        ("p", "lost", True),
    ]


def test_stores_not_loaded(spark):
    product_history_df = products_of(
        spark,
        [
            product(YESTERDAY),
            product(trusted_rpc=None),
            product(YESTERDAY, region=None),
        ],
    )
    search_history_df = hits_of(
        spark,
        [
            hit(day(-2)),
            hit(YESTERDAY),
            hit(YESTERDAY),
            hit(YESTERDAY, customers_id=None),
        ],
    )
    assert collect_sorted_rows(
        integrity.stores_not_loaded(product_history_df, search_history_df, TODAY)
    ) == [("search", "UK", "Shop", 3, 1)]


def test_referential_integrity(spark, stores):
    tables = {
        PRODUCT_HISTORY.name: products_of(
            spark, [product(), product(online_store=None)]
        ),
        SEARCH_HISTORY.name: hits_of(spark, [hit(online_store="shop")] * 2),
        PRODUCTS.name: make_df_from_tuples(spark, PRODUCTS, ("a", 3, 3, 1)),
        SCHEDULE.name: make_df_from_tuples(spark, SCHEDULE, (1, "daily", None)),
        CUSTOMERS.name: make_df_from_tuples(spark, CUSTOMERS, (1, "Maker")),
        ONLINE_STORES.name: stores,
    }
    assert collect_sorted_rows(integrity.referential_integrity(tables)) == [
        (PRODUCTS.name, "customer_id", "3", 1),
        (PRODUCT_HISTORY.name, "online_store", None, 1),
        (SEARCH_HISTORY.name, "online_store", "shop", 2),
    ]


def test_duplicate_snapshots(spark):
    consistent_rows = [product(), product(), product(brand="Other")]
    conflicting_rows = [
        product(trusted_rpc="q"),
        product(trusted_rpc="q", normalised_ratings=0.0),
    ]
    other_rows = [
        product(trusted_rpc="r"),
        *[product(trusted_rpc=None)] * 2,
        product(YESTERDAY),
    ]
    duplicates_df = repeats.duplicate_snapshots(
        products_of(spark, consistent_rows + conflicting_rows + other_rows)
    )
    assert collect_sorted_rows(duplicates_df) == [(TODAY, "UK", "Shop", 3, 2, 3, 1)]


def test_null_rate_profile(spark):
    brands = [(-3, None), (-1, None), (-1, ""), (0, "Brand")]
    rows = [product(day(offset), region=None, brand=brand) for offset, brand in brands]
    profile_df = integrity.null_rate_profile(products_of(spark, rows))
    assert collect_sorted_rows(
        profile_df.filter("column_name = 'brand'"),
        "report_date",
        "null_rate",
        "yday_rate",
    ) == [
        (day(-3), 1, None),
        (YESTERDAY, 0.5, None),
        (TODAY, 0, 0.5),
    ]


def test_load_progress_includes_consistently_late_store(spark):
    previous_week = [day(offset) for offset in range(-7, 0)]
    early_rows = [
        product(report_date) for report_date in [*previous_week, *previous_week, TODAY]
    ] + [product(loaded_at=utc_timestamp(TODAY, 7))]
    late_rows = [
        product(
            report_date, online_store="Late", loaded_at=utc_timestamp(report_date, 9)
        )
        for report_date in previous_week
    ]
    progress_df = integrity.load_progress(
        products_of(spark, early_rows + late_rows),
        hits_of(spark, []),
        TODAY,
        timedelta(hours=7),
    )
    assert collect_sorted_rows(
        progress_df,
        "online_store",
        "n_rows",
        "usual_rows",
        "usual_total",
        "is_behind",
        "is_loading",
    ) == [
        ("Late", 0, 0, 1, False, True),
        ("Shop", 1, 2, 2, True, True),
    ]


def test_load_lateness(spark):
    rows = [
        product(region=None, loaded_at=utc_timestamp(TODAY, hour))
        for hour in (-1, 1, 2, 24)
    ]
    lateness_df = integrity.load_lateness(
        products_of(spark, rows),
        hits_of(spark, [hit(loaded_at=utc_timestamp(TODAY, -1e-5))]),
    )
    assert collect_sorted_rows(lateness_df) == [
        ("product", None, "Shop", 4, 1, 3600, 86_400, 86_400),
        ("search", "UK", "Shop", 1, 0, -1, -1, -1),
    ]


def test_share_of_search_shift(spark):
    rows = [
        hit(),
        hit(),
        *(hit(customers_id=2, trusted_rpc=rpc) for rpc in ("p", "q", "r", None)),
    ]
    shares_df = search.share_of_search_shift(
        hits_of(spark, [*rows, hit(customers_id=None)]), TODAY
    )
    assert collect_sorted_rows(
        shares_df,
        "customers_id",
        "tday",
        "yday",
        "tday_share",
        "yday_share",
        "share_diff",
    ) == [
        (1, 1, 0, 0.25, 0, 0.25),
        (2, 3, 0, 0.75, 0, 0.75),
    ]


def test_score_distribution_drift(spark):
    scores_by_offset = {-4: [1], -2: [-1, 5, 5, 9], -1: [5, 9, None], 0: [5, 5, 9, 9]}
    drift_df = search.score_distribution_drift(
        hits_of(
            spark,
            [
                hit(day(offset), score=score)
                for offset in scores_by_offset
                for score in scores_by_offset[offset]
            ],
        )
    )
    assert collect_sorted_rows(
        drift_df, "report_date", "n_tday", "n_yday", "distance"
    ) == [(YESTERDAY, 2, 4, 0.25), (TODAY, 4, 2, 0)]


def test_search_term_spellings(spark):
    terms = [
        "éclair ",
        "éclair ",
        "Éclair",
        "Éclair",
        "éclair",
        " éclair",
        "eclair",
        "eclair",
        None,
    ]
    spellings_df = search.search_term_spellings(
        hits_of(spark, [hit(search_term=term) for term in terms])
    )
    assert collect_sorted_rows(spellings_df) == [("UK", "éclair", 3, 5, "Éclair", 2)]


def test_frequent_terms(spark):
    terms = ["soap"] * 296 + [""] * 3 + ["rare"] + [None] * 50
    frequent_terms_df = search.frequent_terms(
        hits_of(spark, [hit(search_term=term) for term in terms])
    )
    assert collect_sorted_rows(frequent_terms_df) == [
        ("UK", "", 3, 300),
        ("UK", "soap", 296, 300),
    ]
