"""Test operators on small inputs against hand-computed or brute-force expected results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from shelfcheck.dates import get_loaded_date_range
from shelfcheck.operators import (
    baselines,
    catalog,
    drilldown,
    listings,
    repeats,
    schedule,
    trends,
)
from shelfcheck.operators.identity import connected_components
from shelfcheck.operators.joins import Lookup, find_hot_keys
from shelfcheck.operators.ordered import running_totals
from shelfcheck.schemas import CUSTOMERS, ONLINE_STORES, PRODUCTS, SCHEDULE
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import TODAY, utc_timestamp, day, make_df, product, products_of


def test_discover_regions_uses_name_suffixes_and_excludes_invalid_values(spark):
    names = ["X Europe", "X PE", "X kr", "Y KR", "X Ltd", "Q", None, "Uncatalogued FR"]
    counts_df = catalog.catalog_counts(
        make_df(
            spark,
            PRODUCTS,
            [{"customer_id": n, "online_store_id": 1} for n in range(len(names) - 1)],
        ),
        make_df(spark, ONLINE_STORES, [{"id": 1}]),
        make_df(
            spark, CUSTOMERS, [{"id": n, "name": name} for n, name in enumerate(names)]
        ),
    )
    assert [row.region for row in catalog.discover_regions(counts_df).collect()] == [
        "KR",
        "PE",
        "Q",
        "TD",
    ]


def test_customers_due_on_friday(spark):
    reports = [
        (1, "Daily ", None),
        (1, "weekly", "Friday"),
        (2, "WEEKLY", "friDAY  "),
        (3, "weekly", "Monday"),
        (4, "monthly", "Friday"),
        (5, "weekly", "Fri"),
        (6, " daily", None),
        (None, "daily", None),
    ]
    schedule_df = make_df(
        spark, SCHEDULE, [dict(zip(SCHEDULE.columns, report)) for report in reports]
    )
    assert collect_sorted_rows(schedule.customers_due(schedule_df, TODAY)) == [
        (1,),
        (2,),
        (None,),
    ]


def test_store_count_trend_covers_eight_dates(spark):
    history_df = products_of(spark, [product(day(offset)) for offset in range(-8, 2)])
    labels = [
        label
        for (label,) in collect_sorted_rows(
            trends.store_count_trend(history_df, TODAY), "day_label"
        )
    ]
    assert labels == [*(str(day(offset)) for offset in range(-7, 0)), "TDAY"]


def make_history_from_counts(spark, counts):
    return products_of(
        spark, [product(day(n)) for n, count in enumerate(counts) for _ in range(count)]
    )


def test_last_good_baseline_flags_each_outage_day_but_not_recovery(spark):
    history_df = make_history_from_counts(spark, [100, 95, 0, 40, 98])
    flagged_df = baselines.last_good_baseline(history_df, day(4))
    assert collect_sorted_rows(
        flagged_df, "report_date", "rpc", "baseline_date", "baseline"
    ) == [
        (day(2), 0, day(1), 95),
        (day(3), 40, day(1), 95),
    ]


def test_rolling_median_is_robust_to_single_outlier(spark):
    history_df = make_history_from_counts(spark, [50] * 7 + [0, 50])
    outliers_df = baselines.rolling_count_outliers(
        history_df, get_loaded_date_range(history_df)
    )
    assert collect_sorted_rows(outliers_df, "report_date", "rpc", "baseline") == [
        (day(7), 0, 50)
    ]


def test_availability_spells_use_latest_load_and_split_on_date_gaps(spark):
    rows = [
        product(day(0), availability="in stock"),
        product(day(0), availability="void", loaded_at=utc_timestamp(day(3))),
        product(day(1), availability="void"),
        product(day(1), availability=None),
        product(day(3), availability="void"),
        product(day(4), availability=None),
        product(day(5), availability=None),
    ]
    spells_df = listings.availability_spells(products_of(spark, rows))
    assert collect_sorted_rows(spells_df, "first_date", "availability", "n_days") == [
        (day(0), "void", 2),
        (day(3), "void", 1),
        (day(4), None, 2),
    ]


def test_large_feed_with_one_changed_value_is_not_frozen(spark):
    rows = [
        product(day(n), trusted_rpc=f"p{code}") for n in range(3) for code in range(500)
    ]
    rows[-1]["number_of_customer_reviews"] = 1
    frozen_df = repeats.frozen_feeds(products_of(spark, [*rows, rows[0]]))
    assert collect_sorted_rows(frozen_df, "report_date", "n_listings") == [
        (day(1), 500)
    ]


def test_compaction_accounts_for_all_copies_of_heavily_duplicated_row(spark):
    rows = [product()] * 25_000 + [product(trusted_rpc=None)] * 2
    compacted_df, duplicates_df = repeats.compact(products_of(spark, rows))
    assert (compacted_df.count(), duplicates_df.count()) == (3, 24_999)


def test_audit_sample_has_exact_sizes_and_ignores_row_order_and_duplicates(spark):
    void_rows = [product(trusted_rpc=f"p{n}", availability="void") for n in range(50)]
    other_rows = [
        product(trusted_rpc="p1", availability="unknown"),
        product(trusted_rpc=None, availability="void"),
        product(trusted_rpc="live"),
        product(day(-1), trusted_rpc="old", availability="void"),
    ]
    sample_df = drilldown.listing_audit_sample(
        products_of(spark, void_rows + other_rows), TODAY
    )
    assert Counter(
        collect_sorted_rows(sample_df.distinct(), "availability", "stratum_size")
    ) == {("void", 50): 20, ("unknown", 1): 1}
    shuffled_df = products_of(
        spark, other_rows + void_rows[::-1] + void_rows[:5] * 30
    ).repartition(5)
    assert_same_rows(drilldown.listing_audit_sample(shuffled_df, TODAY), sample_df)
    assert collect_sorted_rows(
        drilldown.listing_audit_sample(shuffled_df, TODAY, seed=1)
    ) != collect_sorted_rows(sample_df)


def test_audit_sample_selects_listings_uniformly(spark):
    rows = [
        product(
            online_store=f"Shop {store}",
            customers_id=code % 2,
            trusted_rpc=f"p{code}",
            availability="void",
        )
        for store in range(1000)
        for code in range(10)
    ]
    draw_counts = Counter(
        collect_sorted_rows(
            drilldown.listing_audit_sample(products_of(spark, rows), TODAY, size=3),
            "trusted_rpc",
        )
    )
    # Each product code has an expected count of 300, with a standard deviation of 14.5.
    assert len(draw_counts) == 10 and all(240 < n < 360 for n in draw_counts.values())


@pytest.mark.parametrize("large", [False, True])
def test_connected_components_handles_long_chains(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    nodes = random.Random(3).sample(range(-500, 500), 260)
    chains = [nodes[:200], nodes[200:258], nodes[258:]]
    edges = [
        {"high": max(pair), "low": min(pair)}
        for chain in chains
        for pair in pairwise(chain)
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.Table.from_pylist(edges * 2))
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_running_totals_accumulate_across_range_buckets(spark):
    values = sorted(random.Random(5).sample(range(-20_000, 20_000), 60))
    rows = [
        {"key": key, "value": value, "n": value % 7}
        for key in ("a", None)
        for value in values
    ]
    totals_df = running_totals(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["key"], "value", ["n"]
    )
    prefix_sums = list(accumulate(value % 7 for value in values))
    expected = [
        (key, value, prefix_sum, prefix_sums[-1])
        for key in ("a", None)
        for value, prefix_sum in zip(values, prefix_sums)
    ]
    assert (
        collect_sorted_rows(totals_df, "key", "value", "n_so_far", "n_total")
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    skewed_df = spark.range(300).selectExpr("nullif(least(id, 20), 3) AS key", "id")
    lookup_df = spark.range(10, 42).selectExpr("id DIV 2 AS key", "id AS extra")
    assert_same_rows(
        Lookup(lookup_df, ["key"]).join(skewed_df, how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_find_hot_keys_returns_only_keys_exceeding_rows_per_task(spark):
    assert list(
        find_hot_keys(
            spark.range(300).selectExpr("least(id, 100) AS key"), ["key"]
        ).values()
    ) == [3]
    assert find_hot_keys(spark.range(300), ["id"]) == {}
