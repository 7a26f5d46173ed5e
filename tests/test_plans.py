"""Test the properties of Spark physical plans that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from shelfcheck.dates import DateRange
from shelfcheck.operators import checks, repeats
from shelfcheck.plans.loads import load_product_history
from shelfcheck.queries import by_name
from shelfcheck.schemas import PRODUCT_HISTORY, SEARCH_HISTORY
from shelfcheck.sources import ParquetSource
from shelfcheck.workspace import checkpoint
from tests.made_up import TODAY, YESTERDAY

QUERIES = by_name()


@pytest.fixture
def final_plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def find_file_scans(plan, table):
    return [
        line for line in plan.splitlines() if "FileScan" in line and table.name in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__ == "shelfcheck.queries.checks"
    ],
)
def test_check_scans_date_range_once_without_joins_or_python_udfs(
    spark, sample_folder, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, sample_folder))
    assert plan.count("FileScan") == 1
    assert (
        f"GreaterThanOrEqual(report_date,{TODAY if name == 'unknown_availability' else YESTERDAY})"
        in plan
    )
    assert f"LessThanOrEqual(report_date,{TODAY})" in plan
    assert plan.count("Exchange") <= 2
    assert not re.search("Join|Python|loaded_at", plan)


@pytest.mark.parametrize(
    "name", ["daily_exceptions", "daily_exceptions_per_customer", "exception_streaks"]
)
def test_nine_product_checks_share_one_scan(spark, sample_folder, final_plan, name):
    plan = final_plan(QUERIES[name](spark, sample_folder))
    [scan] = find_file_scans(plan, PRODUCT_HISTORY)
    assert "LessThanOrEqual(report_date" in scan and "brand:" not in scan
    assert len(find_file_scans(plan, SEARCH_HISTORY)) <= 2
    assert "Join" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_compaction_shuffles_full_rows_once(
    spark, sample_folder, final_plan, monkeypatch
):
    checkpoint_inputs = []
    monkeypatch.setattr(
        repeats, "checkpoint", lambda df: checkpoint_inputs.append(df) or checkpoint(df)
    )
    results = repeats.compact(
        ParquetSource(spark, sample_folder).read(PRODUCT_HISTORY, DateRange.of(TODAY))
    )
    assert [
        final_plan(df).count("Exchange") for df in (*checkpoint_inputs, *results)
    ] == [1, 0, 0]


def test_check_prunes_date_partitions_of_stored_history(
    spark, sample_folder, tmp_path, final_plan
):
    load_product_history(ParquetSource(spark, sample_folder), str(tmp_path))
    history_df = ParquetSource(spark, str(tmp_path)).read(PRODUCT_HISTORY)
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2024-02-29",
        final_plan(checks.rating_shift(history_df, TODAY)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "share_of_search_shift",
        "approx_frequent_terms",
        "score_distribution_drift",
        "load_lateness",
    ],
)
def test_totals_and_subtotals_share_one_scan(spark, sample_folder, final_plan, name):
    assert (
        len(
            find_file_scans(
                final_plan(QUERIES[name](spark, sample_folder)), SEARCH_HISTORY
            )
        )
        == 1
    )


@pytest.mark.parametrize("name", ["listing_audit_sample", "review_drop_top_listings"])
def test_top_n_applies_partial_limit_before_shuffle(
    spark, sample_folder, final_plan, name
):
    assert re.search(
        r"WindowGroupLimit .*Partial", final_plan(QUERIES[name](spark, sample_folder))
    )


@pytest.mark.parametrize("name", ["daily_exceptions", "daily_exceptions_per_customer"])
def test_combined_checks_stay_below_jit_method_size_limit(
    spark, sample_folder, settings, capsys, name
):
    settings({"spark.sql.adaptive.enabled": "false"})
    QUERIES[name](spark, sample_folder).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
