"""Test stored tables under reruns, duplicate deliveries and failures."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from shelfcheck.dates import DateRange
from shelfcheck.operators.exceptions import daily_exceptions
from shelfcheck.plans import loads
from shelfcheck.plans.exception_log import ExceptionLog
from shelfcheck.plans.incremental import DailyMetrics, LatestListings
from shelfcheck.queries.inputs import product_history
from shelfcheck.queries.loads import LISTING_LATEST_UPSERT_SQL
from shelfcheck.schemas import PRODUCT_HISTORY, SEARCH_HISTORY
from shelfcheck.sources import ParquetSource
from shelfcheck.sources.folders import Folder
from shelfcheck.sources.keyed import KeyedTable, compute_bucket_counts
from shelfcheck.sources.tables import DeliveryTable, PartitionedTable
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import (
    TODAY,
    YESTERDAY,
    utc_timestamp,
    day,
    hit,
    hits_of,
    product,
    products_of,
    write_tables,
)


def list_partition_files(table, partition):
    return set(
        Path(table.folder.path).glob(f"{table.partition_by}={partition}/**/*.parquet")
    )


def test_reload_overwrites_date_range_including_dates_with_no_source_rows(
    spark, tmp_path
):
    def make_source(name, rows):
        return ParquetSource(
            spark, write_tables(tmp_path / name, {PRODUCT_HISTORY.name: rows})
        )

    old_source = make_source(
        "first", [product(day(offset), brand="old") for offset in (-2, -1, 0)]
    )
    new_source = make_source(
        "second", [product(day(offset), brand="new") for offset in (-2, 0)]
    )
    table = loads.load_product_history(old_source, str(tmp_path / "out"))
    files_before = list_partition_files(table, day(-2))
    loads.load_product_history(
        new_source, str(tmp_path / "out"), DateRange(YESTERDAY, TODAY)
    )
    assert collect_sorted_rows(table.read(), "report_date", "brand") == [
        (day(-2), "old"),
        (TODAY, "new"),
    ]
    assert list_partition_files(table, day(-2)) == files_before


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), PRODUCT_HISTORY.schema)
    original_df = products_of(spark, [product(YESTERDAY), product(TODAY)])
    table.replace(original_df)
    failing_expr = when(
        col("report_date") == TODAY, raise_error("task lost")
    ).otherwise("changed")
    with pytest.raises(PySparkException, match="task lost"):
        table.replace(
            table.read().withColumn("brand", failing_expr), [YESTERDAY, TODAY]
        )
    assert_same_rows(table.read(), original_df)


def test_search_load_is_idempotent_and_appends_late_rows_to_their_partition(
    spark, tmp_path
):
    loads.load_search_delivery(
        hits_of(spark, [hit(YESTERDAY)] * 2), "001", str(tmp_path)
    )
    second_delivery_df = hits_of(
        spark, [hit(YESTERDAY, loaded_at=utc_timestamp(TODAY)), hit(TODAY)]
    )
    table = loads.load_search_delivery(second_delivery_df, "1", str(tmp_path))
    files_before = list_partition_files(table, YESTERDAY)
    loads.load_search_delivery(second_delivery_df, "1", str(tmp_path))
    stored_df = ParquetSource(spark, str(tmp_path)).read(SEARCH_HISTORY)
    assert collect_sorted_rows(stored_df, "report_date") == [(YESTERDAY,)] * 3 + [
        (TODAY,)
    ]
    assert list_partition_files(table, YESTERDAY) == files_before


def test_search_load_rejects_path_traversal_in_delivery_name(spark, tmp_path):
    with pytest.raises(ValueError, match="delivery"):
        loads.load_search_delivery(hits_of(spark, []), "../elsewhere", str(tmp_path))


def test_metrics_recover_from_failure_before_delivery_is_marked_done(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise InterruptedError

    metrics = DailyMetrics(spark, str(tmp_path))
    metrics.apply(
        products_of(spark, [product(YESTERDAY), product(normalised_ratings=1.0)]),
        "first",
    )
    files_before = list_partition_files(metrics.table, YESTERDAY)
    second_delivery_df = products_of(spark, [product(normalised_ratings=4.0)] * 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DeliveryTable, "mark_done", simulate_failure)
        metrics.apply(second_delivery_df, "second")
    for _ in range(2):
        DailyMetrics(spark, str(tmp_path)).apply(second_delivery_df, "second")
    assert collect_sorted_rows(
        metrics.read(), "report_date", "n_rpc", "mean_rating"
    ) == [(YESTERDAY, 1, None), (TODAY, 3, 3.0)]
    assert list_partition_files(metrics.table, YESTERDAY) == files_before


def test_latest_listings_handle_out_of_order_and_duplicate_deliveries(
    spark, awkward_folder, tmp_path
):
    history_df = product_history(spark, awkward_folder)
    is_early = col("loaded_at") < utc_timestamp(day(-2))
    listings = LatestListings(spark, str(tmp_path))
    for delivery_filter in (~is_early, is_early, is_early):
        listings.apply(history_df.filter(delivery_filter))
    assert_same_rows(
        listings.read(), run_sql(LISTING_LATEST_UPSERT_SQL, awkward_folder)
    )


def test_single_row_upsert_rewrites_one_bucket_and_keeps_original_bucket_count(
    spark, tmp_path
):
    rows = [product(trusted_rpc=f"{n}") for n in range(200)]
    LatestListings(spark, str(tmp_path), n_buckets=16).apply(products_of(spark, rows))
    listings = LatestListings(spark, str(tmp_path), n_buckets=3)
    files_before = set(listings.read().inputFiles())
    listings.apply(products_of(spark, [product(day(1), trusted_rpc="7")]))
    assert (
        len(files_before) == 16
        and len(files_before & set(listings.read().inputFiles())) == 15
    )
    assert [
        path.startswith("_index") for path in listings.table.superseded_paths()
    ] == [False, True]
    assert collect_sorted_rows(listings.read(), "last_seen") == [(TODAY,)] * 199 + [
        (day(1),)
    ]


def test_bucket_counts_scale_with_row_count_and_use_all_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    low_volume_df = products_of(
        spark, [product(day(-offset)) for offset in range(1, 21)]
    )
    high_volume_df = products_of(spark, [product()] * 81)
    assert compute_bucket_counts(low_volume_df, high_volume_df, rows_per_part=2) == (
        51,
        41,
    )
    assert compute_bucket_counts(low_volume_df, high_volume_df) == (n_cores, 1)
    assert (
        compute_bucket_counts(high_volume_df)
        == compute_bucket_counts(products_of(spark, []))
        == (n_cores, n_cores)
    )


def test_append_is_idempotent_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], n_buckets=1)
    for batch_name in ("first", "second"):
        table.append(spark.range(2), batch_name)
    table.compact()
    table.append(spark.range(2), "second")
    assert (
        collect_sorted_rows(table.read()) == [(0,), (0,), (1,), (1,)]
        and len(table.read().inputFiles()) == 1
    )


def test_interrupted_commit_causes_no_data_loss(spark, tmp_path, monkeypatch):
    def simulate_failure(*_):
        raise InterruptedError

    listings = LatestListings(spark, str(tmp_path), n_buckets=1)
    update_df = products_of(spark, [product(day(1))])
    listings.apply(products_of(spark, [product(), product(trusted_rpc="q")]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", simulate_failure)
        listings.apply(update_df)
    assert collect_sorted_rows(listings.read(), "trusted_rpc", "last_seen") == [
        ("p", TODAY),
        ("q", TODAY),
    ]
    listings.apply(update_df)
    assert collect_sorted_rows(listings.read(), "trusted_rpc", "last_seen") == [
        ("p", day(1)),
        ("q", TODAY),
    ]


def test_rerun_can_clear_all_exceptions_for_a_date(spark, tmp_path):
    log = ExceptionLog(spark, str(tmp_path))
    empty_search_df = hits_of(spark, [])
    log.record(
        products_of(spark, [product(YESTERDAY)]),
        empty_search_df,
        DateRange(YESTERDAY, TODAY),
    )
    complete_df = products_of(spark, [product(YESTERDAY), product(TODAY)])
    outcomes_df = log.rerun(complete_df, empty_search_df, TODAY)
    assert log.rerun(complete_df, empty_search_df, TODAY).isEmpty()
    assert collect_sorted_rows(
        outcomes_df, "section", "outcome", "first_yday", "yday"
    ) == [(1, "cleared", 1.0, None)]
    assert_same_rows(
        log.read(), daily_exceptions(complete_df, empty_search_df, YESTERDAY)
    )


def test_compaction_splits_history_losslessly_and_is_idempotent(
    spark, awkward_folder, tmp_path
):
    source = ParquetSource(spark, awkward_folder)
    first_run = loads.compact_history(source, str(tmp_path / "first"))
    assert_same_rows(
        first_run.history.read().union(first_run.set_aside.read()),
        source.read(PRODUCT_HISTORY),
    )
    second_run = loads.compact_history(
        ParquetSource(spark, str(tmp_path / "first")), str(tmp_path / "again")
    )
    assert second_run.set_aside.read().isEmpty()


def test_quarantine_splits_history_and_preserves_raw_values(
    spark, awkward_folder, tmp_path
):
    source = ParquetSource(spark, awkward_folder)
    valid_table, quarantine_table = loads.quarantine_history(source, str(tmp_path))
    assert_same_rows(
        valid_table.read().union(quarantine_table.read().drop("verdict")),
        source.read_raw(PRODUCT_HISTORY),
    )


def test_rerun_removes_corrected_row_from_quarantine(spark, tmp_path):
    for name, code in (("faulty", None), ("corrected", "p")):
        folder = write_tables(
            tmp_path / name, {PRODUCT_HISTORY.name: [product(trusted_rpc=code)]}
        )
        output_tables = loads.quarantine_history(
            ParquetSource(spark, folder), str(tmp_path / "out")
        )
    assert [table.read().count() for table in output_tables] == [1, 0]
