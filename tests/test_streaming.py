"""Test streaming jobs one micro-batch at a time, rebuilding and restarting the job for each batch."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shelfcheck import streaming
from shelfcheck.operators.exceptions import daily_exceptions
from shelfcheck.operators.listings import status_changes
from shelfcheck.schemas import ONLINE_STORES, PRODUCT_HISTORY, PRODUCTS, SEARCH_HISTORY
from shelfcheck.sources.keyed import KeyedTable
from shelfcheck.sources.parquet import read_stream
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    TODAY,
    YESTERDAY,
    utc_timestamp,
    generate_edge_case_tables,
    day,
    make_df,
    hit,
    hits_of,
    product,
    products_of,
    write_file,
)


class StreamHarness:
    """Write input files for a streaming job and run it until all available data is processed."""

    def __init__(self, spark, folder, make_job, *tables, **job_kwargs):
        self.spark = spark
        self.folder = folder
        self.make_job = make_job
        self.tables = tables
        self.arguments = job_kwargs

    def land(self, *batches):
        for table, rows in zip(self.tables, batches, strict=True):
            write_file(
                self.folder / table.name / f"{uuid.uuid4().hex}.parquet", table, rows
            )

    def job(self):
        streams = (
            read_stream(self.spark, table, str(self.folder / table.name))
            for table in self.tables
        )
        return self.make_job(
            *streams, folder=str(self.folder / "job"), **self.arguments
        )

    def __call__(self, *batches):
        self.land(*batches)
        job = self.job()
        job.catch_up()
        return job.read()

    def fail_after_storing(self, *batches):
        """Simulate a worst-case failure: after the sink write but before the checkpoint commit."""
        self.land(*batches)
        job = self.job()

        def store_and_fail(batch_df, batch_name):
            job.store_batch(batch_df, batch_name)
            raise InterruptedError("stopped by the test")

        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            replace(job, store_batch=store_and_fail).catch_up()


def test_ingest_drops_only_exact_duplicates_and_is_idempotent_on_replay(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, streaming.history_ingest, PRODUCT_HISTORY)
    initial_rows = [product(), product(region=None, brand=None)]
    reloaded_rows = [product(loaded_at=utc_timestamp(TODAY, 9)), product(day(-400))]
    harness(initial_rows * 2)
    harness.fail_after_storing([product(region="uk "), initial_rows[1], *reloaded_rows])
    assert_same_rows(
        harness(reloaded_rows), products_of(spark, initial_rows + reloaded_rows)
    )


def test_store_counts_include_late_rows_and_are_idempotent_on_replay(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, streaming.store_counts, PRODUCT_HISTORY)
    harness([product(day(-400), region=None), product()])
    harness.fail_after_storing([product(day(-400), region=None, trusted_rpc=None)])
    assert collect_sorted_rows(
        harness([]), "report_date", "region", "n_rows", "rpc"
    ) == [(day(-400), None, 2, 1), (TODAY, "UK", 1, 1)]


def test_search_coverage_deduplicates_product_codes_across_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, streaming.search_coverage, SEARCH_HISTORY)
    harness([hit(), hit(score=5), hit(search_term="")])
    counts_df = harness(
        [
            hit(score=9),
            hit(trusted_rpc="q"),
            hit(trusted_rpc=None),
            hit(search_term=None),
        ]
    )
    assert collect_sorted_rows(counts_df, "search_term", "n_products") == [
        ("", 1),
        ("soap", 2),
    ]


def test_live_exceptions_are_retracted_when_missing_data_arrives(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        streaming.live_exceptions,
        PRODUCT_HISTORY,
        SEARCH_HISTORY,
        run_date=TODAY,
    )
    assert collect_sorted_rows(
        harness([product(YESTERDAY)], [hit(YESTERDAY, score=500)]), "section"
    ) == [(1,), (8,)]
    harness.fail_after_storing([product()], [hit(score=500)])
    assert harness([], []).isEmpty()


def test_live_exceptions_match_batch_checks_after_each_micro_batch(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        streaming.live_exceptions,
        PRODUCT_HISTORY,
        SEARCH_HISTORY,
        run_date=TODAY,
    )
    tables = generate_edge_case_tables(seed=2)
    product_rows, search_rows = [], []
    for batch_index in range(3):
        batch = (
            tables[PRODUCT_HISTORY.name][batch_index::3],
            tables[SEARCH_HISTORY.name][batch_index::3],
        )
        product_rows = product_rows + batch[0]
        search_rows = search_rows + batch[1]
        assert_same_rows(
            harness(*batch),
            daily_exceptions(
                products_of(spark, product_rows), hits_of(spark, search_rows), TODAY
            ),
        )


def test_late_rows_update_and_retract_logged_changes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, streaming.listing_changes, PRODUCT_HISTORY)

    def ingest_and_read_log(*rows):
        return collect_sorted_rows(
            harness(list(rows)), "previous_date", "report_date", "to_status"
        )

    assert ingest_and_read_log(
        product(day(0)), product(day(4), availability="void")
    ) == [(day(0), day(4), "void")]
    assert ingest_and_read_log(product(day(2), availability="void")) == [
        (day(0), day(2), "void")
    ]
    assert ingest_and_read_log(
        product(day(2), availability=None, loaded_at=utc_timestamp(day(5)))
    ) == [(day(0), day(4), "void")]
    harness.fail_after_storing(
        [product(day(0), availability="void", loaded_at=utc_timestamp(day(5)))]
    )
    assert ingest_and_read_log() == []


def test_correction_to_latest_date_retracts_logged_change(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, streaming.listing_changes, PRODUCT_HISTORY)
    assert collect_sorted_rows(
        harness([product(day(0)), product(day(1), availability="void")]), "report_date"
    ) == [(day(1),)]
    assert harness(
        [product(day(1), loaded_at=utc_timestamp(day(5))), product(day(2))]
    ).isEmpty()


@pytest.mark.parametrize("large", [False, True])
def test_change_log_is_independent_of_arrival_order(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    harness = StreamHarness(spark, tmp_path, streaming.listing_changes, PRODUCT_HISTORY)
    rows = generate_edge_case_tables(seed=3)[PRODUCT_HISTORY.name]
    harness(rows[200:])
    harness(rows[10:200])
    assert_same_rows(harness(rows[:10]), status_changes(products_of(spark, rows)))


def test_duplicate_catalog_keys_do_not_fan_out_uncatalogued_listings(spark, tmp_path):
    entries = [("on", 1, 0), ("on", 2, 1), ("off", 1, 0), ("off", 2, None)]
    catalog = {
        "products": make_df(
            spark,
            PRODUCTS,
            [
                {
                    "rpc": rpc,
                    "customer_id": 1,
                    "online_store_id": store_id,
                    "active": active,
                }
                for rpc, store_id, active in entries
            ],
        ),
        "online_stores": make_df(
            spark,
            ONLINE_STORES,
            [{"id": store_id, "name": "Shop"} for store_id in (1, 2)],
        ),
    }
    harness = StreamHarness(
        spark, tmp_path, streaming.uncatalogued_listings, PRODUCT_HISTORY, **catalog
    )
    harness([product(trusted_rpc=code) for code in ("on", "off", "new", None)])
    uncatalogued_df = harness([product(day(-9), trusted_rpc="off", region="FR")])
    assert collect_sorted_rows(
        uncatalogued_df,
        "trusted_rpc",
        "catalogued",
        "first_date",
        "last_date",
        "n_rows",
    ) == [
        ("new", False, TODAY, TODAY, 1),
        ("off", True, day(-9), TODAY, 2),
    ]


def test_mismatch_is_updated_then_cleared_as_listing_rows_arrive(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        streaming.search_listing_mismatch,
        PRODUCT_HISTORY,
        SEARCH_HISTORY,
    )
    assert collect_sorted_rows(
        harness([product(YESTERDAY)], [hit()]), "problem", "n_hits"
    ) == [("not_listed", 1)]
    assert collect_sorted_rows(
        harness([product(availability="void")] * 3, [hit()]), "problem", "n_hits"
    ) == [("void", 2)]
    assert harness([product(availability=None)], []).isEmpty()


BUCKETED_JOBS = {
    "live_exceptions": ((PRODUCT_HISTORY, SEARCH_HISTORY), {"run_date": TODAY}),
    "listing_changes": ((PRODUCT_HISTORY,), {}),
    "search_listing_mismatch": ((PRODUCT_HISTORY, SEARCH_HISTORY), {}),
    "search_coverage": ((SEARCH_HISTORY,), {}),
}


@pytest.mark.parametrize("name", BUCKETED_JOBS)
def test_single_row_batch_reads_and_writes_small_fraction_of_files(
    spark, tmp_path, monkeypatch, name
):
    tables, job_kwargs = BUCKETED_JOBS[name]
    harness = StreamHarness(
        spark, tmp_path, getattr(streaming, name), *tables, n_buckets=16, **job_kwargs
    )
    status_by_date = {YESTERDAY: "in stock", TODAY: "void"}
    rows = [
        hit(date)
        | product(date, online_store=f"{n}", availability=status_by_date[date])
        for n in range(200)
        for date in status_by_date
    ]
    harness(*[rows] * len(tables))
    files_before = set(tmp_path.glob("job/**/*.parquet"))
    files_read = set()
    original_read = KeyedTable.read

    def read_and_track_files(table, parts=None):
        df = original_read(table, parts)
        files_read.update(df.inputFiles())
        return df

    monkeypatch.setattr(KeyedTable, "read", read_and_track_files)
    harness.land(*[rows[-1:]] * len(tables))
    harness.job().catch_up()
    assert 0 < len(files_read) <= len(files_before) / 10
    assert (
        len(set(tmp_path.glob("job/**/*.parquet")) - files_before)
        <= len(files_before) / 10
    )
    assert not any("/statuses/" in file for file in files_read)


def test_failure_between_table_writes_does_not_double_count_product_codes(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise InterruptedError("stopped by the test")

    harness = StreamHarness(spark, tmp_path, streaming.search_coverage, SEARCH_HISTORY)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(KeyedTable, "append", simulate_failure)
        harness([hit()])
    assert collect_sorted_rows(
        harness([hit(), hit(trusted_rpc="q")]), "n_products"
    ) == [(2,)]


def test_sessions_split_on_gap_over_30_minutes_and_merge_on_late_row(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, streaming.load_sessions, PRODUCT_HISTORY)
    last_loaded = utc_timestamp(TODAY, 2) + timedelta(microseconds=1)
    columns = ("first_loaded", "last_loaded", "n_rows", "oldest_date")
    sessions_df = harness(
        [
            product(loaded_at=timestamp)
            for timestamp in (
                utc_timestamp(TODAY, 1),
                utc_timestamp(TODAY, 1.5),
                last_loaded,
            )
        ]
    )
    assert collect_sorted_rows(sessions_df, *columns) == [
        (utc_timestamp(TODAY, 1), utc_timestamp(TODAY, 1.5), 2, TODAY),
        (last_loaded, last_loaded, 1, TODAY),
    ]
    sessions_df = harness([product(YESTERDAY, loaded_at=utc_timestamp(TODAY, 1.75))])
    assert collect_sorted_rows(sessions_df, *columns) == [
        (utc_timestamp(TODAY, 1), last_loaded, 4, YESTERDAY)
    ]
