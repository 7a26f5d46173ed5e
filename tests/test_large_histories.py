"""Tests for the optimisations that keep task memory and shuffle bytes per row constant as a history grows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from shelfcheck import streaming
from shelfcheck.models.void_risk import void_examples
from shelfcheck.operators import frames
from shelfcheck.operators.listings import availability_transitions, status_changes
from shelfcheck.operators.repeats import compact
from shelfcheck.plans.incremental import LatestListings
from shelfcheck.plans.loads import (
    load_product_history,
    load_search_delivery,
    quarantine_history,
)
from shelfcheck.queries import by_name
from shelfcheck.queries.inputs import product_history
from shelfcheck.schemas import PRODUCT_HISTORY, SEARCH_HISTORY
from shelfcheck.sources.parquet import ParquetSource, read_stream
from shelfcheck.sources.writers import MAX_OPEN_FILES, unsorted_writes
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    utc_timestamp,
    day,
    hit,
    hits_of,
    product,
    products_of,
    write_file,
    write_tables,
)
from tests.test_streaming import StreamHarness

QUERIES = by_name()
MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def open_file_limits(spark, monkeypatch):
    """Record the concurrent writer limit for each partitioned write. At 0, Spark sorts all of a task's rows first."""
    limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if "partitionBy" in options:
            limits.append(int(spark.conf.get(MAX_WRITERS_CONF_KEY)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return limits


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_plans(spark, monkeypatch, plan_of):
    """Record the physical plan of every DataFrame that is written or checkpointed."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(method):
        return lambda df: plans.append(plan_of(df)) or method(df)

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return plans


@pytest.fixture
def collected_plans(spark, monkeypatch, plan_of):
    """Record the physical plan of every DataFrame that is collected."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: plans.append(plan_of(df)) or original_collect(df),
    )
    return plans


@pytest.fixture
def most_days_per_task(spark, monkeypatch, as_if_large):
    """Record the maximum number of distinct report dates per task for each write."""
    counts, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def write_spy(df):
        task_dates = (
            df.selectExpr("spark_partition_id() AS task", "report_date")
            .distinct()
            .collect()
        )
        counts.append(max(Counter(row.task for row in task_dates).values(), default=0))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return counts


@pytest.fixture
def rows_for_ten_tasks(monkeypatch):
    monkeypatch.setattr("shelfcheck.operators.frames.ROWS_PER_TASK", 20, raising=False)
    return [
        product(day(-offset), trusted_rpc=f"{n}")
        for offset in range(4)
        for n in range(50)
    ]


@pytest.fixture
def folder_for_ten_tasks(tmp_path, rows_for_ten_tasks):
    return write_tables(tmp_path / "tables", {PRODUCT_HISTORY.name: rows_for_ten_tasks})


def assert_first_shuffle_has_ten_partitions(plan):
    """Assert that no sort or aggregate runs on a whole input split and that the first shuffle is sized by row count."""
    first_stage = plan.rpartition("Exchange ")[2]
    assert not re.search(r"Aggregate|Sort \[", first_stage)
    assert re.match(r"rangepartitioning\(.*, 10\), REPARTITION_BY_NUM", first_stage)


def run_streaming_job(spark, base_dir, make_job, *batches):
    for batch_index, rows in enumerate(batches):
        write_file(
            base_dir / "landing" / f"{batch_index}.parquet", PRODUCT_HISTORY, rows
        )
        job = make_job(
            read_stream(spark, PRODUCT_HISTORY, str(base_dir / "landing")),
            str(base_dir / "job"),
        )
        job.catch_up()
    return job.read()


def test_quarantine_writes_both_tables_without_sorting(
    spark, awkward_folder, open_file_limits
):
    QUERIES["history_quarantine"](spark, awkward_folder)
    assert open_file_limits == [MAX_OPEN_FILES] * 2
    assert spark.conf.get(MAX_WRITERS_CONF_KEY) == "0"


def test_overlapping_writes_restore_conf_only_after_last_exit(spark):
    first = unsorted_writes(spark)
    second = unsorted_writes(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MAX_WRITERS_CONF_KEY) == str(MAX_OPEN_FILES)
    assert spark.conf.get(MAX_WRITERS_CONF_KEY) == "0"


def test_unsorted_writes_preserves_session_writer_limit(spark, settings):
    settings({MAX_WRITERS_CONF_KEY: "3"})
    with unsorted_writes(spark):
        assert spark.conf.get(MAX_WRITERS_CONF_KEY) == "3"
    assert spark.conf.get(MAX_WRITERS_CONF_KEY) == "3"


def test_load_uses_concurrent_writers_and_keeps_partitions_beyond_limit(
    spark, tmp_path, open_file_limits
):
    rows = [
        product(day(-offset), trusted_rpc=code)
        for code in "pq"
        for offset in range(MAX_OPEN_FILES + 5)
    ]
    stored_df = QUERIES["product_history_load"](
        spark, write_tables(tmp_path, {PRODUCT_HISTORY.name: rows})
    )
    assert open_file_limits == [MAX_OPEN_FILES] * 2
    assert_same_rows(stored_df, products_of(spark, rows))


def test_change_log_shuffles_backlog_once(spark, tmp_path, stored_plans):
    run_streaming_job(
        spark,
        tmp_path,
        streaming.listing_changes,
        [product(day(0)), product(day(1), availability="void")],
    )
    day_shuffles, log_shuffles, status_shuffles, tail_shuffles = (
        len(re.findall(r"\bExchange", plan)) for plan in stored_plans
    )
    assert (day_shuffles, log_shuffles, status_shuffles, tail_shuffles) == (1, 1, 0, 1)


def test_late_row_does_not_shuffle_stored_statuses(
    spark, tmp_path, stored_plans, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    backlog = [
        product(day(offset), trusted_rpc=code)
        for offset in (0, 2, 3, 4)
        for code in "pq"
    ]
    late_rows = [product(day(1), availability="void")]
    change_log = run_streaming_job(
        spark, tmp_path, streaming.listing_changes, backlog, late_rows
    )
    [lookup_plan] = [plan for plan in stored_plans if "/statuses/" in plan]
    assert not re.search(r"\bExchange", lookup_plan)
    assert_same_rows(
        change_log, status_changes(products_of(spark, backlog + late_rows))
    )


def test_change_log_skips_bucket_lookup_for_backlog(spark, tmp_path, collected_plans):
    run_streaming_job(
        spark,
        tmp_path,
        streaming.listing_changes,
        [product(day(0)), product(day(1), availability="void")],
    )
    assert sum("ExistingRDD" in plan for plan in collected_plans) == 1


def test_change_log_shuffles_tails_table_once_with_late_row(
    spark, tmp_path, stored_plans
):
    backlog = [
        product(day(offset), trusted_rpc=code) for offset in (0, 2, 3) for code in "pq"
    ]
    batch = [
        product(day(1), trusted_rpc="p", availability="void"),
        product(day(4), trusted_rpc="q", availability=""),
    ]
    change_log = run_streaming_job(
        spark, tmp_path, streaming.listing_changes, backlog, batch
    )
    assert sum("/tails/" in plan for plan in stored_plans) == 1
    assert_same_rows(change_log, status_changes(products_of(spark, backlog + batch)))


def test_change_log_handles_empty_batches_null_keys_and_late_duplicates(
    spark, tmp_path
):
    null_key_rows = [
        product(region=None),
        product(day(1), trusted_rpc=None, availability="void"),
    ]
    backlog = [
        product(day(0)),
        product(day(2), availability=None),
        product(day(3), availability="void"),
    ]
    late_rows = [
        product(day(-1), availability=None),
        product(day(1), availability="void"),
        product(day(4)),
    ] * 2
    change_log = run_streaming_job(
        spark,
        tmp_path,
        streaming.listing_changes,
        [],
        null_key_rows,
        backlog,
        null_key_rows,
        late_rows,
    )
    changes = collect_sorted_rows(
        change_log, "previous_date", "report_date", "to_status"
    )
    assert changes == [(day(0), day(1), "void"), (day(3), day(4), "in stock")]


def test_void_examples_use_bounded_partitions(spark, folder_for_ten_tasks, plan_of):
    plan = plan_of(void_examples(product_history(spark, folder_for_ten_tasks)))
    assert_first_shuffle_has_ten_partitions(plan)
    assert plan.count("Exchange") == 1


def test_ingest_deduplicates_in_one_shuffle_with_bounded_partitions(
    spark, tmp_path, rows_for_ten_tasks, stored_plans
):
    distinct_rows = rows_for_ten_tasks[::2]
    stored_df = run_streaming_job(
        spark, tmp_path, streaming.history_ingest, distinct_rows * 2
    )
    [plan] = stored_plans
    assert_first_shuffle_has_ten_partitions(plan)
    assert plan.count("Exchange") == 1
    assert_same_rows(stored_df, products_of(spark, distinct_rows))


def test_ingest_computes_batch_statistics_in_one_pass(spark, tmp_path, collected_plans):
    run_streaming_job(spark, tmp_path, streaming.history_ingest, [product()])
    assert sum("ExistingRDD" in plan for plan in collected_plans) == 1


def test_ingest_shuffles_stored_rows_only_if_their_load_times_overlap(
    spark, tmp_path, stored_plans
):
    earlier_row = product(loaded_at=utc_timestamp(day(0), 1))
    later_row = product(loaded_at=utc_timestamp(day(0), 9))
    stored_df = run_streaming_job(
        spark,
        tmp_path,
        streaming.history_ingest,
        [earlier_row],
        [later_row],
        [later_row, earlier_row],
    )
    assert ["FileScan" in plan for plan in stored_plans] == [False, False, True]
    assert_same_rows(stored_df, products_of(spark, [earlier_row, later_row]))


def test_ingest_preaggregates_skewed_duplicates_and_keeps_edge_case_rows(
    spark, tmp_path, rows_for_ten_tasks, stored_plans
):
    null_row = dict.fromkeys(PRODUCT_HISTORY.columns) | {
        "report_date": day(0),
        "loaded_at": utc_timestamp(day(0)),
    }
    edge_cases = [null_row, product(trusted_rpc=""), product(loaded_at=None)]
    stored_df = run_streaming_job(
        spark,
        tmp_path,
        streaming.history_ingest,
        [],
        edge_cases + [null_row] * 300,
        edge_cases[:2] + rows_for_ten_tasks,
    )
    assert "Aggregate" in stored_plans[0].partition("rangepartitioning")[2]
    assert_same_rows(stored_df, products_of(spark, edge_cases + rows_for_ten_tasks))


def test_availability_transitions_use_bounded_partitions(
    spark, folder_for_ten_tasks, plan_of
):
    plan = plan_of(QUERIES["availability_transitions"](spark, folder_for_ten_tasks))
    assert_first_shuffle_has_ten_partitions(plan)
    assert plan.count("Exchange") == 3


def test_availability_transitions_preaggregate_skewed_key_before_shuffle(
    spark, rows_for_ten_tasks, plan_of
):
    reloads = [
        product(
            trusted_rpc="7", availability="void", loaded_at=utc_timestamp(day(1), n)
        )
        for n in range(300)
    ]
    transitions = availability_transitions(
        products_of(spark, rows_for_ten_tasks + reloads)
    )
    assert (
        "partial_max(loaded_at"
        in plan_of(transitions).partition("rangepartitioning")[2]
    )
    assert collect_sorted_rows(transitions, "to_status", "n_moves") == [
        ("in stock", 149),
        ("void", 1),
    ]


def test_last_known_status_uses_bounded_partitions(
    spark, folder_for_ten_tasks, plan_of
):
    plan = plan_of(QUERIES["unknown_last_known_status"](spark, folder_for_ten_tasks))
    assert_first_shuffle_has_ten_partitions(plan)
    assert plan.count("Exchange") == 1


def test_availability_spells_use_bounded_partitions(
    spark, folder_for_ten_tasks, plan_of
):
    plan = plan_of(QUERIES["availability_spells"](spark, folder_for_ten_tasks))
    assert_first_shuffle_has_ten_partitions(plan)
    assert plan.count("Exchange") == 1


def test_search_deliveries_are_written_without_sorting(
    spark, awkward_folder, open_file_limits
):
    QUERIES["search_history_load"](spark, awkward_folder)
    assert open_file_limits == [MAX_OPEN_FILES] * 2


def test_compaction_clusters_by_date_in_bounded_partitions(
    spark, folder_for_ten_tasks, stored_plans
):
    compacted_df = compact(product_history(spark, folder_for_ten_tasks)).kept
    [plan] = stored_plans
    assert_first_shuffle_has_ten_partitions(plan)
    # Only the three boundaries between the four dates can fall inside a partition.
    assert (
        compacted_df.selectExpr("report_date", "spark_partition_id()")
        .distinct()
        .count()
        <= 10 + 3
    )


def test_latest_listings_merge_uses_bounded_partitions(
    spark, tmp_path, folder_for_ten_tasks, stored_plans
):
    LatestListings(spark, str(tmp_path / "out")).apply(
        product_history(spark, folder_for_ten_tasks)
    )
    [plan] = stored_plans
    assert_first_shuffle_has_ten_partitions(plan)


@pytest.mark.parametrize(
    "load",
    [load_product_history, lambda *args: quarantine_history(*args).history],
    ids=["all", "valid"],
)
def test_load_keeps_dates_per_task_below_writer_limit(
    spark, tmp_path, most_days_per_task, load
):
    rows = [product(day(-offset)) for offset in range(MAX_OPEN_FILES)] * 2
    source = ParquetSource(
        spark, write_tables(tmp_path / "in", {PRODUCT_HISTORY.name: rows})
    )
    stored_df = load(source, str(tmp_path / "out")).read()
    assert 0 < max(most_days_per_task) < MAX_OPEN_FILES
    assert_same_rows(stored_df, products_of(spark, rows))


def test_long_history_clustered_by_date_loads_without_shuffle(
    spark, tmp_path, stored_plans
):
    rows = [product(day(-offset)) for offset in range(MAX_OPEN_FILES)]
    for file_index, file_rows in enumerate((rows[:1], rows[1:])):
        write_file(
            tmp_path / f"{PRODUCT_HISTORY.name}.parquet" / f"{file_index}.parquet",
            PRODUCT_HISTORY,
            file_rows,
        )
    stored_df = load_product_history(
        ParquetSource(spark, str(tmp_path)), str(tmp_path / "out")
    ).read()
    [plan] = stored_plans
    assert "Exchange" not in plan
    assert_same_rows(stored_df, products_of(spark, rows))


def test_search_delivery_keeps_dates_per_task_below_writer_limit(
    spark, tmp_path, most_days_per_task
):
    hits_df = hits_of(
        spark, [hit(day(-offset)) for offset in range(MAX_OPEN_FILES)] * 2
    )
    stored_df = load_search_delivery(
        hits_df.coalesce(1), "backlog", str(tmp_path)
    ).read()
    assert 0 < max(most_days_per_task) < MAX_OPEN_FILES
    assert_same_rows(stored_df, hits_df)


@pytest.fixture
def mismatch_feed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_SLICE", 20, raising=False)
    return StreamHarness(
        spark,
        tmp_path,
        streaming.search_listing_mismatch,
        PRODUCT_HISTORY,
        SEARCH_HISTORY,
        n_buckets=2,
    )


def test_mismatch_job_merges_in_one_shuffle_sized_by_row_count(
    mismatch_feed, stored_plans, tmp_path
):
    product_rows = [
        product(day(-offset), trusted_rpc=f"{n}")
        for offset in range(4)
        for n in range(50)
    ]
    mismatch_feed(product_rows, [])
    # Only the seven boundaries between the eight table partitions can fall inside a task.
    assert len(list(tmp_path.glob("job/listing_days/**/*.parquet"))) <= 10 + 7
    mismatches = mismatch_feed(
        [], [hit(day(0), trusted_rpc=f"{n}") for n in range(1, 51)]
    )
    assert collect_sorted_rows(mismatches, "trusted_rpc", "problem") == [
        ("50", "not_listed")
    ]
    for plan, n_tasks in zip(stored_plans, (10, 5), strict=True):
        _, first_stage = re.split(r"\bExchange ", plan)
        assert re.match(rf".*, {n_tasks}\), REPARTITION_BY_NUM", first_stage)
        assert not re.search(r"Aggregate|Sort \[", first_stage)


def test_mismatch_job_preaggregates_skewed_key_before_shuffle(
    mismatch_feed, rows_for_ten_tasks, stored_plans
):
    mismatches = mismatch_feed(
        rows_for_ten_tasks, [hit(trusted_rpc="gone")] * 300 + [hit(trusted_rpc="7")]
    )
    [plan] = stored_plans
    assert "partial_sum(n_hits" in plan.partition("REPARTITION_BY_NUM")[2]
    assert collect_sorted_rows(mismatches, "trusted_rpc", "n_hits") == [("gone", 300)]


def test_mismatch_job_drops_null_keys_and_handles_empty_and_replayed_batches(
    mismatch_feed,
):
    assert mismatch_feed([], []).isEmpty()
    assert mismatch_feed(
        [product(region=None)], [hit(trusted_rpc=None), hit(customers_id=None)]
    ).isEmpty()
    product_rows = [
        product(trusted_rpc=code, availability=state)
        for code, state in (("", "void"), ("q", None))
    ]
    mismatch_feed.fail_after_storing(
        product_rows * 2, [hit(trusted_rpc=code) for code in ("", "", "q", "r")]
    )
    mismatches = collect_sorted_rows(
        mismatch_feed([], []), "trusted_rpc", "problem", "n_hits"
    )
    assert mismatches == [("", "void", 2), ("r", "not_listed", 1)]


@pytest.mark.parametrize(
    ("n_rows", "n_slices"), [(0, 1), (10**6, 5), (10**8, 200), (10**9, 5000)]
)
def test_slice_count_scales_with_row_count(n_rows, n_slices):
    assert frames._slice_count(n_rows) == n_slices
