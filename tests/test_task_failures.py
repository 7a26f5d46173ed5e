"""Test jobs whose tasks fail once and are retried, simulating executor loss."""

from __future__ import annotations

import gzip

from pyspark import TaskContext

from shelfcheck.plans.incremental import DailyMetrics, LatestListings
from shelfcheck.plans.loads import load_search_delivery
from shelfcheck.queries import loads
from shelfcheck.queries.inputs import histories
from shelfcheck.sources.files import write_files
from shelfcheck.sources.folders import Folder
from tests.compare import assert_same_rows, run_sql


def fail_first_attempt(task_fn):
    """Wrap a task function so that its first attempt fails after yielding all of its output."""

    def wrapper(batches):
        yield from task_fn(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return wrapper


def test_task_retry_does_not_duplicate_rows_in_stored_tables(
    spark, awkward_folder, tmp_path
):
    product_df, search_df = (
        df.mapInArrow(fail_first_attempt(iter), df.schema)
        for df in histories(spark, awkward_folder)
    )
    metrics = DailyMetrics(spark, str(tmp_path))
    listings = LatestListings(spark, str(tmp_path))
    metrics.apply(product_df, "all")
    listings.apply(product_df)
    search_table = load_search_delivery(search_df, "all", str(tmp_path))
    assert_same_rows(
        metrics.read(), run_sql(loads.DAILY_METRICS_INCREMENTAL_SQL, awkward_folder)
    )
    assert_same_rows(
        listings.read(), run_sql(loads.LISTING_LATEST_UPSERT_SQL, awkward_folder)
    )
    assert_same_rows(
        search_table.read(), run_sql(loads.SEARCH_HISTORY_LOAD_SQL, awkward_folder)
    )


def test_output_files_are_complete_and_ordered_after_task_retry(
    spark, tmp_path, monkeypatch, as_if_large
):
    lines_df = spark.range(300).selectExpr(
        "if(id < 290, 'large.gz', 'small.gz') AS file", "id", "string(id) AS line"
    )
    map_in_arrow = type(lines_df).mapInArrow
    monkeypatch.setattr(
        type(lines_df),
        "mapInArrow",
        lambda df, task_fn, schema: map_in_arrow(
            df, fail_first_attempt(task_fn), schema
        ),
    )
    write_files(lines_df, ["id"], Folder(spark, str(tmp_path)), compress=True)
    ids_by_file = {
        path.name: list(map(int, gzip.decompress(path.read_bytes()).split()))
        for path in tmp_path.glob("*.gz")
    }
    assert ids_by_file == {
        "large.gz": list(range(290)),
        "small.gz": list(range(290, 300)),
    }
