"""End-to-end CLI tests, from argument parsing to output files."""

from __future__ import annotations

import pytest

from shelfcheck.cli import main
from shelfcheck.queries.checks import VOID_SPIKE_STORE_SQL
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import TODAY, YESTERDAY


@pytest.fixture
def run(spark, awkward_folder, tmp_path):
    def run_command(command):
        main(
            [
                *command.split(),
                "--source",
                awkward_folder,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        return tmp_path / "out"

    return run_command


def test_report_and_resume(run):
    run("report --run-date 2024-03-01 --regions uk")
    report_paths = run("resume --days 2024-02-29..2024-03-01 --regions UK").glob(
        "*/*.html"
    )
    assert sorted(path.name for path in report_paths) == [
        f"{run_date}_UK_exceptions.html" for run_date in (YESTERDAY, TODAY)
    ]


def test_backfill_with_threshold_override(spark, run):
    output_dir = run(
        "backfill --days 2024-02-29..2024-03-01 --threshold rating_min_move=99"
    )
    exceptions_df = spark.read.parquet(str(output_dir / "exceptions"))
    assert set(collect_sorted_rows(exceptions_df, "run_date")) == {
        (YESTERDAY,),
        (TODAY,),
    }
    assert ("rating_shift",) not in collect_sorted_rows(exceptions_df, "check_name")


@pytest.mark.parametrize(
    ("keep", "side_tables"),
    [("all", []), ("valid", ["quarantine"]), ("latest", ["superseded"])],
)
def test_load(run, keep, side_tables):
    partition_dirs = run(f"load --days 2024-03-01 --keep {keep}").glob(
        "*/report_date=*"
    )
    expected = {
        (table, "report_date=2024-03-01")
        for table in ("rpt_product_hist.parquet", *side_tables)
    }
    assert {(path.parent.name, path.name) for path in partition_dirs} == expected


def test_export(run):
    output_dir = run("export --days 2024-02-01..2024-02-29 --due-on 2024-03-01")
    assert list(output_dir.glob("search_2024-02-01_2024-02-29/*/*.csv.gz"))


def test_query(spark, run, awkward_folder):
    output_dir = run("query void_spike_store --run-date 2024-03-01")
    assert_same_rows(
        spark.read.parquet(str(output_dir)),
        run_sql(VOID_SPIKE_STORE_SQL, awkward_folder),
    )


@pytest.mark.parametrize(
    "command",
    [
        "query void_spike_store",
        "query catalog_counts --run-date 2024-03-01",
        "backfill --days 2024-03-01..2024-02-01",
        "report --threshold unheard_of=1",
        "export --days 2024-03-01",
    ],
)
def test_exits_on_invalid_arguments(run, command):
    with pytest.raises(SystemExit):
        run(command)
