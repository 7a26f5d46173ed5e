"""Tests for per-customer CSV exports, verified with the standard library's gzip and csv modules."""

from __future__ import annotations

import csv
import gzip
import itertools
from pathlib import Path

import pytest

from shelfcheck.dates import DateRange
from shelfcheck.plans.export import export_search_history
from shelfcheck.schemas import SEARCH_HISTORY
from shelfcheck.sources import ParquetSource
from shelfcheck.sources.customer_csv import read_customer_csv, write_customer_csv
from shelfcheck.sources.folders import Folder
from tests.compare import assert_same_rows
from tests.made_up import EDGE_CASE_TEXTS, TODAY, YESTERDAY, hit, hits_of, write_tables


def read_exported_rows(export_dir):
    """Return the exported rows by customer, asserting that each has one file with the expected header."""
    rows_by_customer = {}
    for path in Path(export_dir).glob("customer=*/*.csv.gz"):
        with gzip.open(path, "rt", encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        customer_id = path.parent.name.removeprefix("customer=")
        assert header == SEARCH_HISTORY.columns and customer_id not in rows_by_customer
        rows_by_customer[customer_id] = [
            dict(zip(header, row, strict=True)) for row in rows
        ]
    return rows_by_customer


@pytest.mark.usefixtures("as_if_large")
def test_writes_one_file_per_customer_and_preserves_text(spark, tmp_path):
    terms = [*EDGE_CASE_TEXTS, None] * 2
    hits_df = hits_of(
        spark,
        [
            *(hit(search_term=term) for term in terms),
            hit(customers_id=-(1 << 40), score=-1),
        ],
    )
    write_customer_csv(hits_df, str(tmp_path / "export"))

    rows_by_customer = read_exported_rows(tmp_path / "export")
    assert {
        customer_id: {row["customers_id"] for row in rows}
        for customer_id, rows in rows_by_customer.items()
    } == {
        "1": {"1"},
        "-1099511627776": {"-1099511627776"},
    }
    assert sorted(row["search_term"] for row in rows_by_customer["1"]) == sorted(
        term or "" for term in terms
    )
    assert {row["loaded_at"] for row in rows_by_customer["1"]} == {
        "2024-03-01 02:00:00.000000"
    }
    round_trip_df = read_customer_csv(
        spark, str(tmp_path / "export"), SEARCH_HISTORY.schema
    )
    assert_same_rows(round_trip_df, hits_df.replace("", None))


def test_special_character_combinations_round_trip(spark, tmp_path):
    terms = [
        "".join(chars)
        for length in range(1, 5)
        for chars in itertools.product('a ,"\\\n\r\x00', repeat=length)
    ]
    hits_df = hits_of(spark, [hit(search_term=term) for term in terms])
    write_customer_csv(hits_df, str(tmp_path))
    assert sorted(
        row["search_term"] for row in read_exported_rows(tmp_path)["1"]
    ) == sorted(terms)
    assert_same_rows(
        read_customer_csv(spark, str(tmp_path), SEARCH_HISTORY.schema), hits_df
    )


def test_interrupted_export_is_not_marked_complete(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    hits_df = hits_of(spark, [hit(customers_id=2), *[hit()] * 20])
    write_customer_csv(hits_df.limit(1), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", raise_interrupted)
        write_customer_csv(hits_df, str(tmp_path))
    assert not (tmp_path / "_SUCCESS").exists()
    with pytest.raises(FileNotFoundError):
        read_customer_csv(spark, str(tmp_path), SEARCH_HISTORY.schema)
    write_customer_csv(hits_df, str(tmp_path))
    assert_same_rows(
        read_customer_csv(spark, str(tmp_path), SEARCH_HISTORY.schema), hits_df
    )


def test_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_customer_csv(hits_of(spark, [hit()]), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_rerun_overwrites_only_its_own_date_range(spark, tmp_path, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    rows = [
        hit(report_date, customers_id=customer_id, market="uk ")
        for report_date in (YESTERDAY, TODAY)
        for customer_id in (1, 2)
    ]
    source = ParquetSource(
        spark, write_tables(tmp_path / "in", {SEARCH_HISTORY.name: rows})
    )

    def run_export(customer_ids, report_date):
        return export_search_history(
            source, customer_ids, DateRange.of(report_date), str(tmp_path / "out")
        )

    yesterday_dir = run_export([1, 2], YESTERDAY)
    run_export([1, 2], TODAY)
    [[row]] = read_exported_rows(run_export([2], TODAY)).values()
    assert (row["customers_id"], row["report_date"], row["market"]) == (
        "2",
        "2024-03-01",
        "uk ",
    )
    assert set(read_exported_rows(yesterday_dir)) == {"1", "2"}
