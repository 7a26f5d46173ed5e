"""Test Parquet and database table reads and scratch directory selection."""

from __future__ import annotations

import re
import uuid
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit
from shelfcheck.operators.pages import parse_page_exceptions
from shelfcheck.schemas import ALL_TABLES, SCHEDULE
from shelfcheck.sources import ParquetSource, SchemaError, conform
from shelfcheck.workspace import scratch_folder
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import TODAY, make_df, product, products_of, write_tables


def test_conform_normalizes_only_case_and_trailing_spaces_in_code_columns(spark):
    product_df = products_of(
        spark, [product(region=" uk\t ", availability=" VOID  ", online_store="shop ")]
    )
    assert collect_sorted_rows(
        product_df, "region", "availability", "online_store"
    ) == [(" UK\t", " void", "shop ")]
    assert_same_rows(conform(product_df), product_df)
    schedule_df = make_df(
        spark, SCHEDULE, [{"frequency": "On Request ", "day": " mon-FRI or  sat "}]
    )
    assert collect_sorted_rows(schedule_df, "frequency", "day") == [
        ("on request", " Mon-fri Or  Sat")
    ]


@pytest.mark.parametrize("table", ALL_TABLES, ids=lambda table: table.name)
def test_read_raises_schema_error_for_missing_or_mistyped_columns(
    spark, tmp_path, table
):
    missing_col = table.columns[0]
    mistyped_col = table.columns[-1]
    invalid_df = (
        make_df(spark, table, []).drop(missing_col).withColumn(mistyped_col, lit(0.5))
    )
    invalid_df.write.parquet(f"{tmp_path}/{table.name}.parquet")
    with pytest.raises(
        SchemaError,
        match=f"column {missing_col} is missing; column {mistyped_col} is double",
    ):
        ParquetSource(spark, str(tmp_path)).read(table)


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert scratch_folder(spark, "label").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "label")
