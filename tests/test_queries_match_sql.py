"""Test that each built-in query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import inspect

import pytest

from shelfcheck import queries
from tests.compare import assert_same_rows, run_sql

QUERIES = queries.by_name()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
WITH_LOOKUPS_OR_FILES = [
    name
    for name in STATEMENTS
    if inspect.getmodule(QUERIES[name])
    in (queries.drilldown, queries.integrity, queries.loads, queries.reports)
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, folder, name):
    assert_same_rows(QUERIES[name](spark, folder), run_sql(STATEMENTS[name], folder))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", WITH_LOOKUPS_OR_FILES)
def test_query_matches_reference_sql_on_large_data_code_paths(
    spark, awkward_folder, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_folder), run_sql(STATEMENTS[name], awkward_folder)
    )


def test_every_reference_query_returns_rows_on_edge_case_tables(awkward_folder):
    assert [
        name
        for name, statement in STATEMENTS.items()
        if not run_sql(statement, awkward_folder)
    ] == []
