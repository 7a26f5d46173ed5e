from __future__ import annotations

import pytest

from tests.llm import corpus


@pytest.fixture
def odd_docs(spark):
    return corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    )


@pytest.fixture
def no_docs(spark):
    return corpus.make_documents_df(spark, [])


@pytest.fixture(params=["small", "as if large"])
def either_size(request):
    """Run a test with and without broadcast joins."""
    if request.param != "small":
        request.getfixturevalue("as_if_large")
