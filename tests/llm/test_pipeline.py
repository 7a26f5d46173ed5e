from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpus import (
    value_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_quality import example, make_labels_df

LABELLED_DOC_IDS = range(1000, 1120)
FOOTER = generate_text(77, 6)


def make_corpus_rows() -> list[tuple]:
    """Build synthetic prose and spam with a shared footer, plus an article with an exact and a near duplicate."""
    article = generate_text(78, 2000)
    return [
        *[
            (doc_id, f"{text}\n{FOOTER}", f"source {doc_id % 3}")
            for doc_id, text in map(example, LABELLED_DOC_IDS)
        ],
        *[
            (2000, article, "source 0"),
            (2001, article, "source 1"),
            (2002, f"{article} la", "source 1"),
        ],
    ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, make_corpus_rows()).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    make_labels_df(spark, LABELLED_DOC_IDS).write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


def test_removes_spam_footers_and_duplicates_before_tokenization(spark, tables):
    result = corpus_pipeline.run(spark, tables)
    copies = Counter(row.doc_id for row in result.collect())
    assert 2000 in copies and copies.keys() <= {
        2000,
        *(doc_id for doc_id in LABELLED_DOC_IDS if doc_id % 4),
    }
    assert 1 < max(copies.values()) <= 3
    suffixes = {
        "".join(text.replace("</w>", "").split())[-25:]
        for (text,) in value_counts(result, "decoded")
    }
    assert len(suffixes) == len(copies)


def test_resumes_from_failed_stage(spark, tables, tmp_path, monkeypatch):
    started_stages = []

    def run_filters(input_dir: str, *conditions: str) -> list[int]:
        def make_filter_stage(condition: str):
            def stage(_spark, docs, _input_dir):
                started_stages.append(condition)
                return docs.filter(condition)

            return stage

        started_stages.clear()
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            list(zip(("first", "second"), map(make_filter_stage, conditions))),
        )
        result = spark.read.parquet(
            corpus_pipeline.run_pipeline_stages(spark, input_dir, f"{tmp_path}/work")
        )
        return sorted(row.doc_id for row in result.select("doc_id").collect())

    is_high_id = "doc_id >= 2000"
    is_even_id = "doc_id % 2 = 0"
    with pytest.raises(PySparkException, match="stopped by the test"):
        run_filters(
            tables,
            is_high_id,
            "assert_true(doc_id < 2002, 'stopped by the test') IS NULL",
        )
    assert run_filters(tables, is_high_id, is_even_id) == [
        2000,
        2002,
    ] and started_stages == [is_even_id]
    assert (
        run_filters(tables, is_high_id, is_even_id) == [2000, 2002]
        and started_stages == []
    )

    make_documents_df(spark, []).write.parquet(f"{tmp_path}/other/documents.parquet")
    assert run_filters(
        f"{tmp_path}/other", is_high_id, is_even_id
    ) == [] and started_stages == [is_high_id, is_even_id]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tables, odd_docs, no_docs, name, stage
):
    docs = odd_docs.selectExpr("*", "0L AS n_chars", "0 AS score", "0 AS size")
    result = stage(spark, docs, tables)
    if stage is corpus_pipeline.encode:
        assert value_counts(result, "doc_id") == value_counts(docs, "doc_id")
    else:
        assert result.dtypes == docs.dtypes
        row_counts = value_counts(result, "doc_id", "text", "source", "score", "size")
        assert row_counts and row_counts.keys() <= {
            (*row, 0, 0) for row in make_edge_case_rows()
        }
    assert stage(spark, no_docs, tables).collect() == []


def test_recomputes_n_chars_after_line_removal(spark, tables):
    docs = make_documents_df(spark, make_corpus_rows()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    rows = corpus_pipeline.remove_common_lines(spark, docs, tables).collect()
    assert all(row.n_chars == len(row.text) and FOOTER not in row.text for row in rows)
