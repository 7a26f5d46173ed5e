from __future__ import annotations

import random
from collections import Counter, defaultdict

from shelfcheck.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    value_counts,
    make_documents_df,
    final_plan,
    make_edge_case_rows,
    generate_text,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(rows, min_documents: int) -> Counter:
    docs_by_line = defaultdict(set)
    results = Counter()
    for doc_id, text, *_ in rows:
        for line in filter(bytes.strip, (text or "").encode().split(b"\n")):
            docs_by_line[line.strip().lower()].add(text if doc_id is None else doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(docs_by_line[line.encode().strip().lower()]) < min_documents
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def test_threshold_uses_document_frequency(spark):
    rows = [
        (1, "Menu\nown\nown\nown\n\nÉ"),
        (2, "\tMENU \r\n\né\nmenu"),
        (3, "menu"),
        (4, "\n\né"),
        (5, "\xa0menu"),
    ]
    assert value_counts(
        drop_common_lines(make_documents_df(spark, rows), 3), *RESULT_COLUMNS
    ) == Counter(
        [
            (1, "own\nown\nown\n\nÉ", 6, 1),
            (2, "\né", 4, 2),
            (3, "", 1, 1),
            (4, "\n\né", 3, 0),
            (5, "\xa0menu", 1, 0),
        ]
    )


def test_preserves_lines_shorter_than_min_chars(spark):
    docs = make_documents_df(spark, [(1, "}\nfooter"), (2, "footer\n}")])
    assert value_counts(drop_common_lines(docs, 2, min_chars=2), "text") == {("}",): 2}


def test_handles_edge_case_rows(odd_docs, either_size):
    cleaned = drop_common_lines(odd_docs.withColumn("n_lines", odd_docs.source), 2)
    assert value_counts(cleaned, *RESULT_COLUMNS) == brute_force_line_dedup(
        make_edge_case_rows(), 2
    )
    assert_extra_columns_preserved(cleaned)


def test_handles_skewed_line_frequency_and_long_document(spark, as_if_large):
    rng = random.Random(0)
    lines = [
        *(generate_text(seed, 3) for seed in range(100)),
        *["All rights reserved"] * 50,
    ]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=6))) for doc_id in range(250)]
    rows.append(
        (None, "\n".join(f"{number}\nall rights reserved" for number in range(30_000)))
    )
    assert value_counts(
        drop_common_lines(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_line_dedup(rows, 10)


def test_avoids_shuffle_when_line_positions_can_be_broadcast(spark, data_root):
    plan = final_plan(
        drop_common_lines(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    )
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_handles_empty_input(no_docs):
    assert drop_common_lines(no_docs).collect() == []
