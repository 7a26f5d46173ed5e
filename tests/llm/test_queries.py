"""Test the predefined corpus queries against the sample tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcheck.llm import queries
from tests.compare import assert_same_rows
from tests.llm.corpus import value_counts
from tests.llm.test_simhash import brute_force_roots, reference_simhash


@pytest.fixture(scope="module")
def database(sample_folder):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet'"
            )
        yield connection


@pytest.fixture(scope="module")
def texts(database) -> dict[int, str]:
    return dict(
        database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.common_lines_removed, queries.COMMON_LINES_REMOVED_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_folder, database, query, statement):
    assert_same_rows(
        query(spark, sample_folder), database.sql(statement).to_arrow_table()
    )


def test_shards_cover_all_documents_and_rebalance_only_to_new_shard(
    spark, sample_folder, texts
):
    rows = queries.document_shards(spark, sample_folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


def test_quality_model_is_accurate_on_held_out_documents(
    spark, sample_folder, database
):
    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = queries.quality_scores(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95


def test_bpe_digests_match_reference_tokenizer(spark, sample_folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    expected = Counter()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1
    assert value_counts(queries.bpe_round_trip(spark, sample_folder), "*") == expected


def test_token_counts_match_reference_tokenizer(spark, sample_folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    token_counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = Counter(
        (doc_id, len(texts[doc_id].encode()), n, n > 512)
        for doc_id, n in token_counts.items()
    )
    assert (
        value_counts(queries.document_token_counts(spark, sample_folder), "*")
        == expected
    )


def test_source_mix_meets_all_targets(spark, sample_folder):
    mix = queries.source_mix(spark, sample_folder).toPandas()
    sources = mix.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.02)
    assert (mix.taken <= 3 * mix["size"]).all()


def test_near_duplicates_match_brute_force(spark, sample_folder, texts):
    fingerprints = {
        doc_id: reference_simhash(text, 4) for doc_id, text in texts.items()
    }
    roots = brute_force_roots(set(fingerprints.values()), 4)
    min_id_by_root = {
        roots[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    assert value_counts(
        queries.near_duplicates(spark, sample_folder),
        "doc_id",
        "fingerprint",
        "component_id",
    ) == Counter(
        (doc_id, f"{fp % 2**64:016x}", min_id_by_root[roots[fp]])
        for doc_id, fp in fingerprints.items()
    )
