from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shelfcheck.llm import exact_dedup, golomb
from shelfcheck.llm.exact_dedup import (
    FingerprintExchange,
    drop_duplicates,
    find_duplicates,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    value_counts,
    make_documents_df,
    final_plan,
    make_edge_case_rows,
    generate_text,
)


def brute_force_exact_dedup(rows) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text, *_ in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalised, members in groups.items():
        for rank, (*_, doc_id) in enumerate(sorted(members)):
            expected[
                doc_id,
                min(members)[-1],
                len(members),
                rank == 0,
                hashlib.sha256(normalised).hexdigest(),
            ] += 1
    return expected


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 20)).map(sorted))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10**8, 10_000))
    assert 8 * len(golomb.encode(values)) / 10_000 < math.log2(10**8 / 10_000) + 1.6


def test_exchange_flags_only_duplicate_fingerprints(spark, either_size):
    values = np.random.default_rng(0).integers(0, 700, 300).tolist()
    fingerprints = spark.createDataFrame(
        list(enumerate(values)), "id long, fingerprint long"
    )
    flagged_ids = FingerprintExchange(n_owners=7, range_size=100).repeated_ids(
        fingerprints
    )
    assert value_counts(flagged_ids, "id") == Counter(
        (n,) for n, value in enumerate(values) if values.count(value) > 1
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = make_documents_df(
        spark,
        [(1, "ab"), (3, "a b"), (2, "a\nb"), (None, "a\tb"), (4, "a\xa0b"), (5, "AB")],
    )
    assert value_counts(
        find_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        [
            (1, 2, 4, False),
            (2, 2, 4, True),
            (3, 2, 4, False),
            (None, 2, 4, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ]
    )


def test_edge_case_rows_match_brute_force(odd_docs, either_size):
    assert value_counts(find_duplicates(odd_docs), "*") == brute_force_exact_dedup(
        make_edge_case_rows()
    )


def test_handles_fingerprint_collisions_and_large_duplicate_group(spark):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else 0)) for doc_id in range(600)
    ]
    assert value_counts(
        find_duplicates(make_documents_df(spark, rows), false_suspect_rate=1.0), "*"
    ) == brute_force_exact_dedup(rows)


def test_selects_candidates_without_shuffling_corpus_bucketed_by_id(
    spark, tmp_path, monkeypatch, as_if_large
):
    rows = [(doc_id, generate_text(max(doc_id, 2))) for doc_id in range(50)]
    candidate_dfs = []
    original_verify = exact_dedup._verify
    monkeypatch.setattr(
        exact_dedup,
        "_verify",
        lambda texts, rule: candidate_dfs.append(texts) or original_verify(texts, rule),
    )
    make_documents_df(spark, rows).write.bucketBy(4, "doc_id").saveAsTable(
        "bucketed_corpus", path=str(tmp_path / "corpus")
    )
    assert value_counts(
        find_duplicates(spark.table("bucketed_corpus")), "*"
    ) == brute_force_exact_dedup(rows)
    assert value_counts(candidate_dfs[0], "id") == Counter([(0,), (1,), (2,)])
    assert final_plan(candidate_dfs[0]).count("Exchange hashpartitioning") == 1


def test_drop_duplicates_keeps_one_full_row_per_group(odd_docs):
    deduplicated_df = drop_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert value_counts(deduplicated_df, "doc_id") == Counter(
        (doc_id,)
        for doc_id, _, _, is_kept, _ in brute_force_exact_dedup(make_edge_case_rows())
        if is_kept
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(no_docs):
    assert find_duplicates(no_docs).collect() == []
