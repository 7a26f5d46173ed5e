from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from shelfcheck.llm.hamming import (
    choose_block_size,
    hamming_components,
    find_near_pairs,
    plan_segments,
)
from shelfcheck.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    value_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    generate_edge_case_texts,
    with_conflicting_columns,
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text: str, n_words: int) -> int:
    words = text.encode().lower().split()
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + n_words]), 42)
        for start in starts
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def brute_force_roots(values, max_distance: int) -> dict[int, int]:
    roots = {}
    for root in sorted(values):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for value in queue:
            neighbours = [
                v
                for v in values
                if v not in roots and ((v ^ value) % 2**64).bit_count() <= max_distance
            ]
            roots.update(dict.fromkeys(neighbours, root))
            queue += neighbours
    return roots


def make_near_duplicates() -> list[tuple]:
    return [
        (
            100 + number,
            f"{generate_text(50, 800)} {generate_text(number, number % 9)}",
            None,
        )
        for number in range(40)
    ]


@pytest.mark.parametrize("n_words", [1, 4])
def test_simhash_matches_reference(n_words):
    for text in [
        "",
        " \n",
        "Two Words",
        "a b c d",
        "a b c d e",
        generate_text(1, 50_000),
        *generate_edge_case_texts(100),
    ]:
        assert simhash(text.encode(), n_words) == reference_simhash(text, n_words)


@pytest.mark.parametrize(
    ("max_distance", "n_segments"), [(0, 3), (3, 4), (4, 2), (4, 3), (4, 7), (7, 3)]
)
def test_segment_flip_masks_cover_differences_at_max_distance(max_distance, n_segments):
    rng = random.Random(0)
    segments = plan_segments(max_distance, n_segments)
    for _ in range(3000):
        xor_mask = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(
            xor_mask >> shift & (1 << width) - 1 in flip_masks
            for shift, width, flip_masks in segments
        )


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**9, 3 * 10**10])
def test_average_bucket_fits_in_one_block(n_fingerprints):
    segments = plan_segments(4, 3)
    max_mean_size = max(n_fingerprints / 2**segment.width for segment in segments)
    assert (
        1.5 * max_mean_size
        < choose_block_size(n_fingerprints, segments)
        <= choose_block_size(10**15, segments)
        == 2**15
    )


def test_chunked_block_comparison_finds_each_pair_once():
    left = np.arange(-450, 450)
    right = np.arange(-100, 900)
    chunks = list(find_near_pairs(left, right, 2))
    expected = [
        (a, b)
        for a in left.tolist()
        for b in right.tolist()
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    assert len(chunks) > 1 and list(zip(*np.hstack(chunks).tolist())) == expected


def test_components_match_brute_force_for_chains_and_skewed_buckets(spark, either_size):
    rng = random.Random(1)

    def flip_bits(value: int, n_bits: int) -> int:
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
        )

    chain = [0]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], rng.choice([3, 4, 4, 4, 4, 4, 5])))
    values = {
        *chain,
        *(flip_bits(-1, rng.randint(1, 7)) for _ in range(200)),
        *(flip_bits(0, 32) for _ in range(50)),
    }
    roots = brute_force_roots(values, 4)
    sizes = Counter(roots.values())
    components = hamming_components(
        spark.createDataFrame([(v,) for v in values], "fingerprint long"),
        4,
        block_size=20,
    )
    assert sorted(map(tuple, components.collect())) == sorted(
        pair for pair in roots.items() if sizes[pair[1]] > 1
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    fingerprints = [simhash((text or "").encode(), 4) for _, text, _ in rows]
    roots = brute_force_roots(set(fingerprints), 4)
    groups = {
        root: [row[0] for row, fp in zip(rows, fingerprints) if roots[fp] == root]
        for root in roots.values()
    }
    min_id_by_root = {
        root: min((n for n in ids if n is not None), default=None)
        for root, ids in groups.items()
    }
    assert max(map(len, groups.values())) > 20

    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert value_counts(near_duplicate_groups(docs), "*") == Counter(
        (row[0], fp, min_id_by_root[roots[fp]], len(groups[roots[fp]]))
        for row, fp in zip(rows, fingerprints)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert value_counts(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in min_id_by_root.values()
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
