"""Cluster 64-bit fingerprints by Hamming distance using multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments and bucketed by each segment's value. Two that differ in few bits
must nearly match in some segment, so each bucket probes the buckets within a small Hamming ball of
its own value, and candidate pairs are verified on their full distance. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    collect_list,
    expr,
    posexplode,
    shiftright,
)

from shelfcheck.llm.tasks import Batches, map_batches
from shelfcheck.operators.identity import connected_components
from shelfcheck.operators.joins import Lookup
from shelfcheck.workspace import checkpoint

# Block pairs needing at most this many comparisons are prefiltered in the join. Most produce no edges.
_PREFILTER_COMPARISONS = 256

# A task reduces its buffered edges to a spanning forest whenever it has this many.
_MAX_BUFFERED_EDGES = 1 << 20

_MIN_BLOCK, _MAX_BLOCK = 512, 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 18


class Segment(NamedTuple):
    """A bit range of a fingerprint, and the XOR masks that enumerate the Hamming ball around its value."""

    shift: int
    width: int
    flips: list[int]


def plan_segments(max_distance: int, n_segments: int) -> list[Segment]:
    """Return segments with the smallest search radii that still cover every pair within `max_distance` bits."""
    if not (0 <= max_distance < 64 and 2 <= n_segments <= 64):
        raise ValueError(
            "max_distance must be from 0 to 63, and n_segments from 2 to 64"
        )
    segments = []
    for index, (start, end) in enumerate(
        pairwise(-(-64 * i // n_segments) for i in range(n_segments + 1))
    ):
        radius = (max_distance - index) // n_segments
        bits = [1 << position for position in range(end - start)]
        if radius >= 0:
            masks = [
                sum(subset)
                for count in range(radius + 1)
                for subset in combinations(bits, count)
            ]
            segments.append(Segment(start, end - start, masks))
    return segments


def choose_block_size(n_fingerprints: int, segments: list[Segment]) -> int:
    """Return twice the mean bucket size, clamped to the block size limits.

    A block is replicated to every block of the buckets that it probes. At this size, only buckets
    skewed by near-duplicates are split, and replication stays proportional to the corpus size.
    """
    mean_bucket_size = n_fingerprints >> min(segment.width for segment in segments)
    return min(max(2 * mean_bucket_size, _MIN_BLOCK), _MAX_BLOCK)


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int = 3,
    block_size: int | None = None,
) -> DataFrame:
    """Return each distinct `fingerprint` that has a neighbour, with `root`, the minimum of its connected component.

    A bucket with more than `block_size` entries is split into blocks, and each block pair is compared
    independently. Tasks emit a spanning forest of their edges, never all pairs in a component.
    `block_size` defaults to the result of `choose_block_size` and only affects how work is partitioned.
    """
    segments = plan_segments(max_distance, n_segments)
    block_size = block_size or choose_block_size(fingerprints.count(), segments)
    values = (
        shiftright("fingerprint", segment.shift).bitwiseAND((1 << segment.width) - 1)
        for segment in segments
    )
    entries = fingerprints.select(
        "fingerprint", posexplode(array(*values)).alias("segment", "value")
    )

    bucket_keys = ["segment", "value"]
    block_counts = entries.groupBy(*bucket_keys).agg(
        ceil(F.count("*") / block_size).alias("n_blocks")
    )
    skewed_buckets = Lookup(
        block_counts.filter("n_blocks > 1"), bucket_keys, weight="n_blocks"
    )
    blocks = checkpoint(
        skewed_buckets.join(entries, "left")
        .groupBy(
            *bucket_keys,
            expr("pmod(xxhash64(fingerprint), coalesce(n_blocks, 1))").alias("block"),
        )
        .agg(collect_list("fingerprint").alias("stored"))
    )

    # Probe only equal or lower values and blocks, so that each block pair is compared once.
    masks_sql = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in segment.flips)})"
        for segment in segments
    )
    probes = (
        blocks.selectExpr("*", f"explode(array({masks_sql})[segment]) AS flip")
        .filter("value ^ flip <= value")
        .selectExpr(
            "segment",
            "value ^ flip AS value",
            "if(flip = 0, block, NULL) AS own_block",
            "stored AS probing",
        )
    )
    block_probes = skewed_buckets.join(probes, "left").selectExpr(
        *bucket_keys,
        "explode(sequence(0L, coalesce(own_block, n_blocks - 1, 0))) AS block",
        "probing",
    )
    candidates = block_probes.join(blocks, [*bucket_keys, "block"]).filter(
        f"""bigint(size(probing)) * size(stored) > {_PREFILTER_COMPARISONS}
            OR exists(probing, a -> exists(stored, b -> bit_count(a ^ b) BETWEEN 1 AND {max_distance}))"""
    )
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    components = connected_components(
        map_batches(
            candidates.select("probing", "stored"), verify, "high long, low long"
        )
    )
    return components.union(
        components.selectExpr("low AS high", "low").distinct()
    ).toDF("fingerprint", "root")


def build_star_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to a (node, root) column per non-root node. A root is its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def find_near_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs from two blocks within `max_distance` as 2 x n arrays, comparing in chunks to bound memory."""
    chunk_size = max(_COMPARISON_BATCH_SIZE // len(right), 1)
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        is_near = (
            np.bitwise_count((chunk[:, None] ^ right).view(np.uint64)) <= max_distance
        )
        rows, columns = np.divmod(np.flatnonzero(is_near), len(right))
        yield np.stack([chunk[rows], right[columns]])


def _verify_candidate_pairs(batches: Batches, max_distance: int) -> Batches:
    edge_buffer, buffer_size = [], 0

    def build_forest_batch() -> pa.RecordBatch:
        return pa.record_batch(
            list(build_star_forest(np.hstack(edge_buffer))), ["high", "low"]
        )

    for batch in batches:
        for probe_block, stored_block in zip(batch["probing"], batch["stored"]):
            for edges in find_near_pairs(
                probe_block.values.to_numpy(),
                stored_block.values.to_numpy(),
                max_distance,
            ):
                edge_buffer.append(edges)
                buffer_size += edges.shape[1] + 16
                if buffer_size >= _MAX_BUFFERED_EDGES:
                    yield build_forest_batch()
                    edge_buffer, buffer_size = [], 0
    if edge_buffer:
        yield build_forest_batch()
