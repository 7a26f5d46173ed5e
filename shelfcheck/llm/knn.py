"""Exact top-k inner product search by a Voronoi join (Lu et al., "Efficient Processing of kNN Joins", 2012).

1. Assign every vector to the cell of its nearest pivot, and compute summary statistics per cell.
2. Group nearby query cells. The statistics give each cell a lower bound on the scores of its
   queries' top k matches.
3. Replicate each vector only to the groups in which it could reach that bound.
4. Split groups into tiles of bounded size, score each by matrix multiplication, and merge the per-tile top k.

Pruning in step 3 depends on the data: it saves most on well-separated clusters and nothing on uniform noise.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcheck.llm.tasks import Batches, map_batches, map_groups
from shelfcheck.llm.voronoi import (
    CellSummaries,
    QueryGroups,
    CellRepresentatives,
    choose_pivots,
    to_polar,
)
from shelfcheck.session import shuffle_partitions
from shelfcheck.workspace import checkpoint

# Approximate limit on the elements in one side of a tile, a block of scores or the pivot sample.
_MATRIX_VALUES = 1 << 22

_MAX_WITNESSES = 1 << 17
_SAMPLE_PER_PIVOT = 8
_MIN_SLICE_ROWS = 1024
_ROUTED_AT_ONCE = 1024


def quantise(vector: Column | str, scale: float) -> Column:
    """Map each component x to the integer floor(scale * x), or to null if it is null, non-finite or too large."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantise_component)


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    max_pivots: int = 1024,
    min_groups: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """For each row matching `is_query`, find the top `k` other rows by inner product of their integer vectors.

    Returns `query_id`, a 1-based `rank`, the match's id and its `score`. Ties are broken by smallest
    id, nulls last. Duplicate rows are separate queries and can match each other. Shorter vectors
    are zero-padded. A vector is excluded if it is null, contains a null, or has a norm of 3e9 or
    more, since its scores could overflow 64 bits.

    Pivots are fitted to a sample of eight rows per pivot. `max_pivots` and `min_groups` only
    affect how the work is partitioned: the result is exact.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = vectors.select(
        col(id_col).alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
        coalesce(is_query, lit(False)).alias("is_query"),
        monotonically_increasing_id().alias("row"),
    )
    rows = checkpoint(
        rows.filter("aggregate(vector, 0D, (total, x) -> total + double(x) * x) < 9e18")
    )
    [(n_rows, n_queries, n_dims, max_abs)] = rows.selectExpr(
        "count(*)",
        "count_if(is_query)",
        "greatest(max(size(vector)), 1)",
        "greatest(max(array_max(vector)), -min(array_min(vector)), 0)",
    ).collect()

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"query_row long, query_id {id_type}, id {id_type}, score long"
    if n_queries:
        element_type = next(
            name
            for name, bits in (("byte", 7), ("short", 15), ("long", 63))
            if max_abs < 1 << bits
        )
        rows = rows.withColumn("vector", col("vector").cast(f"array<{element_type}>"))
        n_pivots = max(
            min(max_pivots, math.isqrt(n_rows), _MAX_WITNESSES // (k + 1)), 1
        )
        tiles = _tiles(
            rows,
            _sample_pivots(rows, n_pivots, n_dims),
            k,
            math.ceil(n_queries / min_groups),
        )
        matches = map_groups(
            tiles,
            ["group", "part", "slice"],
            lambda tile: _compute_tile_top_k(tile, k, n_dims),
            schema,
        )
    else:
        matches = rows.sparkSession.createDataFrame([], schema)

    score_window = Window.partitionBy("query_row").orderBy(
        desc("score"), asc_nulls_last("id")
    )
    ranked = matches.withColumn("rank", row_number().over(score_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", col("id").alias(id_col), "score")


def _sample_pivots(rows: DataFrame, n_pivots: int, n_dims: int) -> np.ndarray:
    sample_size = max(min(n_pivots * _SAMPLE_PER_PIVOT, _MATRIX_VALUES // n_dims), 1)
    # Sample row ids first, so that no single task collects the top vectors of every partition.
    sampled_ids = rows.select("row").orderBy(xxhash64("row")).limit(sample_size)
    sample = (
        rows.join(broadcast(sampled_ids), "row")
        .select(xxhash64("row").alias("draw"), "vector")
        .toArrow()
    )
    return choose_pivots(_to_matrix(sample.sort_by("draw")["vector"], n_dims), n_pivots)


def _tiles(rows: DataFrame, pivots: np.ndarray, k: int, group_size: int) -> DataFrame:
    """Assign queries and their candidates to tiles, keyed by `group`, query `part` and candidate `slice`."""
    spark = rows.sparkSession
    assign = partial(_assign_cells, pivots=spark.sparkContext.broadcast(pivots))
    assignments = checkpoint(
        map_batches(
            rows,
            assign,
            _extend_schema(rows.schema, "cell long, angle double, length double"),
        )
    )
    summaries, representatives = _summarise_cells(assignments, len(pivots), k)

    tile_rows = max(_MATRIX_VALUES // max(pivots.shape[1], 64), 1)
    groups = QueryGroups.plan(
        pivots, summaries, representatives, k, min(group_size, tile_rows)
    )
    max_candidates = groups.most_rows_needed(pivots, summaries)
    slice_rows = min(
        max(max_candidates.sum() / shuffle_partitions(spark), _MIN_SLICE_ROWS),
        tile_rows,
    )
    n_queries = np.add.reduceat(summaries.n_queries[groups.cells], groups.group_starts)
    layout = {
        "group": np.arange(len(max_candidates)),
        "cells": np.split(groups.cells, groups.group_starts[1:]),
        "n_parts": np.ceil(n_queries / tile_rows).astype(np.int32),
        "n_slices": np.ceil(np.maximum(max_candidates, 1) / slice_rows).astype(
            np.int32
        ),
    }
    # Small enough to broadcast: there are no more groups or cells than pivots.
    layout = broadcast(spark.createDataFrame(pa.table(layout)))

    shared_cols = ("group", "row", "id", "vector", "is_query")
    queries = (
        assignments.filter("is_query")
        .join(layout.withColumn("cell", explode("cells")), "cell")
        .selectExpr(
            *shared_cols,
            "pmod(hash(row), n_parts) AS part",
            "explode(sequence(0, n_slices - 1)) AS slice",
        )
    )
    route = partial(_route_to_query_groups, groups=spark.sparkContext.broadcast(groups))
    candidates = (
        map_batches(rows, route, _extend_schema(rows.schema, "groups array<long>"))
        .withColumns({"group": explode("groups"), "is_query": lit(False)})
        .join(layout, "group")
        .selectExpr(
            *shared_cols,
            "explode(sequence(0, n_parts - 1)) AS part",
            "pmod(hash(row), n_slices) AS slice",
        )
    )
    return queries.unionByName(candidates)


def _summarise_cells(
    assignments: DataFrame, n_cells: int, k: int
) -> tuple[CellSummaries, CellRepresentatives]:
    query_agg_exprs = ("count_if(is_query)", "max(if(is_query, angle, 0))")
    agg_exprs = (
        "count(*)",
        "max(angle)",
        *query_agg_exprs,
        "min(length)",
        "max(length)",
    )
    cell_stats = np.zeros((n_cells, len(agg_exprs)))
    for cell, *values in (
        assignments.groupBy("cell").agg(*map(expr, agg_exprs)).collect()
    ):
        cell_stats[cell] = values

    projection_window = Window.partitionBy("cell").orderBy(expr("-length * cos(angle)"))
    ranked = assignments.select(
        *CellRepresentatives._fields, row_number().over(projection_window).alias("rank")
    )
    representatives = (
        ranked.filter(col("rank") <= min(k + 1, _MAX_WITNESSES)).drop("rank").toArrow()
    )
    return CellSummaries(*cell_stats.T), CellRepresentatives(
        *(column.to_numpy() for column in representatives)
    )


def _assign_cells(batches: Batches, pivots: Broadcast[np.ndarray]) -> Batches:
    for batch in _split_batches(batches):
        norms, angles = to_polar(
            _to_matrix(batch["vector"], pivots.value.shape[1]), pivots.value
        )
        cell_cols = {
            "cell": angles.argmin(axis=1),
            "angle": angles.min(axis=1),
            "length": norms,
        }
        yield pa.record_batch(dict(zip(batch.column_names, batch.columns)) | cell_cols)


def _route_to_query_groups(batches: Batches, groups: Broadcast[QueryGroups]) -> Batches:
    for batch in _split_batches(batches):
        is_candidate = groups.value.needing(
            _to_matrix(batch["vector"], groups.value.pivots.shape[1])
        )
        offsets = np.append(0, np.cumsum(is_candidate.sum(axis=1)))
        yield batch.append_column(
            "groups", pa.ListArray.from_arrays(offsets, np.nonzero(is_candidate)[1])
        )


def _compute_tile_top_k(tile: pa.Table, k: int, n_dims: int) -> pa.Table:
    """Select each query's top k + 1 candidates in the tile, then drop self-matches."""
    queries = tile.filter(pc.field("is_query"))
    candidates = tile.filter(~pc.field("is_query")).sort_by("id")
    left = _to_matrix(queries["vector"], n_dims)
    right = _to_matrix(candidates["vector"], n_dims)
    if (
        n_dims * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
        < 2**53
    ):
        left, right = left.astype(np.float64), right.astype(
            np.float64
        )  # Still exact, and much faster.

    results = [np.empty((3, 0), np.int64)]
    n_top = min(k + 1, len(right))
    chunk_size = max(_MATRIX_VALUES // max(len(right), 1), 1)
    for start in range(0, len(left) if n_top else 0, chunk_size):
        scores = left[start : start + chunk_size] @ right.T
        threshold = np.partition(scores, -n_top, axis=1)[:, [-n_top]]
        is_above = scores > threshold
        is_tied = scores == threshold
        max_ties = n_top - is_above.sum(axis=1, keepdims=True)
        query_idx, match_idx = np.nonzero(
            is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= max_ties))
        )
        results.append(
            np.stack(
                [
                    start + query_idx,
                    match_idx,
                    scores[query_idx, match_idx].astype(np.int64),
                ]
            )
        )

    query_idx, match_idx, scores = np.hstack(results)
    matches = {
        "query_row": queries["row"].take(query_idx),
        "query_id": queries["id"].take(query_idx),
    }
    matches |= {"id": candidates["id"].take(match_idx), "score": scores}
    return pa.table(matches).filter(
        pc.not_equal(matches["query_row"], candidates["row"].take(match_idx))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _split_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _ROUTED_AT_ONCE)
        for batch in batches
        for start in range(0, len(batch), _ROUTED_AT_ONCE)
    )


def _extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])
