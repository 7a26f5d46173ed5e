"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all capped sampling rates that meet each source's target token count, those closest to 1 in
relative entropy are `min(limit, exp(tilt * size))`, with one exponential tilt parameter per source.
The tilts minimise a convex dual whose gradient and Hessian are sums over the documents. Spark
aggregates these for each Newton step from a table with one row per (source, document size) cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfcheck.llm.tasks import map_groups
from shelfcheck.operators.frames import unique_column_name
from shelfcheck.operators.joins import Lookup
from shelfcheck.operators.ordered import running_totals
from shelfcheck.workspace import checkpoint

#: A source-to-weight mapping (missing sources get 0), or a function from the sorted sources (nulls last) to weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

#: Maximum number of distinct sources, since the solver keeps per-source state on the driver.
MAX_SOURCES = 100_000

_PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies")
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 200


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    max_copies: int = 3,
    total_share: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add the sampling plan columns: `size`, `rate` and `copies` per row, `source_size` and `target` per source.

    A budget of `total_share` times the corpus size is allocated to sources by weight. Each target is
    capped at `max_copies` times the source size, and the excess is redistributed by weight. `copies` is
    the rate rounded up or down to bring each source as close to its target as its smaller documents allow.

    Null or negative sizes are treated as 0, and those rows get one copy unless their source has zero weight.
    Null is treated as a separate source. Rows with the same source, size and id (nulls compare equal)
    get the same number of copies. The result is deterministic for a given input and `seed`.
    """
    planned_df, plan_col = _with_mix_plan(
        docs, weights, size, max_copies, total_share, seed, id_col, source_col
    )
    return planned_df.withColumns(
        {name: col(plan_col)[name] for name in _PLAN_COLUMNS}
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    max_copies: int = 3,
    total_share: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Resample `docs`, emitting each row unchanged as many times as `plan_mix` specifies."""
    planned_df, plan_col = _with_mix_plan(
        docs, weights, size, max_copies, total_share, seed, id_col, source_col
    )
    return planned_df.withColumn(
        plan_col, explode(array_repeat(lit(0), col(plan_col)["copies"]))
    ).drop(plan_col)


def allocate_capped_targets(
    weights: np.ndarray, limits: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess until every target is within its limit."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_limit = is_active & (targets > limits)
        if not exceeds_limit.any():
            break
        targets[exceeds_limit] = limits[exceeds_limit]
        is_active &= ~exceeds_limit
    return targets


def _with_mix_plan(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    max_copies: int,
    total_share: float,
    seed: int,
    id_col: str,
    source_col: str,
) -> tuple[DataFrame, str]:
    """Add the sampling plan as a struct column and return the DataFrame and that column's name."""
    if max_copies < 1 or total_share < 0:
        raise ValueError("max_copies must be at least 1, and total_share not negative")
    size = greatest(size.cast("long"), lit(0))
    cell_key = struct(
        col(source_col).cast("string").alias("source"), size.alias("size")
    )
    sample_hash = xxhash64(id_col, lit(seed))

    draws = checkpoint(
        docs.groupBy(cell_key.alias("cell"), sample_hash.alias("draw")).agg(
            count("*").alias("n")
        )
    )
    # A source with n tokens has fewer than sqrt(2n) + 1 distinct document sizes.
    cells = draws.groupBy("cell.source", "cell.size").agg(
        F.sum("n").alias("n_docs"), count("*").alias("n_draws")
    )
    cells = checkpoint(cells).coalesce(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    sources = _solve_source_targets(cells, weights, max_copies, total_share)
    cell_col, plan_col, cutoff_col = (
        unique_column_name(prefix, docs) for prefix in ("cell", "plan", "cut")
    )
    cutoffs = Lookup(
        _find_round_up_cutoffs(
            draws, _with_sampling_rates(cells, sources, max_copies)
        ).toDF(cell_col, cutoff_col),
        [cell_col],
    )
    sources_df = broadcast(
        docs.sparkSession.createDataFrame(sources).select(struct("*").alias(plan_col))
    )
    join_condition = expr(f"{cell_col}.source <=> {plan_col}.source")
    planned_df = cutoffs.join(docs.withColumn(cell_col, cell_key), "left").join(
        sources_df, join_condition, "left"
    )

    rate = _sampling_rate(col(f"{plan_col}.tilt"), col(f"{cell_col}.size"), max_copies)
    copies = (floor(rate) + when(sample_hash <= col(cutoff_col), 1).otherwise(0)).cast(
        "int"
    )
    plan_struct = struct(
        f"{cell_col}.size", f"{plan_col}.*", rate.alias("rate"), copies.alias("copies")
    )
    return (
        planned_df.withColumn(plan_col, plan_struct).drop(cell_col, cutoff_col),
        plan_col,
    )


def _find_round_up_cutoffs(draws: DataFrame, cell_rates: DataFrame) -> DataFrame:
    """Return the highest sampling hash (`draw`) rounded up in each cell, omitting cells with none."""
    rates = cell_rates.select("source", "size", "n_docs", "n_draws", "rate")
    rounded_df = map_groups(
        rates,
        ["source"],
        _round_rates,
        "source string, size long, n_docs long, n_raised long",
    )
    quotas = rounded_df.filter("n_raised > 0").select(
        struct("source", "size").alias("cell"), "n_docs", "n_raised"
    )
    ranked_df = running_totals(draws, ["cell"], "draw", ["n"], shiftright("draw", 54))
    rounded_up_df = (
        Lookup(quotas, ["cell"], weight="n_docs")
        .join(ranked_df)
        .filter("n_so_far - n / 2 < n_raised")
    )
    return rounded_up_df.groupBy("cell").agg(F.max("draw"))


def _solve_source_targets(
    cells: DataFrame, weights: Weights, max_copies: int, total_share: float
) -> pa.Table:
    """Compute `source_size`, `target` and `tilt` per source. `tilt` is null for sources excluded from the mix."""
    totals = cells.groupBy("source").agg(
        expr("sum(n_docs * size)").alias("source_size")
    )
    sources = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources")
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy().astype(float)
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if (
        source_weights.shape != sizes.shape
        or not (np.isfinite(source_weights) & (source_weights >= 0)).all()
    ):
        raise ValueError("each source needs one finite weight of 0 or more")

    targets = allocate_capped_targets(
        source_weights, max_copies * sizes, total_share * sizes.sum()
    )
    tilts = _solve_tilts(cells, sources["source"], targets, sizes, max_copies)
    is_excluded = (source_weights == 0) | ((targets == 0) & (sizes > 0))
    return sources.append_column("target", [targets]).append_column(
        "tilt", pa.array(tilts, mask=is_excluded)
    )


def _solve_tilts(
    cells: DataFrame,
    names: pa.Array,
    targets: np.ndarray,
    sizes: np.ndarray,
    max_copies: int,
) -> np.ndarray:
    """Solve for the tilts where the dual gradient (expected tokens minus target) is zero.

    Sources are disjoint, so the Hessian is diagonal. Newton steps use the log token count, which is
    nearly linear in the tilt, and fall back to bisection when a step leaves the current bracket.
    """
    # At the upper bound every rate is capped; at the lower bound even the smallest document is undersampled.
    high = np.full(len(targets), math.log(max_copies + 1))
    is_active = (targets > 0) & (targets < max_copies * sizes)
    low = (
        np.minimum(
            np.log(
                np.divide(targets, sizes, out=np.ones(len(targets)), where=is_active)
            ),
            0,
        )
        - 1
    )
    tilts = np.where(is_active, 0.0, high)

    for _ in range(_MAX_NEWTON_STEPS):
        if not len(idx := np.flatnonzero(is_active)):
            return tilts
        trial_tilts = pa.table(
            {"source": names.take(idx), "number": idx, "tilt": tilts[idx]}
        )
        # Decimal sums are independent of row order, which keeps the iterations deterministic.
        sums = (
            _with_sampling_rates(cells, trial_tilts, max_copies)
            .groupBy("number")
            .agg(
                expr(
                    "double(sum(cast(n_docs * rate * size AS decimal(38, 12))))"
                ).alias("tokens"),
                expr(
                    f"double(sum(cast(if(tilt > 0 AND rate = {max_copies}, 0, n_docs * rate * size * size)"
                    " AS decimal(38, 8))))"
                ).alias("slope"),
            )
        )
        _, tokens, slope = (
            column.to_numpy() for column in sums.toArrow().sort_by("number")
        )

        is_active[idx] = np.abs(tokens - targets[idx]) > _TOLERANCE * np.maximum(
            targets[idx], 1
        )
        low[idx] = np.where(tokens < targets[idx], tilts[idx], low[idx])
        high[idx] = np.where(tokens > targets[idx], tilts[idx], high[idx])
        with np.errstate(divide="ignore", invalid="ignore"):
            proposed = tilts[idx] + np.log(targets[idx] / tokens) * tokens / slope
        next_tilts = np.where(
            (proposed > low[idx]) & (proposed < high[idx]),
            proposed,
            (low[idx] + high[idx]) / 2,
        )
        tilts[idx] = np.where(is_active[idx], next_tilts, tilts[idx])
    raise ArithmeticError("the sources could not be balanced")


def _with_sampling_rates(
    cells: DataFrame, sources: pa.Table, max_copies: int
) -> DataFrame:
    """Inner join `cells` to `sources` and add the sampling `rate` computed from each source's `tilt`."""
    sources_df = cells.sparkSession.createDataFrame(sources).withColumnRenamed(
        "source", "name"
    )
    rate = _sampling_rate(col("tilt"), col("size"), max_copies)
    return (
        cells.join(broadcast(sources_df), expr("source <=> name"))
        .drop("name")
        .withColumn("rate", rate)
    )


def _sampling_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return when(tilt.isNull(), 0.0).otherwise(
        least(exp(tilt * size), lit(float(max_copies)))
    )


def _round_rates(source: pa.Table) -> pa.Table:
    """Count one source's documents to round up per size (`n_raised`), carrying rounding error to smaller sizes."""
    source = source.sort_by([("size", "descending")])
    residual, round_up_counts = 0.0, []
    for size, n_docs, n_draws, rate in zip(
        *source.select(["size", "n_docs", "n_draws", "rate"]).to_pydict().values()
    ):
        residual += rate % 1 * n_docs * size
        docs_per_draw = (
            n_docs / n_draws
        )  # Duplicate rows share a sampling hash, so they must be rounded up together.
        round_up_counts.append(
            min(
                max(round(round(residual / size / docs_per_draw) * docs_per_draw), 0),
                n_docs,
            )
            if rate % 1
            else 0
        )
        residual -= round_up_counts[-1] * size
    return source.select(["source", "size", "n_docs"]).append_column(
        "n_raised", [round_up_counts]
    )
