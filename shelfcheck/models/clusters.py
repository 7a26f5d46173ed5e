"""Cluster feeds by their typical data quality, so that thresholds can be set per cluster.

This is two-stage k-means. Spark aggregates the feeds into a fixed-size grid, on which good initial
centroids are cheap to find. Full passes over the feeds then refine them, usually converging in one.
Unlike MLlib's k-means, it produces no empty clusters and does not depend on the partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    floor,
    get,
    sqrt,
    struct,
)

from shelfcheck.functions.codes import IS_UNKNOWN, IS_VOID
from shelfcheck.functions.comparison import double
from shelfcheck.functions.keys import all_not_null
from shelfcheck.schemas import FEED
from shelfcheck.workspace import checkpoint

# Clustering features: the share of a feed's rows that match each condition.
_SHARES = {
    "void_share": IS_VOID,
    "unknown_share": IS_UNKNOWN,
    "unrated_share": "normalised_ratings IS NULL",
}

# Shares lie between 0 and 1, so the grid has at most 65 ** 3 cells regardless of the number of feeds.
_GRID_STEPS = 64
_MAX_GRID_ITERATIONS = 100
_MAX_REASSIGNED_SHARE = 0.005


def feed_behaviour_clusters(
    product_history: DataFrame, n_clusters: int = 5
) -> DataFrame:
    """Return each feed's shares, its `cluster` and its `distance` from that cluster's centroid.

    There are fewer than `n_clusters` clusters only if there are fewer distinct points.
    """
    shares = [
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in _SHARES.items()
    ]
    feeds = checkpoint(
        product_history.filter(all_not_null(FEED)).groupBy(*FEED).agg(*shares)
    )
    centroids = _fit_grid_centroids(feeds, n_clusters)
    while True:
        assigned = feeds.withColumn("cluster", _nearest_centroid(centroids))
        sizes, means = _group_means(assigned, [col("cluster")])
        if len(means) < len(centroids):
            centroids = means
            continue
        with_distances = assigned.withColumn(
            "distance", get(_centroid_distances(means), "cluster")
        )
        if (
            len(means) < n_clusters
            and (outlier := _find_farthest_point(with_distances)) is not None
        ):
            centroids = np.vstack([means, outlier])
        elif (
            assigned.filter(_nearest_centroid(means) != col("cluster")).count()
            > _MAX_REASSIGNED_SHARE * sizes.sum()
        ):
            centroids = means
        else:
            return with_distances


def _centroid_distances(centroids: np.ndarray) -> Column:
    squared_distances = (
        " + ".join(
            f"pow({name} - {double(value)}, 2)"
            for name, value in zip(_SHARES, centroid)
        )
        for centroid in centroids
    )
    return array(*(sqrt(F.expr(expr)) for expr in squared_distances)).cast(
        "array<double>"
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _centroid_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _group_means(feeds: DataFrame, keys: list[Column]) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's size and mean point, sorted by key. Decimal sums make this independent of row order."""
    sums = [F.sum(col(name).cast("decimal(38, 22)")).cast("double") for name in _SHARES]
    groups = sorted(feeds.groupBy(*keys).agg(count("*"), *sums).collect())
    totals = np.array([group[len(keys) :] for group in groups]).reshape(
        -1, len(_SHARES) + 1
    )
    return totals[:, 0], totals[:, 1:] / totals[:, :1]


def _fit_grid_centroids(feeds: DataFrame, n_clusters: int) -> np.ndarray:
    """Run weighted k-means on the grid cells, seeded with those that contribute most to the squared error."""
    weights, cells = _group_means(
        feeds, [floor(col(name) * _GRID_STEPS) for name in _SHARES]
    )
    if len(cells) <= n_clusters:
        return cells

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids = cells[[weights.argmax()]]
    while len(centroids) < n_clusters:
        centroids = np.vstack(
            [
                centroids,
                cells[(weights * squared_distances(centroids).min(axis=1)).argmax()],
            ]
        )
    for _ in range(_MAX_GRID_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        means = np.array(
            [
                np.average(cells, 0, weights * (labels == label))
                for label in np.unique(labels)
            ]
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return centroids


def _find_farthest_point(with_distances: DataFrame) -> tuple[float, ...] | None:
    """Return the point farthest from its centroid among clusters with multiple distinct points, if any."""
    point = struct(*_SHARES)
    clusters = with_distances.groupBy("cluster").agg(
        (F.min(point) != F.max(point)).alias("is_mixed"),
        F.max(struct("distance", *_SHARES)).alias("farthest"),
    )
    candidates = [cluster.farthest for cluster in clusters.filter("is_mixed").collect()]
    return max(candidates)[1:] if candidates else None
