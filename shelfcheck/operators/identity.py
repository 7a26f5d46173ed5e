"""Identity resolution for customer ids linked by renames and shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelfcheck.functions.keys import all_not_null
from shelfcheck.operators.joins import find_hot_keys, salted_join
from shelfcheck.operators.tallies import union_histories
from shelfcheck.workspace import checkpoint


def customer_identity_groups(
    product_history: DataFrame, search_history: DataFrame, customers: DataFrame
) -> DataFrame:
    """Assign each customer id to a group of ids linked, directly or transitively, by shared names.

    The checks assume one name per id. Groups where `one_to_one` is false show where that fails.
    """
    pair_columns = ("customers_id", "brand_owner")
    history_pairs = union_histories(
        product_history, search_history, *pair_columns
    ).select(*pair_columns)
    pairs = checkpoint(
        history_pairs.union(customers.select("id", "name"))
        .filter(all_not_null(pair_columns))
        .distinct()
    )

    # Linking each id to the minimum id for its name gives the same components as linking all pairs.
    min_ids = pairs.groupBy("brand_owner").agg(F.min("customers_id").alias("low"))
    edges = pairs.join(min_ids, "brand_owner").selectExpr("customers_id AS high", "low")
    roots = connected_components(edges.filter("high != low")).toDF(
        "customers_id", "root"
    )

    # Count each name only once, against its minimum id.
    members = checkpoint(
        edges.groupBy(col("high").alias("customers_id"))
        .agg(expr("count_if(high = low)").alias("own_names"))
        .join(roots, "customers_id", "left")
        .selectExpr(
            "customers_id", "coalesce(root, customers_id) AS group_id", "own_names"
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("n_ids"), F.sum("own_names").alias("n_names")
    )
    return members.join(group_sizes, "group_id").selectExpr(
        "customers_id",
        "group_id",
        "n_ids",
        "n_names",
        "n_ids = 1 AND n_names = 1 AS one_to_one",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (`high` > `low`) until every node points directly to its component's minimum node.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Iterations grow logarithmically with the longest path and never increase the edge count.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` node with its minimum neighbour. The join is salted as large components skew `low`."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = salted_join(
        edges, min_neighbours, ["low"], find_hot_keys(edges, ["low"]), "left"
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = edges.join(_min_neighbours(edges), "high")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1").alias("is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()
