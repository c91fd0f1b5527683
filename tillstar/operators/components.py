"""Connected components of a graph given as an edge list.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each iteration roughly halves path lengths and never
increases the edge count. A node's neighbours are aggregated with min, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.operators.relational import aggregate, aggregate_skew_safe
from tillstar.sources.scratch import durable


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours_df = aggregate_skew_safe(
        edges_df, ["high"], "min(low) AS lowest"
    ).withColumnRenamed("high", "low")
    return edges_df.join(min_neighbours_df, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours_df = aggregate_skew_safe(edges_df, ["high"], "min(low) AS lowest")
    joined_df = edges_df.join(min_neighbours_df, "high")
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes_df = aggregate(
        endpoints_df, ["node"], "any(has_lower) AND count(*) > 1 AS is_unsettled"
    )
    return nodes_df.filter("is_unsettled").isEmpty()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its connected component.

    The root is the component's minimum node. Roots have no row of their own in the result.
    """
    src_col, dst_col = edges_df.columns
    edges_df = durable(
        edges_df.filter(f"{src_col} != {dst_col}")
        .selectExpr(
            f"greatest({src_col}, {dst_col}) AS high",
            f"least({src_col}, {dst_col}) AS low",
        )
        .distinct()
    )
    while not _has_converged(edges_df):
        edges_df = durable(_small_star(_large_star(edges_df)))
    return edges_df.selectExpr("high AS node", "low AS root")
