"""Distributed connected components for graphs that do not fit on one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.frames import join_aggregated, store, with_group_aggregates


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a ``node`` to a smaller ``root``.

    The minimum node itself has no output row. Alternating large-star and small-star steps (Kiveris et al., 2014)
    converge in a few iterations, even on long chains. They use only aggregations and joins, so the neighbors of a
    high-degree node are never collected in a single task.
    """
    edges_df = store(edges_df.select("node", "root").distinct())
    while not _is_star_forest(edges_df):
        bidirectional_df = edges_df.union(edges_df.select("root", "node"))
        min_neighbor_df = bidirectional_df.groupBy("root").agg(
            F.least("root", F.min("node")).alias("hub")
        )
        large_star_df = join_aggregated(edges_df, min_neighbor_df, "root").select(
            "node", F.col("hub").alias("root")
        )
        min_root_df = with_group_aggregates(
            large_star_df, "node", F.min("root").alias("hub")
        )
        small_star_df = min_root_df.select(F.explode(F.array("node", "root")), "hub")
        edges_df = store(
            small_star_df.toDF("node", "root")
            .where(F.col("node") != F.col("root"))
            .distinct()
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node has at most one root and no root has a root of its own."""
    endpoints_df = edges_df.select("node", F.lit(1).alias("roots")).union(
        edges_df.select("root", F.lit(0))
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.sum("roots") > F.min("roots")).alias("loose"))
        .where("loose")
        .isEmpty()
    )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node of each node's component, computed in memory from the edges ``(src[i], dst[i])``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
