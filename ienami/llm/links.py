"""Graph utilities for grouping linked documents or vectors into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.operators.components import connected_components
from ienami.operators.joins import skew_aware_join


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component, given one task's undirected edges (`src`, `dst`).

    Linking each node to its root preserves connectivity with fewer edges than nodes.
    """
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def compute_weighted_degrees(
    src: np.ndarray, dst: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Count the rows linked to each node, where node `i` represents `row_counts[i]` rows."""
    return (
        np.bincount(src, row_counts[dst], len(row_counts))
        + np.bincount(dst, row_counts[src], len(row_counts))
    ).astype(np.int64)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component_id` for each endpoint of the edges (`a`, `b`), ignoring self-loops.

    The component id is the smallest node id in the component.
    """
    labels = connected_components(edges.filter(F.col("a") != F.col("b")))
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return skew_aware_join(
        labels, component_ids, ["component"], spread_by=["node"]
    ).select("node", "component_id")
