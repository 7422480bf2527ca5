"""Connected components by iterative graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020): every node merges into the
neighbour with the smallest hash, which shrinks any graph by a constant factor, so even a long chain needs only
a logarithmic number of iterations.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.operators.joins import skew_aware_join
from ienami.session import register_pickle_by_value
from ienami.sources.folders import materialize, materialized

register_pickle_by_value(__name__)

# At or below this edge count (16 MB of IDs), finishing in a single task is faster than contracting further.
LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node in an undirected edge list with bigint columns `a` and `b`.

    Each component is labelled with one of its node IDs, which is deterministic but not necessarily the smallest. The
    result is materialized, and each iteration's edges are released once the next iteration's have been written.
    """
    mappings, exit_stack = [], ExitStack()
    edges = exit_stack.enter_context(materialized(edges.select("a", "b")))
    while edges.count() > LINKS_PER_TASK:
        representatives = materialize(
            _choose_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        with exit_stack.pop_all():
            edges = exit_stack.enter_context(
                materialized(_contract_edges(edges, representatives))
            )

    with exit_stack:
        labels = materialize(
            edges.coalesce(1).mapInArrow(
                _label_components_locally, "node bigint, component bigint"
            )
        )
    for representatives in reversed(mappings):
        representative_labels = labels.withColumnRenamed("node", "leader")
        joined_df = skew_aware_join(
            representatives,
            representative_labels,
            ["leader"],
            "left",
            spread_by=["node"],
        )
        labels = materialize(
            joined_df.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = F.array("a", "b")
    return (
        edges.withColumn("node", F.explode(endpoints))
        .withColumn("candidate", F.explode(endpoints))
        .groupBy("node")
        .agg(
            F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate")).alias("leader")
        )
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        endpoint_mapping = representatives.withColumnsRenamed(
            {"node": endpoint, "leader": f"{endpoint}_leader"}
        )
        edges = skew_aware_join(
            edges, endpoint_mapping, [endpoint], spread_by=["a", "b"]
        )
    non_loop_edges = edges.filter(F.col("a_leader") != F.col("b_leader"))
    return non_loop_edges.select(
        F.least("a_leader", "b_leader").alias("a"),
        F.greatest("a_leader", "b_leader").alias("b"),
    ).distinct()


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label components in memory using vectorized union-find with path compression."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
