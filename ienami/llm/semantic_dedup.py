"""Semantic deduplication: find near-duplicate embeddings within spherical k-means cells.

Follows Abbas et al., "SemDeDup" (2023). Each vector is assigned to enough of its nearest cells that a pair at the
similarity threshold is likely to share one. Identical vectors are deduplicated before comparison, and oversized cells
are split into blocks. Each block pair emits a neighbour count and one edge per vector instead of every matching pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.llm.links import (
    compute_weighted_degrees,
    find_component_roots,
    find_connected_components,
)
from ienami.llm.ragged import from_list_array, to_list_array
from ienami.llm.tables import draw, materialize_and_free_shuffle
from ienami.operators.frames import union_all
from ienami.operators.joins import skew_aware_join
from ienami.sources.folders import materialize, materialized

BLOCK_ROWS = 1024
# Minimum average vectors per cell. Caps the default of 2 * sqrt(n) cells, which balances assignment and comparison cost.
MIN_CELL_ROWS = 256
# Centroids are serialised with the tasks, so cap their total size. Sufficient for 17 billion 64-dimensional vectors.
MAX_CENTROID_VALUES = 1 << 24
KMEANS_ITERATIONS = 4
CALIBRATION_ROWS = 1000


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.98,
    sample_per_cell: int = 64
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (number of direct neighbours), `component_id` (smallest id in
    the connected component) and `kept` (whether `vec_id` equals `component_id`). Pairs below the threshold are never
    linked. Recall is approximately `recall` at the threshold and higher for more similar pairs. Centroids are fitted on
    `sample_per_cell` vectors each, but all vectors are assigned and compared.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null id are never linked.
    Vectors of different dimensions are not linked to each other. Duplicate rows are linked to each other and are all
    returned. Other columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    fingerprint = F.when(
        is_valid, F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    )
    fingerprinted = vectors.select(
        F.col("vec_id").cast("long"), "embedding", fingerprint.alias("fingerprint")
    )
    distinct_vectors = materialize_and_free_shuffle(
        fingerprinted.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )

    assigned = materialize_and_free_shuffle(
        _assign_cells(distinct_vectors, threshold, recall, sample_per_cell)
    )
    matches = materialize_and_free_shuffle(_compare_within_cells(assigned, threshold))
    degrees = matches.groupBy("fingerprint").agg(F.sum("n_links").alias("n_links"))
    components = find_connected_components(
        matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    fingerprint_stats = (
        distinct_vectors.join(degrees, "fingerprint", "left")
        .join(components, "node", "left")
        .select(
            "fingerprint",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    duplicates = materialize(fingerprint_stats.filter(F.col("n_links") > 0))
    component_id = F.coalesce("component_id", "vec_id")
    return skew_aware_join(
        fingerprinted.drop("embedding"),
        duplicates,
        ["fingerprint"],
        "left",
        spread_by=["vec_id"],
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def fit_centroids(
    vectors: DataFrame, n_vectors: int, n_cells: int, sample_per_cell: int
) -> np.ndarray:
    """Fit spherical k-means on a sample of vectors of the same dimension. The sample stays on the executors."""
    with_sample_key = vectors.select("embedding", draw("fingerprint").alias("draw"))
    with materialized(
        with_sample_key.filter(
            F.col("draw") * n_vectors < max(sample_per_cell, 32) * n_cells
        )
    ) as sample:
        seeds = (
            sample.filter(F.col("draw") * n_vectors < 2 * n_cells + 30)
            .orderBy("draw")
            .limit(n_cells)
        )
        centroids = _to_unit_vectors(seeds.toArrow()["embedding"])

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Use fixed-point integers so the result does not depend on summation order.
            totals = np.zeros(centroids.shape, np.int64)
            for batch in batches:
                unit_vectors = _to_unit_vectors(batch["embedding"])
                np.add.at(
                    totals,
                    find_nearest_cells(unit_vectors, centroids, 1)[:, 0],
                    (unit_vectors * 2**20).astype(np.int64),
                )
            flat_indices = np.flatnonzero(totals)
            yield pa.record_batch(
                {"slot": flat_indices, "total": totals.flat[flat_indices]}
            )

        for _ in range(KMEANS_ITERATIONS if n_cells > 1 else 0):
            sparse_sums = (
                sample.mapInArrow(compute_partial_sums, "slot bigint, total bigint")
                .groupBy("slot")
                .sum("total")
                .toArrow()
            )
            cell_sums = np.zeros(centroids.shape, np.float32)
            cell_sums.flat[np.asarray(sparse_sums[0])] = np.asarray(sparse_sums[1])
            norms = np.linalg.norm(cell_sums, axis=1, keepdims=True)
            centroids = np.where(norms > 0, cell_sums / np.maximum(norms, 1), centroids)
    return centroids


def find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's `count` nearest centroids by cosine similarity, in arbitrary order."""
    chunks = np.array_split(
        unit_vectors, len(unit_vectors) * len(centroids) // 2**22 + 1
    )
    return np.concatenate(
        [
            np.argpartition(chunk @ centroids.T, -count)[:, -count:].astype(np.int32)
            for chunk in chunks
        ]
    )


def cells_needed(
    unit_vectors: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> int:
    """Estimate the cells per vector needed for a pair at `threshold` to share a cell with probability `recall`."""
    orthogonal = np.random.default_rng(0).standard_normal(
        unit_vectors.shape, np.float32
    )
    orthogonal -= unit_vectors * np.sum(
        orthogonal * unit_vectors, axis=1, keepdims=True
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    perturbed = threshold * unit_vectors + math.sqrt(1 - threshold**2) * orthogonal
    for count in range(1, len(centroids)):
        original_cells = find_nearest_cells(unit_vectors, centroids, count)
        perturbed_cells = find_nearest_cells(perturbed, centroids, count)
        if (original_cells[:, :, None] == perturbed_cells[:, None, :]).any(
            axis=(1, 2)
        ).mean() >= recall:
            return count
    return len(centroids)


def _assign_cells(
    distinct_vectors: DataFrame, threshold: float, recall: float, sample_per_cell: int
) -> DataFrame:
    """Add a `cells` column, fitting k-means per embedding size. Sizes with too few vectors for two cells get one."""
    embedding_dim = F.size("embedding")
    frequent_dims = (
        distinct_vectors.groupBy(embedding_dim)
        .count()
        .filter(F.col("count") >= 2 * MIN_CELL_ROWS)
    )
    counts_by_dim = dict(sorted(frequent_dims.collect()))
    assigned_dfs = [
        distinct_vectors.filter(~embedding_dim.isin(list(counts_by_dim))).withColumn(
            "cells", F.array(-embedding_dim)
        )
    ]
    cell_offset = 0
    for dim, n_vectors in counts_by_dim.items():
        n_cells = min(
            2 * math.isqrt(n_vectors),
            n_vectors // MIN_CELL_ROWS,
            -(-MAX_CENTROID_VALUES // dim),
        )
        vectors = distinct_vectors.filter(embedding_dim == dim)
        centroids = fit_centroids(vectors, n_vectors, n_cells, sample_per_cell)
        sample_key = draw("fingerprint", seed=1)
        sample = (
            vectors.filter(sample_key * n_vectors < 2 * CALIBRATION_ROWS)
            .orderBy(sample_key)
            .limit(CALIBRATION_ROWS)
        )
        count = cells_needed(
            _to_unit_vectors(sample.select("embedding").toArrow()[0]),
            centroids,
            threshold,
            recall,
        )
        assigned_dfs.append(
            vectors.withColumn(
                "cells", _nearest_cells_column(centroids, count, cell_offset)
            )
        )
        cell_offset += len(centroids)
    return union_all(assigned_dfs)


def _nearest_cells_column(
    centroids: np.ndarray, count: int, cell_offset: int
) -> Column:
    """Return a column with the `count` nearest cells of each `embedding`. Cell ids start at `cell_offset`."""

    @F.arrow_udf("array<int>")
    def nearest_cells_udf(embeddings: pa.Array) -> pa.Array:
        nearest = find_nearest_cells(_to_unit_vectors(embeddings), centroids, count)
        return to_list_array(
            nearest.ravel() + cell_offset, np.full(len(nearest), count)
        )

    return nearest_cells_udf("embedding")


def _compare_within_cells(assigned: DataFrame, threshold: float) -> DataFrame:
    """Return `fingerprint`, `node`, `n_links` and the local component `root` for each matched vector per block pair."""
    members = assigned.withColumn("cell", F.explode("cells"))
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")
    )
    oversized_cells = materialize(block_counts.filter(F.col("blocks") > 1))
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_pair_rows = (
        skew_aware_join(
            members, oversized_cells, ["cell"], "left", spread_by=["fingerprint"]
        )
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )

    def compare_block_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        cell, low, high = (part.as_py() for part in key)
        block_ids = np.asarray(table["block"])
        copies = np.asarray(table["copies"])
        left = np.flatnonzero(block_ids == low)
        right = np.flatnonzero(block_ids == high)
        matrix = _to_scaled_matrix(table["embedding"])
        norms = np.linalg.norm(matrix, axis=1)
        is_similar = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        a, b = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
        a, b = left[a], right[b]

        # Count each pair only in its lowest shared cell to avoid double counting.
        cells = from_list_array(table["cells"])[0].reshape(len(table), -1)
        for cell_ids in cells.T:
            keep_mask = (cell_ids[a] >= cell) | (cells[b] != cell_ids[a, None]).all(
                axis=1
            )
            a, b = a[keep_mask], b[keep_mask]
        n_links = compute_weighted_degrees(a, b, copies)
        root = table["node"].take(find_component_roots(a, b, len(table)))
        result = {
            "fingerprint": table["fingerprint"],
            "node": table["node"],
            "n_links": n_links,
            "root": root,
        }
        return pa.table(result).filter(n_links > 0)

    schema = "fingerprint struct<col1: bigint, col2: bigint>, node bigint, n_links bigint, root bigint"
    return block_pair_rows.groupBy("cell", "low", "high").applyInArrow(
        compare_block_pair, schema
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-sized vectors to a float64 matrix, scaling rows by powers of two so squaring cannot overflow."""
    matrix = (
        from_list_array(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
