"""Exact and approximate (indexed) nearest-neighbour search by cosine similarity.

Corpus rows have `vec_id` and `vector`; queries have `query_id` and `vector`. Vectors must satisfy `is_valid_vector`.
Hits are ordered by similarity rounded to nine decimals, then by `vec_id`, so floating-point noise cannot reorder
equal vectors.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ienami.functions.arrays import total
from ienami.operators.blocks import apply_to_blocks
from ienami.operators.frames import create_literal_df, union_all
from ienami.operators.joins import skew_aware_join, repartition_if_small
from ienami.operators.ranking import top_n_per_group
from ienami.session import register_pickle_by_value
from ienami.sources.folders import materialize, materialized
from ienami.sources.warehouse import Warehouse

register_pickle_by_value(__name__)

# Queries are broadcast in blocks of about this size. Each block requires one scan of the vectors.
MAX_BROADCAST_QUERIES = 65_536
# Pivots are broadcast, so their total component count is capped. Enough to index four billion 64-dimensional vectors.
MAX_PIVOT_VALUES = 1 << 24

_LISTS_PER_VECTOR = 4
_TRAINING_PASSES = 3
_TRAINING_VECTORS_PER_LIST = 64
_CALIBRATION_QUERIES = 256
_SCORES_PER_BATCH = 2_000_000
_SIMILARITY_DECIMALS = 9


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that a vector has the expected length, contains only finite components and is non-zero."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return (
        (F.size(vector) == dimensions) & is_finite & F.exists(vector, lambda x: x != 0)
    )


def find_exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return `query_id`, `vec_id`, `similarity` and `hit_rank` for the `k` vectors most similar to each query."""
    queries, vectors = queries.select("query_id", "vector"), vectors.select(
        "vec_id", "vector"
    )

    def search_block(block: pa.Table) -> DataFrame:
        broadcast_queries = vectors.sparkSession.sparkContext.broadcast(block)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _best(
                    broadcast_queries.value, pa.table(batch), k
                ).to_batches()

        return _rank_hits(
            vectors.mapInArrow(search_batches, _build_hit_schema(queries, vectors)), k
        )

    collected_queries = queries.limit(MAX_BROADCAST_QUERIES + 1).toArrow()
    if collected_queries.num_rows <= MAX_BROADCAST_QUERIES:
        return search_block(collected_queries)
    with materialized(queries) as stored_queries:
        n_blocks = math.ceil(stored_queries.count() / MAX_BROADCAST_QUERIES)
        blocks = (
            stored_queries.filter(F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == i)
            for i in range(n_blocks)
        )
        return union_all(materialize(search_block(block.toArrow())) for block in blocks)


def find_filtered_neighbours(
    queries: DataFrame, vectors: DataFrame, on: Sequence[str], k: int
) -> DataFrame:
    """Search like `find_exact_neighbours`, restricted to vectors that match the query on the metadata columns `on`."""

    def dot(a: str, b: str) -> Column:
        return total(F.zip_with(a, b, lambda x, y: x.cast("double") * y))

    queries_with_norm = queries.select(
        "query_id",
        *on,
        F.col("vector").alias("_query"),
        F.sqrt(dot("vector", "vector")).alias("_norm"),
    )
    pairs = skew_aware_join(
        vectors.select("vec_id", *on, "vector"),
        queries_with_norm,
        on,
        spread_by=["vec_id"],
    )
    cosine = dot("_query", "vector") / (
        F.col("_norm") * F.sqrt(dot("vector", "vector"))
    )
    return _rank_hits(pairs.select("query_id", "vec_id", cosine.alias("similarity")), k)


class VectorIndex:
    """An inverted-file (IVF) index stored in the tables `<name>_pivots`, `<name>_members` and `<name>_settings`.

    Pivots are spherical k-means centroids, so dense regions get more inverted lists. Each vector is assigned to the
    lists of a few nearest pivots, and each query probes the lists of its own nearest pivots. The number of probes
    needed to reach the target recall depends on the data, so it is calibrated when the index is built.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._pivots, self._members, self._settings = (
            warehouse[f"{name}_{suffix}"]
            for suffix in ("pivots", "members", "settings")
        )

    def build(
        self, vectors: DataFrame, max_hits: int, target_recall: float = 0.85
    ) -> "VectorIndex":
        """Build the index for searches that return up to `max_hits` hits per query."""
        # Ties are broken by smallest id, so duplicates of a vector beyond the first `max_hits` can never be returned.
        indexable = materialize(
            top_n_per_group(
                vectors.select("vec_id", "vector"), ["vector"], ["vec_id"], max_hits
            )
        )
        n_vectors, dimensions = indexable.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        n_lists = min(
            math.ceil(4 * math.sqrt(n_vectors)), MAX_PIVOT_VALUES // (dimensions or 1)
        )
        self._pivots.replace(_train_pivots(indexable, n_vectors, n_lists))
        pivots = self._read_pivots()
        members = self._members.replace(
            self._with_lists(indexable, pivots, _LISTS_PER_VECTOR)
        )
        n_probes = (
            _estimate_probe_count(members, pivots, max_hits, target_recall)
            if n_lists
            else 0
        )
        self._settings.replace(
            create_literal_df(
                self._spark, [(max_hits, n_probes)], "max_hits int, n_probes int"
            )
        )
        return self

    def search(self, queries: DataFrame) -> DataFrame:
        """Approximate `find_exact_neighbours` with `k=max_hits`. Duplicate query vectors are searched only once."""
        settings = self._settings.read().first()
        hashed_queries = queries.withColumn(
            "_fingerprint",
            F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")),
        )
        distinct_queries = top_n_per_group(
            hashed_queries, ["_fingerprint"], ["query_id"], 1
        )
        probes = materialize(
            self._with_lists(distinct_queries, self._read_pivots(), settings.n_probes)
        )

        def explode_lists(rows: DataFrame, id_col: str) -> DataFrame:
            return repartition_if_small(rows, [id_col]).select(
                id_col, "vector", F.explode("lists").alias("list_no")
            )

        hits = _search_inverted_lists(
            explode_lists(probes, "query_id"),
            explode_lists(self._members.read(), "vec_id"),
            settings.max_hits,
        )
        distinct_hits = (
            hits.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("similarity").alias("similarity"))
        )
        top_hits = _rank_hits(distinct_hits, settings.max_hits).join(
            probes.select("query_id", "_fingerprint"), "query_id"
        )
        return skew_aware_join(
            hashed_queries,
            top_hits.drop("query_id"),
            ["_fingerprint"],
            spread_by=["query_id"],
        ).select("query_id", "vec_id", "similarity", "hit_rank")

    def scores_per_query(self, queries: DataFrame) -> float:
        """Return the average number of similarity scores that a search computes per query."""
        probes = self._with_lists(
            queries, self._read_pivots(), self._settings.read().first().n_probes
        )
        probe_counts, list_sizes = (
            df.select(F.explode("lists").alias("list_no"))
            .groupBy("list_no")
            .agg(F.count("*").alias(name))
            for df, name in ((probes, "opened"), (self._members.read(), "held"))
        )
        return (
            probe_counts.join(list_sizes, "list_no")
            .agg(F.sum(F.col("opened") * F.col("held")))
            .first()[0]
            / queries.count()
        )

    def _read_pivots(self) -> np.ndarray:
        return _to_normalized_matrix(
            self._pivots.read().toArrow().sort_by("vec_id")["vector"]
        )

    def _with_lists(self, rows: DataFrame, pivots: np.ndarray, count: int) -> DataFrame:
        """Add a `lists` column with the indices of the `count` nearest pivots."""
        broadcast_pivots, count = self._spark.sparkContext.broadcast(pivots), min(
            count, len(pivots)
        )

        def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
            _, list_ids = _top_k_indices(
                _to_normalized_matrix(vectors), broadcast_pivots.value, count
            )
            return pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1, dtype=np.int32) * count,
                list_ids.astype(np.int32),
            )

        return rows.withColumn(
            "lists", F.arrow_udf(find_nearest_pivots, "array<int>")("vector")
        )


def _sample_vectors(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """Return a deterministic sample based on hashed ids, independent of partitioning."""
    return vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(count)


def _train_pivots(vectors: DataFrame, n_vectors: int, n_lists: int) -> DataFrame:
    """Initialize pivots from sampled vectors and refine them with a few spherical k-means iterations on a sample."""
    spark = vectors.sparkSession
    initial_pivots = _sample_vectors(vectors, n_lists, seed=0)
    if not n_lists:
        return initial_pivots
    pivots = _to_normalized_matrix(initial_pivots.toArrow()["vector"])
    sample = vectors.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(n_vectors))
        < _TRAINING_VECTORS_PER_LIST * n_lists
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Fixed-point integer sums are order-independent, which keeps the index deterministic.
        sums = np.zeros(pivots.shape, np.int64)
        for matrix in (_to_normalized_matrix(batch["vector"]) for batch in batches):
            np.add.at(
                sums,
                _top_k_indices(matrix, pivots, 1)[1],
                (matrix * 2**20).astype(np.int64),
            )
        yield pa.record_batch({"slot": np.flatnonzero(sums), "total": sums[sums != 0]})

    for _ in range(_TRAINING_PASSES):
        sums = (
            sample.mapInArrow(compute_partial_sums, "slot bigint, total bigint")
            .groupBy("slot")
            .sum("total")
        )
        flat_idx, totals = sums.toArrow().columns
        pivots.flat[flat_idx.to_numpy()] += totals.to_numpy()
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(pivots)), "vector": list(pivots)})
    ).coalesce(1)


def _estimate_probe_count(
    members: DataFrame, pivots: np.ndarray, k: int, target_recall: float
) -> int:
    """Estimate from a sample how many lists a query must probe to reach `target_recall`."""
    sample = materialize(
        _sample_vectors(members, _CALIBRATION_QUERIES, seed=1).select(
            F.col("vec_id").alias("query_id"), "vector"
        )
    )
    ground_truth = find_exact_neighbours(sample, members, k).filter(
        F.col("query_id") != F.col("vec_id")
    )
    # Small enough to broadcast and collect: at most k rows per sampled query.
    pairs = (
        members.select("vec_id", "lists")
        .join(F.broadcast(ground_truth.join(sample, "query_id")), "vec_id")
        .toArrow()
    )
    if not pairs.num_rows:
        return len(pivots)
    required_probes = [
        np.count_nonzero(
            (similarities := pivots @ query) >= similarities[list_ids].max()
        )
        for query, list_ids in zip(
            _to_normalized_matrix(pairs["vector"]),
            pairs["lists"].to_pylist(),
            strict=True,
        )
    ]
    return int(np.quantile(required_probes, target_recall, method="higher"))


def _search_inverted_lists(queries: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` hits per block of its `list_no`. Long lists are split into blocks on both sides."""
    schema = _build_hit_schema(queries, members)
    return apply_to_blocks(
        queries,
        members,
        ["list_no"],
        lambda query_block, member_block: _best(query_block, member_block, k),
        schema,
    )


def _build_hit_schema(queries: DataFrame, vectors: DataFrame) -> StructType:
    schema = StructType().add("query_id", queries.schema["query_id"].dataType)
    return schema.add("vec_id", vectors.schema["vec_id"].dataType).add(
        "similarity", "double"
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        hits,
        ["query_id"],
        [F.rint(F.col("similarity") * 10**_SIMILARITY_DECIMALS).desc(), "vec_id"],
        k,
        "hit_rank",
    )


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(vectors):
        return np.empty((0, 0))
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_k_indices(
    rows: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and candidate indices of each row's `k` largest dot products, breaking ties by lowest index."""
    k = min(k, len(candidates))
    top_k_batches = [np.empty(0, dtype=np.int64)]
    batch_size = max(_SCORES_PER_BATCH // max(len(candidates), 1), 1)
    for start in range(0, len(rows) if k else 0, batch_size):
        scores = np.round(
            rows[start : start + batch_size] @ candidates.T, _SIMILARITY_DECIMALS
        )
        row_idx, col_idx = np.nonzero(
            scores >= np.partition(scores, -k, axis=1)[:, [-k]]
        )
        order = np.lexsort((-scores[row_idx, col_idx], row_idx))
        top_k_batches.append(
            col_idx[order][
                np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx) < k
            ]
        )
    return np.repeat(np.arange(len(rows)), k), np.concatenate(top_k_batches)


def _best(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    members = members.sort_by("vec_id")
    query_matrix = _to_normalized_matrix(queries["vector"])
    member_matrix = _to_normalized_matrix(members["vector"])
    query_idx, member_idx = _top_k_indices(query_matrix, member_matrix, k)
    similarity = (
        np.einsum("ij,ij->i", query_matrix[query_idx], member_matrix[member_idx])
        if len(query_idx)
        else np.empty(0)
    )
    return pa.table(
        {
            "query_id": queries["query_id"].take(query_idx),
            "vec_id": members["vec_id"].take(member_idx),
            "similarity": similarity,
        }
    )
