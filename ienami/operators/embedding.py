"""Japanese text embeddings using latent semantic analysis (LSA), trained on the input corpus.

Each text is represented as an IDF-weighted set of hashed character bigrams. The top singular vectors of the resulting
matrix are found by randomized subspace iteration (Halko, Martinsson and Tropp, 2011), where each iteration is one scan
with a fixed-size result. Co-occurring bigrams get similar vectors, so texts can match without sharing words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.functions.batches import map_in_slices
from ienami.functions.grams import compute_ngram_buckets, hashed_ngrams
from ienami.session import register_pickle_by_value
from ienami.sources.folders import materialize

register_pickle_by_value(__name__)

DIMENSIONS = 64
_TERM_BITS = 12
TERM_BUCKETS = 2**_TERM_BITS

_NGRAM_LENGTHS = (2,)
_OVERSAMPLING_DIMENSIONS = 16
_POWER_ITERATIONS = 2
_TEXTS_PER_BATCH = 1_024


class TextEmbedder:
    """Embeds a text as the normalized sum of its term vectors, looked up in a fixed-size embedding table."""

    def __init__(self, spark: SparkSession, term_vectors: np.ndarray):
        self._spark = spark
        self._term_vectors = term_vectors.astype(np.float32)

    @classmethod
    def fit(cls, texts: DataFrame, text_col: str) -> "TextEmbedder":
        """Learn the term vectors from a text column."""
        spark = texts.sparkSession
        doc_terms = materialize(
            texts.select(
                F.array_distinct(
                    hashed_ngrams(F.col(text_col), _NGRAM_LENGTHS, _TERM_BITS)
                ).alias("terms")
            )
        )
        doc_freqs = (
            doc_terms.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        idf = np.zeros(TERM_BUCKETS)
        idf[doc_freqs["term"].to_numpy()] = np.log1p(
            doc_terms.count() / doc_freqs["count"].to_numpy()
        )

        basis = np.random.default_rng(0).standard_normal(
            (TERM_BUCKETS, DIMENSIONS + _OVERSAMPLING_DIMENSIONS)
        )
        for _ in range(_POWER_ITERATIONS):
            basis = np.linalg.svd(
                _multiply_by_covariance(doc_terms, idf, basis), full_matrices=False
            ).U
        basis = basis[:, :DIMENSIONS]
        signs = np.sign(basis[np.abs(basis).argmax(axis=0), np.arange(DIMENSIONS)])
        term_vectors = idf[:, None] * basis * signs

        # Assign random vectors to out-of-vocabulary terms so that new texts can still match on them.
        scale = np.median(np.abs(term_vectors[idf > 0])) if idf.any() else 1.0
        oov_vectors = np.random.default_rng(1).normal(0, scale, term_vectors.shape)
        return cls(spark, np.where(idf[:, None] > 0, term_vectors, oov_vectors))

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "TextEmbedder":
        """Load a model from a DataFrame produced by `to_frame`."""
        vectors = pc.list_flatten(model_df.toArrow().sort_by("term")["vector"])
        return cls(
            model_df.sparkSession, vectors.to_numpy().reshape(TERM_BUCKETS, DIMENSIONS)
        )

    def to_frame(self) -> DataFrame:
        """Return the model as a DataFrame to store with the embeddings, so that later queries use the same model."""
        return self._spark.createDataFrame(
            pa.table(_to_term_vector_batch(self._term_vectors))
        ).coalesce(1)

    def embed(self, text: Column) -> Column:
        """Return the unit-length embedding of a text, or a zero vector if it is too short to contain a term."""
        broadcast_vectors = self._spark.sparkContext.broadcast(self._term_vectors)

        def embed_batch(texts: pa.Array) -> pa.Array:
            doc_terms = map_in_slices(
                lambda chunk: compute_ngram_buckets(chunk, _NGRAM_LENGTHS, _TERM_BITS),
                texts,
            )
            sums = [
                matrix @ broadcast_vectors.value
                for matrix in _iter_incidence_matrices(doc_terms)
            ]
            return _to_term_vector_batch(
                _normalize_rows(
                    np.vstack([np.empty((0, DIMENSIONS), np.float32), *sums])
                )
            )["vector"]

        return F.arrow_udf(embed_batch, "array<float>")(text)


def _multiply_by_covariance(
    doc_terms: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where A has one normalized row per text, by summing per-partition products."""
    broadcast_arrays = doc_terms.sparkSession.sparkContext.broadcast(
        (idf.astype(np.float32), basis.astype(np.float32))
    )

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_idf, local_basis = broadcast_arrays.value
        product = np.zeros(local_basis.shape)
        for batch in batches:
            for matrix in _iter_incidence_matrices(batch["terms"]):
                normalized = _normalize_rows(matrix * local_idf)
                product += normalized.T @ (normalized @ local_basis)
        yield _to_term_vector_batch(product).filter(product.any(axis=1))

    n_dims = basis.shape[1]
    partial_products = doc_terms.mapInArrow(
        compute_partial_product, "term int, vector array<double>"
    )
    elementwise_sum = F.array(*(F.sum(F.col("vector")[i]) for i in range(n_dims)))
    sums = (
        partial_products.groupBy("term").agg(elementwise_sum.alias("vector")).toArrow()
    )
    product = np.zeros(basis.shape)
    product[sums["term"].to_numpy()] = (
        pc.list_flatten(sums["vector"]).to_numpy().reshape(-1, n_dims)
    )
    return product


def _iter_incidence_matrices(doc_terms: pa.Array) -> Iterator[np.ndarray]:
    """Yield a binary document-term matrix for each batch of texts."""
    for start in range(0, len(doc_terms), _TEXTS_PER_BATCH):
        batch = doc_terms.slice(start, _TEXTS_PER_BATCH)
        matrix = np.zeros((len(batch), TERM_BUCKETS), np.float32)
        matrix[
            np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy()),
            batch.flatten().to_numpy(),
        ] = 1
        yield matrix


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def _to_term_vector_batch(matrix: np.ndarray) -> pa.RecordBatch:
    n_rows, n_dims = matrix.shape
    vectors = pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_dims, matrix.ravel()
    )
    return pa.record_batch(
        {"term": np.arange(n_rows, dtype=np.int32), "vector": vectors}
    )
