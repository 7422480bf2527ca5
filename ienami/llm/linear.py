"""Shared utilities for linear text classifiers: feature hashing, bounded training samples and logistic regression."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.llm.ragged import from_list_array, parent_indices, sums, to_list_array
from ienami.llm.tables import draw
from ienami.llm.words import apply_text_udf, sanitized_text
from ienami.operators.frames import create_literal_df
from ienami.sources.folders import materialize

FEATURE_BITS = 22
# Default size limits for a training sample.
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 24 << 20
# Each word produces several features, so texts are processed in small chunks.
FEATURE_CHUNK_BYTES = 1 << 20


class Indicators(NamedTuple):
    """A sparse matrix with `width` columns, stored as feature indices per text. An index listed twice has value 2."""

    features: np.ndarray
    lengths: np.ndarray
    width: int = 1 << FEATURE_BITS

    @classmethod
    def of_hashes(
        cls,
        occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
        n_texts: int,
        up_to: int = 1,
    ) -> "Indicators":
        """Build the matrix from (text index, 64-bit hash) arrays, capping each feature's count per text at `up_to`."""
        shift = np.uint64(64 - FEATURE_BITS)
        keys = np.concatenate(
            [
                text_idx << FEATURE_BITS | (hashes >> shift).view(np.int64)
                for text_idx, hashes in occurrences
            ]
        )
        keys.sort()
        keys = np.append(keys[:up_to], keys[up_to:][keys[up_to:] != keys[:-up_to]])
        features = (keys & (1 << FEATURE_BITS) - 1).astype(np.int32)
        return cls(features, np.bincount(keys >> FEATURE_BITS, minlength=n_texts))

    def of_texts(self, mask: np.ndarray) -> "Indicators":
        """Filter rows with a boolean mask."""
        return self._replace(
            features=self.features[np.repeat(mask, self.lengths)],
            lengths=self.lengths[mask],
        )

    def of_features(self, feature_ids: np.ndarray) -> "Indicators":
        """Select the given columns and reindex them in the order listed."""
        index_map = np.full(self.width, -1, np.int32)
        index_map[feature_ids] = np.arange(len(feature_ids))
        features = index_map.take(self.features)
        selected_idx = np.flatnonzero(features >= 0)
        lengths = np.diff(
            np.searchsorted(selected_idx, np.cumsum(self.lengths)), prepend=0
        )
        return self._replace(
            features=features[selected_idx], lengths=lengths, width=len(feature_ids)
        )

    def frequencies(self) -> np.ndarray:
        """Return the total count of each feature."""
        counts = np.zeros(self.width, np.int32)
        np.add.at(counts, self.features, np.int32(1))
        return counts

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return sums(weights.take(self.features), self.lengths)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample at most `max_rows` labelled documents, totalling at most `max_bytes` of text.

    Returns `text`, a pseudorandom `draw` and the binary `label_cols`. Sampling order depends only on the ids. Label
    rows with a null or no matching document are dropped, conflicting labels for an id resolve to 1, and duplicate ids
    keep the lexicographically greatest text. Texts that exceed the remaining byte budget are skipped. Only sampled
    texts are shuffled.
    """
    valid_labels = materialize(
        labels.select("doc_id", *label_cols)
        .dropna()
        .groupBy("doc_id")
        .agg(*(F.max(F.col(name).cast("boolean")).alias(name) for name in label_cols))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", draw("doc_id"))
    )
    candidates = valid_labels.filter(
        F.col("draw") * valid_labels.count() < 2 * max_rows
    )
    sampled_labels = F.broadcast(candidates.orderBy("draw").limit(max_rows))
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("draw", sanitized_text(), *label_cols)
    )
    sample = materialize(
        texts.groupBy("draw", *label_cols).agg(F.max("text").alias("text"))
    )

    selected_keys, remaining_bytes = [], max_bytes
    for sample_key, n_bytes in sorted(
        sample.select("draw", F.octet_length("text")).collect()
    ):
        if n_bytes <= remaining_bytes:
            selected_keys.append((sample_key,))
            remaining_bytes -= n_bytes
    return sample.join(
        F.broadcast(create_literal_df(docs.sparkSession, selected_keys, "draw double")),
        "draw",
        "left_semi",
    )


def collect_examples(
    sample: DataFrame,
    extract_features: Callable[[pa.Array], Indicators],
    label_cols: Sequence[str],
) -> tuple[Indicators, np.ndarray]:
    """Extract features from a `sample_labelled_docs` result on the executors and collect them to the driver.

    Returns the feature matrix and a label array with one row per label column.
    """
    features = apply_text_udf(
        lambda texts: to_list_array(*extract_features(texts)[:2]),
        "array<int>",
        FEATURE_CHUNK_BYTES,
    )
    table = (
        sample.select("draw", features.alias("features"), *label_cols)
        .toArrow()
        .sort_by("draw")
    )
    return Indicators(*from_list_array(table["features"])), np.array(
        [np.asarray(table[name], bool) for name in label_cols]
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    sparse: Indicators, dense: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by Newton's method, with one L2 penalty per column.

    Returns the weights of the sparse columns followed by those of the dense columns.
    """
    text_idx = parent_indices(sparse.lengths)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return sparse.dot(weights) + dense @ weights[sparse.width :]

    def transpose_dot(row_values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(sparse.features, row_values[text_idx], sparse.width),
                row_values @ dense,
            ]
        )

    def compute_loss(weights: np.ndarray) -> float:
        margins = compute_margins(weights)
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(len(penalties))
    for _ in range(50):
        probabilities = sigmoid(compute_margins(weights))
        gradient = transpose_dot(probabilities - targets) + penalties * weights
        if np.abs(gradient).max() < 1e-2:
            break
        curvature = probabilities * (1 - probabilities)
        step = _conjugate_gradients(
            lambda v: transpose_dot(curvature * compute_margins(v)) + penalties * v,
            gradient,
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(100):
        product = matvec(direction)
        residual_norm_sq = residual @ residual
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 1e-3 * (rhs @ rhs):
            break
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
