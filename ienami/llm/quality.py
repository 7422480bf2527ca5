"""Text quality classification using a support vector machine with naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and bigrams" (2012), with the solver of Hsieh et al., "A dual coordinate descent
method for large-scale linear SVM" (2008).
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from ienami.llm.linear import (
    FEATURE_CHUNK_BYTES,
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    Indicators,
    collect_examples,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from ienami.llm.ragged import lengths_to_offsets, from_binary, parent_indices, to_binary
from ienami.llm.words import hash_strings, ngram_hashes, apply_text_udf, split_words

# Drop n-grams that occur in fewer training documents than this to avoid overfitting.
MIN_DOC_FREQUENCY = 3
CALIBRATION_FOLDS = 3
MAX_EPOCHS = 100
TOLERANCE = 0.02


@dataclass(frozen=True)
class SupportVectorMachine:
    """Linear SVM over binary features that are scaled by their log-count ratios and then L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, indicators: Indicators, is_positive: np.ndarray, cost: float
    ) -> "SupportVectorMachine":
        """Fit the SVM by minimising half the squared L2 norm of the weights plus `cost` times the hinge loss."""
        ratios = log_count_ratios(indicators, is_positive)
        norms = _row_norms(indicators, ratios)
        offsets = lengths_to_offsets(indicators.lengths)
        signs = np.where(is_positive, 1.0, -1.0)
        weights = np.zeros(indicators.width)
        bias = 0.0
        duals = np.zeros(len(signs))
        rng = np.random.default_rng(0)
        for _ in range(MAX_EPOCHS):
            max_step = 0.0
            for row in rng.permutation(len(signs)):
                features = indicators.features[offsets[row] : offsets[row + 1]].astype(
                    np.intp
                )
                values = ratios[features] / norms[row]
                gradient = signs[row] * (weights[features] @ values + bias) - 1
                step = min(
                    max(-gradient / (values @ values + 1), -duals[row]),
                    cost - duals[row],
                )
                if step:
                    duals[row] += step
                    weights[features] += step * signs[row] * values
                    bias += step * signs[row]
                    max_step = max(max_step, abs(step))
            if max_step < TOLERANCE:
                break
        return cls(ratios, weights, bias)

    def margins(self, indicators: Indicators) -> np.ndarray:
        """Return the signed margin of each row. Positive values indicate high-quality text."""
        return (
            indicators.dot(self.ratios * self.weights)
            / _row_norms(indicators, self.ratios)
            + self.bias
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted quality model: the selected n-gram features, the SVM and its Platt scaling parameters."""

    features: np.ndarray
    machine: SupportVectorMachine
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that the full text is high quality. Requires no shuffle.

        Null text is scored as empty text, which has a dedicated feature. Identical texts get identical scores. All
        rows and other columns are preserved, and an existing `score` column is overwritten.
        """
        return docs.withColumn("score", self.probability())

    def probability(self) -> Column:
        """Return the quality score of `text` as a column expression, for use in filters."""
        return apply_text_udf(self._probabilities, "double", FEATURE_CHUNK_BYTES)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        margins = self.machine.margins(
            ngram_indicators(texts).of_features(self.features)
        )
        return pa.array(sigmoid(self.slope * margins + self.intercept))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    cost: float = 1.0,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> QualityClassifier:
    """Train on the 0/1 column `label` of `labels`, using at most `max_rows` documents and `max_bytes` of text.

    Probabilities are calibrated on out-of-fold margins. Null labels are ignored. With no labelled documents, every
    text scores 0.5. If the labels contain only one class, that class is always predicted.
    """
    sample = sample_labelled_docs(docs, labels, [label], max_rows, max_bytes)
    indicators, (is_positive,) = collect_examples(sample, ngram_indicators, [label])
    features = np.flatnonzero(indicators.frequencies() >= MIN_DOC_FREQUENCY)
    indicators = indicators.of_features(features)

    margins = np.zeros(len(is_positive))
    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % CALIBRATION_FOLDS
    )
    for is_holdout in (folds == fold for fold in range(CALIBRATION_FOLDS)):
        svm = SupportVectorMachine.fit(
            indicators.of_texts(~is_holdout), is_positive[~is_holdout], cost
        )
        margins[is_holdout] = svm.margins(indicators.of_texts(is_holdout))
    return QualityClassifier(
        features,
        SupportVectorMachine.fit(indicators, is_positive, cost),
        *_fit_platt_scaling(margins, is_positive),
    )


def ngram_indicators(texts: pa.Array) -> Indicators:
    """Extract hashed binary features: word unigrams and bigrams, word-shape 1- to 4-grams, and a text length bucket.

    A word that repeats the previous word gets a reserved shape, so repetition is detected regardless of the word.
    """
    words = split_words(texts)
    text_indices = parent_indices(words.lengths)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.numbers]
    shape_hashes = ~hash_strings(_word_shapes(words.vocabulary))[words.numbers]
    shape_hashes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ] = 0
    length_buckets = np.frexp(words.lengths)[1].astype(np.uint64) + np.uint64(1)
    feature_hashes = chain(
        ngram_hashes(word_hashes, text_indices, range(1, 3)),
        ngram_hashes(shape_hashes, text_indices, range(1, 5)),
        ngram_hashes(length_buckets, np.arange(len(texts)), range(1, 2)),
    )
    return Indicators.of_hashes(feature_hashes, len(texts))


def log_count_ratios(indicators: Indicators, is_positive: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in the positive class to that in the negative class.

    Smoothing splits two pseudo-counts per feature in proportion to class size, so rare features stay near 0 even when
    the classes are highly imbalanced.
    """
    pos_counts = indicators.of_texts(is_positive).frequencies()
    neg_counts = indicators.of_texts(~is_positive).frequencies()
    pos_total = pos_counts.sum() + 1
    neg_total = neg_counts.sum() + 1
    smoothing = 2 / (pos_total + neg_total)
    return np.log(pos_counts / pos_total + smoothing) - np.log(
        neg_counts / neg_total + smoothing
    )


def _word_shapes(words: pa.Array) -> pa.Array:
    """Map words to shapes: `A` for ASCII uppercase, `a` for lowercase or non-ASCII characters, and `9` for digits.

    Other ASCII characters map to themselves. Runs of the same symbol are collapsed.
    """
    shape_lookup = np.arange(256, dtype=np.uint8)
    for first, last, symbol in (b"AZA", b"aza", b"099", b"\x80\xffa"):
        shape_lookup[first : last + 1] = symbol
    data, offsets = from_binary(words)
    symbols = shape_lookup[data]
    is_run_start = np.ones(len(symbols), bool)
    is_run_start[1:] = symbols[1:] != symbols[:-1]
    is_run_start[offsets[:-1]] = True
    return to_binary(symbols[is_run_start], lengths_to_offsets(is_run_start)[offsets])


def _row_norms(indicators: Indicators, ratios: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(indicators.dot(ratios**2), 1e-12))


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the sigmoid's slope and intercept. Targets are smoothed because the classes may be perfectly separable."""
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    targets = np.where(is_positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    empty_indicators = Indicators(
        np.empty(0, np.int32), np.zeros(len(margins), np.int64), 0
    )
    return fit_logistic(
        empty_indicators,
        np.column_stack([margins, np.ones(len(margins))]),
        targets,
        np.full(2, 1e-2),
    )
