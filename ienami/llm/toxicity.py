"""Multi-label toxicity classification with a chain of linear classifiers.

Follows Read et al., "Classifier chains for multi-label classification" (2011). Each link takes a text's word features
and the probabilities predicted by the preceding links. Training uses out-of-fold predictions for those probabilities,
so each link weights its predecessors by how well they perform on held-out data.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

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
from ienami.llm.ragged import from_binary, parent_indices, runs, to_binary
from ienami.llm.words import hash_strings, apply_text_udf, split_words

# Common abusive English words by category. Used only to categorize training texts that are already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}
# Stems are approximated by word prefixes of these lengths.
STEM_LENGTHS = (4, 5, 6, 7)
MAX_WORDS_PER_STEM = 32
# Per-link feature limit and minimum G statistic, set high enough to reject chance hits among millions of candidates.
MAX_FEATURES = 4096
MIN_EVIDENCE = 15.0


@dataclass(frozen=True)
class Link:
    """Logistic regression for one category, using selected word features, text length and preceding predictions."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: Indicators,
        prev_probs: np.ndarray,
        is_positive: np.ndarray,
        penalty: float,
    ) -> "Link":
        """Fit a link. `prev_probs` has one column of probabilities per preceding link."""
        features = _select_discriminative_features(rows, is_positive)
        dense = _build_dense_features(rows, prev_probs)
        penalties = np.full(len(features) + dense.shape[1], penalty)
        penalties[-1] = 1e-2
        return cls(
            features,
            fit_logistic(
                rows.of_features(features), dense, is_positive.astype(float), penalties
            ),
        )

    def predict(self, rows: Indicators, prev_probs: np.ndarray) -> np.ndarray:
        """Return the category's probability for each text."""
        word_logits = rows.of_features(self.features).dot(self.weights)
        return sigmoid(
            word_logits
            + _build_dense_features(rows, prev_probs)
            @ self.weights[len(self.features) :]
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain with one link per category, in prediction order."""

    links: dict[str, Link]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `categories` (per-category probabilities), `score` (the last one) and `toxic` (score > `threshold`).

        Scores full texts without a shuffle. Null texts are scored as empty strings, and identical texts get identical
        scores. All rows and other columns are preserved; existing columns with these three names are overwritten.
        """
        fields = ", ".join(f"`{name}`: double" for name in self.links)
        scored = docs.withColumn(
            "categories",
            apply_text_udf(self._predict, f"struct<{fields}>", FEATURE_CHUNK_BYTES),
        )
        overall_score = F.col("categories")[list(self.links)[-1]]
        return scored.withColumns(
            {"score": overall_score, "toxic": overall_score > threshold}
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        rows = word_indicators(texts)
        probs = np.empty((len(texts), 0))
        for link in self.links.values():
            probs = np.column_stack([probs, link.predict(rows, probs)])
        return pa.StructArray.from_arrays(list(probs.T.copy()), list(self.links))


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    *,
    seed_words: Mapping[str, Sequence[str]] | None = None,
    folds: int = 4,
    penalty: float = 0.1,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> ToxicityChain:
    """Fit a chain to the 0/1 `categories` columns of `labels`, on at most `max_rows` documents and `max_bytes` of text.

    The last category is the overall toxicity label. If finer labels are unavailable, `seed_words` prepends weakly
    labelled categories to the chain: a training text is positive if it is toxic and contains one of the category's
    seed words. Rows with a null label are ignored. With no labelled documents, every probability is 0.5.
    """
    sample = sample_labelled_docs(docs, labels, categories, max_rows, max_bytes)
    weak_labels = {
        name: F.col(categories[-1]) & _contains_any_word(words)
        for name, words in (seed_words or {}).items()
    }
    label_cols = [*weak_labels, *categories]
    rows, targets = collect_examples(
        sample.withColumns(weak_labels), word_indicators, label_cols
    )
    return ToxicityChain(
        dict(
            zip(
                label_cols,
                fit_classifier_chain(rows, targets, folds, penalty),
                strict=True,
            )
        )
    )


def fit_classifier_chain(
    rows: Indicators, targets: np.ndarray, folds: int, penalty: float
) -> list[Link]:
    """Fit one link per row of `targets`, using the out-of-fold predictions of the preceding links as features."""
    fold_ids = np.arange(len(rows.lengths)) % folds
    links = []
    prev_probs = np.empty((len(fold_ids), 0))
    for is_positive in targets[:-1]:
        links.append(Link.fit(rows, prev_probs, is_positive, penalty))
        oof_probs = np.empty(len(fold_ids))
        for is_holdout in (fold_ids == fold for fold in range(folds)):
            link = Link.fit(
                rows.of_texts(~is_holdout),
                prev_probs[~is_holdout],
                is_positive[~is_holdout],
                penalty,
            )
            oof_probs[is_holdout] = link.predict(
                rows.of_texts(is_holdout), prev_probs[is_holdout]
            )
        prev_probs = np.column_stack([prev_probs, oof_probs])
    return [*links, Link.fit(rows, prev_probs, targets[-1], penalty)]


def word_indicators(texts: pa.Array) -> Indicators:
    """Extract each text's distinct lowercased words and their count per stem, splitting on ASCII non-alphanumerics."""
    translation_table = np.array(
        [code if code > 127 or chr(code).isalnum() else 32 for code in range(256)],
        np.uint8,
    )
    data, offsets = from_binary(pc.utf8_lower(texts))
    words = split_words(to_binary(translation_table[data], offsets).view(pa.string()))
    word_idx, text_idx = np.divmod(
        runs(np.sort(words.numbers * len(texts) + parent_indices(words.lengths)))[0],
        len(texts),
    )
    parts = [(text_idx, hash_strings(words.vocabulary)[word_idx])]
    word_lengths = np.asarray(pc.utf8_length(words.vocabulary))[word_idx]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, stem_length
        ).dictionary_encode()
        stem_hashes = ~hash_strings(stems.dictionary)[np.asarray(stems.indices)]
        longer_idx = np.flatnonzero(word_lengths > stem_length)
        parts.append((text_idx[longer_idx], stem_hashes[word_idx[longer_idx]]))
    return Indicators.of_hashes(parts, len(texts), up_to=MAX_WORDS_PER_STEM)


def _contains_any_word(words: Sequence[str]) -> Column:
    return F.col("text").rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
    )


def _build_dense_features(rows: Indicators, prev_probs: np.ndarray) -> np.ndarray:
    """Stack preceding predictions, text length and an intercept. Length controls for chance matches in long texts."""
    return np.column_stack(
        [prev_probs, rows.lengths / 1000, np.ones(len(rows.lengths))]
    )


def _select_discriminative_features(
    rows: Indicators, is_positive: np.ndarray
) -> np.ndarray:
    """Select features overrepresented in positive examples relative to their share of all text, using a G-test."""
    positives = rows.of_texts(is_positive)
    pos_share = (len(positives.features) + 1) / (len(rows.features) + 2)
    candidates, pos_counts = np.unique(positives.features, return_counts=True)
    total_counts = rows.frequencies()[candidates]
    neg_counts = total_counts - pos_counts
    g_statistic = 2 * pos_counts * np.log(pos_counts / (total_counts * pos_share))
    g_statistic += (
        2
        * neg_counts
        * np.log(np.maximum(neg_counts, 1) / (total_counts * (1 - pos_share)))
    )
    significant = np.flatnonzero(
        (pos_counts > total_counts * pos_share) & (g_statistic >= MIN_EVIDENCE)
    )
    return candidates[
        significant[np.argsort(-g_statistic[significant], kind="stable")[:MAX_FEATURES]]
    ]
