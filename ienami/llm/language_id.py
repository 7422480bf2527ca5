"""Span-level language identification.

A word is a run of letters in a single script. The script determines the candidate languages, which are scored with
character n-grams. Viterbi decoding then finds the best label sequence over all words, with a penalty for each
language switch.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    parent_indices,
    sums,
    to_binary,
    to_list_array,
)
from ienami.llm.tables import draw
from ienami.llm.words import ngram_hashes, apply_text_udf, iter_chunks, sanitized_text
from ienami.operators.joins import skew_aware_join
from ienami.sources.folders import materialize

# Inclusive Unicode code point ranges for each script. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
# A language is a candidate for a script if at least this fraction of its training words use that script.
MIN_SCRIPT_SHARE = 0.01
NGRAM_ORDERS = range(1, 5)
# Number of n-gram hash buckets per language, reduced if the weight table would exceed MAX_WEIGHTS.
BUCKETS = 1 << 18
MAX_WEIGHTS = 1 << 24
# Fixed-point scale for scores. Integer arithmetic makes equally good paths tie exactly.
UNITS_PER_NAT = 16
# Cap, in nats, on one word's evidence against a candidate language, so a name or typo cannot start a new span.
MAX_WORD_EVIDENCE = 8
WORDS_PER_LANE = 128

_NUM_CODE_POINTS = 0x32400
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_CHUNK_BYTES = 2 << 20
_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<lang: string, start: bigint, end: bigint>>>"


class CodePointTable(NamedTuple):
    """Lookup arrays by code point: script id (0 unless a letter or mark), lowercase code point and letter flag."""

    script: np.ndarray
    lowered: np.ndarray
    is_letter: np.ndarray


class ScriptWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    `text`, `start`, `end` and `number` (the word id) have one entry per occurrence. `script`, `lengths` and the
    flattened `letters` describe the distinct words, in word id order.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    number: np.ndarray
    script: np.ndarray
    letters: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: CodePointTable) -> "ScriptWords":
        """Split texts into words at script boundaries, dropping runs that contain only marks."""
        code_points = np.frombuffer(
            "\n".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        )
        code_points = np.minimum(code_points, _NUM_CODE_POINTS - 1, dtype=np.intp)
        scripts = alphabet.script[code_points]
        boundaries = np.flatnonzero(np.diff(scripts, prepend=np.uint8(0)))
        word_runs = np.flatnonzero(scripts[boundaries])
        start = boundaries[word_runs]
        end = boundaries[word_runs + 1]
        words = to_binary(
            alphabet.lowered[code_points[scripts > 0]], lengths_to_offsets(end - start)
        ).dictionary_encode()
        letters, word_offsets = from_binary(words.dictionary, np.uint32)
        word_ids = np.asarray(words.indices)
        has_letter = (
            sums(alphabet.is_letter[letters], np.diff(word_offsets))[word_ids] > 0
        )
        start = start[has_letter]
        end = end[has_letter]
        word_ids = word_ids[has_letter]
        offsets = lengths_to_offsets(np.asarray(pc.utf8_length(texts)) + 1)
        text_idx = parent_indices(np.diff(np.searchsorted(start, offsets)))
        script = alphabet.script[letters[word_offsets[:-1]]]
        return cls(
            text_idx,
            start - offsets[text_idx],
            end - offsets[text_idx],
            word_ids,
            script,
            letters,
            np.diff(word_offsets),
        )

    def ngrams(self, n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word ids and hash buckets for the n-grams of each distinct, space-padded word, one order at a time."""
        padded = np.insert(
            self.letters, np.repeat(lengths_to_offsets(self.lengths), 2)[1:-1], ord(" ")
        ).astype(np.uint64)
        for word_ids, hashes in ngram_hashes(
            padded, parent_indices(self.lengths + 2), NGRAM_ORDERS
        ):
            yield word_ids, (hashes >> np.uint64(32)).view(np.int64) * n_buckets >> 32


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: languages (most frequent first), n-gram log-probabilities by bucket and candidates by script."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray
    alphabet: CodePointTable

    def label(self, docs: DataFrame, switch_penalty: float = 16.0) -> DataFrame:
        """Add `lang_pred`, `score` and `spans` from the full text, without a shuffle. `switch_penalty` is in nats.

        `spans` holds each span's language, start and exclusive end, in code points. `lang_pred` is the language with
        the most words, with ties going to the one more frequent in training. `score` is its fraction of the words,
        with each span weighted by its posterior probability. Words in a script not seen in training take the language
        of their neighbours.

        A text that is null or has no letters is labelled `und` with score 0 and no spans, as is every text if no
        language was learned. All rows and other columns are preserved; existing output columns are overwritten.
        """
        penalty = round(switch_penalty * UNITS_PER_NAT)
        max_bytes = _CHUNK_BYTES * 8 // max(len(self.languages), 8)
        labelled = docs.withColumn(
            "spans",
            apply_text_udf(
                lambda texts: self._label(texts, penalty), _RESULT_SCHEMA, max_bytes
            ),
        )
        return labelled.withColumns(
            {"lang_pred": F.col("spans.lang"), "score": F.col("spans.score")}
        ).withColumn("spans", F.col("spans.spans"))

    def word_scores(self, words: ScriptWords, penalty: int) -> np.ndarray:
        """Return the score of each word in each language, relative to the word's best language."""
        log_probs = sum(
            sums(
                self.weights[buckets],
                np.bincount(word_ids, minlength=len(words.lengths)),
            )
            for word_ids, buckets in words.ngrams(len(self.weights))
        ) / len(NGRAM_ORDERS)
        is_candidate = self.candidates[words.script]
        relative_scores = np.clip(
            log_probs
            - log_probs.max(1, keepdims=True, where=is_candidate, initial=-np.inf),
            -MAX_WORD_EVIDENCE,
            0,
        )
        non_candidate_scores = np.where(
            is_candidate.any(1, keepdims=True), -2 * penalty - 1, 0
        )
        return np.where(
            is_candidate, np.rint(relative_scores * UNITS_PER_NAT), non_candidate_scores
        ).astype(np.int32)[words.number]

    def _label(self, texts: pa.Array, penalty: int) -> pa.Array:
        words = ScriptWords.of(texts, self.alphabet)
        n_words = np.bincount(words.text, minlength=len(texts))
        scores = self.word_scores(words, penalty)
        span_starts, lang_ids = viterbi_decode_spans(scores, n_words, penalty)
        span_lengths = np.diff(span_starts, append=len(scores))
        text_idx = words.text[span_starts]

        span_scores = sums(scores, span_lengths) / UNITS_PER_NAT
        odds = np.exp(span_scores - span_scores.max(1, keepdims=True))
        word_counts, confidence = np.zeros((2, len(texts), len(self.languages)))
        np.add.at(word_counts, (text_idx, lang_ids), span_lengths)
        np.add.at(
            confidence,
            (text_idx, lang_ids),
            span_lengths * odds[np.arange(len(span_starts)), lang_ids] / odds.sum(1),
        )
        best_lang = word_counts.argmax(1)
        score = (
            confidence[np.arange(len(texts)), best_lang]
            / np.maximum(n_words, 1)
            * self.candidates.any()
        )

        lang_codes = pa.array([*self.languages, "und"])
        span_fields = [
            lang_codes.take(lang_ids),
            words.start[span_starts],
            words.end[span_starts + span_lengths - 1],
        ]
        spans = pa.StructArray.from_arrays(span_fields, ["lang", "start", "end"])
        columns = [
            lang_codes.take(np.where(n_words > 0, best_lang, len(self.languages))),
            np.minimum(score, 1.0),
            to_list_array(spans, np.bincount(text_idx, minlength=len(texts))),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "spans"])


def fit_language_identifier(
    docs: DataFrame, max_rows_per_language: int = 10_000
) -> LanguageIdentifier:
    """Fit on `text` and `lang`, downsampling each language to about `max_rows_per_language` documents.

    Rows with a null language are ignored. Counting is distributed; only the totals are collected to the driver.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", F.col("lang").cast("string"), "text"
    )
    lang_counts = materialize(labelled.groupBy("lang").count())
    languages = [
        row.lang for row in lang_counts.orderBy(F.desc("count"), "lang").collect()
    ] or ["und"]
    alphabet = _build_code_point_table()
    n_buckets = min(BUCKETS, -(-MAX_WEIGHTS // len(languages)))

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), n_buckets + _NUM_SCRIPTS))
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            lang_ids = np.asarray(pc.index_in(chunk["lang"], pa.array(languages)))
            for lang_id in np.unique(lang_ids):
                words = ScriptWords.of(
                    chunk["text"].filter(lang_ids == lang_id), alphabet
                )
                word_counts = np.bincount(words.number, minlength=len(words.lengths))
                counts[lang_id, n_buckets:] += np.bincount(
                    words.script, word_counts, _NUM_SCRIPTS
                )
                for word_ids, buckets in words.ngrams(n_buckets):
                    counts[lang_id, :n_buckets] += np.bincount(
                        buckets, word_counts[word_ids], n_buckets
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})

    sample = skew_aware_join(
        labelled, lang_counts, ["lang"], spread_by=["doc_id"]
    ).filter(draw("doc_id") * F.col("count") < max_rows_per_language)
    partial_counts = sample.select("lang", sanitized_text()).mapInArrow(
        count_features, "cell bigint, n double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    count_matrix = np.zeros((len(languages), n_buckets + _NUM_SCRIPTS))
    count_matrix.flat[np.asarray(totals["cell"])] = np.asarray(totals["n"])
    ngram_counts = count_matrix[:, :n_buckets].T
    script_counts = count_matrix[:, n_buckets:].T

    # Use the same probability floor for all languages, so an unseen n-gram does not favour any of them.
    weights = np.log(
        ngram_counts / np.maximum(ngram_counts.sum(0), 1)
        + 0.5 / max(ngram_counts.sum(0).mean(), 1)
    )
    candidates = (script_counts > 0) & (
        script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(0)
    )
    return LanguageIdentifier(
        languages, np.ascontiguousarray(weights, np.float32), candidates, alphabet
    )


def viterbi_decode_spans(
    scores: np.ndarray, n_words: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and language id of every span on each text's best path, in order."""
    text_offsets = lengths_to_offsets(n_words[n_words > 0])
    is_text_start = np.zeros(len(scores), bool)
    is_text_start[text_offsets[:-1]] = True
    path_scores = _viterbi_forward(scores, np.where(is_text_start, 0, penalty))

    # A path switches into a language if, at the previous word, that language trailed the best by more than the penalty.
    is_span_start = is_text_start | (np.roll(path_scores, 1, axis=1) < -penalty)
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(scores), dtype=np.int32), axis=1
    )
    lang_by_start = np.full(len(scores), -1)
    span_ends = text_offsets[1:] - 1
    while len(span_ends):
        lang_ids = path_scores[:, span_ends].argmax(0)
        span_starts = backpointers[lang_ids, span_ends]
        lang_by_start[span_starts] = lang_ids
        span_ends = span_starts[~is_text_start[span_starts]] - 1
    span_starts = np.flatnonzero(lang_by_start >= 0)
    return span_starts, lang_by_start[span_starts]


def _viterbi_forward(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the score of the best path ending at each (language, word), relative to the best path at that word.

    Words are split into lanes that are processed in parallel. A lane is recomputed until its initial state matches
    the previous lane's final state. The result is exact, and paths converge so quickly that few lanes run more than
    twice (Maleki et al., "Parallelizing dynamic programming through rank convergence", 2014).
    """
    n_words, n_languages = scores.shape
    padding = -n_words % WORDS_PER_LANE
    emissions = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, WORDS_PER_LANE, n_languages)
        .transpose(1, 2, 0)
    )
    switch_scores = (
        -np.pad(penalties, (0, padding)).astype(np.int32).reshape(-1, WORDS_PER_LANE).T
    )
    path_scores = np.empty(emissions.shape, np.int32)
    initial_states = np.zeros(emissions.shape[1:], np.int32)
    lanes = np.arange(emissions.shape[2])
    while len(lanes):
        prev_state = initial_states[:, lanes]
        states = emissions.take(lanes, axis=2)
        for state, switch_score in zip(states, switch_scores.take(lanes, axis=1)):
            state += np.maximum(prev_state, switch_score)
            state -= state.max(0)
            prev_state = state
        path_scores[:, :, lanes] = states
        lanes = (
            np.flatnonzero((path_scores[-1, :, :-1] != initial_states[:, 1:]).any(0))
            + 1
        )
        initial_states[:, lanes] = path_scores[-1][:, lanes - 1]
    return path_scores.transpose(1, 2, 0).reshape(n_languages, -1)[:, :n_words]


@cache
def _build_code_point_table() -> CodePointTable:
    characters = [chr(code_point) for code_point in range(_NUM_CODE_POINTS)]
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    script = np.full(_NUM_CODE_POINTS, _NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = script_id
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    return CodePointTable(
        script * np.isin(categories, ["L", "M"]), lowercase, categories == "L"
    )
