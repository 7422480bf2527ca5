import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ienami.llm import language_id, queries
from ienami.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_rows

# Synthetic languages: two in Latin script, one in Cyrillic and one in kana.
SYLLABLES = {
    "aa": "ka ki mo no ra ta",
    "bb": "sch ung ler bel üb zw",
    "cc": "да ни ко ра ст",
    "dd": "あ か の カ ル",
}


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(12)
    rows = [
        (n, generate_text(rng, 50, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa", *SYLLABLES] * 10)
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS] + [
        (950, None, "bb"),
        (None, "", "bb"),
    ]
    docs = create_literal_df(spark, rows, "doc_id bigint, text string, lang string")
    return language_id.fit_language_identifier(with_conflicting_columns(docs))


@pytest.mark.parametrize("penalty", [0, 3, 40])
def test_chunked_viterbi_matches_reference_path_score(monkeypatch, penalty):
    monkeypatch.setattr(language_id, "WORDS_PER_LANE", 4)
    n_words = np.array([0, 1, 7, 0, 300, 2, 64, 0])
    scores = -np.random.default_rng(penalty).integers(
        0, 9, (n_words.sum(), 3), np.int32
    )
    span_starts, span_langs = language_id.viterbi_decode_spans(scores, n_words, penalty)
    path = np.repeat(span_langs, np.diff(span_starts, append=len(scores)))
    boundaries = np.cumsum(n_words)[:-1]
    for text_scores, text_path in zip(
        np.split(scores, boundaries), np.split(path, boundaries)
    ):
        best_scores = np.zeros(3)
        for word_scores in text_scores:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + word_scores
            )
        emission_score = text_scores[np.arange(len(text_path)), text_path].sum()
        assert (
            emission_score - penalty * np.count_nonzero(np.diff(text_path))
            == best_scores.max()
        )


def test_mixed_language_text_is_labelled_per_span(spark, identifier):
    rng = random.Random(13)
    span_specs = [("bb", 20), ("aa", 60), ("cc", 1), ("aa", 9), ("dd", 10)]
    parts = [
        generate_text(rng, n_words, SYLLABLES[lang]) for lang, n_words in span_specs
    ]
    mixed_text = "😀 " + ". ".join(parts)
    loanword_text = f"{parts[1]} schung {parts[3]}".upper()
    mixed_row, loanword_row = collect_rows(
        identifier.label(documents(spark, [(1, mixed_text), (2, loanword_text)]))
    )
    spans = [
        (span["lang"], mixed_text[span["start"] : span["end"]])
        for span in mixed_row["spans"]
    ]
    assert spans == [(lang, part) for (lang, _), part in zip(span_specs, parts)]
    assert (mixed_row["lang_pred"], mixed_row["score"]) == ("aa", pytest.approx(0.69))
    assert [span["lang"] for span in loanword_row["spans"]] == ["aa"]


def test_labels_edge_case_rows(spark, identifier):
    extra_rows = [(1, "12 + 3 = 15 ́ 😀"), (2, "αβγ δε"), (3, "дани kamo")]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    labelled_df = identifier.label(docs)
    rows = collect_rows(labelled_df)
    assert labelled_df.columns == docs.columns and len(rows) == len(
        EDGE_CASE_ROWS + extra_rows
    )
    for row in rows:
        if row["doc_id"] in (1, 901, 902, 903):
            assert (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])
        else:
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
    assert [(row["lang_pred"], round(row["score"], 3)) for row in rows[-2:]] == [
        ("aa", 0.25),
        ("aa", 0.5),
    ]


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words")]).withColumn("lang", F.lit(None))
    (row,) = collect_rows(language_id.fit_language_identifier(docs).label(docs))
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    truth = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")}
    predictions = collect_rows(queries.document_languages(spark, medium_dir))
    assert len(predictions) == len(truth)
    assert (
        np.mean(
            [
                row["lang_pred"] == truth[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.98
    )
