"""Tests for the quality and toxicity classifiers: solver optimality and accuracy on held-out rows."""

import random
import zlib

import numpy as np
import pytest

from ienami.llm import queries, toxicity
from ienami.llm.linear import Indicators, fit_logistic, sample_labelled_docs, sigmoid
from ienami.llm.quality import SupportVectorMachine, fit_quality_classifier
from ienami.llm.tables import draw
from ienami.llm.toxicity import fit_toxicity_chain
from ienami.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_as_map, read_rows, collect_rows


def dense_to_indicators(dense: np.ndarray) -> Indicators:
    return Indicators(np.nonzero(dense)[1], dense.sum(axis=1), dense.shape[1])


@pytest.fixture(scope="module")
def noisy():
    rng = np.random.default_rng(1)
    dense = rng.random((300, 25)) < 0.3
    return dense, dense @ rng.normal(size=25) + rng.normal(size=300) > 0


def test_logistic_regression_converges_to_zero_gradient(noisy):
    dense, targets = noisy
    weights = fit_logistic(
        dense_to_indicators(dense),
        np.ones((300, 1)),
        targets.astype(float),
        np.ones(26),
    )
    inputs = np.column_stack([dense, np.ones(300)])
    assert np.abs((sigmoid(inputs @ weights) - targets) @ inputs + weights).max() < 0.01


def test_dual_coordinate_descent_matches_subgradient_descent_objective(noisy):
    dense, is_good = noisy
    svm = SupportVectorMachine.fit(dense_to_indicators(dense), is_good, cost=1.0)
    scaled = dense * svm.ratios
    inputs = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(300)]
    )
    signed = inputs * np.where(is_good, 1, -1)[:, None]

    def objective(weights):
        return weights @ weights / 2 + np.maximum(1 - signed @ weights, 0).sum()

    reference_weights = np.zeros(26)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights - signed[signed @ reference_weights < 1].sum(axis=0)
        ) / step
    assert objective(np.append(svm.weights, svm.bias)) < 1.01 * objective(
        reference_weights
    )


def test_classifier_chain_trains_on_out_of_fold_predictions(monkeypatch):
    # Each text has a unique feature, so in-sample predictions would leak its label.
    labels = np.random.default_rng(2).random(80) < 0.5
    monkeypatch.setattr(toxicity, "MIN_EVIDENCE", 0)
    captured_inputs = []
    original_fit = toxicity.Link.fit
    monkeypatch.setattr(
        toxicity.Link,
        "fit",
        lambda *args: captured_inputs.append(args[1]) or original_fit(*args),
    )
    features = dense_to_indicators(np.eye(80, dtype=bool))
    first_classifier, _ = toxicity.fit_classifier_chain(
        features, np.array([labels, labels]), folds=4, penalty=0.01
    )
    assert (
        (first_classifier.predict(features, np.empty((80, 0))) > 0.5) == labels
    ).all()
    assert len(np.unique(captured_inputs[-1])) <= 4


def test_toxicity_chain_classifies_unseen_and_edge_case_rows(spark):
    # The marker words are synthetic.
    rng = random.Random(3)
    truth = [
        (doc_id, int(doc_id % 5 == 0), int(doc_id % 7 == 0)) for doc_id in range(400)
    ]
    texts = [
        (doc_id, generate_text(rng, 30) + " grobnik" * rude + " smashu!" * threat)
        for doc_id, rude, threat in truth
    ]
    labels = [
        (doc_id, rude, threat, rude | threat) for doc_id, rude, threat in truth[:300]
    ]
    labels += [
        (901, 0, 0, 0),
        (902, None, 0, 0),
        (None, 1, 1, 1),
        (5555, 1, 1, 1),
        labels[0],
    ]
    docs = with_conflicting_columns(documents(spark, texts + EDGE_CASE_ROWS))
    schema = "doc_id bigint, rude int, threat int, toxic int"
    scored_df = fit_toxicity_chain(
        docs, create_literal_df(spark, labels, schema), ["rude", "threat", "toxic"]
    ).score(docs)
    assert scored_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        scored_df
    )

    rows = collect_rows(scored_df)
    by_id = {row["doc_id"]: row for row in rows}
    assert len(rows) == 400 + len(EDGE_CASE_ROWS)
    for doc_id, rude, threat in truth[300:]:
        scores = by_id[doc_id]["categories"]
        assert (
            scores["rude"] > 0.5,
            scores["threat"] > 0.5,
            by_id[doc_id]["toxic"],
        ) == (rude, threat, rude | threat)
    assert not any(by_id[doc_id]["toxic"] for doc_id, _ in EDGE_CASE_ROWS)
    assert (
        by_id[901]["score"] == by_id[902]["score"]
        and by_id[907]["score"] == by_id[908]["score"]
    )


def test_quality_classifier_scores_unseen_and_edge_case_rows(spark):
    rng = random.Random(4)
    texts = [
        (n, generate_text(rng, 40).replace(" ", " " if n % 4 else " | "))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(150)] + [
        (901, 0),
        (902, None),
        (None, 1),
        (1, 1),
    ]
    docs = with_conflicting_columns(documents(spark, texts + EDGE_CASE_ROWS))
    scored_df = fit_quality_classifier(
        docs, create_literal_df(spark, labels, "doc_id bigint, quality int")
    ).score(docs)
    rows = collect_rows(scored_df)
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert scored_df.columns == docs.columns and len(rows) == 200 + len(EDGE_CASE_ROWS)
    assert all((scores[n] > 0.5) == (n % 4 > 0) for n in range(150, 200))
    assert all(0 <= value <= 1 for value in scores.values())
    assert scores[901] == scores[902] == scores[903] and scores[907] == scores[908]


@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_toxicity_chain])
def test_classifiers_handle_empty_and_single_class_labels(spark, fit):
    docs = documents(spark, [(doc_id, f"text number {doc_id}") for doc_id in range(9)])

    def fit_and_score(labels):
        model = fit(
            docs,
            create_literal_df(spark, labels, "doc_id bigint, quality int, toxic int"),
        )
        return collect_as_map(model.score(docs), "doc_id", "score").values()

    assert set(fit_and_score([])) == {0.5}
    assert min(fit_and_score([(doc_id, 1, 1) for doc_id in range(6)])) > 0.5


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(
        spark, [(doc_id, "x" * 100) for doc_id in range(200)] + [(200, "x" * 10_000)]
    )
    labels_df = create_literal_df(
        spark, [(doc_id, 1) for doc_id in range(400)], "doc_id bigint, good int"
    )
    assert (
        sample_labelled_docs(
            docs, labels_df, ["good"], max_rows=50, max_bytes=10**6
        ).count()
        == 50
    )
    assert (
        sample_labelled_docs(
            docs, labels_df, ["good"], max_rows=500, max_bytes=1050
        ).count()
        == 10
    )


@pytest.mark.parametrize(
    "query, label, verdict, least",
    [
        (queries.quality_scores, "quality", "predicted", 0.95),
        (queries.toxicity_scores, "toxic", "toxic", 0.9),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, large_dir, query, label, verdict, least
):
    by_id = {row["doc_id"]: row for row in collect_rows(query(spark, large_dir))}
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in by_id.items()
    )
    held_out = [
        row
        for row in read_rows(large_dir, "labels")
        if by_id[row["doc_id"]]["held_out"]
    ]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    by_id[row["doc_id"]][verdict] == value
                    for row in held_out
                    if row[label] == value
                ]
            )
            >= least
        )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, small_dir, tmp_path
):
    def flip_held_out_label(row):
        return row["quality"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)

    modified_dir = write_corpus(
        tmp_path,
        documents=[
            (row["doc_id"], row["text"], None, None, None)
            for row in read_rows(small_dir, "documents")
        ][::-1],
        labels=[
            (row["doc_id"], flip_held_out_label(row), None)
            for row in read_rows(small_dir, "labels")
        ],
    )
    before, after = (
        collect_as_map(queries.quality_scores(spark, path), "doc_id", "score")
        for path in (small_dir, modified_dir)
    )
    assert after == before


def test_duplicate_rows_and_long_texts_do_not_exhaust_sample_limits(spark):
    ids = [
        row.doc_id
        for row in spark.range(60).toDF("doc_id").orderBy(draw("doc_id")).collect()
    ]
    skewed_rows = [(ids[0], "again")] * 500 + [(ids[1], "x" * 600), (ids[2], "y" * 600)]
    docs = documents(spark, skewed_rows + [(doc_id, "short") for doc_id in ids[3:]])
    labels_df = create_literal_df(
        spark, [(doc_id, 1) for doc_id in ids], "doc_id bigint, quality int"
    )
    sample_df = sample_labelled_docs(
        docs, labels_df, ["quality"], max_rows=100, max_bytes=1000
    )
    assert sorted(row["text"] for row in collect_rows(sample_df)) == [
        "again",
        *["short"] * 57,
        "x" * 600,
    ]
