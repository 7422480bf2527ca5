"""Tests comparing the shingle and embedding similarity joins with brute-force all-pairs results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ienami.llm import jaccard, queries, semantic_dedup, statements
from ienami.operators.frames import create_literal_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    connected_components,
    run_reference_sql,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_clusters(texts, shingle_size, threshold_pct, count_links=False):
    shingle_sets = []
    for words in map(words_of, texts):
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    component_ids = connected_components(range(len(shingle_sets)), edges)
    n_links = Counter(node for edge in edges for node in edge)
    rows = [
        {"doc_id": n, "n_shingles": len(shingles), "component_id": component_ids[n]}
        for n, shingles in enumerate(shingle_sets)
    ]
    return (
        [row | {"n_links": n_links[row["doc_id"]]} for row in rows]
        if count_links
        else rows
    )


def generate_near_duplicates(rng):
    """Generate near-duplicates around each threshold, transitive chains, and short texts from a tiny vocabulary."""

    def apply_random_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 1)
            ).split()
        return " ".join(words)

    texts = [generate_text(rng, rng.randint(0, 12), "a B") for _ in range(100)]
    for n_words, n_copies in ((120, 150), (60, 40), (30, 10), (300, 5)):
        base = generate_text(rng, n_words)
        texts += [apply_random_edits(base, rng.randint(0, 5)) for _ in range(n_copies)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 4))
    texts += [
        f"{texts[100]} {generate_text(rng, length)}" for length in range(1, 60, 3)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, block_rows", [(3, 90, 256), (5, 80, 8), (1, 50, 30)]
)
def test_clusters_match_brute_force(spark, monkeypatch, width, percent, block_rows):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(jaccard, "MIN_CLAN_ROWS", 4)
    texts = generate_near_duplicates(random.Random(width))
    clusters_df = jaccard.cluster_near_duplicates(
        documents(spark, enumerate(texts)), width, percent / 100
    )
    assert_same_rows(clusters_df, brute_force_clusters(texts, width, percent))


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 30)
    texts = generate_near_duplicates(random.Random(0))
    clusters_df = jaccard.cluster_near_duplicates(
        documents(spark, enumerate(texts)), 3, 0.8, count_links=True
    )
    assert_same_rows(clusters_df, brute_force_clusters(texts, 3, 80, count_links=True))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words[:90]), " ".join(words[11:])]
    clusters_df = jaccard.cluster_near_duplicates(
        documents(spark, enumerate(texts)), 1, 0.9
    )
    assert [
        row["component_id"] for row in collect_rows(clusters_df.orderBy("doc_id"))
    ] == [0, 0, 2]


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    deletions = (rng.sample(words, 2) for _ in range(1500))
    texts = [
        " ".join(word for word in words if word not in deleted) for deleted in deletions
    ]
    candidate_counts = []
    original_verify = jaccard._verify
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 16)
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda df, ratio: candidate_counts.append(df.count())
        or original_verify(df, ratio),
    )
    clusters_df = jaccard.cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert {row["component_id"] for row in collect_rows(clusters_df)} == {0}
    assert sum(candidate_counts) < 6 * len(texts)


def test_deduplication_keeps_one_document_per_cluster_with_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (950, f"new start {LONG_TEXT}"),
                (951, EDGE_CASE_ROWS[-1][1]),
            ],
        )
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_rows(deduplicated_df)) == Counter(
        [*range(901, 908), 909, 951, None]
    )


def test_text_duplicates_query_matches_reference_sql(spark, medium_dir):
    expected = run_reference_sql(statements.TEXT_DUPLICATES_SQL, medium_dir)
    assert any(row["component_id"] != row["doc_id"] for row in expected)
    assert_same_rows(queries.text_duplicates(spark, medium_dir), expected)


@pytest.fixture(scope="module")
def planted():
    """Return random vectors and their cosine-similarity adjacency matrix.

    Includes pairs on both sides of the threshold, a near-duplicate cluster and an exact-duplicate cluster.
    """
    rng = np.random.default_rng(8)
    base = rng.normal(size=(2500, 64))
    perturbed = base[:1200] + rng.uniform(0.3, 0.6, (1200, 1)) * rng.normal(
        size=(1200, 64)
    )
    matrix = np.vstack(
        [
            base,
            perturbed,
            base[-1] + 0.3 * rng.normal(size=(300, 64)),
            [base[-2]] * 2000,
        ]
    ).astype("f4")
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    return matrix, (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def cluster_vectors(spark, matrix):
    vectors_df = create_literal_df(
        spark, enumerate(matrix.tolist()), "vec_id bigint, embedding array<float>"
    )
    result = semantic_dedup.find_similar_vectors(vectors_df).toArrow().sort_by("vec_id")
    assert result["kept"].to_pylist() == [
        row["vec_id"] == row["component_id"] for row in result.to_pylist()
    ]
    return np.asarray(result["n_links"]), np.asarray(result["component_id"])


def test_vector_search_has_high_recall_and_no_false_positives(spark, planted):
    matrix, adjacency = planted
    n_links, component_ids = cluster_vectors(spark, matrix)
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links[:1200].sum() >= 0.95 * adjacency[:1200].sum() > 500
    assert (n_links[-2000:] == 2000).all() and (component_ids[-2000:] == 2498).all()


def test_pairs_are_counted_once_across_cells_and_blocks(spark, planted, monkeypatch):
    monkeypatch.setattr(
        semantic_dedup,
        "cells_needed",
        lambda unit_vectors, centroids, *_: len(centroids),
    )
    monkeypatch.setattr(semantic_dedup, "BLOCK_ROWS", 300)
    indices = np.r_[0:200, 2490:2700, 3700:4050]
    adjacency = planted[1][np.ix_(indices, indices)]
    n_links, component_ids = cluster_vectors(spark, planted[0][indices])
    assert (n_links == adjacency.sum(axis=1)).all()
    assert dict(enumerate(component_ids)) == connected_components(
        range(len(indices)), np.argwhere(adjacency).tolist()
    )


def test_vectors_of_different_dimensions_use_separate_cells(spark, monkeypatch):
    rng = np.random.default_rng(3)
    bases = [rng.normal(size=shape) for shape in ((1500, 64), (1000, 48))]
    pairs = [
        vector
        for base in bases
        for row in base
        for vector in (row, row + 0.05 * rng.normal(size=len(row)))
    ]
    vectors_df = create_literal_df(
        spark, enumerate(map(list, pairs)), "vec_id bigint, embedding array<double>"
    )
    calls = []
    original_compare = semantic_dedup._compare_within_cells
    monkeypatch.setattr(
        semantic_dedup,
        "_compare_within_cells",
        lambda *args: calls.append(args) or original_compare(*args),
    )
    actual = collect_rows(semantic_dedup.find_similar_vectors(vectors_df))
    assert all(
        row["n_links"] == 1 and row["component_id"] == row["vec_id"] // 2 * 2
        for row in actual
    )
    cell_sizes = Counter(
        (cell, len(row["embedding"]))
        for row in collect_rows(calls[0][0])
        for cell in row["cells"]
    )
    assert (
        len({cell for cell, _ in cell_sizes}) == len(cell_sizes)
        and max(cell_sizes.values()) < 1200
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(None, [1.0, 1.0]), (30, [1.0, 1.0, 0.0]), (31, [-1.0, -1.0])]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    actual = Counter(
        tuple(row.values())
        for row in collect_rows(semantic_dedup.find_similar_vectors(vectors_df))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), None, 30, 31)]
    assert actual == Counter(
        [*singletons, (20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    )
