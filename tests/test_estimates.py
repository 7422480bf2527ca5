"""Test jobs with approximate results: sketches, the price model and approximate nearest neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from ienami.operators import vectors as vector_search
from ienami.operators.frames import create_literal_df
from ienami.operators.vectors import VectorIndex
from ienami.plans.reports import prices
from ienami.plans.text import search
from ienami.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    collect_as_map,
    read_rows,
    collect_rows,
    specified,
    write_tables,
)


def test_approximate_percentiles_and_buyer_counts_are_within_tolerance(
    spark, rough_dir
):
    groups = defaultdict(list)
    for sale in specified("property_sales", rough_dir):
        groups[sale["area_code"], sale["property_type"]].append(sale)
    rows = collect_rows(prices.approx_area_price_profile(spark, rough_dir))

    assert len(rows) == len(groups)
    for row in rows:
        sales = groups[row["area_code"], row["property_type"]]
        sorted_prices = np.sort([sale["settled_price"] for sale in sales])
        n = len(sales)
        n_buyers = len({sale["customer_id"] for sale in sales} - {None})
        assert row["n_contracts"] == n and abs(row["n_buyers"] - n_buyers) <= max(
            3, 0.05 * n_buyers
        )
        for column, quantile in (
            ("p10_price", 0.1),
            ("median_price", 0.5),
            ("p90_price", 0.9),
        ):
            assert (
                np.abs(
                    np.flatnonzero(sorted_prices == row[column]) + 1 - quantile * n
                ).min()
                <= 0.01 * n + 1
            )


def test_price_model_explains_most_held_out_variance(spark, rough_dir, tmp_path):
    rows = collect_rows(prices.listing_price_model(spark, rough_dir, str(tmp_path)))
    assert len(rows) == sum(
        (listing["floor_area"] or 0) > 0
        for listing in specified("silver_properties", rough_dir)
    )
    assert all(0 < row["predicted_price"] < math.inf for row in rows)

    observed, predicted = np.log(
        [
            (row["listing_price"], row["predicted_price"])
            for row in rows
            if row["held_out"]
        ]
    ).T
    r_squared = 1 - np.mean((observed - predicted) ** 2) / observed.var()
    warehouse = Warehouse(spark, tmp_path)
    assert r_squared >= 0.8
    assert warehouse["price_model_fit"].read().first().r_squared == pytest.approx(
        r_squared
    )
    slopes = collect_as_map(warehouse["price_model_influence"].read(), "input", "slope")
    assert slopes["floor_area"] > 0 > slopes["building_age"]


@pytest.mark.parametrize("ids", [[5], [1, 5], [1, 2, 5]])
def test_price_model_handles_very_few_training_rows(spark, tmp_path, ids):
    property_rows = [
        {"property_id": n, "floor_area": 50.0, "listing_price": str(10**n)} for n in ids
    ]
    predictions = prices.listing_price_model(
        spark, write_tables(tmp_path, raw_properties=property_rows)
    ).collect()
    assert [0 < row.predicted_price < 1000 for row in predictions] == [True] * len(ids)


def assert_neighbour_recall(hits_df, vectors):
    ids = list(vectors)
    unit_vectors = np.array(list(vectors.values()), dtype=np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    hits_by_query, recalls = defaultdict(list), []
    for row in sorted(hits_df.collect()):
        hits_by_query[row.query_id].append(row)

    assert hits_by_query.keys() <= vectors.keys()
    for query_id, cosines in zip(ids, unit_vectors @ unit_vectors.T):
        exact_scores = {
            vec_id: cosine for vec_id, cosine in zip(ids, cosines) if vec_id != query_id
        }
        rows, top_scores = hits_by_query[query_id], sorted(exact_scores.values())[-10:]
        assert [row.hit_rank for row in rows] == list(
            range(1, len({row.vec_id for row in rows}) + 1)
        )[:10]
        assert rows == sorted(rows, key=lambda row: (-row.similarity, row.vec_id))
        assert all(
            abs(row.similarity - exact_scores[row.vec_id]) < 1e-9 for row in rows
        )
        recalls.append(
            sum(row.similarity >= top_scores[0] - 1e-9 for row in rows)
            / len(top_scores)
        )
    assert np.mean(recalls) >= 0.8


def test_approximate_search_meets_recall_target_and_is_deterministic(spark, medium_dir):
    hits_df = search.vector_search_approx(spark, medium_dir)
    assert_neighbour_recall(
        hits_df,
        {
            row["vec_id"]: row["embedding"]
            for row in read_rows(medium_dir, "embeddings")
        },
    )
    assert_same_rows(search.vector_search_approx(spark, medium_dir), hits_df)


@pytest.mark.parametrize("count", [2, 600])
def test_approximate_search_handles_duplicate_and_invalid_vectors(
    spark, tmp_path, at_either_size, count
):
    matrix = np.random.default_rng(9).standard_normal((count, 64))
    matrix[::3] = matrix[0]
    valid = dict(enumerate(matrix.tolist()))
    invalid = [
        None,
        [],
        [0.0] * 64,
        [1.0] * 63,
        [None] + [1.0] * 63,
        [math.nan] * 64,
        [math.inf] * 64,
    ]
    rows = [
        {"vec_id": n, "embedding": vector}
        for n, vector in enumerate([*valid.values(), *invalid])
    ]
    assert_neighbour_recall(
        search.vector_search_approx(spark, write_tables(tmp_path, embeddings=rows)),
        valid,
    )


def test_persisted_index_serves_new_queries(spark, medium_dir, tmp_path):
    search.vector_search_approx(spark, medium_dir, str(tmp_path))
    indexed_row = read_rows(medium_dir, "embeddings")[17]
    query_df = create_literal_df(
        spark,
        [("new", [3 * x + 0.01 for x in indexed_row["embedding"]])],
        "query_id string, vector array<float>",
    )
    hits_df = VectorIndex(Warehouse(spark, tmp_path), "idx_embeddings").search(query_df)
    assert collect_as_map(hits_df, "hit_rank", "vec_id")[1] == indexed_row["vec_id"]


@pytest.mark.parametrize("count, share", [(2000, 0.42), (8000, 0.33)])
def test_fraction_of_pairs_scored_decreases_with_index_size(spark, count, share):
    matrix = np.random.default_rng(10).standard_normal((count, 64), np.float32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = create_literal_df(
        spark, enumerate(matrix.tolist()), "vec_id bigint, vector array<float>"
    )
    queries_df = vectors_df.filter("vec_id < 200").withColumnRenamed(
        "vec_id", "query_id"
    )
    index = VectorIndex(Warehouse(spark), "index").build(vectors_df, max_hits=11)
    retrieved_pairs = {
        (row.query_id, row.vec_id) for row in index.search(queries_df).collect()
    }
    ground_truth = np.argsort(-matrix[:200] @ matrix.T)[:, 1:11]
    assert (
        np.mean(
            [
                (query, hit) in retrieved_pairs
                for query, hits in enumerate(ground_truth)
                for hit in hits
            ]
        )
        >= 0.8
    )
    assert index.scores_per_query(queries_df) < share * count


def test_exact_search_with_batched_queries_matches_specification(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(vector_search, "MAX_BROADCAST_QUERIES", 4)
    assert_same_rows(
        search.vector_search(spark, medium_dir), specified("vector_search", medium_dir)
    )
