import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ienami.llm import queries, sharding
from ienami.llm.sharding import interleave_into_shards, write_shards
from ienami.llm.tables import draw
from ienami.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_executed_plan,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows

SCHEMA = "doc_id bigint, text string, source string"


def assert_shards_balanced_and_contiguous(rows, n_shards):
    sizes = Counter(row["shard"] for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    positions = sorted((row["shard"], row["slot"]) for row in rows)
    assert positions == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]


def test_shards_preserve_source_distribution_regardless_of_partitioning(spark):
    sources = (
        ["hot"] * 3001
        + ["warm"] * 1203
        + [None] * 402
        + [""] * 95
        + [f"single{n}" for n in range(300)]
    )
    docs = create_literal_df(
        spark, [(doc_id, "t", source) for doc_id, source in enumerate(sources)], SCHEMA
    )
    rows = collect_rows(interleave_into_shards(docs, 7).orderBy("doc_id"))
    assert_shards_balanced_and_contiguous(rows, 7)
    counts = Counter((row["source"], row["shard"]) for row in rows)
    for source, total in Counter(sources).items():
        assert all(
            abs(counts[source, shard] - total / 7) <= 1 + 0.03 * total / 7
            for shard in range(7)
        )
    assert (
        collect_rows(interleave_into_shards(docs.repartition(5), 7).orderBy("doc_id"))
        == rows
    )
    assert (
        collect_rows(interleave_into_shards(docs, 7, seed=1).orderBy("doc_id")) != rows
    )


def test_order_matches_global_sort_with_small_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 2)
    sources = ["hot"] * 1500 + ["warm"] * 310 + ["rare"] * 7
    docs = create_literal_df(
        spark, [(doc_id, "t", source) for doc_id, source in enumerate(sources)], SCHEMA
    )
    keyed_df = docs.withColumns(
        {"shuffled": draw("doc_id"), "phase": draw(F.concat(F.lit("="), "source"))}
    )
    rows = collect_rows(interleave_into_shards(keyed_df, 5).orderBy("shard", "slot"))
    totals, ranks = Counter(sources), Counter()
    for row in sorted(rows, key=lambda row: row["shuffled"]):
        row["fraction"] = (ranks[row["source"]] + row["phase"]) / totals[row["source"]]
        ranks[row["source"]] += 1
    assert rows == sorted(rows, key=lambda row: row["fraction"])
    assert_shards_balanced_and_contiguous(rows, 5)


@pytest.mark.parametrize("hot_id", [None, 7])
def test_skewed_id_is_distributed_across_buckets_and_shards(spark, monkeypatch, hot_id):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 16)
    sizes, original = [], sharding._positions
    monkeypatch.setattr(
        sharding,
        "_positions",
        lambda *args: sizes.extend(collect_rows(args[0])) or original(*args),
    )
    input_rows = [
        (doc_id if doc_id % 3 else hot_id, "t", "web") for doc_id in range(3000)
    ]
    rows = collect_rows(
        interleave_into_shards(create_literal_df(spark, input_rows, SCHEMA), 5)
    )
    assert_shards_balanced_and_contiguous(rows, 5)
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == Counter(input_rows)
    assert max(bucket["size"] for bucket in sizes) < 64
    hot_id_counts = Counter(row["shard"] for row in rows if row["doc_id"] == hot_id)
    assert all(140 < hot_id_counts[shard] < 260 for shard in range(5))


def test_edge_case_rows_round_trip_in_slot_order(spark, tmp_path):
    docs = with_conflicting_columns(
        create_literal_df(spark, [(*row, None) for row in EDGE_CASE_ROWS], SCHEMA)
    )
    sharded_df = interleave_into_shards(docs, 3)
    assert sharded_df.columns == docs.columns
    write_shards(sharded_df, tmp_path / "shards")
    rows = pq.read_table(tmp_path / "shards").to_pylist()
    assert_shards_balanced_and_contiguous(rows, 3)
    assert rows == sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )


def test_manifest_handles_fewer_rows_than_shards_without_python_udfs(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "é", "fr", "a", 1), (2, None, None, None, None)]
    )
    manifest = queries.shard_manifest(spark, data_dir)
    assert not any(
        node in get_executed_plan(manifest) for node in ("Python", "Arrow", "Pandas")
    )
    rows = collect_rows(manifest.orderBy("doc_id"))
    assert_shards_balanced_and_contiguous(rows, 40)
    actual = [
        (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) for row in rows
    ]
    assert actual == [
        (18, zlib.crc32("é".encode()), "rows", None),
        (16, 0, "rows", None),
    ]
