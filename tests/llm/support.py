"""Test helpers and small synthetic corpora."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.operators.frames import create_literal_df

LONG_TEXT = " ".join(f"w{number * number % 70_001}" for number in range(150_000))

# Null and blank texts, a very long text and word, special characters, duplicate texts, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, LONG_TEXT),
    (905, "x" * 200_000),
    (906, "Ünï 😀 \x00 İ a b"),
    (907, "two equal texts"),
    (908, "two equal texts"),
    (909, "a repeated row"),
    (909, "a repeated row"),
    (None, "a row without an id"),
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "spans",
        "toxic",
        "categories",
        "lang_pred",
        "shard",
        "slot",
        "row",
        "draw",
        "bucket",
        "stratum",
    ),
    *(
        "place",
        "position",
        "words",
        "start",
        "key",
        "length",
        "count",
        "node",
        "repeat",
        "n_shingles",
        "fingerprint",
    ),
)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "with.dot")}
    )


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    bigint, text = pa.int64(), pa.string()
    schemas = {
        "documents": {
            "doc_id": bigint,
            "text": text,
            "lang": text,
            "source": text,
            "n_chars": bigint,
        },
        "labels": {"doc_id": bigint, "quality": pa.int32(), "toxic": pa.int32()},
        "benchmark": {"item_id": bigint, "text": text},
        "embeddings": {
            "vec_id": bigint,
            "embedding": pa.list_(pa.float32()),
            "label": pa.int32(),
        },
    }
    for name, columns in schemas.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_reference_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka ki ku mo no ra ri sa ta to wa yo",
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
