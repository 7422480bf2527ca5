"""Test helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import date, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ienami import specifications
from ienami.sources.raw import SCHEMAS

NOON = datetime(2025, 6, 1, 12)

# Minimal column defaults that pass the data quality rules. Tests can override them per row.
_DEFAULTS = {
    "raw_properties": {
        "lat": 35.5,
        "lng": 139.5,
        "built_year": "2020",
        "listing_price": "5000",
    },
    "raw_inquiries": {"inquiry_date": "2025-03-01", "funnel_stage": "反響"},
    "raw_contracts": {
        "contract_date": "2025-03-01",
        "settled_price": "4000",
        "listing_price": 5000,
    },
    "zone_polygons": {"pref_code": "13"},
    "area_polygons": {"pref_code": "13"},
}
_DEFAULTS["raw_property_changes"] = _DEFAULTS["raw_properties"]


def make_drop_date(day: int) -> date:
    return date(2026, 1, day)


def raw_table(name: str, rows: Iterable[dict]) -> pa.Table:
    defaults = {
        "updated_at": NOON,
        "modified_at": NOON,
        "drop_date": make_drop_date(1),
        **_DEFAULTS.get(name, {}),
    }
    return pa.Table.from_pylist(
        [defaults | row for row in rows],
        to_arrow_schema(StructType.fromDDL(SCHEMAS[name])),
    )


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the given rows as raw Parquet tables and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            raw_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def ring(*vertices: tuple[float, float]) -> list[dict]:
    """Build a closed polygon ring from (lng, lat) vertices."""
    return [{"lng": lng, "lat": lat} for lng, lat in (*vertices, vertices[0])]


def box(west: float, south: float, east: float, north: float) -> list[dict]:
    return ring((west, south), (east, south), (east, north), (west, north))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_as_map(df: DataFrame, key_column: str, value_column: str) -> dict:
    return {row[key_column]: row[value_column] for row in collect_rows(df)}


@cache
def specified(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL specification in DuckDB and return the expected rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(specifications.build_query(name))
        columns = result.columns
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame, expected: Iterable[dict] | DataFrame) -> None:
    """Assert that rows match on the expected columns, ignoring row order and allowing a tolerance for floats."""
    expected = (
        collect_rows(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    columns = list(expected[0]) if expected else actual.columns
    types = dict(actual.dtypes)
    columns.sort(key=lambda name: types[name] == "double")

    def to_sorted_tuples(rows: list[dict]) -> list[tuple]:
        tuples = (tuple(row[name] for name in columns) for row in rows)
        return sorted(
            tuples,
            key=lambda row: [
                f"{v:.6g}" if isinstance(v, float) else repr(v) for v in row
            ],
        )

    def is_close(a: object, b: object) -> bool:
        return a == b or (
            isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
        )

    actual_rows = to_sorted_tuples(collect_rows(actual))
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(is_close, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
