"""Build a copy of the raw tables with injected dirty data. All values in this file are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from ienami.sources.raw import SCHEMAS

# Key and version columns are left unchanged.
_PRESERVED_COLUMNS = {
    "updated_at",
    "drop_date",
    "layer",
    "kind",
    "survey",
    "survey_year",
}
_TABLES_WITH_UNIQUE_ROWS = {
    "area_polygons",
    "map_places",
    "source_files",
    "pdf_files",
    "embeddings",
}

_EDGE_CASE_VALUES = {
    "inquiry_date": [
        "2025-02-29",
        "2024-02-29",
        " 2025-12-31 ",
        "2025-1-5",
        "2025-01-05\n",
        "0000-01-01",
        "２０２５-01-05",
    ],
    "contract_date": [
        "2025-04-31",
        "\t2025-04-30",
        "2025-04-30 ",
        "2025-04-30T00",
        "2023-11-30",
    ],
    "settled_price": ["0", "000000000001", "1000000000000", "+5", "1e3", "7\n", " 7 "],
    "built_year": ["1949", "1950", " 02020", "2020\n", "2030"],
    "phone": ["", "1234", "12345", "０３(１２３４)５６７８ 内線9", "なし"],
    "address": ["", "丁目", "1丁目2丁目3", "番地なし", "町\n9-9"],
    "memo": [
        "",
        " 　\n",
        "a\r\nb\rc",
        '"',
        '\\"',
        "\\N",
        "#",
        "x@y_z@w 0-1-2-3-4-5-6-7-8-9-",
        "年収は約1,2,3万予算。9万",
    ],
    "walk_minutes": [-1, 0, 5, 6, 10, 11, 15, 16],
    "age": [5, 29, 30, 59, 60],
}


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name == "area_polygons":
            table = table.filter(
                (pc.field("layer") == "admin") | (pc.field("pref_code") == "13")
            )
        if name not in ("source_files", "pdf_files", "raw_market_index"):
            table = _inject_dirty_data(name, table, rng)
        if name not in _TABLES_WITH_UNIQUE_ROWS:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.03)]
            )
        pq.write_table(
            table.take(rng.permutation(len(table))),
            output_dir / f"{name}.parquet",
            row_group_size=2000,
        )
    return str(output_dir)


def _inject_dirty_data(
    name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    def sample_mask(fraction: float) -> np.ndarray:
        return rng.random(len(table)) < fraction

    if "updated_at" in table.column_names or name in ("zone_polygons", "land_prices"):
        key_columns = [
            table.column_names[0],
            *_PRESERVED_COLUMNS.intersection(table.column_names),
        ]
        table = table.filter(
            ~table.select(key_columns).to_pandas().duplicated().to_numpy()
        )

    columns = dict(
        zip(
            table.column_names,
            (column.combine_chunks() for column in table.columns),
            strict=True,
        )
    )
    for column in table.column_names[1:]:
        if column in _PRESERVED_COLUMNS:
            continue
        values = columns[column]
        if column in _EDGE_CASE_VALUES:
            cases = pa.array(_EDGE_CASE_VALUES[column], values.type)
            values = pc.if_else(
                sample_mask(0.03),
                cases.take(rng.integers(len(cases), size=len(table))),
                values,
            )
        if name in ("raw_inquiries", "raw_contracts") and column in (
            "customer_id",
            "office_id",
            "property_id",
        ):
            values = pc.if_else(sample_mask(1 / 3), pa.scalar(2, values.type), values)
        columns[column] = values.take(
            pa.array(np.arange(len(table)), mask=sample_mask(0.02))
        )
    return pa.table(columns)
