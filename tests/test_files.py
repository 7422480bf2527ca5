"""Test ingestion of fetched source files. The corrupt files in this module are synthetic."""

import gzip
import hashlib
import io
import json
from collections import defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from ienami.operators.frames import create_literal_df
from ienami.plans.loading import files, map_layers
from ienami.sources import fetched, json_arrays
from ienami.sources.layer_writers import build_layer_files
from ienami.sources.raw import read_raw
from ienami.sources.volume import Volume
from ienami.sources.warehouse import Warehouse
from tests import brute_force
from tests.deliveries import (
    gml,
    merge_archives,
    make_projected_prj,
    project,
    read_deliveries,
    shapefile,
    source_files,
)
from tests.support import (
    assert_same_rows,
    box,
    collect_as_map,
    read_rows,
    specified,
    write_tables,
)

TRIANGLE = [(139.0, 35.0), (139.5, 35.0), (139.0, 35.25), (139.0, 35.0)]


def read_error_paths(spark, warehouse_dir, table):
    return set(
        collect_as_map(
            Warehouse(spark, warehouse_dir)[table].read(), "file_path", "problem"
        )
    )


def test_staged_files_match_decompressed_source_files(spark, medium_dir):
    expected = [
        {
            "file_path": file["file_path"].removesuffix(".gz"),
            "section": file["file_path"].split("/")[0],
            "n_bytes": len(content),
            "sha256": hashlib.sha256(content).hexdigest(),
        }
        for file in read_rows(medium_dir, "source_files")
        if (content := brute_force.decompress_file(file)) is not None
    ]
    assert_same_rows(files.stage_raw_volume(spark, medium_dir), expected)


def test_staging_prefers_uncompressed_files_reports_failures_and_overwrites_only_when_forced(
    spark, tmp_path
):
    input_files = {
        "a/x.json": b"plain",
        "a/x.json.gz": gzip.compress(b"packed"),
        "a/cut.gz": gzip.compress(b"x" * 99)[:-3],
        "b/deep/er/_名 前%20.txt": b"",
        "b/../../escape": b"x",
    }
    source_df = read_raw(
        spark,
        write_tables(tmp_path / "raw", source_files=source_files(input_files)),
        "source_files",
    )
    volume_dir = tmp_path / "the volume"
    volume = Volume(spark, volume_dir)
    volume.stage(source_df)
    assert collect_as_map(volume.inventory(), "file_path", "n_bytes") == {
        "a/x.json": 5,
        "b/deep/er/_名 前%20.txt": 0,
    }
    assert read_error_paths(spark, volume_dir, "unstaged_files") == {
        "a/cut.gz",
        "b/../../escape",
    }

    staged_file = volume_dir / "files" / "a" / "x.json"
    staged_file.write_text("edited")
    updated_data_dir = write_tables(
        tmp_path / "more", source_files=source_files(input_files | {"a/new": b"1"})
    )
    volume.stage(read_raw(spark, updated_data_dir, "source_files"))
    assert (
        staged_file.read_text() == "edited"
        and (volume_dir / "files" / "a" / "new").exists()
    )
    volume.stage(source_df, force_refresh=True)
    assert staged_file.read_text() == "plain"


def test_ingests_trades_from_table_and_staged_directory(spark, medium_dir, tmp_path):
    expected = list(brute_force.trades(medium_dir))
    assert_same_rows(files.ingest_trade_prices(spark, medium_dir), expected)

    Volume(spark, tmp_path).stage(read_raw(spark, medium_dir, "source_files"))
    staged_df = files.ingest_trade_prices(spark, str(tmp_path))
    assert_same_rows(
        staged_df,
        [row | {"file_path": row["file_path"].removesuffix(".gz")} for row in expected],
    )


def test_malformed_trade_files_are_rejected_entirely(spark, tmp_path):
    valid_json = json.dumps(
        {
            "data": [
                {"Period": "令和元年第４四半期", "Area": "12"},
                None,
                7,
                {"Area": " 1"},
            ]
        }
    ).encode()
    malformed_payloads = [
        valid_json[:-1],
        valid_json + b"x",
        valid_json + b"}",
        valid_json + valid_json,
        valid_json + b',"more":1',
        b"",
        b"[]",
        b'{"data": {}}',
        b"{'data': [{}]}",
        b'{"data":["\xff"]}',
    ]
    corrupt_files = {
        f"trades/b{n}/2020_Q1_13.json": content
        for n, content in enumerate(malformed_payloads)
    }
    input_files = corrupt_files | {
        "trades/ok/2020_Q1_13.json": valid_json,
        "trades/ok/notes.json": valid_json,
    }
    data_dir = write_tables(tmp_path / "raw", source_files=source_files(input_files))
    assert_same_rows(
        files.ingest_trade_prices(spark, data_dir, str(tmp_path / "out")),
        [
            {"trade_no": 0, "area_m2": 12, "quarter_start": date(2019, 10, 1)},
            *(
                {"trade_no": n, "area_m2": None, "quarter_start": None}
                for n in (1, 2, 3)
            ),
        ],
    )
    assert read_error_paths(spark, tmp_path / "out", "bz_trades_unreadable") == set(
        corrupt_files
    )


def test_poi_ingestion_keeps_latest_valid_features(spark, medium_dir):
    assert_same_rows(
        files.ingest_poi_geojson(spark, medium_dir), brute_force.facilities(medium_dir)
    )


def test_poi_ingestion_skips_unsupported_geometries_without_rejecting_file(
    spark, tmp_path
):
    def make_feature(osm_id, geometry_type, coordinates):
        geometry = {"type": geometry_type, "coordinates": coordinates}
        return {
            "geometry": geometry,
            "properties": {"osm_type": "way", "osm_id": osm_id},
        }

    features = [
        make_feature(1, "Polygon", [TRIANGLE]),
        make_feature(2, "Point", [139, 35, 8]),
        make_feature(3, "Point", [139]),
    ]
    input_files = {
        "poi/b1/kanto_x.geojson": json.dumps({"features": features}).encode()
    }
    result_df = files.ingest_poi_geojson(
        spark, write_tables(tmp_path, source_files=source_files(input_files))
    )
    assert_same_rows(
        result_df,
        [{"poi_id": "way/2", "lat": 35.0, "lng": 139.0, "cell_q": 0, "cell_r": 0}],
    )


def test_shapefile_records_round_trip(spark, tmp_path):
    records = [
        ((5_000_000_001, 2, "特別警戒区域", ""), [TRIANGLE, TRIANGLE]),
        (("1.5", "x", "①表", "計画規模"), []),
    ]
    corrupt_files = {
        "geo/b2/flood_13.zip": shapefile(records)[:-30],
        "geo/b3/flood_13.zip": shapefile(records, without="prj"),
        "geo/b4/flood_13.zip": shapefile(records, shp_bytes=-12),
        "geo/b5/flood_13.zip": b"",
    }
    input_files = corrupt_files | {"geo/b1/landslide_27.zip": shapefile(records)}
    data_dir = write_tables(tmp_path / "raw", source_files=source_files(input_files))
    result_df = files.ingest_shapefiles(spark, data_dir, str(tmp_path / "out"))
    assert sorted(tuple(row)[1:] for row in result_df.collect()) == [
        (
            1,
            "landslide",
            "27",
            6668,
            5_000_000_001,
            2,
            "特別警戒区域",
            None,
            2,
            8,
            139.0,
            35.0,
            139.5,
            35.25,
        ),
        (
            2,
            "landslide",
            "27",
            6668,
            None,
            None,
            "①表",
            "計画規模",
            0,
            0,
            None,
            None,
            None,
            None,
        ),
    ]
    assert read_error_paths(
        spark, tmp_path / "out", "bz_geo_shapefiles_unreadable"
    ) == set(corrupt_files)


@pytest.mark.parametrize(
    "zone", [(36.0, 139 + 5 / 6, 0.9999, 0, 0), (0.0, 135.0, 0.9996, 500_000, -1000)]
)
def test_reprojection_to_lat_lng_is_accurate_to_a_millimetre(spark, tmp_path, zone):
    lat0, lng0, scale, easting, northing = zone
    expected = [
        (lng0 - 2.5, 33.1),
        (lng0, 36.0),
        (lng0 + 1.7, 44.3),
        (lng0 - 2.5, 33.1),
    ]
    projected = [
        np.add(project(lat, lng, lat0, lng0, scale), (easting, northing))
        for lng, lat in expected
    ]
    input_files = {
        "geo/b1/flood_13.zip": shapefile(
            [((1, 1, "", ""), [projected])], make_projected_prj(*zone)
        )
    }
    result_df = files.reproject_deliveries(
        spark, write_tables(tmp_path, source_files=source_files(input_files))
    )
    vertices = [(row.lng, row.lat) for row in result_df.orderBy("vertex_no").collect()]
    assert np.abs(np.subtract(vertices, expected)).max() < 1e-8
    assert vertices[0] == vertices[-1]


def test_gml_zones_with_holes_and_without_geometry(spark, tmp_path):
    exterior = "35 139\n35\t140  36 139 35 139"
    hole = " 35.1 139.1 35.2 139.1 35.1 139.2 35.1 139.1 "
    valid_gml = gml(
        (7, "<classCode>2</classCode>", [("exterior", exterior), ("interior", hole)]),
        ("x7", "", []),
    )
    input_files = {
        "geo/b1/flood_13.gml": valid_gml,
        "geo/b2/flood_13.gml": valid_gml[:-5],
    }
    data_dir = write_tables(tmp_path / "raw", source_files=source_files(input_files))
    assert sorted(
        tuple(row)[1:]
        for row in files.ingest_gml(spark, data_dir, str(tmp_path / "out")).collect()
    ) == [
        (1, "flood", "13", 7, 2, None, None, 2, 1, 8, 139.0, 35.0, 140.0, 36.0),
        (2, "flood", "13", None, None, None, None, 0, 0, 0, None, None, None, None),
    ]
    assert read_error_paths(spark, tmp_path / "out", "bz_geo_gml_unreadable") == {
        "geo/b2/flood_13.gml"
    }


@pytest.mark.parametrize(
    "job, suffix", [(files.ingest_shapefiles, ".zip"), (files.ingest_gml, ".gml")]
)
def test_all_delivered_records_are_read(spark, medium_dir, job, suffix):
    expected = [
        dict(record)
        for record in read_deliveries(medium_dir)
        if record["file_path"].endswith(suffix)
    ]
    for record in expected:
        rings = record.pop("rings")
        record |= {"n_rings": len(rings), "n_vertices": sum(map(len, rings))}
    assert_same_rows(job(spark, medium_dir), expected)


def test_all_delivered_vertices_are_reprojected(spark, medium_dir):
    shapefile_records = [
        record
        for record in read_deliveries(medium_dir)
        if record["file_path"].endswith(".zip")
    ]
    rings = {
        (record["file_path"], record["record_no"]): record["rings"]
        for record in shapefile_records
    }
    rows = files.reproject_deliveries(spark, medium_dir).collect()
    assert len(rows) == sum(len(ring) for polygon in rings.values() for ring in polygon)
    for row in rows:
        expected = rings[row.file_path, row.record_no][row.ring_no][row.vertex_no]
        assert {"lng": row.lng, "lat": row.lat} == pytest.approx(expected, abs=1e-8)


def test_towns_round_trip_through_csv(spark, rough_dir):
    assert_same_rows(
        files.ingest_address_reference(spark, rough_dir),
        brute_force.towns(rough_dir).values(),
    )


def test_recordings_are_keyed_by_file_name(spark, tmp_path):
    pages = {
        "recording_07": ["a", None, "b"],
        "recording_12345678": [],
        "Recording_1": None,
    }
    data_dir = write_tables(
        tmp_path,
        source_files=source_files(
            {f"audio/b/{name}.mp3": b"\0\0" for name in pages} | {"audio/b/x.wav": b""}
        ),
        doc_texts=[
            {"file_path": f"audio/b/{name}.mp3", "page_texts": texts}
            for name, texts in pages.items()
        ],
    )
    assert [
        tuple(row)[1:]
        for row in sorted(files.ingest_recordings(spark, data_dir).collect())
    ] == [
        (None, None, 2, None),
        (7, "IQ000007", 2, "a\nb"),
        (12345678, "IQ12345678", 2, ""),
    ]


def test_market_index_combines_trades_land_prices_and_rates(spark, medium_dir):
    types = {"中古マンション等": "マンション", "宅地(土地と建物)": "戸建"}
    prices = defaultdict(list)
    for t in brute_force.trades(medium_dir):
        if (
            t["trade_type"] in types
            and t["quarter_start"]
            and t["area_code"]
            and t["trade_price"]
            and t["area_m2"]
        ):
            prices[t["area_code"], types[t["trade_type"]], t["quarter_start"]].append(
                t["trade_price"] / t["area_m2"]
            )
    land_index = {
        (r["area_code"], r["survey_year"]): r["land_index"]
        for r in specified("land_price_index", medium_dir)
    }
    rates = defaultdict(set)
    for row in specified("silver_market_index", medium_dir):
        rates[row["index_month"]].add(row["fixed_rate"])

    expected = [
        {
            "index_month": (
                month := quarter_start.replace(month=quarter_start.month + month_offset)
            ),
            "area_code": area,
            "property_type": property_type,
            "n_trades": len(values),
            "price_index": 100
            * fmean(values)
            / fmean(
                prices[min(key for key in prices if key[:2] == (area, property_type))]
            ),
            "land_index": land_index.get((area, quarter_start.year)),
            "fixed_rate": max(rates[month] - {None}, default=None),
        }
        for (area, property_type, quarter_start), values in prices.items()
        for month_offset in range(3)
    ]
    assert_same_rows(files.build_market_index(spark, medium_dir), expected)


def test_each_shapefile_in_archive_uses_its_own_attributes_and_projection(
    spark, tmp_path
):
    projected_rings = [
        [project(lat, lng, 36.0, 139.0, 0.9999) for lng, lat in TRIANGLE]
    ]
    archive = merge_archives(
        a=shapefile([((n, 1, "", ""), [TRIANGLE]) for n in (1, 2, 3)]),
        b=shapefile(
            [((4, 1, "", ""), projected_rings)], make_projected_prj(36.0, 139.0)
        ),
    )
    data_dir = write_tables(
        tmp_path, source_files=source_files({"geo/b1/flood_13.zip": archive})
    )
    result_df = files.ingest_shapefiles(spark, data_dir).select(
        "record_no", "polygon_id", "epsg"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 6668),
        (2, 2, 6668),
        (3, 3, 6668),
        (4, 4, 6677),
    ]


@pytest.mark.parametrize("window", [1, 7, 1000])
def test_json_array_parsing_is_independent_of_buffer_size(monkeypatch, window):
    monkeypatch.setattr(json_arrays, "READ_CHARACTERS", window)
    elements = [1.5e300, -12, 'a"]' * 20, None, {"data": [[], {}]}, "😊", True]
    content = json.dumps(
        {"before": {"data": [0]}, "data": elements, "after": 1}, indent=1
    ).encode()
    assert [
        json.loads(text)
        for text in json_arrays.elements(io.BytesIO(content), "x.json", "data")
    ] == elements
    for length in range(len(content)):
        with pytest.raises(ValueError):
            list(json_arrays.elements(io.BytesIO(content[:length]), "x.json", "data"))


def test_ingests_same_recordings_from_table_and_staged_directory(spark, tmp_path):
    input_files = {
        "audio/b/recording_1.mp3": b"abc",
        "audio/b/recording_2.mp3": b"",
        "audio/_b/_名 +%41#?.mp3": b"x",
    }
    data_dir = write_tables(tmp_path / "table", source_files=source_files(input_files))
    Volume(spark, tmp_path / "folder").stage(read_raw(spark, data_dir, "source_files"))
    (tmp_path / "folder" / "doc_texts.parquet").write_bytes(
        (tmp_path / "table" / "doc_texts.parquet").read_bytes()
    )
    for source_dir in (data_dir, str(tmp_path / "folder")):
        sizes = collect_as_map(
            files.ingest_recordings(spark, source_dir), "file_path", "n_bytes"
        )
        assert sizes == {path: len(content) for path, content in input_files.items()}


def test_geometries_and_requested_attributes_round_trip_through_shapefile_and_gml(
    spark,
):
    multipolygon = [
        box(139, 35, 140, 36),
        box(139.1, 35.1, 139.2, 35.2)[::-1],
        box(141, 35, 142, 36),
    ]
    rows = [
        (1, " 𠮷<&>　 ", [[{"lng": 0.1 + 0.2, "lat": -1e-7}]]),
        (2, " ", []),
        (3, None, multipolygon),
    ]
    schema = (
        "ID bigint, LABEL string, rings array<array<struct<lng: double, lat: double>>>"
    )
    features_df = create_literal_df(spark, rows, schema).selectExpr(
        "*", "concat('things_0', ID div 3) AS file_name"
    )
    files_df = build_layer_files(features_df, ["ID", "LABEL"], "layers", "Thing")
    truncated_df = files_df.selectExpr(
        "replace(file_path, 'part', 'cut')",
        "substring(file_bytes, 1, 100)",
        "modified_at",
    )
    layer = map_layers.Layer(
        "things", "Thing", {"label": "LABEL", "feature_id": "ID", "absent": "NONE"}
    )
    records_df, unreadable_df = map_layers.read_layer(
        files_df.union(truncated_df), layer
    )
    expected = [
        {
            "file_format": file_format,
            "feature_id": feature_id,
            "label": label,
            "absent": None,
            "rings": rings,
        }
        for file_format in ("shapefile", "gml")
        for (feature_id, _, rings), label in zip(rows, ["𠮷<&>　", None, None])
    ]
    assert_same_rows(records_df, expected)
    assert unreadable_df.count() == truncated_df.count()


def test_seeded_properties_match_towns_with_or_without_block_number(spark, tmp_path):
    base_trade = {
        "Type": "中古マンション等",
        "TradePrice": "900",
        "Area": "50",
        "Municipality": "市",
        "BuildingYear": "2001年",
    }
    overrides = [{"DistrictName": name} for name in ("北 町", "三軒八", "南", None)]
    overrides += [
        {"DistrictName": "東", "BuildingYear": "２００１年"},
        {"Area": "0"},
        {"Type": "農地"},
    ]
    content = json.dumps(
        {"data": [base_trade | override for override in overrides]}
    ).encode()
    towns = {
        5: "北町",
        4: "北町２丁目",
        3: "三軒八十一丁目",
        2: "南丁目",
        1: "南町一丁目",
        6: "東",
    }
    base_place = {
        "kind": "town",
        "prefecture": "東京都",
        "municipality": "市",
        "lat": 35.0,
        "lng": 139.0,
    }
    data_dir = write_tables(
        tmp_path,
        source_files=source_files(
            {"trades/b/2020_Q1_13.json": content, "trades/b/2020_Q1_01.json": content}
        ),
        map_places=[
            base_place | {"place_id": place_id, "place_name": name}
            for place_id, name in towns.items()
        ],
    )
    rows = sorted(files.seed_properties_from_trades(spark, data_dir).collect())
    assert [(row.address, row.built_year, row.place_id) for row in rows] == [
        ("東京都市北 町", 2001, 4),
        ("東京都市三軒八", 2001, 3),
        ("東京都市南", 2001, None),
        (None, 2001, None),
        ("東京都市東", None, 6),
    ]
