"""Tests for multi-table load workflows and reports on the resulting warehouse."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ienami import cli
from ienami.config import MAX_FLOOD_SCENARIO, ROLE_GROUPS
from ienami.datasets import Datasets
from ienami.models import catalog, locations, maps
from ienami.operators import keys
from ienami.operators.frames import create_literal_df
from ienami.operators.quality import RuleViolation
from ienami.plans.privacy.masks import mask_property_locations
from ienami.sources.warehouse import Warehouse
from ienami.workflows import full
from ienami.workflows.audit import warehouse_key_audit
from ienami.workflows.dashboards import DashboardViews, dashboard_views_refresh
from ienami.workflows.document_index import document_index_sync
from ienami.workflows.enrichment import enrichment_run
from ienami.workflows.geo import geo_layers_run
from ienami.workflows.governance import (
    governed_publish_run,
    mask_property_geo_enriched,
    read_published,
)
from ienami.workflows.hazard_map import (
    RATING_COLUMNS,
    dashboard_views_after_map_update,
    hazard_map_update,
)
from ienami.workflows.structured import structured_medallion_run
from tests import brute_force
from tests.deliveries import gml, read_deliveries, shapefile, source_files
from tests.support import (
    NOON,
    assert_same_rows,
    box,
    collect_as_map,
    make_drop_date,
    read_rows,
    collect_rows,
    specified,
    write_tables,
)


@pytest.fixture(scope="module")
def warehouse_dir(spark, rough_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("loaded") / "not" / "there" / "yet")
    full.full_workflow_run(spark, rough_dir, output_dir)
    return output_dir


def row_counts_by_table(report_df):
    return collect_as_map(report_df, "table_name", "n_rows")


@pytest.mark.parametrize(
    "name",
    [
        "metric_sales_summary",
        "metric_customer",
        "stale_listings",
        "trade_area_demand",
        "property_zone_matches",
    ],
)
def test_reports_run_on_warehouse_without_raw_tables(
    spark, rough_dir, warehouse_dir, name
):
    assert_same_rows(
        cli.discover_jobs()[name](spark, warehouse_dir), specified(name, rough_dir)
    )


def test_stored_marts_and_views_match_expected_rows(spark, rough_dir, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    for name in catalog.TABLES:
        if name.startswith("gd_"):
            assert_same_rows(
                warehouse[name].read(),
                specified(name.replace("gd_", "gold_"), rough_dir),
            )
    for name, view_df in DashboardViews(warehouse).read().items():
        assert_same_rows(view_df, specified(name, rough_dir))
    assert_same_rows(
        warehouse["sl_property_geo_enriched"].read(),
        specified("property_map_facts", rough_dir),
    )
    assert_same_rows(warehouse["sl_doc_chunks"].read(), brute_force.chunks(rough_dir))


def test_workflow_stops_on_failure_and_skips_completed_tasks_on_resume(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_stub_task(name):
        def run(workflow):
            calls.append(name)
            if name == "maps" and calls.count(name) == 1:
                raise OSError("map share is down")

        return run

    for name in ("structured", "maps", "enrichment", "metrics", "views"):
        monkeypatch.setattr(full.Workflow, f"_{name}", make_stub_task(name))
    with pytest.raises(OSError):
        full.Workflow(Warehouse(spark, tmp_path), "").run()
    assert sorted(calls) == ["maps", "structured"]

    resumed = full.Workflow(Warehouse(spark, tmp_path), "")
    resumed.run()
    assert calls[2:] == ["maps", "enrichment", "metrics", "views"]
    assert [attempt["outcome"] for attempt in resumed.outcomes("maps")] == [
        "failed",
        "succeeded",
    ]


def test_structured_load_is_noop_without_new_files(spark, small_dir, tmp_path):
    def list_commits():
        return sorted(tmp_path.glob("*/_commits/*.json"))

    initial_counts = row_counts_by_table(
        structured_medallion_run(spark, small_dir, str(tmp_path))
    )
    initial_commits = list_commits()
    assert (
        row_counts_by_table(structured_medallion_run(spark, small_dir, str(tmp_path)))
        == initial_counts
    )
    assert list_commits() == initial_commits


def test_geo_load_writes_all_layers_and_overwrites_on_rerun(spark, rough_dir, tmp_path):
    initial_counts = row_counts_by_table(
        geo_layers_run(spark, rough_dir, str(tmp_path))
    )
    expected = {
        **Counter(
            f"bz_geo_{row['layer']}" for row in read_rows(rough_dir, "zone_polygons")
        ),
        **Counter(
            f"sl_geo_{row['layer']}" for row in specified("polygon_cells", rough_dir)
        ),
        "sl_geo_landprice": len(specified("silver_land_prices", rough_dir)),
        "sl_geo_stations": len(specified("silver_stations", rough_dir)),
        "sl_geo_admin": len(specified("merged_admin_areas", rough_dir)),
        "sl_geo_pop_mesh": len(specified("mesh_population_cells", rough_dir)),
        "sl_geo_poi": len(brute_force.facilities(rough_dir)),
    }
    assert len(initial_counts) == 19 and expected.items() <= initial_counts.items()
    assert (
        row_counts_by_table(geo_layers_run(spark, rough_dir, str(tmp_path)))
        == initial_counts
    )


def test_enrichment_preserves_row_counts(spark, small_dir):
    row_counts = row_counts_by_table(enrichment_run(spark, small_dir))
    source_by_table = {
        "sl_inquiries_enriched": "silver_inquiries",
        "sl_customers_enriched": "silver_customers",
        "sl_property_geo_enriched": "silver_properties",
        "gd_contract_discount_score": "silver_contracts",
        "bz_audio_transcripts": "ingest_recordings",
    }
    assert len(row_counts) == 9
    assert all(
        row_counts[table] == len(specified(source, small_dir))
        for table, source in source_by_table.items()
    )
    assert row_counts["bz_doc_parsed"] == len(
        {element["file_path"] for element in brute_force.elements(small_dir)}
    )


def test_key_validation_reports_violations_and_allows_nulls_in_logical_keys(spark):
    tables = {"twice": [(1, 2), (1, 2)], "holey": [(1, None), (None, 1)]}
    dfs = {
        name: create_literal_df(spark, rows, "a int, b int")
        for name, rows in tables.items()
    }
    report = keys.count_key_violations(dfs, dict.fromkeys(tables, ("a", "b")))
    for nulls_allowed, null_violations in (
        (True, {}),
        (False, {"holey.key_present": 2}),
    ):
        with pytest.raises(RuleViolation) as exc_info:
            keys.require_valid_keys(report, nulls_allowed)
        assert exc_info.value.violations == {"twice.key_unique": 1} | null_violations


def test_view_refresh_applies_map_changes_master_changes_and_new_drops(
    spark, small_dir, tmp_path
):
    tables = {
        name: read_rows(small_dir, name) for name in ("raw_contracts", "raw_inquiries")
    }
    initial_dir = write_tables(
        tmp_path / "earlier",
        **{
            name: [row for row in rows if row["drop_date"].day == 3]
            for name, rows in tables.items()
        },
        raw_properties=[
            row | {"area_code": "0"}
            for row in read_rows(small_dir, "raw_properties")[::2]
        ],
    )
    for data_dir in (initial_dir, small_dir):
        dashboard_views_refresh(spark, data_dir, str(tmp_path / "out"))
    for name, view_df in (
        DashboardViews(Warehouse(spark, tmp_path / "out")).read().items()
    ):
        assert_same_rows(view_df, specified(name, small_dir))


def test_hazard_map_update_upserts_latest_zones_and_is_idempotent(spark, tmp_path):
    def make_square(west):
        return [
            [(corner["lng"], corner["lat"]) for corner in box(west, 35, west + 1, 36)]
        ]

    flood_attrs = {
        "layer": "flood",
        "class_code": 1,
        "class_name": "浅い",
        "scenario": MAX_FLOOD_SCENARIO,
    }
    red_zone_xml = "<classCode>2</classCode><className>特別警戒区域</className>"
    delivered_files = source_files(
        {
            "geo/b1/flood_13.zip": shapefile(
                [
                    ((1, 3, "深い", MAX_FLOOD_SCENARIO), make_square(131)),
                    ((2, 1, "", ""), []),
                ]
            ),
            "geo/b1/landslide_13.gml": gml(
                (9, red_zone_xml, [("exterior", "35 133 35 134 36 134 36 133 35 133")])
            ),
            "geo/b2/flood_13.zip": shapefile(
                [((1, 5, "古い", MAX_FLOOD_SCENARIO), make_square(134))]
            ),
        }
    )
    delivered_files[-1]["modified_at"] = NOON - timedelta(1)
    data_dir = write_tables(
        tmp_path / "raw",
        raw_properties=[
            {"property_id": west, "lng": west + 0.5} for west in range(130, 135)
        ],
        zone_polygons=[
            flood_attrs | {"polygon_id": n, "rings": [box(west, 35, west + 1, 36)]}
            for n, west in ((1, 130), (2, 132))
        ],
        source_files=delivered_files,
    )
    assert sorted(
        map(tuple, hazard_map_update(spark, data_dir, str(tmp_path / "out")).collect())
    ) == [
        (130, None, None, 1, None, "浸水想定区域", "ハザードなし"),
        (131, None, None, None, 3, "ハザードなし", "浸水想定区域"),
        (133, None, None, None, None, "ハザードなし", "レッドゾーン"),
    ]
    assert hazard_map_update(spark, data_dir, str(tmp_path / "out")).isEmpty()
    stored_df = cli.discover_jobs()["property_hazards"](spark, str(tmp_path / "out"))
    assert collect_as_map(stored_df, "property_id", "flood_rank") == {
        130: None,
        131: 3,
        132: 1,
        133: None,
        134: None,
    }
    rebuilt_df = cli.discover_jobs()["property_geo_enriched"](
        spark, data_dir, str(tmp_path / "out")
    )
    assert (
        collect_as_map(rebuilt_df, "property_id", "hazard_type")[133] == "レッドゾーン"
    )


@pytest.fixture
def merged_polygons(rough_dir, tmp_path):
    delivery_dir = write_tables(
        tmp_path / "delivered", zone_polygons=read_deliveries(rough_dir)
    )
    valid_ids = {
        row["polygon_id"] for row in specified("silver_polygons", delivery_dir)
    }
    polygons = {row["polygon_id"]: row for row in read_rows(rough_dir, "zone_polygons")}
    polygons |= {
        row["polygon_id"]: row
        for row in read_deliveries(rough_dir)
        if row["polygon_id"] in valid_ids
    }
    return polygons.values()


def test_incremental_hazard_rating_matches_full_recompute(
    spark, rough_dir, tmp_path, merged_polygons
):
    properties = read_rows(rough_dir, "raw_properties")
    merged_dir = write_tables(
        tmp_path / "merged", zone_polygons=merged_polygons, raw_properties=properties
    )

    previous_ratings = {
        row["property_id"]: row for row in specified("property_hazards", rough_dir)
    }
    expected = [
        {
            "property_id": new["property_id"],
            **{f"old_{n}": old[n] for n in RATING_COLUMNS},
            **{f"new_{n}": new[n] for n in RATING_COLUMNS},
        }
        for new in specified("property_hazards", merged_dir)
        for old in [previous_ratings[new["property_id"]]]
        if any(old[name] != new[name] for name in RATING_COLUMNS)
    ]
    assert expected
    assert_same_rows(hazard_map_update(spark, rough_dir), expected)


def test_location_precision_depends_on_role(spark, rough_dir):
    exact_positions = {
        row["property_id"]: (row["lat"], row["lng"])
        for row in specified("silver_properties", rough_dir)
    }
    cells = [
        row for row in specified("property_cells", rough_dir) if row["cell_level"] == 8
    ]
    centres = {
        row["property_id"]: (row["centre_lat"], row["centre_lng"]) for row in cells
    }
    position_by_area = {None: (None, None)}
    actual = collect_rows(mask_property_locations(spark, rough_dir))

    assert len(actual) == 3 * len(exact_positions)
    for row in actual:
        position = row["lat"], row["lng"]
        if row["role"] == "viewer":
            assert (
                position
                == position_by_area.setdefault(row["admin_code"], position)
                != exact_positions[row["property_id"]]
            )
            assert row["analyst_mask_lat"] is row["analyst_mask_lng"] is None
        else:
            assert position == pytest.approx(
                (exact_positions if row["role"] == "admin" else centres)[
                    row["property_id"]
                ],
                1e-12,
            )


def test_only_admins_can_read_pii(spark, warehouse_dir, tmp_path):
    audit = governed_publish_run(spark, warehouse_dir, str(tmp_path)).collect()
    assert len(audit) == 9 and len({(row.table_name, row.n_rows) for row in audit}) == 3
    assert all((row.n_exposed > 0) == (row.role == "admin") for row in audit)

    warehouse = Warehouse(spark, tmp_path)
    customers_df = read_published(
        warehouse, "customers", ["staff", ROLE_GROUPS["viewer"]]
    )
    assert set(
        collect_as_map(customers_df, "customer_id", "customer_name").values()
    ) == {"***", None}
    assert customers_df.schema["phone"].metadata["personal_data"] == "phone"
    with pytest.raises(PermissionError):
        read_published(warehouse, "customers", ["staff"])

    foreign_keys_df = warehouse["dq_foreign_keys"].read()
    assert (
        foreign_keys_df.count() == 20
        and foreign_keys_df.agg(F.sum("n_orphans")).first()[0] > 0
    )
    assert set(row_counts_by_table(warehouse["dq_primary_keys"].read())) == set(
        catalog.TABLES
    )


def test_metric_view_supports_ad_hoc_dimensions_measures_and_filters(spark, rough_dir):
    view = Datasets(spark, rough_dir).metric_view("sales_summary")
    actual_df = view.query(
        ["office_id"],
        ["n_contracts"],
        "contract_month >= '2025-07-01' AND property_type = '戸建'",
    )
    expected_office_ids = [
        sale["office_id"]
        for sale in specified("property_sales", rough_dir)
        if sale["contract_date"] >= date(2025, 7, 1) and sale["property_type"] == "戸建"
    ]
    assert collect_as_map(actual_df, "office_id", "n_contracts") == Counter(
        expected_office_ids
    )
    assert tuple(
        view.query(
            [], ["n_contracts", "commission_yield"], "hazard_type = 'none'"
        ).first()
    ) == (0, None)
    with pytest.raises(ValueError, match="unknown measure"):
        view.query(["office_id"], ["profit"])


def test_heatmap_matches_pivoted_dashboard_view(spark, rough_dir):
    matrix = {
        row["office_id"]: row
        for row in collect_rows(
            cli.discover_jobs()["office_month_heatmap"](spark, rough_dir)
        )
    }
    for cell in specified("mv_dashboard_kpi", rough_dir):
        if cell["report_month"].year == 2025:
            assert (
                matrix[cell["office_id"]][f"m{cell['report_month']:%Y%m}_contracts"]
                == cell["n_contracts"]
            )


def test_cli_forwards_as_of_date_and_saves_result(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "metric_property" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["run", "mask_customers", small_dir, "--as-of", "2026-01-15"])

    cli.main(
        [
            "run",
            "metric_property",
            small_dir,
            "--as-of",
            "2026-01-15",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    actual = (
        spark.read.parquet(str(tmp_path / "result")).filter("grain = 'total'").first()
    )
    (baseline,) = (
        row
        for row in specified("metric_property", small_dir)
        if row["grain"] == "total"
    )
    assert actual.avg_days_on_market == pytest.approx(
        baseline["avg_days_on_market"] + 10
    )


def test_views_after_map_and_master_updates_match_full_recompute(
    spark, rough_dir, tmp_path, merged_polygons
):
    # Add a microsecond so a change takes precedence over a master record with the same timestamp.
    changes = read_rows(rough_dir, "raw_property_changes")
    shifted_changes = [
        row | {"updated_at": row["updated_at"] + timedelta(microseconds=1)}
        for row in changes
    ]
    merged_dir = write_tables(
        tmp_path / "merged",
        zone_polygons=merged_polygons,
        raw_properties=read_rows(rough_dir, "raw_properties") + shifted_changes,
        **{
            name: read_rows(rough_dir, name)
            for name in ("raw_contracts", "raw_inquiries")
        },
    )
    actual_df = dashboard_views_after_map_update(
        spark, rough_dir, str(tmp_path / "out")
    )
    views = DashboardViews(Warehouse(spark, tmp_path / "out")).read()
    for name, view_df in views.items():
        assert_same_rows(view_df, specified(name, merged_dir))
    assert collect_as_map(
        actual_df.groupBy("view_name").count(), "view_name", "count"
    ) == {name: len(specified(name, merged_dir)) for name in views}


def test_map_document_and_contract_updates_propagate_to_reports(spark, tmp_path):
    def make_disclosure_rows(days, text):
        return [
            {
                "file_path": "pdf/jyusetsu_1.pdf",
                "updated_at": NOON + timedelta(days),
                "page_texts": [f"題\n{text}"],
            }
        ]

    def assert_reports_updated(n_contracts):
        reports = {
            name: cli.discover_jobs()[name](spark, output_dir)
            for name in ("property_hazards", "metric_sales_summary")
        }
        assert collect_as_map(
            reports["property_hazards"], "property_id", "hazard_type"
        ) == {1: "レッドゾーン"}
        hazard_dfs = [
            reports["metric_sales_summary"].filter("grain = 'hazard'"),
            DashboardViews(Warehouse(spark, output_dir)).read()["mv_hazard_discount"],
            Warehouse(spark, output_dir)["gd_property_hazard_summary"].read(),
        ]
        assert [
            collect_as_map(df, "hazard_type", "n_contracts") for df in hazard_dfs
        ] == [{"レッドゾーン": n_contracts}] * 3
        assert list(
            collect_as_map(
                cli.discover_jobs()["search_chunks"](
                    spark, output_dir, ["旧版", "新版"]
                ),
                "question_no",
                "chunk_id",
            )
        ) == [2]

    red_zone_xml = "<classCode>2</classCode><className>特別警戒区域</className>"
    zone = gml(
        (
            9,
            red_zone_xml,
            [
                (
                    "exterior",
                    "35.49 139.49 35.49 139.51 35.51 139.51 35.51 139.49 35.49 139.49",
                )
            ],
        )
    )
    sales = [
        {"contract_id": day, "property_id": 1, "drop_date": make_drop_date(day)}
        for day in (1, 2)
    ]
    tables = {
        "raw_properties": [{"property_id": 1, "area_code": "13101"}],
        "source_files": source_files({"geo/b1/landslide_13.gml": zone}),
        "doc_texts": make_disclosure_rows(0, "旧版"),
    }
    initial_dir = write_tables(tmp_path / "first", raw_contracts=sales[:1], **tables)
    output_dir = str(tmp_path / "out")
    assert collect_as_map(
        full.full_workflow_run(spark, initial_dir, output_dir),
        "hazard_type",
        "n_contracts",
    ) == {"ハザードなし": 1}

    assert hazard_map_update(spark, initial_dir, output_dir).count() == 1
    document_index_sync(
        spark,
        write_tables(tmp_path / "revised", doc_texts=make_disclosure_rows(1, "新版")),
        output_dir,
    )
    assert_reports_updated(n_contracts=1)

    # The raw tables still have the old disclosure document and lack the zone; reloading must not revert either update.
    full.full_workflow_run(
        spark,
        write_tables(tmp_path / "second", raw_contracts=sales, **tables),
        output_dir,
    )
    assert_reports_updated(n_contracts=2)


@pytest.mark.parametrize(
    "job, module, step",
    [
        ("property_geo_enriched", locations, "nearest_stations"),
        ("enrichment_run", locations, "nearest_stations"),
        ("geo_layers_run", maps, "stations"),
    ],
)
def test_no_table_is_published_on_duplicate_keys(
    spark, tmp_path, monkeypatch, job, module, step
):
    original_step = getattr(module, step)
    monkeypatch.setattr(
        module, step, lambda *args: original_step(*args).union(original_step(*args))
    )
    station = {
        "place_id": 1,
        "kind": "station",
        "pref_code": "13",
        "lat": 35.0,
        "lng": 139.0,
    }
    data_dir = write_tables(
        tmp_path / "raw", raw_properties=[{"property_id": 1}], map_places=[station]
    )
    with pytest.raises(RuleViolation, match="key_unique"):
        cli.discover_jobs()[job](spark, data_dir, str(tmp_path / "out"))
    assert not any(
        Warehouse(spark, tmp_path / "out")[name].version for name in catalog.TABLES
    )


def test_key_audit_covers_all_49_keys_and_reports_violations(
    spark, rough_dir, warehouse_dir
):
    def run_audit():
        return {
            tuple(row)[:3]: tuple(row)[3:]
            for row in warehouse_key_audit(spark, warehouse_dir).collect()
        }

    actual = run_audit()
    assert Counter(kind for _, kind, _ in actual) == {
        "primary": 16,
        "foreign": 20,
        "logical": 13,
    }
    assert not any(
        counts[2] for (_, kind, _), counts in actual.items() if kind != "foreign"
    )
    assert actual["mv_sales_funnel", "logical", None][0] == len(
        specified("mv_sales_funnel", rough_dir)
    )
    assert actual["idx_property_docs", "logical", None][0] == len(
        list(brute_force.chunks(rough_dir))
    )
    for row in specified("foreign_key_audit", rough_dir):
        key = (
            row["child_table"].replace("silver_", "sl_"),
            "foreign",
            row["child_column"],
        )
        assert actual[key] == (row["n_rows"], row["n_null"], row["n_orphans"])

    inventory_table = Warehouse(spark, warehouse_dir)["gd_property_inventory"]
    original_df = inventory_table.read()
    invalid_rows = [
        ("a", "b"),
        ("a", "b"),
        ("a", None),
        ("a", None),
        (None, "b"),
        ("c", "d"),
    ]
    inventory_table.replace(
        create_literal_df(spark, invalid_rows, "property_type string, status string")
    )
    try:
        assert run_audit()["gd_property_inventory", "primary", None] == (6, 3, 5)
    finally:
        inventory_table.replace(original_df)


def test_published_geo_table_masks_positions_and_distances_by_role(
    spark, warehouse_dir, tmp_path
):
    published_df = mask_property_geo_enriched(spark, warehouse_dir, str(tmp_path))
    assert_same_rows(published_df, mask_property_locations(spark, warehouse_dir))
    enriched = collect_rows(
        Warehouse(spark, warehouse_dir)["sl_property_geo_enriched"].read()
    )
    columns = (
        "property_id",
        "hazard_type",
        "station_id",
        "station_distance_m",
        "estimated_price",
        "mesh_population",
    )
    for role, group in ROLE_GROUPS.items():
        expected = [{name: row[name] for name in columns} for row in enriched]
        for row in expected if role != "admin" else ():
            row["station_distance_m"] = 400.0 * math.ceil(
                row["station_distance_m"] / 400
            )
        assert_same_rows(
            read_published(
                Warehouse(spark, tmp_path), "property_geo_enriched", [group]
            ),
            expected,
        )
