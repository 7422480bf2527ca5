"""Grids, polygons and the joins on them."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ienami.config import MAX_FLOOD_SCENARIO
from ienami.functions import hexgrid
from ienami.functions.h3 import h3_cell
from ienami.operators.components import connected_components
from ienami.operators.frames import create_literal_df
from ienami.plans.maps import layers, properties
from tests import brute_force
from tests.support import (
    assert_same_rows,
    box,
    read_rows,
    ring,
    collect_rows,
    specified,
    write_tables,
)


def random_star_polygon(chance, lng, lat, radius, corners):
    turns = (2 * math.pi * n / corners for n in range(corners))
    reach = ((turn, radius * chance.uniform(0.2, 1)) for turn in turns)
    return ring(
        *(
            (lng + far * math.cos(turn), lat + far * math.sin(turn))
            for turn, far in reach
        )
    )


def zones(layer, shapes, first_id=0):
    about = {
        "layer": layer,
        "class_code": 1,
        "class_name": "x",
        "scenario": MAX_FLOOD_SCENARIO,
    }
    return [
        about | {"polygon_id": number, "rings": rings}
        for number, rings in enumerate(shapes, first_id)
    ]


def positions(spark, points):
    return create_literal_df(spark, points, "lat double, lng double")


@pytest.mark.parametrize("level", hexgrid.EDGE_M)
def test_a_point_is_in_the_cell_with_the_nearest_centre(spark, level):
    chance = random.Random(level)
    points = [(chance.uniform(20, 46), chance.uniform(122, 154)) for _ in range(2000)]
    for row in hexgrid.with_cell(positions(spark, points), level).collect():
        assert (row.cell_q, row.cell_r) == brute_force.cell(
            row.lat, row.lng, hexgrid.EDGE_M[level]
        )


def test_a_point_between_two_centres_goes_to_the_smaller_cell(spark):
    between = positions(
        spark, [(35 + 1.5 * 201 / brute_force.METRES_PER_DEGREE, 139.0)]
    )
    assert tuple(hexgrid.with_cell(between, 9).first())[2:] == (-1, 1)


def test_h3_id_of_tokyo_station_and_none_abroad(spark):
    ids = positions(
        spark, [(35.681236, 139.767125), (48.0, 2.0), (None, 139.0)]
    ).select(h3_cell(F.col("lat"), F.col("lng"), 9))
    assert [row[0] for row in ids.collect()] == ["892f5a32d97ffff", None, None]


@pytest.mark.parametrize(
    "resolution, width_km", [(1, 1150), (2, 430), (3, 165), (4, 63)]
)
def test_no_h3_id_spans_more_than_a_cell_even_across_faces(spark, resolution, width_km):
    points = (
        np.random.default_rng(1).uniform((20, 122), (46, 154), (30_000, 2)).tolist()
    )
    members = defaultdict(list)
    for row in collect_rows(
        positions(spark, points).withColumn(
            "id", h3_cell(F.col("lat"), F.col("lng"), resolution)
        )
    ):
        members[row["id"]].append(row)
    assert (
        max(
            brute_force.great_circle_distances(cell[:200], cell).max()
            for cell in members.values()
        )
        < width_km * 1000
    )
    assert {int(cell_id, 16) >> 45 & 127 for cell_id in members} <= {
        10,
        11,
        23,
        24,
        25,
        37,
        39,
    }


def test_every_property_and_zone_gets_h3_ids(spark, rough_dir):
    cells = defaultdict(list)
    for row in collect_rows(properties.global_hex_cell_ids(spark, rough_dir)):
        assert row["h3_id"].startswith(f"8{row['resolution']}")
        cells[row["feature_kind"], row["feature_id"], row["resolution"]].append(row)
    n_features = len(specified("silver_properties", rough_dir)) + len(
        specified("silver_polygons", rough_dir)
    )
    assert Counter(resolution for *_, resolution in cells) == {
        6: n_features,
        8: n_features,
        9: n_features,
    }
    several = [row for rows in cells.values() if len(rows) > 1 for row in rows]
    assert several and not any(
        row["fallback"] or row["feature_kind"] == "property" for row in several
    )


def test_a_zone_gets_the_h3_cells_whose_centres_it_holds(spark, tmp_path):
    chance = random.Random(2)
    # Tokyo, and a spot on the edge between two faces of the H3 icosahedron.
    spots = [(139.77, 35.68), (135.0, 32.795)]
    shapes = [
        [
            random_star_polygon(chance, *spot, 0.03, 9),
            random_star_polygon(chance, *spot, 0.005, 5),
        ]
        for spot in spots
    ]
    data_dir = write_tables(tmp_path, zone_polygons=zones("flood", shapes))
    found = collect_rows(
        properties.global_hex_cell_ids(spark, data_dir).filter("resolution = 9")
    )
    for number, ((lng, lat), shape) in enumerate(zip(spots, shapes, strict=True)):
        ids = Counter(row["h3_id"] for row in found if row["feature_id"] == number)
        assert len(ids) > 50 and max(ids.values()) == 1
        grid = spark.range(800 * 800).select(
            (lat + (F.floor(F.col("id") / 800) - 400) * 1e-4).alias("lat"),
            (lng + (F.col("id") % 800 - 400) * 1e-4).alias("lng"),
        )
        # The mean of a cell's grid points is its centre to within a few metres.
        centres = (
            grid.groupBy(h3_cell(F.col("lat"), F.col("lng"), 9))
            .avg("lat", "lng")
            .collect()
        )
        assert set(ids) <= {cell for cell, *_ in centres}
        for cell, y, x in centres:
            nearby = {
                brute_force.is_inside(shape, y + dy, x + dx)
                for dy, dx in product((-3e-5, 3e-5), repeat=2)
            }
            assert (cell in ids) in nearby


def test_joins_miss_nothing_among_polygons_of_very_different_sizes(
    spark, tmp_path, at_either_size
):
    chance = random.Random(5)

    def somewhere():
        spread = 10 ** chance.uniform(-4, -1)
        return chance.gauss(139, spread), chance.gauss(35, spread)

    def shapes():
        sizes = (10 ** chance.uniform(-4.5, -1) for _ in range(30))
        return [
            [
                random_star_polygon(
                    chance, *somewhere(), size, chance.choice([3, 47, 48, 49, 97, 200])
                )
            ]
            for size in sizes
        ]

    homes = [
        {"property_id": n, "lng": lng, "lat": lat}
        for n in range(1500)
        for lng, lat in [somewhere()]
    ]
    polygons = zones("zoning", shapes()) + zones("flood", shapes(), 100)
    data_dir = write_tables(tmp_path, raw_properties=homes, zone_polygons=polygons)
    for job in (
        properties.property_zone_matches,
        layers.zoning_hazard_overlaps,
        layers.flood_districts,
        layers.polygon_cells,
    ):
        assert_same_rows(job(spark, data_dir), specified(job.__name__, data_dir))


def test_a_border_belongs_to_one_side_and_a_hole_to_neither(spark, tmp_path):
    shapes = [
        [box(139, 35, 140, 36), box(139.25, 35.25, 139.5, 35.5)],
        [box(140, 35, 141, 36)[::-1]],
    ]
    places = {
        1: (139, 35),
        2: (140, 35.5),
        3: (139.5, 36),
        4: (141, 35.5),
        5: (139.3, 35.3),
        6: (139.5, 35.25),
    }
    homes = [
        {"property_id": n, "lng": lng, "lat": lat} for n, (lng, lat) in places.items()
    ]
    data_dir = write_tables(
        tmp_path, raw_properties=homes, zone_polygons=zones("zoning", shapes)
    )
    matches = properties.property_zone_matches(spark, data_dir)
    assert sorted(tuple(row)[:2] for row in matches.collect()) == [
        (1, 0),
        (2, 1),
        (6, 0),
    ]


def test_touching_and_nesting_count_as_overlap_but_a_hole_does_not(spark, tmp_path):
    district = [box(139, 35, 140, 36), box(139.25, 35.25, 139.75, 35.75)]
    hazards = {
        "shares a corner": box(140, 36, 141, 37),
        "shares part of an edge": box(138, 35.25, 139, 35.5),
        "lies inside": box(139.1, 35.1, 139.2, 35.2),
        "lies around": box(130, 30, 145, 40),
        "lies in the hole": box(139.4, 35.4, 139.6, 35.6),
        "shares only a box": ring((139.9, 36.5), (140.5, 35.9), (140.5, 36.5)),
        "continues an edge": box(140.5, 35, 141, 35.5),
    }
    polygons = zones("zoning", [district], 99) + zones(
        "landslide", [[shape] for shape in hazards.values()]
    )
    overlaps = layers.zoning_hazard_overlaps(
        spark, write_tables(tmp_path, zone_polygons=polygons)
    )
    assert sorted(row.hazard_id for row in overlaps.collect()) == [0, 1, 2, 3]


def test_copies_of_one_shape_and_a_long_chain_each_form_a_district(
    spark, tmp_path, at_either_size
):
    chain = [
        [box(139 + n / 1024, 35, 139 + (n + 1) / 1024, 35.001)]
        for n in random.Random(1).sample(range(300), 300)
    ]
    polygons = zones("flood", chain) + zones(
        "flood", [[box(135, 34, 135.1, 34.1)]] * 3000, 1000
    )
    districts = layers.flood_districts(
        spark, write_tables(tmp_path, zone_polygons=polygons)
    )
    assert sorted(
        map(tuple, districts.groupBy("district_id", "n_polygons").count().collect())
    ) == [
        (0, 300, 300),
        (1000, 3000, 3000),
    ]


def test_a_pile_of_different_shapes_is_connected_without_pairing_them_all(
    spark, tmp_path
):
    chance = random.Random(6)
    pile = [
        [
            random_star_polygon(
                chance, chance.gauss(139, 1e-4), chance.gauss(35, 1e-4), 0.01, 8
            )
        ]
        for _ in range(30_000)
    ]
    tail = [
        [box(139, 35, 139.02, 35.001)],
        [box(139.02, 35, 139.03, 35.001)],
        [box(139.04, 35, 139.05, 35.001)],
    ]
    districts = layers.flood_districts(
        spark, write_tables(tmp_path, zone_polygons=zones("flood", pile + tail))
    )
    assert sorted(map(tuple, districts.groupBy("district_id").count().collect())) == [
        (0, 30_002),
        (30_002, 1),
    ]


def test_copies_of_a_zone_do_not_multiply_the_work_of_rating(spark, tmp_path):
    copies = zones("flood", [[box(139, 35, 140, 36)]] * 30_000)
    copies[777] |= {"class_code": 4, "class_name": "deepest"}
    data_dir = write_tables(
        tmp_path,
        zone_polygons=copies,
        raw_properties=[{"property_id": n} for n in range(30_000)],
    )
    depths = (
        properties.property_hazards(spark, data_dir)
        .groupBy("flood_depth_class")
        .count()
    )
    assert list(map(tuple, depths.collect())) == [("deepest", 30_000)]


def test_components_of_a_random_graph(spark, at_either_size):
    chance = random.Random(2)
    links = [
        (chance.randrange(-300, 300), chance.randrange(-300, 300)) for _ in range(350)
    ]
    together = {node: frozenset([node]) for link in links for node in link}
    for a, b in links:
        together |= dict.fromkeys(together[a] | together[b], together[a] | together[b])
    labelled = connected_components(
        create_literal_df(spark, links, "a bigint, b bigint")
    )
    found = labelled.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in found) == sorted(
        map(sorted, set(together.values()))
    )


def distance_to_segment(points, start, end):
    along = end - start
    fraction = np.clip(((points - start) / along).real, 0, 1) if along else 0
    return np.abs(points - start - fraction * along)


def douglas_peucker_count(points):
    off = distance_to_segment(points, points[0], points[-1])
    if off.max() <= 5:
        return 2
    return (
        douglas_peucker_count(points[: off.argmax() + 1])
        + douglas_peucker_count(points[off.argmax() :])
        - 1
    )


def test_simplified_rings_stay_closed_within_tolerance_and_small(
    spark, medium_dir, tmp_path
):
    chance = random.Random(4)
    tiny = [
        [random_star_polygon(chance, 139, 35, size, 9)]
        for size in (0, 1e-6, 4e-5, 6e-5, 1e-4)
        for _ in range(20)
    ]
    polygons = read_rows(medium_dir, "zone_polygons") + zones("flood", tiny, 10**6)
    rings = {polygon["polygon_id"]: polygon["rings"] for polygon in polygons}
    data_dir = write_tables(tmp_path, zone_polygons=polygons)
    found = collect_rows(layers.simplify_polygons(spark, data_dir))
    fewest = 0

    assert len(found) == sum(
        row["n_rings"] for row in specified("silver_polygons", data_dir)
    )
    for row in found:
        points = np.array(
            [
                brute_force.project_to_plane(**vertex)
                for vertex in rings[row["polygon_id"]][row["ring_no"]]
            ]
        )
        kept = row["kept"]
        assert (kept[0], kept[-1], row["n_before"], row["n_after"]) == (
            0,
            len(points) - 1,
            len(points),
            len(kept),
        )
        assert len(kept) >= 4
        assert all(
            distance_to_segment(points[a:b], points[a], points[b]).max() <= 5
            for a, b in pairwise(kept)
        )
        fewest += max(douglas_peucker_count(points), 4)
    assert sum(row["n_after"] for row in found) <= 1.01 * fewest


def assert_representative_points_inside(areas, data_dir):
    pieces = [
        row
        for row in read_rows(data_dir, "area_polygons")
        if row["layer"] == "admin" and row["rings"]
    ]
    for area in collect_rows(areas):
        point = area["representative_lat"], area["representative_lng"]
        assert any(
            brute_force.is_inside(p["rings"], *point)
            for p in pieces
            if p["area_code"] == area["admin_code"]
        )
        assert (area["cell_q"], area["cell_r"]) == brute_force.cell(*point, 3700)


def test_dissolved_areas(spark, rough_dir):
    areas = layers.dissolve_admin_areas(spark, rough_dir)
    assert_same_rows(areas, specified("merged_admin_areas", rough_dir))
    assert_representative_points_inside(areas, rough_dir)


def test_representative_points_avoid_lakes_bays_and_straits(spark, tmp_path):
    shapes = [
        [box(139, 35, 140, 36), box(139.01, 35.01, 139.99, 35.99)[::-1]],
        [ring((130, 30), (133, 30), (133, 31), (131, 31), (131, 32), (130, 32))],
        [box(135, 30, 136, 31), box(135, 34, 136, 35)],
        [
            *[box(125, 40, 127, 42), box(125, 40, 127, 42)[::-1]] * 2,
            box(125, 30, 126, 31),
        ],
        [
            box(141, 30, 145, 34),
            ring((141, 30), (141, 34), (144, 34), (145, 33), (145, 30)),
        ],
    ]
    pieces = [
        {"shape_id": n, "layer": "admin", "area_code": str(n), "rings": rings}
        for n, rings in enumerate(shapes)
    ]
    data_dir = write_tables(tmp_path, area_polygons=pieces)
    assert_representative_points_inside(
        layers.dissolve_admin_areas(spark, data_dir), data_dir
    )


def test_mesh_years_are_summed_once_and_a_tiny_shape_keeps_its_people(spark, tmp_path):
    entries = [(2025, 5), (2025, 7), (2025, None), (2030, None), (None, 9)]
    mesh = {
        "shape_id": 1,
        "layer": "mesh",
        "forecasts": entries,
        "rings": [box(139.001, 35.001, 139.002, 35.002)],
    }
    cells = layers.mesh_population_cells(
        spark, write_tables(tmp_path, area_polygons=[mesh])
    )
    assert sorted(
        (row.forecast_year, row.cell_q, row.population) for row in cells.collect()
    ) == [
        (2025, None, 12),
        (2030, None, None),
    ]
