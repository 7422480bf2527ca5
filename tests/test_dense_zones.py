"""Test hazard ratings when many zones overlap."""

import random

from ienami.config import MAX_FLOOD_SCENARIO
from ienami.datasets import Datasets
from ienami.operators.polygon_joins import PolygonIndex
from ienami.operators.ranking import top_n_per_group
from ienami.plans.maps import properties
from tests.support import assert_same_rows, box, specified, write_tables
from tests.test_geometry import random_star_polygon


def write_overlapping_zones(output_dir):
    """Write overlapping zones inside one much larger zone, along with properties to rate.

    Zones have one or more edge chains, and some have holes. Some properties lie exactly on a zone boundary.
    """
    rng = random.Random(4)
    polygons = [[box(139.499, 35.499, 139.501, 35.501)]] * 3 + [
        [
            random_star_polygon(rng, 139.5, 35.5, 0.02, rng.choice([8, 120])),
            *[box(139.498, 35.498, 139.502, 35.502)] * (n % 2),
        ]
        for n in range(150)
    ]
    zone_rows = [
        {
            "polygon_id": n,
            "layer": ("zoning", "flood", "landslide")[n % 3],
            "class_code": n % 5,
            "rings": rings,
        }
        | {"class_name": f"class {n}", "scenario": MAX_FLOOD_SCENARIO}
        for n, rings in enumerate([*polygons, [box(130.0, 30.0, 139.52, 40.0)]])
    ]
    coords = [
        (rng.uniform(139.47, 139.53), rng.uniform(35.47, 35.53)) for _ in range(400)
    ]
    coords += [
        (lng, lat)
        for lng in (139.499, 139.5, 139.501)
        for lat in (35.499, 35.5, 35.501)
    ] + [(145.0, 44.0)]
    property_rows = [
        {"property_id": n, "lng": lng, "lat": lat}
        for n, (lng, lat) in enumerate(coords)
    ]
    return write_tables(
        output_dir, raw_properties=property_rows, zone_polygons=zone_rows
    )


def test_leading_returns_top_ranked_zone_per_property_and_layer(spark, tmp_path):
    datasets = Datasets(spark, write_overlapping_zones(tmp_path))
    index = PolygonIndex(datasets.zones, "polygon_id", ["layer"])
    matches_df = index.containing(datasets.properties, ["property_id"])
    expected_df = top_n_per_group(
        matches_df, ["property_id", "layer"], ["polygon_id"], 1
    )
    assert_same_rows(
        index.leading(datasets.properties, ["property_id"], "layer", ["polygon_id"]),
        expected_df,
    )


def test_ratings_match_specification_when_overlapping_zones_are_split_into_blocks(
    spark, tmp_path, as_if_large
):
    data_dir = write_overlapping_zones(tmp_path)
    assert_same_rows(
        properties.property_hazards(spark, data_dir),
        specified("property_hazards", data_dir),
    )
