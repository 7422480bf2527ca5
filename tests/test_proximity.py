"""Tests for distance joins and the jobs that use them."""

import numpy as np
import pytest

from ienami.operators.frames import create_literal_df
from ienami.operators.proximity import join_nearest, sum_within_radius
from ienami.plans.maps import layers, properties
from ienami.plans.reports import offices
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_as_map,
    read_rows,
    collect_rows,
    specified,
    write_tables,
)


def random_points(spark, id_column, count, seed):
    """Generate skewed points: about a third share one location, the rest are spread from metres to country-wide."""
    rng = np.random.default_rng(seed)
    stddev = np.where(
        rng.random((count, 1)) < 1 / 3, 0, 10 ** rng.uniform(-4.5, 0.5, (count, 1))
    )
    coords = (35.5, 139.5) + stddev * rng.standard_normal((count, 2))
    return create_literal_df(
        spark,
        [(n, *coord) for n, coord in enumerate(coords)],
        f"{id_column} bigint, lat double, lng double",
    )


@pytest.mark.parametrize("options", [{"k": 1}, {"k": 3, "within_m": 700.0}])
def test_join_nearest_matches_brute_force(spark, at_either_size, options):
    points_df = random_points(spark, "point", 900, 1)
    sites_df = random_points(spark, "site", 700, 2)
    expected = []
    for point, distances in enumerate(
        brute_force.great_circle_distances(
            collect_rows(points_df), collect_rows(sites_df)
        )
    ):
        nearest_sites = [
            s
            for s in np.argsort(distances, kind="stable").tolist()
            if distances[s] <= options.get("within_m", np.inf)
        ]
        ranked = [
            (site, rank, float(distances[site]))
            for rank, site in enumerate(nearest_sites[: options["k"]], 1)
        ]
        for site, rank, distance in ranked or [(None, None, None)]:
            expected.append(
                {"point": point, "site": site, "nearness": rank, "distance_m": distance}
            )
    assert_same_rows(
        join_nearest(points_df, sites_df, ["point"], ["site"], **options), expected
    )


def test_sum_within_radius_matches_brute_force(spark, at_either_size):
    points_df = random_points(spark, "point", 900, 3)
    sites_df = random_points(spark, "amount", 700, 4)
    within_radius = (
        brute_force.great_circle_distances(
            collect_rows(points_df), collect_rows(sites_df)
        )
        <= 500
    )
    expected = [
        {"point": point, "amount": total}
        for point, total in enumerate((within_radius @ np.arange(700)).tolist())
    ]
    assert_same_rows(
        sum_within_radius(points_df, sites_df, ["amount"], 500.0), expected
    )


def test_land_price_estimate_falls_back_to_outer_ring_when_first_is_beyond_radius(
    spark, tmp_path
):
    rng = np.random.default_rng(6)
    coords = rng.uniform((21.0, 138.0), (21.12, 138.12), (3030, 2)).tolist()
    land_price_rows = [
        {
            "landprice_id": n,
            "survey_year": 2025,
            "survey": "L01",
            "price_per_m2": n + 1,
            "lat": lat,
            "lng": lng,
        }
        for n, (lat, lng) in enumerate(coords[:16])
    ]
    property_rows = [
        {"property_id": n, "lat": lat, "lng": lng}
        for n, (lat, lng) in enumerate(coords)
    ]
    data_dir = write_tables(
        tmp_path, raw_properties=property_rows, land_prices=land_price_rows
    )
    assert_same_rows(
        properties.land_price_estimate(spark, data_dir),
        specified("land_price_estimate", data_dir),
    )


def test_enriched_table_combines_individual_joins(spark, rough_dir):
    enriched_df = properties.property_geo_enriched(spark, rough_dir)
    assert_same_rows(enriched_df, specified("property_map_facts", rough_dir))
    lat_by_admin_code = collect_as_map(
        layers.dissolve_admin_areas(spark, rough_dir),
        "admin_code",
        "representative_lat",
    )
    assert all(
        row["viewer_mask_lat"] == lat_by_admin_code.get(row["admin_code"])
        for row in collect_rows(enriched_df)
    )


def test_enrichment_retains_property_without_spatial_matches(spark, tmp_path):
    (row,) = properties.property_geo_enriched(
        spark, write_tables(tmp_path, raw_properties=[{"property_id": 1}])
    ).collect()
    assert (row.hazard_type, row.station_id, row.null_reason) == (
        "ハザードなし",
        None,
        "no_landprice_within_2km",
    )


def test_poi_nearby_counts_match_brute_force(spark, medium_dir, at_either_size):
    property_rows = specified("silver_properties", medium_dir)
    sites = [
        site
        for site in brute_force.facilities(medium_dir)
        if site["tag"] in properties.COUNTED_TAGS.values()
    ]
    tags = np.array([site["tag"] for site in sites])
    expected = [
        {
            "property_id": row["property_id"],
            **{
                name: int((tags[distances <= 500] == tag).sum())
                for name, tag in properties.COUNTED_TAGS.items()
            },
            "nearest_m": float(distances.min()) if distances.min() <= 500 else None,
        }
        for row, distances in zip(
            property_rows, brute_force.great_circle_distances(property_rows, sites)
        )
    ]
    assert_same_rows(properties.poi_nearby_counts(spark, medium_dir), expected)


def test_poi_source_diff_returns_schools_present_in_only_one_source(spark, rough_dir):
    crowdsourced = [
        site
        for site in brute_force.facilities(rough_dir)
        if site["tag"] == "amenity=school"
    ]
    places = read_rows(rough_dir, "map_places")
    official = [
        p
        for p in places
        if p["kind"] == "school" and brute_force.in_japan(p["lat"], p["lng"])
    ]
    within_radius = brute_force.great_circle_distances(crowdsourced, official) <= 100
    expected = [
        {"side": "crowd", "ref": s["poi_id"]}
        for s, matched in zip(crowdsourced, within_radius.any(axis=1))
        if not matched
    ]
    expected += [
        {"side": "official", "ref": str(s["place_id"])}
        for s, matched in zip(official, within_radius.any(0))
        if not matched
    ]
    assert within_radius.any()
    assert_same_rows(properties.poi_source_diff(spark, rough_dir), expected)


def test_geocoding_matches_longest_town_prefix(spark, rough_dir, at_either_size):
    towns, expected = brute_force.towns(rough_dir), []
    for address in {
        row["address"] for row in read_rows(rough_dir, "raw_properties")
    } - {None}:
        key = "".join(brute_force.nfkc(address).split())
        town = next(
            (towns[key[:end]] for end in range(len(key), 0, -1) if key[:end] in towns),
            {},
        )
        expected.append(
            {
                "address": address,
                **{
                    name: town.get(name)
                    for name in ("town_key", "place_id", "lat", "lng")
                },
            }
        )
    assert_same_rows(properties.geocode_addresses(spark, rough_dir), expected)


@pytest.mark.parametrize("n_homes, n_sites", [(4, 10), (4000, 3), (4000, 10)])
def test_office_sites_from_shortlist_match_greedy_search_over_all_cells(
    spark, tmp_path, n_homes, n_sites
):
    coords = np.random.default_rng(8).normal((35.5, 139.5), 0.1, (n_homes, 2)).tolist()
    data_dir = write_tables(
        tmp_path,
        raw_properties=[
            {"property_id": n, "lat": lat, "lng": lng}
            for n, (lat, lng) in enumerate(coords)
        ],
        raw_inquiries=[{"inquiry_id": n, "property_id": n} for n in range(n_homes)],
    )
    demand = {
        (r["cell_q"], r["cell_r"]): r["n_inquiries"]
        for r in specified("office_coverage_gaps", data_dir)
    }
    cells_by_site = {
        site: [
            cell for cell in demand if brute_force.hex_grid_distance(site, cell) <= 3
        ]
        for site in demand
    }
    expected = []
    while demand and len(expected) < n_sites:
        site = min(
            cells_by_site,
            key=lambda site: (
                -sum(demand.get(cell, 0) for cell in cells_by_site[site]),
                site,
            ),
        )
        covered_demand = [
            demand.pop(cell) for cell in cells_by_site[site] if cell in demand
        ]
        cumulative_share = pytest.approx(1 - sum(demand.values()) / n_homes)
        expected.append(
            (
                len(expected) + 1,
                *site,
                len(covered_demand),
                sum(covered_demand),
                cumulative_share,
            )
        )
    assert (
        sorted(
            map(tuple, offices.choose_office_sites(spark, data_dir, n_sites).collect())
        )
        == expected
    )
