"""Test land price estimates when many properties and official survey points share a grid cell."""

import numpy as np

from ienami.functions.hexgrid import CELL_COLUMNS
from ienami.models import locations
from ienami.plans.maps import properties
from tests.support import assert_same_rows, specified, write_tables


def test_dense_cell_avoids_all_pairs_join(spark, tmp_path, monkeypatch):
    coords = np.random.default_rng(3).uniform(
        (35.0, 139.0), (35.0005, 139.0005), (600, 2)
    ).tolist() + [[35.005, 139.0]]
    land_price_rows = [
        {
            "landprice_id": n,
            "survey_year": 2025,
            "survey": "L01",
            "price_per_m2": n + 1,
            "lat": lat,
            "lng": lng,
        }
        for n, (lat, lng) in enumerate(coords[:100])
    ]
    property_rows = [
        {"property_id": n, "lat": lat, "lng": lng}
        for n, (lat, lng) in enumerate(coords[100:])
    ]
    data_dir = write_tables(
        tmp_path, raw_properties=property_rows, land_prices=land_price_rows
    )
    pair_counts = []
    original_join = locations._nearest_by_join

    def counting_join(properties_df, sites_df):
        pair_counts.append(properties_df.join(sites_df, CELL_COLUMNS).count())
        return original_join(properties_df, sites_df)

    monkeypatch.setattr(locations, "_nearest_by_join", counting_join)
    assert_same_rows(
        properties.land_price_estimate(spark, data_dir),
        specified("land_price_estimate", data_dir),
    )
    assert pair_counts == [100]
