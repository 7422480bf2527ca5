"""Load raw layers and map files into bronze, then build the silver layers with geometry and hex grid cells."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.models import catalog, maps
from ienami.operators import keys
from ienami.operators.frames import count_table_rows, union_all
from ienami.session import run_concurrently
from ienami.sources import fetched, geojson, gml, shapefiles
from ienami.sources.raw import read_raw
from ienami.sources.warehouse import Warehouse

# Bronze tables built by filtering a raw table, mapped to (raw table, filter column, filter value).
_BRONZE_SLICES = {
    **{
        f"bz_geo_{layer}": ("zone_polygons", "layer", layer)
        for layer in maps.ZONE_LAYERS
    },
    "bz_geo_landprice_l01": ("land_prices", "survey", "L01"),
    "bz_geo_landprice_l02": ("land_prices", "survey", "L02"),
    "bz_geo_stations": ("map_places", "kind", "station"),
    "bz_geo_towns": ("map_places", "kind", "town"),
    "bz_geo_admin": ("area_polygons", "layer", "admin"),
    "bz_geo_pop_mesh": ("area_polygons", "layer", "mesh"),
}


def load_maps(data_dir: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite and return the eleven bronze and eight silver map tables.

    No silver table is published if a logical key has duplicates. Unreadable files are listed in `dq_geo_files`,
    and the key validation results in `dq_geo_keys`.
    """
    bronze = _load_bronze(data_dir, warehouse)
    return {**bronze, **_load_silver(bronze, warehouse)}


def get_current_zones(base_zones: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the base map zones merged with the deliveries already applied to the warehouse."""
    delivered_table = warehouse[maps.DELIVERED_ZONES]
    return (
        maps.upsert_delivered_zones(base_zones, delivered_table.read())
        if delivered_table.version
        else base_zones
    )


def _load_bronze(data_dir: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    spark = warehouse.spark
    files = read_raw(spark, data_dir, "source_files")
    decoded = run_concurrently(
        spark,
        {
            reader: partial(reader.decode, files)
            for reader in (geojson, shapefiles, gml)
        },
    )
    tables = {
        name: read_raw(spark, data_dir, raw_table).filter(F.col(column) == value)
        for name, (raw_table, column, value) in _BRONZE_SLICES.items()
    }
    tables["bz_geo_poi"] = geojson.features(decoded[geojson])
    tables["bz_geo_deliveries"] = maps.deliveries(
        shapefiles.shapes(decoded[shapefiles]), gml.zones(decoded[gml])
    )
    stored = warehouse.replace_all(
        {**tables, "dq_geo_files": union_all(map(fetched.unreadable, decoded.values()))}
    )
    return {name: stored[name] for name in tables}


def _load_silver(
    bronze: dict[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    admin_polygons = maps.admin_pieces(bronze["bz_geo_admin"])
    staged_outlines = warehouse["sl_geo_admin_outline"].draft(
        maps.build_admin_outlines(admin_polygons)
    )
    zone_layers = {
        f"sl_geo_{layer}": maps.build_zone_layer(
            get_current_zones(maps.zones(bronze[f"bz_geo_{layer}"]), warehouse), layer
        )
        for layer in maps.ZONE_LAYERS
    }

    def validate_keys(tables: dict[str, DataFrame]) -> None:
        violations = warehouse["dq_geo_keys"].replace(
            keys.count_key_violations(tables, catalog.get_table_keys(tables))
        )
        keys.require_valid_keys(violations, nulls_allowed=True)

    stored = warehouse.replace_all(
        {
            **zone_layers,
            "sl_geo_landprice": maps.land_prices(
                bronze["bz_geo_landprice_l01"].union(bronze["bz_geo_landprice_l02"])
            ),
            "sl_geo_stations": maps.stations(bronze["bz_geo_stations"]),
            "sl_geo_admin": maps.build_dissolved_admin_areas(
                admin_polygons, staged_outlines.rows
            ),
            "sl_geo_pop_mesh": maps.mesh_cells(bronze["bz_geo_pop_mesh"]),
            "sl_geo_poi": maps.facilities(bronze["bz_geo_poi"]),
        },
        validate_keys,
    )
    staged_outlines.publish()
    return stored


def geo_layers_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full map load and return the row counts of its nineteen tables."""
    return count_table_rows(load_maps(data_dir, Warehouse(spark, output_dir)))
