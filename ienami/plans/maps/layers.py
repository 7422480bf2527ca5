"""Jobs that clean map layers and build derived layers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ienami.config import CURRENT_YEAR, MAX_FLOOD_SCENARIO
from ienami.datasets import Datasets
from ienami.functions.hexgrid import CELL_COLUMNS, WIDE
from ienami.models import maps
from ienami.operators.frames import union_all
from ienami.operators.joins import skew_aware_join, repartition_if_small
from ienami.operators.polygon_groups import with_component
from ienami.operators.polygon_joins import PolygonIndex
from ienami.operators.quality import filter_invalid_rows
from ienami.session import run_concurrently
from ienami.sources.raw import read_raw
from ienami.sources.warehouse import Warehouse


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        maps.zones(read_raw(spark, data_dir, "zone_polygons")), ["polygon_id"]
    )


def silver_polygons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid zoning and hazard polygons with bounding box, area and perimeter, and count rejected polygons."""
    rejected_df = filter_invalid_rows(
        read_raw(spark, data_dir, "zone_polygons"), maps.get_polygon_rules()
    )
    tables = {
        "sl_geo_polygons": maps.with_geometry_metrics(_zones(spark, data_dir)),
        "dq_polygons": rejected_df.groupBy("layer", "failed_rules").agg(
            F.count_distinct("polygon_id").alias("n_rejected")
        ),
    }
    return (
        Warehouse(spark, output_dir)
        .replace_all(tables)["sl_geo_polygons"]
        .drop("rings")
    )


def silver_land_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine both official land price surveys into one cleaned table with hex cells."""
    land_prices_df = maps.land_prices(read_raw(spark, data_dir, "land_prices"))
    return Warehouse(spark, output_dir)["sl_geo_landprice"].replace(land_prices_df)


def silver_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the nationwide station list to the target prefectures and add hex cells."""
    stations_df = maps.stations(read_raw(spark, data_dir, "map_places"))
    return Warehouse(spark, output_dir)["sl_geo_stations"].replace(stations_df)


def polygon_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Polyfill zones with the hex cells whose centres they contain; zones too small for any get a `fallback` cell."""
    cells_df = maps.build_zone_cells(_zones(spark, data_dir))
    layer = F.col("layer")
    tables = {
        f"sl_geo_{name}": cells_df.filter(layer == name) for name in maps.ZONE_LAYERS
    }
    tables["sl_geo_other_zones"] = cells_df.filter(~layer.isin(*maps.ZONE_LAYERS))
    written_tables = Warehouse(spark, output_dir).replace_all(tables)
    return union_all(written_tables.values()).select(
        "polygon_id", *CELL_COLUMNS, "layer", "n_cells", "fallback"
    )


def simplify_polygons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write zone polygons simplified to a five-metre tolerance and return the retained vertices for each ring."""
    simplified_df = maps.with_simplified_rings(_zones(spark, data_dir)).withColumn(
        "n_before", F.transform("rings", lambda ring: F.size(ring))
    )
    return (
        Warehouse(spark, output_dir)["sl_geo_simplified"]
        .replace(simplified_df.drop("rings"))
        .select(
            "polygon_id",
            F.posexplode(F.arrays_zip("n_before", "kept")).alias("ring_no", "ring"),
        )
        .select(
            "polygon_id",
            "ring_no",
            "ring.n_before",
            F.size("ring.kept").alias("n_after"),
            "ring.kept",
        )
    )


def mesh_population_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map 1 km mesh population forecasts to hex cells; each cell repeats the full population of its mesh polygon."""
    cells_df = maps.mesh_cells(read_raw(spark, data_dir, "area_polygons"))
    written_df = Warehouse(spark, output_dir)["sl_geo_pop_mesh"].replace(cells_df)
    return written_df.select(
        "shape_id", *CELL_COLUMNS, "forecast_year", "mesh_code", "population"
    )


def population_by_wide_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast population to `WIDE` hex cells without double counting, and index it to the current year."""
    population = F.col("population")
    baseline_population = F.max(
        F.when(F.col("forecast_year") == CURRENT_YEAR, population)
    ).over(Window.partitionBy(*CELL_COLUMNS))
    return (
        maps.assign_mesh_to_cells(Datasets(spark, data_dir).mesh_cells, WIDE)
        .groupBy(*CELL_COLUMNS, "forecast_year")
        .agg(F.count("*").alias("n_shapes"), F.sum(population).alias("population"))
        .withColumn(
            "population_index", F.try_divide(100.0 * population, baseline_population)
        )
    )


def dissolve_admin_areas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dissolve each municipality's polygons into one boundary with an interior representative point."""
    warehouse = Warehouse(spark, output_dir)
    polygons_df = maps.admin_pieces(read_raw(spark, data_dir, "area_polygons"))
    outlines_df = warehouse["sl_geo_admin_outline"].replace(
        maps.build_admin_outlines(polygons_df)
    )
    areas_df = warehouse["sl_geo_admin"].replace(
        maps.build_dissolved_admin_areas(polygons_df, outlines_df)
    )
    point_columns = ["representative_lat", "representative_lng", *CELL_COLUMNS]
    return areas_df.select(
        "admin_code", "municipality", "n_pieces", "n_edges", "area_m2", *point_columns
    )


def zoning_hazard_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join zoning districts to intersecting flood and landslide zones, including boundary contact and containment."""
    zones_df = Datasets(spark, data_dir).zones
    layer = F.col("layer")
    spatial_indexes = run_concurrently(
        spark,
        {
            "zoning": lambda: PolygonIndex(
                zones_df.filter(layer == "zoning"), "polygon_id", ["class_name"]
            ),
            "hazard": lambda: PolygonIndex(
                zones_df.filter(layer.isin("flood", "landslide")),
                "polygon_id",
                ["layer", "class_code"],
            ),
        },
    )
    return (
        spatial_indexes["zoning"]
        .intersecting(spatial_indexes["hazard"])
        .select(
            F.col("left_polygon_id").alias("zoning_id"),
            F.col("right_polygon_id").alias("hazard_id"),
            F.col("right_layer").alias("hazard_layer"),
            F.col("right_class_code").alias("hazard_class_code"),
            F.col("left_class_name").alias("zoning_name"),
        )
    )


def flood_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flood polygons into districts, each a connected component of touching polygons."""
    zones_df = Datasets(spark, data_dir).zones
    flood_zones_df = zones_df.filter(
        (F.col("layer") == "flood") & (F.col("scenario") == MAX_FLOOD_SCENARIO)
    )
    components_df = with_component(
        flood_zones_df.select("polygon_id", "class_code", "rings"), "polygon_id"
    )
    districts_df = components_df.groupBy("component").agg(
        F.min("polygon_id").alias("district_id"),
        F.count("*").alias("n_polygons"),
        F.max("class_code").alias("deepest_rank"),
    )
    membership_df = components_df.select("polygon_id", "component")
    return skew_aware_join(
        membership_df, districts_df, ["component"], spread_by=["polygon_id"]
    ).drop("component")
