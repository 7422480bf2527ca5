"""Geocoding, spatial joins and geospatial enrichment for properties and points of interest (POIs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.datasets import ENRICHED_TABLE, Datasets
from ienami.functions import hexgrid, rings
from ienami.functions.h3 import h3_cell
from ienami.functions.hexgrid import CELL_COLUMNS, EDGE_M, FINE
from ienami.models import catalog, locations, maps
from ienami.operators import keys
from ienami.operators.h3_fill import fill_with_h3_cells
from ienami.operators.joins import skew_aware_join, repartition_if_small
from ienami.operators.proximity import join_nearest, sum_within_radius
from ienami.operators.ranking import top_n_per_group
from ienami.sources.folders import materialize
from ienami.sources.warehouse import Warehouse

SCHOOL_TAG = "amenity=school"
COUNTED_TAGS = {
    "n_convenience": "shop=convenience",
    "n_supermarket": "shop=supermarket",
    "n_school": SCHOOL_TAG,
}
NEIGHBOURHOOD_RADIUS_M = 500.0
SCHOOL_MATCH_RADIUS_M = 100.0


def property_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's hex cell and cell centre at all three grid levels, each computed directly from lat/lng."""
    lat, lng = F.col("lat"), F.col("lng")
    properties_df = Datasets(spark, data_dir).properties.withColumns(
        {f"cell_{level}": hexgrid.point_to_cell(lat, lng, level) for level in EDGE_M}
    )
    cell_structs = []
    for level in EDGE_M:
        q, r = (F.col(f"cell_{level}.{axis}") for axis in CELL_COLUMNS)
        centre = hexgrid.centre_lat(r, level).alias("centre_lat"), hexgrid.centre_lng(
            q, r, level
        ).alias("centre_lng")
        cell_structs.append(
            F.struct(
                F.lit(level).alias("cell_level"),
                q.alias("cell_q"),
                r.alias("cell_r"),
                *centre,
            )
        )
    return properties_df.select("property_id", F.inline(F.array(*cell_structs)))


def global_hex_cell_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard H3 cell of each property and the cells covered by each zone, at resolutions 6, 8 and 9.

    A zone covers the cells whose centres it contains. A zone too small or narrow to contain any is assigned the cell
    of an interior point, flagged as `fallback`.
    """
    datasets = Datasets(spark, data_dir)
    feature_keys = ["feature_kind", "feature_id"]
    properties_df = datasets.properties.select(
        F.lit("property"), "property_id", "lat", "lng"
    ).toDF(*feature_keys, "lat", "lng")
    zones_df = (
        repartition_if_small(datasets.zones, ["polygon_id"])
        .select("layer", "polygon_id", "rings")
        .toDF(*feature_keys, "rings")
    )
    zones_df = materialize(
        zones_df.withColumn("point", rings.interior_point(F.col("rings")))
    )

    def assign_h3_cells(points_df: DataFrame) -> DataFrame:
        map_args = (
            expr
            for level in EDGE_M
            for expr in (F.lit(level), h3_cell(F.col("lat"), F.col("lng"), level))
        )
        return points_df.select(
            *feature_keys,
            F.explode(F.create_map(*map_args)).alias("resolution", "h3_id"),
        )

    zone_cells_df = materialize(fill_with_h3_cells(zones_df, feature_keys, EDGE_M))
    filled_zones_df = zone_cells_df.drop("h3_id").distinct()
    fallback_cells_df = assign_h3_cells(
        zones_df.select(*feature_keys, "point.lat", "point.lng")
    ).join(filled_zones_df, filled_zones_df.columns, "left_anti")
    regular_cells_df = assign_h3_cells(properties_df).union(zone_cells_df)
    return regular_cells_df.withColumn("fallback", F.lit(False)).union(
        fallback_cells_df.withColumn("fallback", F.lit(True))
    )


def property_zone_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each property to every zoning, flood and landslide polygon that contains it, including sliver polygons."""
    datasets = Datasets(spark, data_dir)
    return locations.match_properties_to_zones(datasets.properties, datasets.zones)


def cell_candidate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the recall of hex cell lookups per layer, using the exact spatial join as ground truth.

    External tools join on the stored cells. Each true match is counted as found in the property's own cell, found in
    a neighbouring cell, found by handling `fallback` polygons separately, or missed.
    """
    datasets = Datasets(spark, data_dir)
    zone_cells_df = materialize(
        maps.build_zone_cells(datasets.zones).select(
            "polygon_id", "layer", "fallback", *CELL_COLUMNS
        )
    )
    polygons_df = zone_cells_df.select("polygon_id", "layer", "fallback").distinct()
    property_cells_df = hexgrid.with_cell(datasets.properties, FINE).select(
        "property_id", *CELL_COLUMNS
    )
    match_counts_df = (
        locations.match_properties_to_zones(datasets.properties, datasets.zones)
        .join(property_cells_df, "property_id")
        .groupBy("polygon_id", *CELL_COLUMNS)
        .agg(F.count("*").alias("n"))
    )
    polygon_counts_df = (
        hexgrid.explode_grid_disk(match_counts_df, 1)
        .join(
            zone_cells_df.select(
                "polygon_id", *CELL_COLUMNS, F.lit(True).alias("is_listed")
            ),
            ["polygon_id", *CELL_COLUMNS],
            "left",
        )
        .groupBy("polygon_id", "from_q", "from_r", "n")
        .agg(F.min(F.when(F.col("is_listed"), F.col("ring"))).alias("ring"))
        .groupBy("polygon_id")
        .agg(
            F.sum("n").alias("n_matches"),
            F.sum(F.when(F.col("ring") == 0, F.col("n"))).alias("n_same_cell"),
            F.sum(F.when(F.col("ring") == 1, F.col("n"))).alias("n_neighbour"),
            F.sum(F.when(F.col("ring").isNull(), F.col("n"))).alias("n_elsewhere"),
        )
    )
    return (
        polygons_df.join(polygon_counts_df, "polygon_id", "left")
        .groupBy("layer")
        .agg(
            F.count("*").alias("n_polygons"),
            F.count_if("fallback").alias("n_fallback"),
            *(
                F.sum(name).alias(name)
                for name in ("n_matches", "n_same_cell", "n_neighbour")
            ),
            F.sum(F.when(F.col("fallback"), F.col("n_elsewhere"))).alias(
                "n_by_fallback"
            ),
            F.sum(F.when(~F.col("fallback"), F.col("n_elsewhere"))).alias("n_missed"),
        )
        .fillna(0)
    )


def property_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's zoning district, maximum flood depth class, landslide grade and derived hazard type."""
    return Datasets(spark, data_dir).rated_properties.select(
        "property_id", *locations.HAZARD_COLUMNS
    )


def property_admin_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipality that contains each property and whether it matches the declared one."""
    datasets = Datasets(spark, data_dir)
    properties_df = locations.with_admin_code(
        datasets.properties.drop("municipality"), datasets.admin_pieces
    )
    municipalities_df = datasets.admin_areas.select("admin_code", "municipality")
    return skew_aware_join(
        properties_df,
        municipalities_df,
        ["admin_code"],
        "left",
        spread_by=["property_id"],
    ).select(
        "property_id",
        "admin_code",
        "municipality",
        (F.col("admin_code") == F.col("area_code")).alias("same_as_declared"),
    )


def land_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each property's land price from the nearest ring of cells with official survey points, within 2 km."""
    datasets = Datasets(spark, data_dir)
    return locations.estimate_land_prices(datasets.properties, datasets.land_prices)


def nearest_land_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's three nearest official land price points by exact distance, as appraisal comparables."""
    datasets = Datasets(spark, data_dir)
    nearest_df = locations.nearest_land_prices(
        datasets.properties, datasets.land_prices, locations.LAND_PRICE_POINTS
    )
    return nearest_df.select(
        "property_id",
        "nearness",
        "survey",
        "landprice_id",
        "price_per_m2",
        "distance_m",
    )


def property_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's nearest railway station and walking time, based on coordinates rather than the listing."""
    datasets = Datasets(spark, data_dir)
    return locations.nearest_stations(datasets.properties, datasets.stations)


def store_geo_enriched(datasets: Datasets, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the main analysis table, aborting if key validation fails."""

    def validate_keys(written_tables: dict[str, DataFrame]) -> None:
        keys.require_valid_keys(
            keys.count_key_violations(
                written_tables, catalog.get_table_keys(written_tables)
            )
        )

    return warehouse.replace_all(
        {ENRICHED_TABLE: datasets.geo_enriched()}, validate_keys
    )[ENRICHED_TABLE]


def property_geo_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the main analysis table: properties with zones, station, land price, population and masked coordinates."""
    warehouse = Warehouse(spark, output_dir)
    return store_geo_enriched(Datasets.for_load(data_dir, warehouse), warehouse).select(
        *(
            "property_id",
            "lat",
            "lng",
            "zoning_name",
            "flood_depth_class",
            "landslide_hazard_grade",
            "hazard_type",
        ),
        *(
            "admin_code",
            "station_id",
            "station_distance_m",
            "estimated_price",
            "gap_ratio",
            "null_reason",
        ),
        *(
            "mesh_population",
            "analyst_mask_lat",
            "analyst_mask_lng",
            "viewer_mask_lat",
            "viewer_mask_lng",
        ),
    )


def poi_nearby_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the convenience stores, supermarkets and schools within 500 metres of each property."""
    datasets = Datasets(spark, data_dir)
    tag = F.col("tag")
    properties_df = datasets.properties.select("property_id", "lat", "lng")
    pois_df = datasets.facilities.filter(tag.isin(*COUNTED_TAGS.values()))
    indicators_df = pois_df.withColumns(
        {name: (tag == value).cast("bigint") for name, value in COUNTED_TAGS.items()}
    )
    counts_df = sum_within_radius(
        properties_df, indicators_df, list(COUNTED_TAGS), NEIGHBOURHOOD_RADIUS_M
    )
    poi_points_df = pois_df.select("poi_id", "lat", "lng")
    nearest_df = join_nearest(
        counts_df,
        poi_points_df,
        ["property_id"],
        ["poi_id"],
        within_m=NEIGHBOURHOOD_RADIUS_M,
    )
    return nearest_df.select(
        "property_id", *COUNTED_TAGS, F.col("distance_m").alias("nearest_m")
    )


def poi_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schools in the crowdsourced map or official list with no match in the other source within 100 metres."""
    datasets = Datasets(spark, data_dir)
    columns = ["ref", "school_name", "lat", "lng"]
    crowdsourced_df = (
        datasets.facilities.filter(F.col("tag") == SCHOOL_TAG)
        .select("poi_id", "poi_name", "lat", "lng")
        .toDF(*columns)
    )
    school_places_df = maps.filter_places_by_kind(datasets.raw("map_places"), "school")
    official_df = school_places_df.select(
        F.col("place_id").cast("string"), "place_name", "lat", "lng"
    ).toDF(*columns)

    def find_unmatched(
        source_name: str, schools_df: DataFrame, other_df: DataFrame
    ) -> DataFrame:
        candidates_df = other_df.select(F.col("ref").alias("other_ref"), "lat", "lng")
        joined_df = join_nearest(
            schools_df,
            candidates_df,
            ["ref"],
            ["other_ref"],
            within_m=SCHOOL_MATCH_RADIUS_M,
        )
        return joined_df.filter(F.col("other_ref").isNull()).select(
            F.lit(source_name).alias("side"), *columns
        )

    return find_unmatched("crowd", crowdsourced_df, official_df).union(
        find_unmatched("official", official_df, crowdsourced_df)
    )


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each raw address by longest prefix match against town names.

    Each address is exploded into one prefix per distinct town key length, which turns the search into an equi-join.
    """
    datasets = Datasets(spark, data_dir)
    towns_df = materialize(maps.towns(datasets.raw("map_places")).drop("n_entries"))
    key_lengths = sorted(towns_df.agg(F.collect_set(F.length("town_key"))).first()[0])
    prefixes_df = (
        datasets.raw("raw_properties")
        .select("address")
        .dropna()
        .distinct()
        .withColumn("key", maps.normalize_address(F.col("address")))
        .withColumn("length", F.explode_outer(F.lit(key_lengths).cast("array<int>")))
        .select("address", F.left("key", "length").alias("beginning"))
    )
    lookup_df = towns_df.withColumn("beginning", F.col("town_key"))
    candidates_df = skew_aware_join(
        prefixes_df, lookup_df, ["beginning"], "left", spread_by=["address"]
    )
    return top_n_per_group(
        candidates_df, ["address"], [F.length("town_key").desc()], 1
    ).drop("beginning")
