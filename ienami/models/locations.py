"""Geospatial enrichment of properties: zones, municipality, nearest station, land price and population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.config import (
    CURRENT_YEAR,
    FLOOD_ZONE,
    MAX_FLOOD_SCENARIO,
    NO_HAZARD,
    RED_ZONE,
    YELLOW_ZONE,
)
from ienami.functions import sphere
from ienami.functions.business import is_finite_positive
from ienami.functions.hexgrid import (
    CELL_COLUMNS,
    FINE,
    MEDIUM,
    explode_grid_disk,
    with_cell,
    with_centre,
)
from ienami.models.maps import ZONE_ATTRIBUTES
from ienami.operators.joins import skew_aware_join, is_broadcastable
from ienami.operators.polygon_joins import PolygonIndex
from ienami.operators.proximity import join_nearest
from ienami.operators.ranking import top_with_ties_per_group, top_n_per_group
from ienami.session import run_concurrently
from ienami.sources.folders import materialize

HAZARD_COLUMNS = [
    "zoning_code",
    "zoning_name",
    "flood_rank",
    "flood_depth_class",
    "landslide_hazard_grade",
    "hazard_type",
]

# The legal grades of landslide zones: special warning and warning.
SPECIAL_WARNING_ZONE = "特別警戒区域"
WARNING_ZONE = "警戒区域"

WALK_M_PER_MINUTE = 80
LAND_PRICE_RADIUS_M = 2000.0
LAND_PRICE_RINGS = 10
LAND_PRICE_POINTS = 3
# A cell with more candidate points than this is treated as skewed and excluded from the equi-join.
MAX_POINTS_PER_CELL = 256
# A cell is also skewed if the join would produce more than this many pairs that ranking then discards.
MAX_EXTRA_PAIRS_PER_CELL = 2_000

_PROPERTY_LOCATION_COLUMNS = ["property_id", "lat", "lng"]
_POINT_SORT_COLUMNS = ["survey", "landprice_id"]
# Anywhere in Japan, two points in fine cells this many rings apart are less than 1,700 m from each other.
_RINGS_WITHIN_RADIUS = 3


def match_properties_to_zones(properties: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per property and containing zone, using a point-in-polygon join."""
    return PolygonIndex(zones, "polygon_id", ZONE_ATTRIBUTES).containing(
        properties, ["property_id"]
    )


def ratings(properties: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zoning district, worst flood and landslide classes, and hazard type of each property in a zone.

    Only one of several zones with identical geometry can rank first, so they are deduplicated before the spatial
    join. Of the remaining zones that contain a property, each task emits only the top-ranked one per layer.
    """
    layer = F.col("layer")
    code = F.col("class_code")
    name = F.col("class_name")
    has_class = code.isNotNull() & name.isNotNull()
    is_rated_hazard = has_class & (
        (layer == "landslide")
        | ((layer == "flood") & (F.col("scenario") == MAX_FLOOD_SCENARIO))
    )
    severity = F.when(layer != "zoning", code.cast("bigint")).otherwise(0)

    def select_top_zone(layer_name: str) -> Column:
        return F.min(
            F.when(layer == layer_name, F.struct(-severity, "polygon_id", code, name))
        ).alias(layer_name)

    eligible_zones = zones.filter((layer == "zoning") | is_rated_hazard).withColumn(
        "outline_hash", F.xxhash64("rings")
    )
    unique_zones = _deduplicate_by_geometry(
        eligible_zones, [-severity, F.col("polygon_id")]
    )
    index = PolygonIndex(
        unique_zones.withColumn("mildness", -severity),
        "polygon_id",
        [*ZONE_ATTRIBUTES, "mildness"],
    )
    top_zones = (
        index.leading(
            properties,
            ["property_id"],
            "layer",
            ["mildness", "polygon_id", "class_code", "class_name"],
        )
        .groupBy("property_id")
        .agg(
            select_top_zone("zoning"),
            select_top_zone("flood"),
            select_top_zone("landslide"),
        )
    )
    landslide_grade = F.col("landslide.class_name")
    flood_depth = F.col("flood.class_name")
    hazard_type = (
        F.when(landslide_grade == SPECIAL_WARNING_ZONE, RED_ZONE)
        .when(landslide_grade == WARNING_ZONE, YELLOW_ZONE)
        .when(flood_depth.isNotNull(), FLOOD_ZONE)
        .otherwise(NO_HAZARD)
    )
    return top_zones.select(
        "property_id",
        F.col("zoning.class_code").alias("zoning_code"),
        F.col("zoning.class_name").alias("zoning_name"),
        F.col("flood.class_code").alias("flood_rank"),
        flood_depth.alias("flood_depth_class"),
        landslide_grade.alias("landslide_hazard_grade"),
        hazard_type.alias("hazard_type"),
    )


def _deduplicate_by_geometry(zones: DataFrame, order_by: list[Column]) -> DataFrame:
    """Keep one zone per layer and geometry. Large inputs shuffle and compare only geometries with a duplicate hash."""
    dedup_keys = ["outline_hash", "layer"]
    if is_broadcastable(zones):
        return top_n_per_group(zones, [*dedup_keys, "rings"], order_by, 1)
    duplicate_hashes = materialize(
        zones.groupBy(*dedup_keys).count().filter(F.col("count") > 1)
    )
    deduplicated = top_n_per_group(
        zones.join(duplicate_hashes, dedup_keys, "left_semi"),
        [*dedup_keys, "rings"],
        order_by,
        1,
    )
    return zones.join(duplicate_hashes, dedup_keys, "left_anti").unionByName(
        deduplicated
    )


def with_hazard_ratings(properties: DataFrame, hazard_ratings: DataFrame) -> DataFrame:
    """Add the `HAZARD_COLUMNS` to every property. The hazard type defaults to `NO_HAZARD` for unrated properties."""
    joined = properties.join(
        hazard_ratings.select("property_id", *HAZARD_COLUMNS), "property_id", "left"
    )
    return joined.fillna({"hazard_type": NO_HAZARD})


def with_admin_code(properties: DataFrame, admin_pieces: DataFrame) -> DataFrame:
    """Add the `admin_code` of the municipality containing each property's coordinates; null in a lake or at sea."""
    matches = PolygonIndex(admin_pieces, "shape_id", ["admin_code"]).containing(
        properties, ["property_id"]
    )
    return properties.join(
        matches.groupBy("property_id").agg(F.min("admin_code").alias("admin_code")),
        "property_id",
        "left",
    )


def coarse_positions(
    properties: DataFrame, admin_pieces: DataFrame, admin_areas: DataFrame
) -> DataFrame:
    """Return each property's exact, analyst and viewer coordinates in one row, so that masking needs no join."""
    representative_points = admin_areas.select(
        "admin_code",
        *(
            F.col(f"representative_{axis}").alias(f"viewer_mask_{axis}")
            for axis in ("lat", "lng")
        ),
    )
    with_admin = with_admin_code(
        properties.select("property_id", "lat", "lng"), admin_pieces
    )
    with_cell_centres = with_centre(
        with_cell(with_admin, MEDIUM), MEDIUM, "analyst_mask_lat", "analyst_mask_lng"
    ).drop(*CELL_COLUMNS)
    return skew_aware_join(
        with_cell_centres,
        representative_points,
        ["admin_code"],
        "left",
        spread_by=["property_id"],
    )


def nearest_stations(properties: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each property's nearest station, with no distance limit, and the walking time in minutes."""
    sites = stations.select("station_id", "station_name", "line_name", "lat", "lng")
    return join_nearest(
        properties.select(*_PROPERTY_LOCATION_COLUMNS),
        sites,
        ["property_id"],
        ties=["station_id"],
    ).select(
        *("property_id", "station_id", "station_name", "line_name"),
        F.col("distance_m").alias("station_distance_m"),
        F.ceil(F.col("distance_m") / WALK_M_PER_MINUTE)
        .cast("int")
        .alias("station_walk_minutes"),
    )


def nearest_land_prices(
    properties: DataFrame, land_prices: DataFrame, k: int, *extra_columns: str
) -> DataFrame:
    """Return each property's exact `k` nearest current land price points within the radius, and its `extra_columns`."""
    homes = properties.select(*_PROPERTY_LOCATION_COLUMNS, *extra_columns)
    sites = _get_current_land_prices(land_prices).drop(*CELL_COLUMNS)
    matches = join_nearest(
        homes, sites, ["property_id"], _POINT_SORT_COLUMNS, k, LAND_PRICE_RADIUS_M
    )
    return matches.filter(F.col("nearness").isNotNull())


def assessment_to_land_price_ratio(price_per_m2: str) -> Column:
    """Divide the assessed price per square metre of floor area by the land price; null unless both are known."""
    has_valid_inputs = is_finite_positive("assessment_price") & is_finite_positive(
        "floor_area"
    )
    return F.when(
        has_valid_inputs,
        F.try_divide(F.try_divide("assessment_price", "floor_area"), price_per_m2),
    )


def estimate_land_prices(properties: DataFrame, land_prices: DataFrame) -> DataFrame:
    """Estimate each property's land price from the nearest ring of cells that contains official price points.

    The estimate uses inverse distance weighting over up to three points in that ring. Candidate rings are computed
    once per occupied cell, so the search does not iterate over rings.
    """
    homes = with_cell(
        properties.select(
            *_PROPERTY_LOCATION_COLUMNS, "assessment_price", "floor_area"
        ),
        FINE,
    )
    points = _get_current_land_prices(land_prices)
    home_cells = materialize(
        homes.groupBy(*CELL_COLUMNS).agg(F.count("*").alias("n_homes"))
    )
    search_cells = _get_search_cells(
        home_cells, points.select(*CELL_COLUMNS).distinct()
    )
    candidates = points.withColumnsRenamed({"cell_q": "from_q", "cell_r": "from_r"})
    sites = materialize(
        skew_aware_join(
            candidates,
            search_cells,
            ["from_q", "from_r"],
            spread_by=_POINT_SORT_COLUMNS,
        ).drop("from_q", "from_r")
    )
    skewed_cells = materialize(_find_skewed_cells(home_cells, sites))
    if skewed_cells.isEmpty():
        matches = _nearest_by_join(homes, sites)
    else:

        def filter_by_skew(how: str) -> list[DataFrame]:
            return [
                skew_aware_join(
                    df, skewed_cells, CELL_COLUMNS, how, spread_by=df.columns
                )
                for df in (homes, sites)
            ]

        matches = _nearest_by_join(*filter_by_skew("left_anti")).unionByName(
            _find_nearest_by_region(*filter_by_skew("left_semi"))
        )

    weight = 1 / (F.col("distance_m") + 1)
    price = F.col("price_per_m2")
    nearest_ring_points = top_with_ties_per_group(
        matches, ["property_id"], F.asc_nulls_last("ring")
    )
    estimates = nearest_ring_points.groupBy(
        "property_id", "ring", "assessment_price", "floor_area"
    ).agg(
        F.count(price).cast("int").alias("n_points"),
        F.min("distance_m").alias("nearest_m"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.least(
            F.greatest(F.sum(weight * price) / F.sum(weight), F.min(price)),
            F.max(price),
        ).alias("estimated_price"),
    )
    return estimates.select(
        *(
            "property_id",
            "ring",
            "n_points",
            "nearest_m",
            "min_price",
            "max_price",
            "estimated_price",
        ),
        assessment_to_land_price_ratio("estimated_price").alias("gap_ratio"),
        F.when(F.col("ring").isNull(), "no_landprice_within_2km").alias("null_reason"),
    )


def _find_skewed_cells(home_cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Find the cells too dense for an equi-join, whose output grows as homes times points."""
    n_points = F.col("count")
    extra_pairs = F.col("n_homes") * (n_points - LAND_PRICE_POINTS)
    cell_counts = sites.groupBy(*CELL_COLUMNS).count().join(home_cells, CELL_COLUMNS)
    return cell_counts.filter(
        (n_points > MAX_POINTS_PER_CELL) | (extra_pairs > MAX_EXTRA_PAIRS_PER_CELL)
    ).select(*CELL_COLUMNS)


def _nearest_by_join(homes: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each home's top points by ring and distance using an equi-join on the cell. Unmatched homes get nulls."""
    candidates = sites.withColumnsRenamed({"lat": "site_lat", "lng": "site_lng"})
    distance = sphere.distance_m(*map(F.col, ("lat", "lng", "site_lat", "site_lng")))
    is_within_radius = distance <= LAND_PRICE_RADIUS_M
    pairs = skew_aware_join(
        homes,
        candidates,
        CELL_COLUMNS,
        "left",
        spread_by=["property_id"],
        where=is_within_radius,
    )
    with_distance = pairs.withColumn("distance_m", distance).drop(
        "site_lat", "site_lng"
    )
    return top_n_per_group(
        with_distance,
        ["property_id"],
        ["ring", "distance_m", *_POINT_SORT_COLUMNS],
        LAND_PRICE_POINTS,
    )


def _find_nearest_by_region(homes: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each home's nearest points per ring in cells too dense for an equi-join. Unmatched homes get nulls."""
    scope_keys = [*CELL_COLUMNS, "ring"]
    query_keys = ["property_id", "ring"]
    query_points = skew_aware_join(
        homes,
        sites.select(*scope_keys).distinct(),
        CELL_COLUMNS,
        spread_by=["property_id"],
    )
    matches = join_nearest(
        query_points,
        sites,
        query_keys,
        _POINT_SORT_COLUMNS,
        LAND_PRICE_POINTS,
        LAND_PRICE_RADIUS_M,
        scope_keys,
    )
    return matches.withColumn(
        "ring", F.when(F.col("nearness").isNotNull(), F.col("ring"))
    ).drop("nearness")


def _get_current_land_prices(land_prices: DataFrame) -> DataFrame:
    current_prices = land_prices.filter(F.col("survey_year") == CURRENT_YEAR)
    return current_prices.select(
        "survey", "landprice_id", "price_per_m2", "lat", "lng", *CELL_COLUMNS
    )


def _get_search_cells(home_cells: DataFrame, point_cells: DataFrame) -> DataFrame:
    """Map each cell with homes to the candidate cells (`from_q`, `from_r`) to search for price points.

    If the first non-empty ring is within `_RINGS_WITHIN_RADIUS`, only that ring is needed. Otherwise all its points
    may be outside the radius for some homes, so the outer rings are kept as well.
    """
    pairs = explode_grid_disk(point_cells, LAND_PRICE_RINGS).join(
        home_cells, CELL_COLUMNS, "left_semi"
    )
    return top_with_ties_per_group(
        pairs, CELL_COLUMNS, F.least("ring", F.lit(_RINGS_WITHIN_RADIUS + 1))
    )


def geo_enriched(
    properties: DataFrame,
    *,
    zones: DataFrame,
    admin_pieces: DataFrame,
    admin_areas: DataFrame,
    stations: DataFrame,
    land_prices: DataFrame,
    mesh_cells: DataFrame,
) -> DataFrame:
    """Build the main analysis table: one row per property with its geospatial attributes, null where unmatched."""
    homes = materialize(
        properties.select("property_id", "lat", "lng", "assessment_price", "floor_area")
    )
    cell_population = (
        mesh_cells.filter(
            (F.col("forecast_year") == CURRENT_YEAR) & F.col("cell_q").isNotNull()
        )
        .groupBy(*CELL_COLUMNS)
        .agg(F.sum("population").alias("mesh_population"))
    )

    def build_positions() -> DataFrame:
        indexed_positions = with_cell(
            coarse_positions(homes, admin_pieces, admin_areas), MEDIUM
        )
        return skew_aware_join(
            indexed_positions,
            cell_population,
            CELL_COLUMNS,
            "left",
            spread_by=["property_id"],
        ).drop(*CELL_COLUMNS)

    enrichments = run_concurrently(
        properties.sparkSession,
        {
            "positions": build_positions,
            "hazards": lambda: ratings(homes, zones),
            "station": lambda: nearest_stations(homes, stations),
            "land": lambda: estimate_land_prices(homes, land_prices),
        },
    )
    return (
        with_hazard_ratings(enrichments["positions"], enrichments["hazards"])
        .join(
            enrichments["station"].select(
                "property_id", "station_id", "station_distance_m"
            ),
            "property_id",
            "left",
        )
        .join(
            enrichments["land"].select(
                "property_id", "estimated_price", "gap_ratio", "null_reason"
            ),
            "property_id",
            "left",
        )
    )
