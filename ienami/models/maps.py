"""Silver map layers: zones, land prices, stations, towns, facilities, municipalities and population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.config import TARGET_PREFECTURES
from ienami.functions import rings, simplify
from ienami.functions.arrays import let, total
from ienami.functions.hexgrid import FINE, MEDIUM, WIDE, with_cell
from ienami.functions.sphere import has_valid_coordinates
from ienami.functions.text import nfkc, strip, remove_whitespace
from ienami.operators.joins import repartition_if_small
from ienami.operators.quality import Rules, filter_valid_rows
from ienami.operators.ranking import latest_per_key

ZONE_LAYERS = ("zoning", "flood", "landslide")
ZONE_ATTRIBUTES = ["layer", "class_code", "class_name", "scenario"]
DELIVERY_ORDER = ["modified_at", "file_path", "record_no"]
# Table holding the latest delivered record per polygon id. Delivered records take precedence over the base map.
DELIVERED_ZONES = "sl_geo_delivered_zones"

# A polygon with fewer cells than this cannot be matched reliably by cell lookup.
FALLBACK_CELL_THRESHOLD = 3
SIMPLIFY_TOLERANCE_M = 5.0


def get_polygon_rules() -> Rules:
    """Return the data quality rules shared by all polygon layers."""
    return {
        "prefecture_ok": F.col("pref_code").isin(*TARGET_PREFECTURES),
        "geometry_ok": rings.is_well_formed(F.col("rings")),
    }


def usable_zones(zone_polygons: DataFrame) -> DataFrame:
    """Return the valid zoning and hazard polygons with their `rings`, including duplicates."""
    return filter_valid_rows(zone_polygons, get_polygon_rules()).select(
        "polygon_id", *ZONE_ATTRIBUTES, "rings"
    )


def zones(zone_polygons: DataFrame) -> DataFrame:
    """Return `usable_zones` with duplicates removed."""
    # Duplicates are identical in every column. Including the attributes in the key allows predicate pushdown on them.
    return usable_zones(zone_polygons).dropDuplicates(["polygon_id", *ZONE_ATTRIBUTES])


def with_geometry_metrics(polygons: DataFrame) -> DataFrame:
    """Add ring and vertex counts, bounding box, area and perimeter."""
    geometry = F.col("rings")
    return polygons.withColumns(
        {
            "n_rings": F.size(geometry),
            "n_vertices": rings.vertex_count(geometry),
            **rings.bounding_box(geometry),
            "area_m2": rings.area_m2(geometry),
            "perimeter_m": rings.perimeter_m(geometry),
        }
    )


def with_simplified_rings(polygons: DataFrame) -> DataFrame:
    """Add `simplified_rings` for rendering and the retained vertex indices as `kept`. Joins use the exact rings."""
    with_indices = polygons.withColumn(
        "kept", simplify.simplified_vertex_indices(F.col("rings"), SIMPLIFY_TOLERANCE_M)
    )
    return with_indices.withColumn(
        "simplified_rings", simplify.select_vertices(F.col("rings"), F.col("kept"))
    )


def _polyfill(polygons: DataFrame, level: int) -> DataFrame:
    """Return one row per cell centred in the polygon, or a null cell if none; `is_first` flags one row per polygon."""
    run = F.col("_run")
    return (
        polygons.withColumn("_runs", rings.polygon_to_cell_runs(F.col("rings"), level))
        .withColumn(
            "n_cells",
            total(
                F.transform("_runs", lambda r: r["last_q"] - r["first_q"] + 1), "bigint"
            ),
        )
        .select("*", F.posexplode_outer("_runs").alias("_run_no", "_run"))
        .withColumn(
            "cell_q", F.explode_outer(F.sequence(run["first_q"], run["last_q"]))
        )
        .withColumn("cell_r", run["cell_r"])
        .withColumn(
            "is_first",
            run.isNull()
            | ((F.col("_run_no") == 0) & (F.col("cell_q") == run["first_q"])),
        )
        .drop("_runs", "_run_no", "_run")
    )


def build_zone_cells(polygons: DataFrame) -> DataFrame:
    """Explode each zone into its fine cells, with `n_cells` and the `fallback` flag.

    Geometry is stored on one row per polygon. Repeating it on every row would grow storage as vertices times cells.
    """
    geometry_columns = [
        name for name in ("rings", "simplified_rings") if name in polygons.columns
    ]
    return (
        _polyfill(polygons, FINE)
        .withColumn("fallback", F.col("n_cells") < FALLBACK_CELL_THRESHOLD)
        .withColumns(
            {name: F.when(F.col("is_first"), F.col(name)) for name in geometry_columns}
        )
        .drop("is_first")
    )


def build_zone_layer(polygons: DataFrame, layer: str) -> DataFrame:
    """Build the silver table for one layer: its zone cells, with exact and simplified geometry."""
    return build_zone_cells(
        with_simplified_rings(polygons.filter(F.col("layer") == layer))
    )


def upsert_delivered_zones(
    polygons: DataFrame, delivered_zones: DataFrame
) -> DataFrame:
    """Upsert the delivered zones into `polygons` by `polygon_id`."""
    return polygons.join(delivered_zones, "polygon_id", "left_anti").unionByName(
        delivered_zones.select(*polygons.columns)
    )


def extract_zone_polygons(cells: DataFrame) -> DataFrame:
    """Recover the source polygons from the output of `build_zone_cells`."""
    return cells.filter(F.col("rings").isNotNull()).select(
        "polygon_id", *ZONE_ATTRIBUTES, "rings"
    )


def deliveries(shapefile_zones: DataFrame, gml_zones: DataFrame) -> DataFrame:
    """Union the Shapefile and GML records. Coordinates are in degrees."""
    columns = ["polygon_id", *ZONE_ATTRIBUTES, "rings", *DELIVERY_ORDER, "pref_code"]
    return shapefile_zones.select(*columns).unionByName(gml_zones.select(*columns))


def land_prices(points: DataFrame) -> DataFrame:
    """Deduplicate the points of both official surveys with a valid price and coordinates, and add their fine cell."""
    valid_points = points.filter((F.col("price_per_m2") > 0) & has_valid_coordinates())
    return with_cell(
        valid_points.dropDuplicates(["landprice_id", "survey_year", "survey"]), FINE
    )


def filter_places_by_kind(map_places: DataFrame, kind: str) -> DataFrame:
    """Return the official places of one kind (station, school or town) that have valid coordinates."""
    return map_places.filter((F.col("kind") == kind) & has_valid_coordinates())


def stations(map_places: DataFrame) -> DataFrame:
    """Return one row per station and rail line in the target prefectures, with its fine cell."""
    target_stations = filter_places_by_kind(map_places, "station").filter(
        F.col("pref_code").isin(*TARGET_PREFECTURES)
    )
    renamed = target_stations.select(
        F.col("place_id").alias("station_id"),
        strip(F.col("place_name")).alias("station_name"),
        *("pref_code", "line_name", "rail_company", "lat", "lng"),
    )
    return with_cell(renamed, FINE)


def normalize_address(address: Column) -> Column:
    """Normalize an address for matching: apply NFKC to unify character widths and remove whitespace."""
    return remove_whitespace(nfkc(address))


def towns(map_places: DataFrame) -> DataFrame:
    """Return one location per `town_key`, keeping the smallest `place_id` among duplicates."""
    return (
        filter_places_by_kind(map_places, "town")
        .withColumn(
            "town_key",
            normalize_address(F.concat("prefecture", "municipality", "place_name")),
        )
        .filter(F.col("town_key") != "")
        .groupBy("town_key")
        .agg(
            F.min("place_id").alias("place_id"),
            *(F.min_by(axis, "place_id").alias(axis) for axis in ("lat", "lng")),
            F.count("*").alias("n_entries"),
        )
    )


def facilities(features: DataFrame) -> DataFrame:
    """Return the most recently fetched valid point for each shop or school, with its fine cell."""
    pois = features.withColumn("poi_id", F.concat("osm_type", F.lit("/"), "osm_id"))
    valid_pois = pois.filter(F.col("poi_id").isNotNull() & has_valid_coordinates())
    latest_pois = latest_per_key(
        valid_pois, ["poi_id"], ["modified_at", "file_path", "feature_no"]
    )
    return with_cell(
        latest_pois.select(
            "poi_id", "region", "tag", "poi_name", "brand", "lat", "lng"
        ),
        FINE,
    )


def admin_pieces(area_polygons: DataFrame) -> DataFrame:
    """Return the valid source polygons that make up each municipality."""
    admin_polygons = area_polygons.filter(
        (F.col("layer") == "admin") & F.col("area_code").isNotNull()
    )
    return filter_valid_rows(admin_polygons, get_polygon_rules()).select(
        "shape_id", F.col("area_code").alias("admin_code"), "municipality", "rings"
    )


def build_admin_outlines(admin_polygons: DataFrame) -> DataFrame:
    """Dissolve each municipality's polygons into a boundary, with one row per edge to avoid row size limits.

    An edge shared by two polygons occurs twice and is dropped. Lakes, islands and exclaves are preserved.
    """
    endpoints = [F.col("ring")[F.col("place") + offset] for offset in (0, 1)]
    return (
        admin_polygons.withColumn("ring", F.explode("rings"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.size("ring") - 2)))
        .filter(endpoints[0] != endpoints[1])
        .groupBy(
            "admin_code",
            F.least(*endpoints).alias("from_vertex"),
            F.greatest(*endpoints).alias("to_vertex"),
        )
        .count()
        .filter(F.col("count") % 2 == 1)
        .drop("count")
    )


def admin_areas(admin_polygons: DataFrame) -> DataFrame:
    """Return one row per municipality, with a representative point in its largest polygon and the point's wide cell."""
    with_metrics = admin_polygons.withColumns(
        {
            "area_m2": rings.area_m2(F.col("rings")),
            "point": rings.interior_point(F.col("rings")),
        }
    )
    areas = with_metrics.groupBy("admin_code").agg(
        F.min("municipality").alias("municipality"),
        F.count("*").alias("n_pieces"),
        F.sum("area_m2").alias("area_m2"),
        F.max_by(
            "point", F.struct(F.col("point").isNotNull(), "area_m2", "shape_id")
        ).alias("point"),
    )
    with_coordinates = areas.withColumns(
        {f"representative_{axis}": F.col("point")[axis] for axis in ("lat", "lng")}
    )
    return with_cell(
        with_coordinates.drop("point"), WIDE, "representative_lat", "representative_lng"
    )


def build_dissolved_admin_areas(
    admin_polygons: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Return `admin_areas` with the `n_edges` of each dissolved boundary, stored one row per edge in `outlines`."""
    edge_counts = outlines.groupBy("admin_code").agg(F.count("*").alias("n_edges"))
    return (
        admin_areas(admin_polygons)
        .join(edge_counts, "admin_code", "left")
        .fillna({"n_edges": 0})
    )


def _get_yearly_population(forecasts: Column) -> Column:
    def sum_for_year(year: Column) -> Column:
        populations = F.array_compact(
            F.filter(forecasts, lambda entry: entry["forecast_year"] == year)[
                "population"
            ]
        )
        total_population = let(
            populations,
            lambda values: F.when(F.size(values) > 0, total(values, "bigint")),
        )
        return F.struct(
            year.alias("forecast_year"), total_population.alias("population")
        )

    years = F.array_distinct(forecasts["forecast_year"])
    typed_forecasts = forecasts.cast(
        "array<struct<forecast_year: int, population: bigint>>"
    )
    return F.when(F.size(years) == F.size(forecasts), typed_forecasts).otherwise(
        F.transform(years, sum_for_year)
    )


def mesh_cells(area_polygons: DataFrame) -> DataFrame:
    """Return one row per mesh shape, medium cell and forecast year.

    `population` is the shape's total, repeated on each of its cells. To avoid double counting, use
    `assign_mesh_to_cells`, which relies on the `is_first` flag and bounding box centre included here.
    """
    shapes = repartition_if_small(
        filter_valid_rows(
            area_polygons.filter(F.col("layer") == "mesh"), get_polygon_rules()
        ),
        ["shape_id"],
    )
    bbox = rings.bounding_box(F.col("rings"))
    enriched_shapes = shapes.withColumns(
        {
            "years": _get_yearly_population(F.col("forecasts")),
            **{
                f"middle_{axis}": (bbox[f"min_{axis}"] + bbox[f"max_{axis}"]) / 2
                for axis in ("lat", "lng")
            },
        }
    )
    return (
        _polyfill(enriched_shapes, MEDIUM)
        .select("*", F.inline_outer("years"))
        .filter(F.col("forecast_year").isNotNull())
        .select(
            *(
                "shape_id",
                "cell_q",
                "cell_r",
                "forecast_year",
                "mesh_code",
                "population",
            ),
            *("is_first", "middle_lat", "middle_lng"),
            F.when(F.col("is_first"), F.col("rings")).alias("rings"),
        )
    )


def assign_mesh_to_cells(cells: DataFrame, level: int) -> DataFrame:
    """Return one row per mesh shape and year, assigned entirely to the cell containing its bounding box centre."""
    shape_years = cells.filter("is_first").select(
        "shape_id", "forecast_year", "population", "middle_lat", "middle_lng"
    )
    return with_cell(shape_years, level, "middle_lat", "middle_lng")
