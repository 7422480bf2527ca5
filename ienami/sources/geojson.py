"""Crowd-sourced shops and schools: GeoJSON feature collections, one file per region and tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.functions.text import file_name
from ienami.sources import fetched, json_arrays

_FILE_NAME_PATTERN = r"[^/]*\.geojson(?:\.gz)?"
# Read coordinates as a string first because their nesting depth depends on the geometry type.
_FEATURE_SCHEMA = """
    geometry struct<type: string, coordinates: string>,
    properties struct<name: string, brand: string, osm_type: string, osm_id: string, tag: string>"""


def decode(files_df: DataFrame) -> DataFrame:
    """Read the features of every GeoJSON file."""
    return json_arrays.decode(
        fetched.filter_files_by_name(files_df, "poi", _FILE_NAME_PATTERN), "features"
    )


def features(decoded: DataFrame) -> DataFrame:
    """Return one row per feature, including invalid ones. `lat` and `lng` are null for non-point geometries."""
    geometry = F.col("feature.geometry")
    properties = F.col("feature.properties")
    point = F.when(
        geometry["type"] == "Point",
        F.from_json(geometry["coordinates"], "array<double>"),
    )
    return (
        fetched.explode_records(decoded)
        .withColumn(
            "feature", F.from_json("record", _FEATURE_SCHEMA, {"mode": "PERMISSIVE"})
        )
        .withColumn("point", point)
        .select(
            "file_path",
            "modified_at",
            F.col("place").alias("feature_no"),
            F.substring_index(file_name(F.col("file_path")), "_", 1).alias("region"),
            *(properties[name].alias(name) for name in ("osm_type", "osm_id", "tag")),
            properties["name"].alias("poi_name"),
            properties["brand"].alias("brand"),
            F.get("point", 1).alias("lat"),
            F.get("point", 0).alias("lng"),
        )
    )
