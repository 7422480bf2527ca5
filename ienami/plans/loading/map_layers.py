"""Load national map layers from Shapefile or GML: land prices, stations, municipal boundaries and the population mesh.

File paths follow `layers/.../LAYER_PREF.zip` or `.gml`. Publishers rename attributes between releases, so the caller
supplies the column-to-attribute mapping.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.functions import rings
from ienami.operators.frames import union_all
from ienami.session import run_concurrently
from ienami.sources import fetched, gml, shapefiles
from ienami.sources.warehouse import Warehouse

SECTION = "layers"

# Data types of the non-string columns.
_COLUMN_TYPES = {
    "feature_id": "bigint",
    "shape_id": "bigint",
    "survey_year": "int",
    "price_per_m2": "bigint",
}
_SOURCE_COLUMNS = ["file_format", "file_path", "record_no", "layer"]


@dataclass(frozen=True)
class Layer:
    """A map layer's file name prefix, GML element name and column-to-attribute mapping."""

    name: str
    element: str
    attributes: Mapping[str, str]


LAND_PRICES = Layer(
    "landprice",
    "LandPrice",
    {
        "feature_id": "POINT_ID",
        "survey": "SURVEY",
        "survey_year": "YEAR",
        "area_code": "AREA_CD",
        "land_use": "LAND_USE",
        "price_per_m2": "PRICE",
    },
)
STATIONS = Layer(
    "station",
    "Station",
    {
        "feature_id": "POINT_ID",
        "pref_code": "PREF_CD",
        "prefecture": "PREF_NM",
        "municipality": "CITY_NM",
        "place_name": "NAME",
        "line_name": "LINE_NM",
        "rail_company": "COMPANY",
    },
)
_AREA_ATTRIBUTES = {
    "shape_id": "SHAPE_ID",
    "pref_code": "PREF_CD",
    "area_code": "AREA_CD",
    "municipality": "CITY_NM",
    "mesh_code": "MESH_CD",
}
BORDERS = Layer("admin", "Municipality", _AREA_ATTRIBUTES)
MESH = Layer("mesh", "Mesh", _AREA_ATTRIBUTES)


def read_layer(
    files_df: DataFrame, layer: Layer, extra_attributes: Mapping[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read a layer from both file formats; return its typed records (`rings` in degrees) and its unreadable files.

    Strings are trimmed, and empty strings become null. `extra_attributes` extends the layer's column mapping.
    """
    attributes = {**layer.attributes, **(extra_attributes or {})}
    layer_files_df = files_df.filter(
        F.col("file_path").rlike(rf"/{layer.name}_[0-9]{{2}}\.\w+\z")
    )
    attribute_names = list(attributes.values())
    decoded_by_format = run_concurrently(
        files_df.sparkSession,
        {
            "shapefile": partial(
                shapefiles.decode, layer_files_df, attribute_names, SECTION
            ),
            "gml": partial(
                gml.decode, layer_files_df, attribute_names, SECTION, layer.element
            ),
        },
    )

    def parse_attribute(index: int, column: str) -> Column:
        text = F.nullif(F.trim(F.col("values")[index]), F.lit(""))
        return text.try_cast(_COLUMN_TYPES.get(column, "string")).alias(column)

    records_df = union_all(
        reader.features(decoded_by_format[file_format])
        .withColumn("file_format", F.lit(file_format))
        .select(
            *_SOURCE_COLUMNS,
            *(
                parse_attribute(index, column)
                for index, column in enumerate(attributes)
            ),
            "rings",
        )
        for file_format, reader in (("shapefile", shapefiles), ("gml", gml))
    )
    return records_df, union_all(map(fetched.unreadable, decoded_by_format.values()))


def load_point_layers(
    files_df: DataFrame,
    warehouse: Warehouse,
    land_prices: Layer = LAND_PRICES,
    stations: Layer = STATIONS,
) -> DataFrame:
    """Load both land price surveys and the stations into bronze; return each distinct feature with its `n_records`.

    No cleaning is applied. Points from neither survey go to a separate table; `dq_point_files` lists unreadable files.
    """
    (prices_df, unreadable_prices_df), (stations_df, unreadable_stations_df) = (
        read_layer(files_df, land_prices),
        read_layer(files_df, stations),
    )
    coordinates = {axis: F.get(F.flatten("rings"), 0)[axis] for axis in ("lat", "lng")}
    prices_df, stations_df = (
        df.withColumns(coordinates).drop("rings") for df in (prices_df, stations_df)
    )
    survey = F.coalesce("survey", F.lit(""))
    bronze_tables = {
        "bz_layer_landprice_l01": prices_df.filter(survey == "L01"),
        "bz_layer_landprice_l02": prices_df.filter(survey == "L02"),
        "bz_layer_landprice_other": prices_df.filter(~survey.isin("L01", "L02")),
        "bz_layer_stations": stations_df,
    }
    written_tables = warehouse.replace_all(
        {
            **bronze_tables,
            "dq_point_files": unreadable_prices_df.union(unreadable_stations_df),
        }
    )
    key_columns = ["file_format", "layer", "feature_id", "survey", "survey_year"]
    attribute_columns = [
        name
        for name in (*(land_prices.attributes | stations.attributes), *coordinates)
        if name not in key_columns
    ]
    counts_df = (
        union_all(written_tables[name] for name in bronze_tables)
        .groupBy(*key_columns, *attribute_columns)
        .agg(F.count("*").alias("n_records"))
    )
    return counts_df.select(*key_columns, "n_records", *attribute_columns)


def load_area_layers(
    files_df: DataFrame,
    warehouse: Warehouse,
    population_attributes: Mapping[int, str],
    borders: Layer = BORDERS,
    mesh: Layer = MESH,
) -> DataFrame:
    """Load municipal boundaries and the population mesh into bronze; return metrics per shape and forecast year.

    `population_attributes` maps each year to its source attribute. Unreadable files are listed in `dq_area_files`.
    """
    population_columns = {
        f"_population_{index}": name
        for index, name in enumerate(population_attributes.values())
    }
    forecast_structs = (
        F.struct(F.lit(year), F.col(name).try_cast("bigint"))
        for year, name in zip(population_attributes, population_columns)
    )
    forecasts = F.filter(
        F.array(*forecast_structs).cast(
            "array<struct<forecast_year: int, population: bigint>>"
        ),
        lambda forecast: forecast["population"].isNotNull(),
    )
    read_results = {
        f"bz_layer_{layer.name}": read_layer(files_df, layer, population_columns)
        for layer in (borders, mesh)
    }
    bronze_tables = {
        name: shapes_df.withColumn("forecasts", forecasts).drop(*population_columns)
        for name, (shapes_df, _) in read_results.items()
    }
    written_tables = warehouse.replace_all(
        {
            **bronze_tables,
            "dq_area_files": union_all(
                unreadable_df for _, unreadable_df in read_results.values()
            ),
        }
    )

    geometry = F.col("rings")
    metrics = {
        "n_rings": F.size(geometry),
        "n_vertices": rings.vertex_count(geometry),
        **rings.bounding_box(geometry),
    }
    metrics["area_m2"] = rings.area_m2(geometry)
    attribute_columns = [
        name for name in borders.attributes | mesh.attributes if name != "shape_id"
    ]
    return (
        union_all(written_tables[name] for name in bronze_tables)
        .withColumns(metrics)
        .select(
            "file_format",
            "shape_id",
            F.inline_outer("forecasts"),
            "layer",
            *attribute_columns,
            *metrics,
        )
    )
