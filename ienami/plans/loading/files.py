"""Jobs that stage downloaded public data and audio recordings and ingest them into tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.datasets import Datasets
from ienami.functions import rings
from ienami.models import maps, market, talks
from ienami.sources import fetched, geojson, gml, shapefiles, trades
from ienami.sources.landing import Landing, read_csv, write_csv
from ienami.sources.raw import SCHEMAS, read_raw
from ienami.sources.volume import Volume
from ienami.sources.warehouse import Warehouse

_RECORD_COLUMNS = ["file_path", "record_no", "layer", "pref_code"]
_ATTRIBUTES = ["polygon_id", "class_code", "class_name", "scenario"]


def stage_raw_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force_refresh: bool = False,
) -> DataFrame:
    """Extract cached source files into the staging volume and return an inventory with sizes and checksums.

    A second pass stages any files cached during the first and is otherwise a no-op.
    """
    volume = Volume(spark, output_dir)
    volume.stage(read_raw(spark, data_dir, "source_files"), force_refresh)
    volume.stage(read_raw(spark, data_dir, "source_files"))
    return volume.inventory()


def _ingest(
    warehouse: Warehouse,
    table: str,
    decoded_df: DataFrame,
    extract_records: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write records from readable files to `table` and list unreadable files in `<table>_unreadable`."""
    return warehouse.replace_all(
        {
            table: extract_records(decoded_df),
            f"{table}_unreadable": fetched.unreadable(decoded_df),
        }
    )[table]


def ingest_trade_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest quarterly public trade price files as typed rows, converting Japanese era quarters to dates."""
    decoded_df = trades.decode(read_raw(spark, data_dir, "source_files"))
    return _ingest(
        Warehouse(spark, output_dir), "bz_trades", decoded_df, trades.trades
    ).drop("district", "built_year")


def ingest_poi_geojson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest shop and school GeoJSON files, keeping the most recently fetched record for each facility."""
    warehouse = Warehouse(spark, output_dir)
    decoded_df = geojson.decode(read_raw(spark, data_dir, "source_files"))
    return warehouse["sl_geo_poi"].replace(
        maps.facilities(_ingest(warehouse, "bz_geo_poi", decoded_df, geojson.features))
    )


def _ingest_shapefiles(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    decoded_df = shapefiles.decode(read_raw(spark, data_dir, "source_files"))
    return _ingest(
        Warehouse(spark, output_dir), "bz_geo_shapefiles", decoded_df, shapefiles.shapes
    )


def ingest_shapefiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest zipped Shapefiles and return a summary of each record, with its bounding box in the source CRS."""
    geometry = F.col("source_rings")
    return (
        _ingest_shapefiles(spark, data_dir, output_dir)
        .select(*_RECORD_COLUMNS, "epsg", *_ATTRIBUTES, geometry)
        .withColumns(
            {
                "n_rings": F.size(geometry),
                "n_vertices": rings.vertex_count(geometry),
                **rings.bounding_box(geometry, "x", "y"),
            }
        )
        .drop("source_rings")
    )


def reproject_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write Shapefile polygons reprojected from their plane coordinate zone to lat/lng; return one row per vertex."""
    return (
        _ingest_shapefiles(spark, data_dir, output_dir)
        .select(
            "file_path", "record_no", F.posexplode("rings").alias("ring_no", "ring")
        )
        .select(
            "file_path",
            "record_no",
            "ring_no",
            F.posexplode("ring").alias("vertex_no", "vertex"),
        )
        .select(
            "file_path", "record_no", "ring_no", "vertex_no", "vertex.lng", "vertex.lat"
        )
    )


def ingest_gml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest GML zones and return each zone's attributes, ring, hole and vertex counts, and bounding box."""
    decoded_df = gml.decode(read_raw(spark, data_dir, "source_files"))
    geometry = F.col("rings")
    return (
        _ingest(Warehouse(spark, output_dir), "bz_geo_gml", decoded_df, gml.zones)
        .select(
            *_RECORD_COLUMNS,
            *_ATTRIBUTES,
            F.size(geometry).alias("n_rings"),
            "n_holes",
            geometry,
        )
        .withColumns(
            {"n_vertices": rings.vertex_count(geometry), **rings.bounding_box(geometry)}
        )
        .drop("rings")
    )


def ingest_address_reference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the official town list, published as per-prefecture CSV files, into a lookup table with one key per town."""
    landing_dir = Landing(spark).folder / "towns"
    towns_df = read_raw(spark, data_dir, "map_places").filter(F.col("kind") == "town")
    write_csv(
        towns_df.withColumn("file", F.col("pref_code")), landing_dir, split_by=["file"]
    )
    loaded_df = read_csv(spark, [landing_dir], SCHEMAS["map_places"])
    return Warehouse(spark, output_dir)["sl_geo_towns"].replace(maps.towns(loaded_df))


def ingest_recordings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest customer conversation recordings and transcripts, linked to the inquiry in each file name."""
    recordings_df = talks.recordings(
        read_raw(spark, data_dir, "source_files"),
        read_raw(spark, data_dir, "doc_texts"),
    )
    return Warehouse(spark, output_dir)["bz_audio_transcripts"].replace(recordings_df)


def build_market_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the monthly market index by municipality and type from public data and write it as CSV master data."""
    datasets = Datasets(spark, data_dir)
    trades_df = trades.trades(trades.decode(datasets.raw("source_files")))
    index_df = market.market_index(
        trades_df, datasets.land_prices, datasets.market_index
    )
    return _write_master(index_df, Landing(spark, output_dir), "built_market_index")


def seed_properties_from_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive property records from public trades, geocode them to town level and write them as CSV master data."""
    trades_df = trades.trades(trades.decode(read_raw(spark, data_dir, "source_files")))
    properties_df = market.seeded_properties(
        trades_df, maps.towns(read_raw(spark, data_dir, "map_places"))
    )
    return _write_master(properties_df, Landing(spark, output_dir), "seeded_properties")


def _write_master(df: DataFrame, landing: Landing, name: str) -> DataFrame:
    dataset_dir = landing.folder / name
    build_dir = dataset_dir / f"build-{len(dataset_dir.names()) + 1:06}"
    write_csv(df, build_dir)
    return read_csv(df.sparkSession, [build_dir], df.schema)
