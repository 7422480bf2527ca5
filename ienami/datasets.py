"""Input datasets for jobs and reports, read from the warehouse or derived on demand."""

import os
from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ienami.config import AS_OF
from ienami.models import documents, gold, locations, maps, metrics, silver, talks
from ienami.operators.frames import union_all
from ienami.operators.metric_views import MetricView
from ienami.sources import geojson
from ienami.sources.raw import (
    CONTRACTS,
    CUSTOMERS,
    INQUIRIES,
    MARKET_INDEX,
    OFFICES,
    PROPERTIES,
    Feed,
    read_raw,
)
from ienami.sources.warehouse import Warehouse

ENRICHED_TABLE = "sl_property_geo_enriched"
# Fallbacks for the enriched table and the three layer tables until the warehouse has had a full load.
HAZARDS_TABLE = "sl_property_hazards"
POLYGONS_TABLE = "sl_geo_polygons"


class Datasets:
    """Reads each dataset from the warehouse if it is materialised, and otherwise derives it from the raw tables.

    This lets the same report run ad hoc on a directory of raw tables, or on a warehouse, where it skips
    cleaning and spatial joins. If `warehouse` is omitted, `data_dir` can point to either.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | os.PathLike,
        warehouse: Warehouse | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = warehouse or Warehouse(spark, data_dir)

    @classmethod
    def for_load(cls, data_dir: str | os.PathLike, target: Warehouse) -> "Datasets":
        """Create the inputs for a job that writes ratings to `target`, using its tables once it has ingested zones."""
        return cls(
            target.spark,
            data_dir,
            target if target[maps.DELIVERED_ZONES].version else None,
        )

    def raw(self, table: str) -> DataFrame:
        """Read a raw source table."""
        return read_raw(self.spark, self.data_dir, table)

    def silver(self, feed: Feed) -> DataFrame:
        """Return the latest valid records of a business feed."""
        df = self._stored_or(
            feed.silver_table,
            lambda: silver.get_latest_valid_records(feed, self.raw(feed.raw_table)),
        )
        return df.drop(*feed.version)

    def metric_view(self, name: str, as_of: date = AS_OF) -> MetricView:
        """Build a metric view, resolving the table names in its definition to these datasets."""
        return MetricView(
            metrics.definition(name, self.warehouse),
            lambda table: getattr(self, table),
            as_of=as_of,
        )

    @cached_property
    def offices(self) -> DataFrame:
        """One row per current office."""
        return self.silver(OFFICES)

    @cached_property
    def properties(self) -> DataFrame:
        """One row per current, valid property."""
        return self.silver(PROPERTIES)

    @cached_property
    def customers(self) -> DataFrame:
        """One row per current customer."""
        return self.silver(CUSTOMERS)

    @cached_property
    def market_index(self) -> DataFrame:
        """The latest market indicators per month, municipality and property type."""
        return self.silver(MARKET_INDEX)

    @cached_property
    def inquiries(self) -> DataFrame:
        """The latest state of each inquiry."""
        return self.silver(INQUIRIES)

    @cached_property
    def contracts(self) -> DataFrame:
        """The latest version of each closed sale."""
        return self.silver(CONTRACTS)

    @cached_property
    def zones(self) -> DataFrame:
        """One row per valid zoning or hazard polygon."""
        return self._zones(maps.zones)

    @cached_property
    def land_prices(self) -> DataFrame:
        """Official land price points for all years."""
        return self._stored_or(
            "sl_geo_landprice", lambda: maps.land_prices(self.raw("land_prices"))
        )

    @cached_property
    def stations(self) -> DataFrame:
        """Stations in the target prefectures."""
        return self._stored_or(
            "sl_geo_stations", lambda: maps.stations(self.raw("map_places"))
        )

    @cached_property
    def admin_pieces(self) -> DataFrame:
        """The component polygons of each municipality."""
        return maps.admin_pieces(
            self._stored_or("bz_geo_admin", lambda: self.raw("area_polygons"))
        )

    @cached_property
    def admin_areas(self) -> DataFrame:
        """One row per municipality, with its representative point."""
        return self._stored_or(
            "sl_geo_admin", lambda: maps.admin_areas(self.admin_pieces)
        )

    @cached_property
    def mesh_cells(self) -> DataFrame:
        """Population forecasts per mesh shape, hex cell and year."""
        return self._stored_or(
            "sl_geo_pop_mesh", lambda: maps.mesh_cells(self.raw("area_polygons"))
        )

    @cached_property
    def facilities(self) -> DataFrame:
        """One row per crowd-sourced point of interest (shop or school)."""
        return self._stored_or(
            "sl_geo_poi",
            lambda: maps.facilities(
                geojson.features(geojson.decode(self.raw("source_files")))
            ),
        )

    @property
    def zone_tables(self) -> list[str]:
        """Names of the warehouse tables backing `zones`; empty if zones are derived from raw data."""
        for table_names in (
            [f"sl_geo_{layer}" for layer in maps.ZONE_LAYERS],
            [POLYGONS_TABLE],
        ):
            if all(self.warehouse[name].version for name in table_names):
                return table_names
        return []

    @property
    def rating_table(self) -> str:
        """Name of the table backing `ratings` when they are materialised."""
        return (
            ENRICHED_TABLE if self.warehouse[ENRICHED_TABLE].version else HAZARDS_TABLE
        )

    @property
    def rating_inputs(self) -> dict[str, int]:
        """Versions of the upstream warehouse tables that ratings depend on."""
        return {
            name: self.warehouse[name].version
            for name in (PROPERTIES.silver_table, *self.zone_tables)
        }

    @cached_property
    def ratings(self) -> DataFrame:
        """Zoning and hazard ratings by `property_id`. A property outside all zones may have no row."""
        return self._stored_or(
            self.rating_table,
            lambda: locations.ratings(self.properties, self._zones(maps.usable_zones)),
        )

    @cached_property
    def rated_properties(self) -> DataFrame:
        """All properties, joined with their zoning and hazard ratings."""
        return locations.with_hazard_ratings(self.properties, self.ratings)

    @cached_property
    def coarse_positions(self) -> DataFrame:
        """Each property's exact coordinates and the generalised coordinates shown to analysts and viewers."""
        return locations.coarse_positions(
            self.properties, self.admin_pieces, self.admin_areas
        )

    @cached_property
    def customer_segments(self) -> DataFrame:
        """The recency/monetary (RM) segment of each buyer."""
        return self._stored_or(
            "gd_customer_rm_segment",
            lambda: gold.customer_rm_segment(
                self.customers, self.inquiries, self.contracts
            ),
        )

    @cached_property
    def enriched_customers(self) -> DataFrame:
        """Customer profiles with missing values filled from memos."""
        return self._stored_or(
            "sl_customers_enriched",
            lambda: talks.enriched_customers(self.customers, self.inquiries),
        )

    @cached_property
    def recordings(self) -> DataFrame:
        """One row per recorded conversation, with its transcript."""
        return self._stored_or(
            "bz_audio_transcripts",
            lambda: talks.recordings(self.raw("source_files"), self.raw("doc_texts")),
        )

    @cached_property
    def documents(self) -> DataFrame:
        """The latest version of each PDF, parsed into sections."""
        table = self.warehouse["bz_doc_parsed"]
        if table.version:
            return documents.from_variant(table.read())
        return documents.parse_latest_pdfs(self.raw("doc_texts"))

    @cached_property
    def chunks(self) -> DataFrame:
        """Document chunks for search."""
        return self._stored_or(
            "sl_doc_chunks", lambda: documents.chunks(self.documents)
        )

    def sales(self, *property_columns: str) -> DataFrame:
        """Return contracts that match a property, joined with the requested property or hazard columns."""
        needs_ratings = set(property_columns) & set(locations.HAZARD_COLUMNS)
        properties = self.rated_properties if needs_ratings else self.properties
        return gold.with_property_columns(self.contracts, properties, *property_columns)

    def geo_enriched(self, properties: DataFrame | None = None) -> DataFrame:
        """Recompute the main analysis table from the map layers for the given properties (all by default)."""
        return locations.geo_enriched(
            self.properties if properties is None else properties,
            zones=self._zones(maps.usable_zones),
            admin_pieces=self.admin_pieces,
            admin_areas=self.admin_areas,
            stations=self.stations,
            land_prices=self.land_prices,
            mesh_cells=self.mesh_cells,
        )

    def _zones(self, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if table_names := self.zone_tables:
            return maps.extract_zone_polygons(
                union_all(self.warehouse[name].read() for name in table_names)
            )
        return derive(self.raw("zone_polygons"))

    def _stored_or(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        table = self.warehouse[name]
        return table.read() if table.version else derive()
