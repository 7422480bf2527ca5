"""Propagate zone polygon deliveries and property master changes to the downstream reporting tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.config import AS_OF
from ienami.datasets import ENRICHED_TABLE, HAZARDS_TABLE, POLYGONS_TABLE, Datasets
from ienami.models import gold, locations, maps, silver
from ienami.models.maps import DELIVERED_ZONES, DELIVERY_ORDER
from ienami.operators.frames import prefix_columns, union_all
from ienami.operators.polygon_joins import PolygonIndex
from ienami.operators.quality import filter_valid_rows
from ienami.operators.upsert import compute_changes, upsert
from ienami.session import run_concurrently
from ienami.sources import gml, shapefiles
from ienami.sources.folders import materialize
from ienami.sources.raw import DAILY_FEEDS, PROPERTIES, Feed
from ienami.sources.warehouse import SIGN_COLUMN, Warehouse
from ienami.streaming.silver import upsert_batch
from ienami.workflows.dashboards import DashboardViews

RATING_COLUMNS = ["zoning_code", "flood_rank", "hazard_type"]


class HazardMapUpdater:
    """Applies polygon and property updates and propagates them to the ratings, hazard mart and dashboard views.

    Each table commits the source versions it has processed, so updates are resumable and idempotent.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str, as_of: date = AS_OF):
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._as_of = as_of

    @property
    def data(self) -> Datasets:
        """The datasets for the current state of the warehouse."""
        return Datasets(self._warehouse.spark, self._data_dir, self._warehouse)

    def prepare(self, *feeds: Feed) -> None:
        """Load any missing tables for the polygons, properties and additional `feeds`, then refresh the ratings."""
        warehouse, datasets = self._warehouse, self.data

        def load_feed(feed: Feed) -> None:
            upsert_batch(warehouse, feed, datasets.raw(feed.raw_table))

        tasks = {
            feed: partial(load_feed, feed)
            for feed in (PROPERTIES, *feeds)
            if not warehouse[feed.silver_table].version
        }
        if not datasets.zone_tables:
            tasks[POLYGONS_TABLE] = lambda: warehouse[POLYGONS_TABLE].replace(
                datasets.zones
            )
        run_concurrently(warehouse.spark, tasks)
        self._rate()

    def read_deliveries(self) -> DataFrame:
        """Read the Shapefile and GML delivery records from the source files, with coordinates in degrees."""
        files = self.data.raw("source_files")
        decoded = run_concurrently(
            files.sparkSession,
            {reader: partial(reader.decode, files) for reader in (shapefiles, gml)},
        )
        return materialize(
            maps.deliveries(
                shapefiles.shapes(decoded[shapefiles]), gml.zones(decoded[gml])
            )
        )

    def apply_deliveries(self, deliveries: DataFrame) -> DataFrame:
        """Upsert delivered polygons by id and return the old and new `RATING_COLUMNS` of properties where they changed.

        The current deliveries are also stored in a separate table so that later map loads can reapply them.
        """
        valid_df = filter_valid_rows(
            deliveries.filter(F.col("polygon_id").isNotNull()), maps.get_polygon_rules()
        ).drop("pref_code")
        upsert(
            self._warehouse[DELIVERED_ZONES], valid_df, ["polygon_id"], DELIVERY_ORDER
        )
        run_concurrently(
            self._warehouse.spark,
            {name: partial(self._merge_zones, name) for name in self.data.zone_tables},
        )
        return self._carry_on()

    def apply_property_changes(self, changes: DataFrame) -> DataFrame:
        """Upsert valid property changes and return the changed ratings. Incoming records win ties on `updated_at`."""
        valid_df = silver.cast_columns(
            PROPERTIES,
            filter_valid_rows(changes, silver.get_validation_rules(PROPERTIES)),
        )
        upsert(
            self._warehouse[PROPERTIES.silver_table],
            valid_df,
            PROPERTIES.key,
            PROPERTIES.version,
            wins_ties=True,
        )
        return self._carry_on()

    def _merge_zones(self, table_name: str) -> None:
        target = self._warehouse[table_name]
        source = self._warehouse[DELIVERED_ZONES]
        source_version = source.version
        changed_ids = source.changes(
            target.progress.get(DELIVERED_ZONES, 0), source_version
        ).select("polygon_id")
        if changed_ids.isEmpty():
            return
        old_df, new_df = (
            df.join(changed_ids, "polygon_id", "left_semi")
            for df in (target.read(), source.read())
        )
        new_df = new_df.drop(*DELIVERY_ORDER)
        if table_name != POLYGONS_TABLE:
            new_df = maps.build_zone_layer(new_df, table_name.removeprefix("sl_geo_"))
        changes = old_df.withColumn(SIGN_COLUMN, F.lit(-1)).unionByName(
            new_df.withColumn(SIGN_COLUMN, F.lit(1))
        )
        target.amend(changes, ["polygon_id"], {DELIVERED_ZONES: source_version})

    def _rate(self) -> None:
        """Recompute ratings for properties that are new, changed, or inside an added or removed polygon."""
        datasets = self.data
        table = self._warehouse[datasets.rating_table]
        current_versions = datasets.rating_inputs
        processed_versions = table.progress
        if processed_versions == current_versions:
            return

        def compute_ratings(properties: DataFrame) -> DataFrame:
            if datasets.rating_table == ENRICHED_TABLE:
                return datasets.geo_enriched(properties)
            points = materialize(properties.select("property_id", "lat", "lng"))
            return locations.with_hazard_ratings(
                points, locations.ratings(points, datasets.zones)
            )

        if processed_versions.keys() != current_versions.keys():
            table.replace(compute_ratings(datasets.properties), current_versions)
            return
        changes = {
            name: self._warehouse[name].changes(
                processed_versions[name], current_versions[name]
            )
            for name in current_versions
        }
        changed_zones = union_all(
            changes[name] for name in datasets.zone_tables
        ).dropna(subset="rings")
        outlines = changed_zones.select(
            F.xxhash64("rings").alias("outline"), "rings"
        ).dropDuplicates(["outline"])
        zone_matches = PolygonIndex(outlines, "outline", []).containing(
            datasets.properties, ["property_id"]
        )
        affected_ids = materialize(
            union_all([zone_matches, changes[PROPERTIES.silver_table]])
            .select("property_id")
            .distinct()
        )
        old_ratings, affected_df = (
            df.join(affected_ids, "property_id", "left_semi")
            for df in (table.read(), datasets.properties)
        )
        table.amend(
            compute_changes(old_ratings, compute_ratings(affected_df)),
            ["property_id"],
            current_versions,
        )

    def _carry_on(self) -> DataFrame:
        ratings = self._warehouse[self.data.rating_table]
        previous_version = ratings.version
        self._rate()

        datasets = self.data
        views = DashboardViews(self._warehouse)
        if views.are_stored:
            views.describe_properties(datasets.rated_properties)
            views.refresh()
        mart = self._warehouse["gd_property_hazard_summary"]
        if mart.version and mart.progress != (
            source_versions := {HAZARDS_TABLE: ratings.version}
        ):
            mart.replace(
                gold.summarize_property_hazards(
                    datasets.rated_properties, datasets.contracts, self._as_of
                ),
                source_versions,
            )

        changes = ratings.changes(previous_version, ratings.version)
        old_df, new_df = (
            prefix_columns(
                changes.filter(F.col(SIGN_COLUMN) == sign), prefix, keep=["property_id"]
            )
            for sign, prefix in ((-1, "old_"), (1, "new_"))
        )
        has_changed = F.struct(*(f"old_{name}" for name in RATING_COLUMNS)) != F.struct(
            *(f"new_{name}" for name in RATING_COLUMNS)
        )
        comparison_columns = (
            prefix + name for name in RATING_COLUMNS for prefix in ("old_", "new_")
        )
        return (
            old_df.join(new_df, "property_id")
            .filter(has_changed)
            .select("property_id", *comparison_columns)
        )


def hazard_map_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Apply the Shapefile and GML deliveries to the map and return the properties whose rating changed."""
    updater = HazardMapUpdater(Warehouse(spark, output_dir), data_dir, as_of)
    results = run_concurrently(
        spark, {"base": updater.prepare, "deliveries": updater.read_deliveries}
    )
    return updater.apply_deliveries(results["deliveries"])


def dashboard_views_after_map_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Apply the map deliveries, then the property changes, to the materialized dashboard views and return all rows.

    Historical sales are reassigned to their property's new groups, and only the affected groups are rewritten.
    """
    warehouse = Warehouse(spark, output_dir)
    updater = HazardMapUpdater(warehouse, data_dir, as_of)
    views = DashboardViews(warehouse)

    def materialize_views() -> None:
        updater.prepare(*DAILY_FEEDS)
        views.describe_properties(updater.data.rated_properties)
        views.refresh()

    results = run_concurrently(
        spark, {"views": materialize_views, "deliveries": updater.read_deliveries}
    )
    updater.apply_deliveries(results["deliveries"])
    updater.apply_property_changes(updater.data.raw("raw_property_changes"))
    return views.read_together().select(
        *(
            "view_name",
            "report_month",
            "office_id",
            "cell_q",
            "cell_r",
            "property_type",
            "hazard_type",
            "area_code",
        ),
        "funnel_stage",
        "n_facts",
        F.coalesce("total_settled_price", "total_discount_amount").alias(
            "total_amount"
        ),
        "avg_settled_price",
        F.coalesce("avg_commission_rate", "avg_discount_rate", "conversion_rate").alias(
            "rate"
        ),
    )
