"""Incrementally refresh the four dashboard views from silver table changes."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.datasets import Datasets
from ienami.functions.hexgrid import CELL_COLUMNS, MEDIUM, with_cell
from ienami.models import dashboards
from ienami.models.gold import with_property_columns
from ienami.operators.frames import union_all
from ienami.operators.upsert import synchronize
from ienami.session import run_concurrently
from ienami.sources.raw import CONTRACTS, DAILY_FEEDS, INQUIRIES, Feed
from ienami.sources.warehouse import SIGN_COLUMN, Warehouse
from ienami.streaming.replay import FeedReplayer
from ienami.streaming.silver import load_silver
from ienami.streaming.totals import IncrementalAggregate

_PROPERTY_ATTRIBUTES_TABLE = "mv_property_attributes"
_ATTRIBUTE_COLUMNS = ["property_type", "area_code", "hazard_type", *CELL_COLUMNS]


class _SalesAggregate(IncrementalAggregate):
    """Aggregates contracts by property attributes. Either input can change: a new flood map also regroups past sales."""

    @property
    def inputs(self) -> list[str]:
        return [self.source, _PROPERTY_ATTRIBUTES_TABLE]

    def signed_facts(
        self, processed_versions: Mapping[str, int], current_versions: Mapping[str, int]
    ) -> DataFrame:
        attributes_table = self.warehouse[_PROPERTY_ATTRIBUTES_TABLE]
        facts_df = with_property_columns(
            super().signed_facts(processed_versions, current_versions),
            attributes_table.read(current_versions[_PROPERTY_ATTRIBUTES_TABLE]),
            *_ATTRIBUTE_COLUMNS
        )
        if (
            not processed_versions
            or processed_versions[_PROPERTY_ATTRIBUTES_TABLE]
            == current_versions[_PROPERTY_ATTRIBUTES_TABLE]
        ):
            return facts_df
        processed_facts_df = self.warehouse[self.source].read(
            processed_versions[self.source]
        )
        attribute_changes_df = attributes_table.changes(
            processed_versions[_PROPERTY_ATTRIBUTES_TABLE],
            current_versions[_PROPERTY_ATTRIBUTES_TABLE],
        )
        return facts_df.unionByName(
            with_property_columns(
                processed_facts_df,
                attribute_changes_df,
                *_ATTRIBUTE_COLUMNS,
                SIGN_COLUMN
            )
        )


class DashboardViews:
    """The materialized dashboard views of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        view_specs = (
            (IncrementalAggregate, "mv_dashboard_kpi", dashboards.KPI, CONTRACTS),
            (_SalesAggregate, "mv_price_heatmap", dashboards.PRICE_HEATMAP, CONTRACTS),
            (
                _SalesAggregate,
                "mv_hazard_discount",
                dashboards.HAZARD_DISCOUNT,
                CONTRACTS,
            ),
            (IncrementalAggregate, "mv_sales_funnel", dashboards.FUNNEL, INQUIRIES),
        )
        self._totals = {
            name: aggregate_cls(warehouse, name, summary, feed.silver_table)
            for aggregate_cls, name, summary, feed in view_specs
        }

    @property
    def are_stored(self) -> bool:
        """Whether the warehouse has all four views."""
        return all(aggregate.table.version for aggregate in self._totals.values())

    def describe_properties(self, rated_properties_df: DataFrame) -> None:
        """Sync the property attributes that the views group by. The next refresh processes only the changes."""
        attributes_df = with_cell(rated_properties_df, MEDIUM).select(
            "property_id", *_ATTRIBUTE_COLUMNS
        )
        synchronize(
            self._warehouse[_PROPERTY_ATTRIBUTES_TABLE], attributes_df, ["property_id"]
        )

    def following(self, feed: Feed) -> list[IncrementalAggregate]:
        """Return the aggregates whose source is the feed's silver table."""
        return [
            aggregate
            for aggregate in self._totals.values()
            if aggregate.source == feed.silver_table
        ]

    def refresh(self) -> None:
        """Refresh all views from silver, each starting from its last processed versions."""
        run_concurrently(
            self._warehouse.spark,
            {name: aggregate.refresh for name, aggregate in self._totals.items()},
        )

    def read(self) -> dict[str, DataFrame]:
        """Return the views by name, formatted for the dashboards."""
        views = {name: aggregate.read() for name, aggregate in self._totals.items()}
        views["mv_price_heatmap"] = dashboards.build_heatmap_points(
            views["mv_price_heatmap"]
        )
        views["mv_sales_funnel"] = dashboards.build_funnel_links(
            views["mv_sales_funnel"]
        )
        return views

    def read_together(self) -> DataFrame:
        """Union all views, adding `view_name` and `n_facts` (the contract or inquiry count)."""
        combined_df = union_all(
            view_df.withColumn("view_name", F.lit(name))
            for name, view_df in self.read().items()
        )
        return combined_df.withColumn(
            "n_facts", F.coalesce("n_contracts", "n_inquiries")
        )


def dashboard_views_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the four views after each daily load, and return control totals per view and month."""
    warehouse = Warehouse(spark, output_dir)
    datasets = Datasets.for_load(data_dir, warehouse)
    views = DashboardViews(warehouse)
    replayer = run_concurrently(
        spark,
        {
            "drops": lambda: FeedReplayer(warehouse, data_dir, DAILY_FEEDS),
            "properties": lambda: views.describe_properties(datasets.rated_properties),
        },
    )["drops"]
    load_tasks = {
        feed: partial(
            load_silver,
            replayer.landing.stream(feed),
            warehouse,
            feed,
            views.following(feed),
        )
        for feed in DAILY_FEEDS
    }
    replayer.day_by_day(lambda: run_concurrently(spark, load_tasks))

    return (
        views.read_together()
        .groupBy("view_name", "report_month")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("n_facts").alias("n_facts"),
            F.max("n_facts").alias("max_facts"),
        )
    )
