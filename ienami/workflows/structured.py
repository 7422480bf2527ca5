"""Load CSV master data and daily feeds through bronze and validated silver into three gold marts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ienami.models import gold
from ienami.operators.frames import count_table_rows
from ienami.session import run_concurrently
from ienami.sources.landing import Landing
from ienami.sources.raw import CONTRACTS, FEEDS, MARKET_INDEX, OFFICES, PROPERTIES
from ienami.sources.warehouse import Warehouse
from ienami.streaming.bronze import load_bronze, read_bronze, stream_bronze
from ienami.streaming.replay import FeedReplayer
from ienami.streaming.silver import load_silver, read_silver

# Maps each mart to its build function and the feeds whose silver tables it reads.
_MARTS = {
    "gd_office_monthly_sales": (gold.office_monthly_sales, [CONTRACTS, OFFICES]),
    "gd_property_inventory": (gold.property_inventory, [PROPERTIES]),
    "gd_market_linked_margin": (
        gold.market_linked_margin,
        [CONTRACTS, PROPERTIES, MARKET_INDEX],
    ),
}


def load_structured(landing: Landing, warehouse: Warehouse) -> None:
    """Load new files from a landing zone through bronze, silver and gold.

    The load can be restarted after an interruption at any point. Without new files, no table is changed.
    """
    spark = warehouse.spark
    load_bronze(landing, warehouse, FEEDS)
    run_concurrently(
        spark,
        {
            feed: partial(load_silver, stream_bronze(warehouse, feed), warehouse, feed)
            for feed in FEEDS
        },
    )
    run_concurrently(
        spark, {name: partial(_rebuild_if_stale, warehouse, name) for name in _MARTS}
    )


def _rebuild_if_stale(warehouse: Warehouse, mart: str) -> None:
    build_mart, feeds = _MARTS[mart]
    source_versions = {
        feed.silver_table: warehouse[feed.silver_table].version for feed in feeds
    }
    if warehouse[mart].progress != source_versions:
        warehouse[mart].replace(
            build_mart(*(read_silver(warehouse, feed) for feed in feeds)),
            progress=source_versions,
        )


def _count_table_rows(warehouse: Warehouse) -> DataFrame:
    bronze = {feed.bronze_table: read_bronze(warehouse, feed) for feed in FEEDS}
    silver_and_gold = {
        name: warehouse[name].read()
        for name in (*(feed.silver_table for feed in FEEDS), *_MARTS)
    }
    return count_table_rows({**bronze, **silver_and_gold})


def load_landing_zone(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Load new CSV files from the landing zone `data_dir` into a warehouse and return its table row counts."""
    warehouse = Warehouse(spark, output_dir)
    load_structured(Landing(spark, data_dir), warehouse)
    return _count_table_rows(warehouse)


def structured_medallion_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a warehouse from the raw tables and return the row counts of its fifteen tables.

    Master data and history are loaded first. The latest day is then loaded incrementally, as in a regular daily run.
    """
    warehouse = Warehouse(spark, output_dir)
    replayer = FeedReplayer(warehouse, data_dir, FEEDS)
    for days in (replayer.days[:-1], replayer.days[-1:]):
        replayer.deliver(days)
        load_structured(replayer.landing, warehouse)
    return _count_table_rows(warehouse)
