"""Jobs that load the business feeds through the landing zone into the bronze and silver layers."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from ienami.models.gold import OFFICE_SALES
from ienami.operators.frames import create_literal_df, union_all
from ienami.operators.summaries import Measure, Summary
from ienami.session import run_concurrently
from ienami.sources import raw
from ienami.sources.landing import CORRUPT_RECORD_COLUMN, Landing
from ienami.sources.raw import (
    CONTRACTS,
    DAILY_FEEDS,
    INQUIRIES,
    MASTERS,
    Feed,
    read_raw,
)
from ienami.sources.warehouse import Warehouse
from ienami.streaming.bronze import AUDIT_COLUMNS, load_bronze, read_bronze
from ienami.streaming.replay import FeedReplayer
from ienami.streaming.silver import load_silver, upsert_batch, read_silver
from ienami.streaming.totals import IncrementalAggregate

DAILY_FUNNEL = Summary(
    dimensions={name: name for name in ("inquiry_date", "visit_kind", "funnel_stage")},
    measures={
        "n_inquiries": Measure("count", "inquiry_id"),
        "n_open": Measure("count", "inquiry_id", where="status = 'オープン'"),
    },
)

# The free-text column of each daily feed. Its length verifies that CSV quoting preserved every character.
_CONTROL_TEXT_COLUMNS = {INQUIRIES: "memo", CONTRACTS: "settled_price"}


def write_daily_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split inquiries and contracts into daily CSV drops, and return control totals read back from the files."""
    landing = Landing(spark, output_dir)
    run_concurrently(
        spark,
        {
            feed: partial(
                landing.export, feed, read_raw(spark, data_dir, feed.raw_table)
            )
            for feed in DAILY_FEEDS
        },
    )
    landed_records = union_all(
        landing.read(feed).select(
            F.lit(feed.name).alias("feed"),
            "drop_date",
            F.col(feed.key[0]).alias("id"),
            F.coalesce(F.length(text_col), F.lit(0)).alias("chars"),
        )
        for feed, text_col in _CONTROL_TEXT_COLUMNS.items()
    )
    return landed_records.groupBy("feed", "drop_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("id").isNull()).alias("n_null_ids"),
        F.count_distinct("id").alias("n_ids"),
        F.sum("chars").alias("text_chars"),
    )


def bronze_master_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four master CSV files into bronze and profile each data column for reconciliation with the source."""
    warehouse = Warehouse(spark, output_dir)
    replayer = FeedReplayer(warehouse, data_dir, MASTERS)
    load_bronze(replayer.landing, warehouse, MASTERS)

    def to_name_value_struct(field: StructField) -> Column:
        # Adding 0.0 normalizes -0.0 to 0.0 before the cast to string.
        value = (
            F.col(field.name) + 0.0
            if field.dataType == DoubleType()
            else F.col(field.name)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"), value.cast("string").alias("value")
        )

    tables = {
        feed.raw_table: read_bronze(warehouse, feed).drop(
            CORRUPT_RECORD_COLUMN, *AUDIT_COLUMNS
        )
        for feed in MASTERS
    }
    unpivoted = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*map(to_name_value_struct, df.schema))),
        )
        for name, df in tables.items()
    )
    zero_counts = [
        (name, column, 0) for name, df in tables.items() for column in df.columns
    ]
    value_counts = [
        unpivoted.groupBy("table_name", "column_name", "value").count(),
        create_literal_df(
            spark, zero_counts, "table_name string, column_name string, count bigint"
        ),
    ]
    return (
        union_all(value_counts)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("n_nulls"),
            F.count("value").alias("n_distinct"),
        )
    )


def bronze_incremental_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the daily drops into bronze, one run per day, and report which run loaded which rows."""
    warehouse = Warehouse(spark, output_dir)
    replayer = FeedReplayer(warehouse, data_dir, DAILY_FEEDS)
    load = partial(load_bronze, replayer.landing, warehouse, DAILY_FEEDS)
    replayer.day_by_day(load)
    load()
    bronze_records = union_all(
        read_bronze(warehouse, feed).select(
            F.lit(feed.name).alias("feed"),
            "drop_date",
            "office_id",
            F.col(feed.key[0]).alias("id"),
            "_load_no",
        )
        for feed in DAILY_FEEDS
    )
    return bronze_records.groupBy("feed", "drop_date", "office_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.max("_load_no").alias("load_no"),
    )


def _upsert_master(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    upsert_batch(warehouse, feed, read_raw(spark, data_dir, feed.raw_table))
    return read_silver(warehouse, feed)


def silver_offices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the office master. Offices with invalid coordinates are kept, with the coordinates set to null."""
    return _upsert_master(spark, data_dir, output_dir, raw.OFFICES)


def silver_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast, validate and upsert the property master, counting the violations of each rule."""
    return _upsert_master(spark, data_dir, output_dir, raw.PROPERTIES)


def silver_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the customer master, keeping the latest version as is. Nulls are not filled from older versions."""
    return _upsert_master(spark, data_dir, output_dir, raw.CUSTOMERS)


def silver_market_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the monthly market indicators, keeping the latest revision of each."""
    return _upsert_master(spark, data_dir, output_dir, raw.MARKET_INDEX)


def _stream_drops(
    warehouse: Warehouse, data_dir: str, feed: Feed, *aggregates: IncrementalAggregate
) -> DataFrame:
    replayer = FeedReplayer(warehouse, data_dir, [feed])
    replayer.day_by_day(
        partial(load_silver, replayer.landing.stream(feed), warehouse, feed, aggregates)
    )
    return read_silver(warehouse, feed)


def silver_inquiries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily inquiry drops into silver, applying quality rules and keeping each inquiry's latest state."""
    return _stream_drops(Warehouse(spark, output_dir), data_dir, INQUIRIES)


def silver_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily drops of contracts and their corrections into silver, applying quality rules."""
    return _stream_drops(Warehouse(spark, output_dir), data_dir, CONTRACTS)


def stream_office_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly sales per office after each batch, retracting corrected contracts from their previous month."""
    warehouse = Warehouse(spark, output_dir)
    totals = IncrementalAggregate(
        warehouse, "live_office_monthly_sales", OFFICE_SALES, CONTRACTS.silver_table
    )
    _stream_drops(warehouse, data_dir, CONTRACTS, totals)
    return totals.read().filter(F.col("office_id").isNotNull())


def stream_daily_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain inquiry counts by event date, visit kind and current stage, with no cutoff for late-arriving rows."""
    warehouse = Warehouse(spark, output_dir)
    totals = IncrementalAggregate(
        warehouse, "live_daily_funnel", DAILY_FUNNEL, INQUIRIES.silver_table
    )
    _stream_drops(warehouse, data_dir, INQUIRIES, totals)
    return totals.read()
