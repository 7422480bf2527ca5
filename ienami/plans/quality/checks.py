"""Data quality jobs: expectation metrics, quarantine, a fail-fast quality gate and key audits."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.datasets import Datasets
from ienami.models import catalog, silver
from ienami.operators import keys, quality
from ienami.operators.frames import create_literal_df, union_all
from ienami.sources.folders import Folder
from ienami.sources.raw import CONTRACTS, FEEDS, INQUIRIES, PROPERTIES, read_raw
from ienami.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_VALIDATED_FEEDS = (PROPERTIES, INQUIRIES, CONTRACTS)
_RAW_KEYS = {
    **{feed.raw_table: feed.key for feed in FEEDS},
    "zone_polygons": ("polygon_id",),
    "land_prices": ("landprice_id", "survey_year", "survey"),
}


def _table_name_column(name: str) -> Column:
    return F.lit(name).alias("table_name")


def expectation_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count passing and failing rows for each quality rule by raw table and drop date, without removing any rows."""
    counts_df = union_all(
        quality.count_rule_results(
            read_raw(spark, data_dir, feed.raw_table),
            silver.get_validation_rules(feed),
            by=["drop_date"] if feed.daily else [],
        ).select(_table_name_column(feed.raw_table), "*")
        for feed in _VALIDATED_FEEDS
    )
    report_df = counts_df.select(
        "table_name", "rule_name", "drop_date", "n_passed", "n_failed", "fail_rate"
    )
    return Warehouse(spark, output_dir)["dq_expectations"].replace(
        report_df.dropna(subset=["fail_rate"])
    )


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid rows, quarantine invalid rows intact with their failed rules, and list the records to fix."""
    tables = {}
    for feed in _VALIDATED_FEEDS:
        raw_df = read_raw(spark, data_dir, feed.raw_table)
        rules = silver.get_validation_rules(feed)
        tables[f"valid_{feed.name}"] = quality.filter_valid_rows(raw_df, rules)
        tables[f"quarantine_{feed.name}"] = quality.filter_invalid_rows(raw_df, rules)
    written_tables = Warehouse(spark, output_dir).replace_all(tables)
    quarantined_df = union_all(
        written_tables[f"quarantine_{feed.name}"].select(
            _table_name_column(feed.raw_table),
            F.col(feed.key[0]).alias("record_id"),
            *feed.version,
            "failed_rules",
        )
        for feed in _VALIDATED_FEEDS
    )
    return quarantined_df.select(
        "table_name", "record_id", "updated_at", "drop_date", "failed_rules"
    )


def expectation_fail_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the contract drops in date order until one has a row without an id, and report each drop's outcome.

    Nothing of the failed drop becomes visible, later drops are blocked, and earlier ones stay readable. After a
    repair, the next run continues with the drop that failed. The drops are staged by day, so each reads only its own.
    """
    staging_path = Folder.scratch(spark, "drops").path
    read_raw(spark, data_dir, CONTRACTS.raw_table).write.mode("append").partitionBy(
        "drop_date"
    ).parquet(staging_path)
    contracts_df = spark.read.schema(CONTRACTS.schema).parquet(staging_path)
    blocking_rules = {
        "id_present": silver.get_validation_rules(CONTRACTS)["id_present"]
    }
    target_table = Warehouse(spark, output_dir)["published_contracts"]
    if not target_table.version:
        target_table.replace(create_literal_df(spark, [], CONTRACTS.schema))

    batch_counts = sorted(
        quality.count_rule_results(
            contracts_df, blocking_rules, by=["drop_date"]
        ).collect(),
        key=lambda batch: batch.drop_date,
    )
    outcomes = dict.fromkeys((batch.drop_date for batch in batch_counts), "blocked")
    for drop_date in outcomes:
        try:
            if drop_date.toordinal() > target_table.progress.get("last_day", 0):
                batch_df = quality.enforce_rules(
                    contracts_df.filter(F.col("drop_date") == drop_date), blocking_rules
                )
                target_table.append(batch_df, {"last_day": drop_date.toordinal()})
        except quality.RuleViolation as violation:
            logger.error("load of %s aborted: %s", drop_date, violation)
            outcomes[drop_date] = "failed"
            break
        outcomes[drop_date] = "published"

    report_df = create_literal_df(
        spark,
        [
            (
                batch.drop_date,
                batch.n_passed + batch.n_failed,
                batch.n_failed,
                outcomes[batch.drop_date],
            )
            for batch in batch_counts
        ],
        "drop_date date, n_rows bigint, n_violations bigint, outcome string",
    )
    published_counts_df = (
        target_table.read().groupBy("drop_date").agg(F.count("*").alias("n_published"))
    )
    return report_df.join(published_counts_df, "drop_date", "left").fillna(
        {"n_published": 0}
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and conflicting keys in the raw business tables and map layers."""
    return union_all(
        keys.profile_key(
            read_raw(spark, data_dir, table),
            key_columns,
            ignored=["updated_at", "drop_date"],
        ).select(_table_name_column(table), "*")
        for table, key_columns in _RAW_KEYS.items()
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned records for each of the nine foreign keys between the silver business tables."""
    datasets = Datasets(spark, data_dir)
    tables = {feed.silver_table: datasets.silver(feed) for feed in FEEDS}
    orphan_counts_df = keys.count_orphans(tables, catalog.get_foreign_keys(tables))
    return orphan_counts_df.withColumn(
        "child_table", F.regexp_replace("child_table", "^sl_", "silver_")
    )
