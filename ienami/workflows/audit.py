"""Audit all declared key constraints in a loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.models import catalog
from ienami.operators import keys
from ienami.sources.warehouse import Warehouse
from ienami.streaming.documents import VECTORS_TABLE, ChunkVectorIndex
from ienami.workflows.dashboards import DashboardViews
from ienami.workflows.full import Workflow


def audit_keys(warehouse: Warehouse) -> DataFrame:
    """Return row, null and violation counts for each primary, logical and foreign key. No table is modified."""
    table_specs = catalog.AUDITED_TABLES
    tables = {name: warehouse[name].read() for name in table_specs} | DashboardViews(
        warehouse
    ).read()
    is_logical = F.col("table_name").isin(
        [name for name, spec in table_specs.items() if spec.key_is_logical]
    )
    key_violations_df = keys.count_key_violations(
        tables, {name: spec.key for name, spec in table_specs.items()}
    ).select(
        "table_name",
        F.when(is_logical, "logical").otherwise("primary").alias("key_kind"),
        F.lit(None).cast("string").alias("child_column"),
        "n_rows",
        F.col("n_null_key_rows").alias("n_null"),
        F.when(is_logical, F.col("n_repeated_rows"))
        .otherwise(F.col("n_null_or_repeated_rows"))
        .alias("n_violations"),
    )
    orphan_counts_df = keys.count_orphans(tables, catalog.get_foreign_keys(tables))
    return key_violations_df.union(
        orphan_counts_df.select(
            "child_table",
            F.lit("foreign"),
            "child_column",
            "n_rows",
            "n_null",
            "n_orphans",
        )
    )


def warehouse_key_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the 16 primary, 20 foreign and 13 logical keys of a warehouse, including its views and vector index.

    `data_dir` points to either the warehouse or the raw tables, from which any missing tables are loaded first.
    """
    input_warehouse = Warehouse(spark, data_dir)
    warehouse = (
        input_warehouse
        if output_dir is None and DashboardViews(input_warehouse).are_stored
        else Warehouse(spark, output_dir)
    )
    if not all(
        warehouse[name].version
        for name in catalog.AUDITED_TABLES
        if name != VECTORS_TABLE
    ):
        Workflow(warehouse, data_dir).run()
    if not warehouse[VECTORS_TABLE].version:
        ChunkVectorIndex(warehouse).sync()
    return audit_keys(warehouse)
