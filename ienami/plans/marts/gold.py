"""Jobs that build and write one gold mart each."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ienami.config import AS_OF
from ienami.datasets import Datasets
from ienami.models import gold
from ienami.sources.warehouse import Warehouse


def gold_office_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate contract counts, sales value and commission by office and month."""
    datasets = Datasets(spark, data_dir)
    mart_df = gold.office_monthly_sales(datasets.contracts, datasets.offices)
    return Warehouse(spark, output_dir)["gd_office_monthly_sales"].replace(mart_df)


def gold_property_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate inventory and prices by property type and status."""
    mart_df = gold.property_inventory(Datasets(spark, data_dir).properties)
    return Warehouse(spark, output_dir)["gd_property_inventory"].replace(mart_df)


def gold_market_linked_margin(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join monthly discounts to the market indicators for the same area and property type."""
    datasets = Datasets(spark, data_dir)
    mart_df = gold.market_linked_margin(
        datasets.contracts, datasets.properties, datasets.market_index
    )
    return Warehouse(spark, output_dir)["gd_market_linked_margin"].replace(mart_df)


def gold_property_hazard_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Aggregate discounts and days on market by municipality and hazard type."""
    datasets = Datasets(spark, data_dir)
    mart_df = gold.summarize_property_hazards(
        datasets.rated_properties, datasets.contracts, as_of
    )
    return Warehouse(spark, output_dir)["gd_property_hazard_summary"].replace(mart_df)


def gold_contract_discount_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each contract's discount against contracts for the same area and property type."""
    datasets = Datasets(spark, data_dir)
    mart_df = gold.contract_discount_score(datasets.contracts, datasets.properties)
    return Warehouse(spark, output_dir)["gd_contract_discount_score"].replace(mart_df)


def gold_customer_rm_segment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Segment buyers by recency (months since last contact) and monetary value (total spend)."""
    datasets = Datasets(spark, data_dir)
    mart_df = gold.customer_rm_segment(
        datasets.customers, datasets.inquiries, datasets.contracts, as_of
    )
    return Warehouse(spark, output_dir)["gd_customer_rm_segment"].replace(mart_df)
