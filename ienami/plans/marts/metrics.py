"""Standard queries on the four metric views. Use `Datasets.metric_view(name).query(...)` for ad hoc queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.config import AS_OF
from ienami.datasets import Datasets


def metric_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales counts, prices, discounts and commission at six grains, from the finest to the grand total."""
    view = Datasets(spark, data_dir).metric_view("sales_summary")
    grains = {
        "all": list(view.definition.dimensions),
        "office_month": ["office_id", "contract_month"],
        "area_month": ["area_code", "contract_month"],
        "type": ["property_type"],
        "hazard": ["hazard_type"],
        "total": [],
    }
    measures = [
        "n_contracts",
        "total_settled_price",
        "avg_settled_price",
        "total_discount_amount",
        "avg_discount_rate",
        "total_commission",
        "avg_commission_rate",
    ]
    return view.query_grains(grains, measures)


def metric_property(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return inventory, prices and days on market at four grains."""
    view = Datasets(spark, data_dir).metric_view("property", as_of)
    return view.query_grains(
        {
            "all": list(view.definition.dimensions),
            "type": ["property_type"],
            "zoning_walk": ["zoning_name", "walk_band"],
            "total": [],
        }
    )


def metric_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts, customer shares and buyer spend at four grains."""
    view = Datasets(spark, data_dir).metric_view("customer")
    grains = {
        "all": list(view.definition.dimensions),
        "segment": ["rm_segment"],
        "age_gender": ["age_band", "gender"],
        "total": [],
    }
    return view.query_grains(
        grains, ["n_customers", "share", "avg_total_settled_price", "avg_n_contracts"]
    )


def metric_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inquiry counts per stage and conversion rates between stages at four grains."""
    view = Datasets(spark, data_dir).metric_view("funnel")
    return view.query_grains(
        {
            "all": list(view.definition.dimensions),
            "office_month": ["office_id", "inquiry_month"],
            "month": ["inquiry_month"],
            "total": [],
        }
    )


def metric_filtered_composed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered and derived sales measures by month and property type."""
    measures = [
        "n_contracts",
        "n_discounted",
        "avg_discount_when_given",
        "loan_settled_price",
        "discounted_share",
        "commission_yield",
        "type_share",
    ]
    return (
        Datasets(spark, data_dir)
        .metric_view("sales_summary")
        .query(["contract_month", "property_type"], measures)
    )


def hazard_discount_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hazard types sorted by average discount rate in descending order."""
    view = Datasets(spark, data_dir).metric_view("sales_summary")
    return view.query(["hazard_type"], ["n_contracts", "avg_discount_rate"]).orderBy(
        F.desc("avg_discount_rate")
    )
