"""Jobs that fully refresh one dashboard view each. The workflow maintains the same views incrementally."""

from pyspark.sql import DataFrame, SparkSession

from ienami.datasets import Datasets
from ienami.functions.hexgrid import MEDIUM, with_cell
from ienami.models import dashboards
from ienami.sources.warehouse import Warehouse


def mv_dashboard_kpi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate contract counts, prices and commission rates by month and office."""
    view_df = dashboards.KPI.compute(Datasets(spark, data_dir).contracts)
    return Warehouse(spark, output_dir)["mv_dashboard_kpi_full"].replace(view_df)


def mv_price_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute average settled prices by hex cell, month and property type, with cell centres for plotting."""
    sales_df = with_cell(
        Datasets(spark, data_dir).sales("property_type", "lat", "lng"), MEDIUM
    )
    view_df = dashboards.build_heatmap_points(
        dashboards.PRICE_HEATMAP.compute(sales_df)
    )
    return Warehouse(spark, output_dir)["mv_price_heatmap_full"].replace(view_df)


def mv_hazard_discount(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate discounts by month, hazard type and municipality."""
    view_df = dashboards.HAZARD_DISCOUNT.compute(
        Datasets(spark, data_dir).sales("hazard_type", "area_code")
    )
    return Warehouse(spark, output_dir)["mv_hazard_discount_full"].replace(view_df)


def mv_sales_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count inquiries by month, office and stage, with links between stages for funnel and flow charts."""
    view_df = dashboards.build_funnel_links(
        dashboards.FUNNEL.compute(Datasets(spark, data_dir).inquiries)
    )
    return Warehouse(spark, output_dir)["mv_sales_funnel_full"].replace(view_df)
