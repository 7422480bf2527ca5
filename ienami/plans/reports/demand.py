"""Reports on customer segments and the relationship between sales and local population."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.config import AS_OF, CURRENT_YEAR
from ienami.datasets import Datasets
from ienami.functions.business import month_start_before
from ienami.functions.hexgrid import CELL_COLUMNS, MEDIUM, explode_grid_disk, with_cell
from ienami.models import gold, maps, metrics
from ienami.operators.frames import union_all
from ienami.operators.ranking import top_n_per_group

TRADE_AREA_RINGS = 2
HORIZON_YEAR = 2050
DORMANT_AFTER_MONTHS = 12


def top_types_by_customer_group(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the best-selling property types per age band and life stage, such as families in their thirties."""
    data = Datasets(spark, data_dir)
    age_band = F.expr(
        metrics.definition("customer", data.warehouse).dimensions["age_band"]
    )
    contract_counts = (
        data.sales("property_type")
        .dropna(subset=["property_type"])
        .groupBy("customer_id", "property_type")
        .count()
        .join(data.customers, "customer_id")
        .groupBy(age_band.alias("age_band"), "life_stage", "property_type")
        .agg(F.sum("count").alias("n_contracts"))
    )
    ranked = top_n_per_group(
        contract_counts,
        ["age_band", "life_stage"],
        [F.desc("n_contracts"), "property_type"],
        top,
        "type_rank",
    )
    return ranked.select(
        "age_band", "life_stage", "type_rank", "property_type", "n_contracts"
    )


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute lifetime commission per customer, flagging repeat buyers and customers inactive for over a year."""
    data = Datasets(spark, data_dir)
    last_contact = F.greatest(
        "first_contact_date", "last_inquiry_date", "last_contract_date"
    )
    return (
        gold.aggregate_customer_activity(data.customers, data.inquiries, data.contracts)
        .fillna(0, subset=["n_inquiries", "n_contracts", "total_commission"])
        .select(
            *("customer_id", "n_inquiries", "n_contracts"),
            F.col("total_commission").alias("lifetime_commission"),
            (F.col("n_contracts") >= 2).alias("repeat_buyer"),
            last_contact.alias("last_contact_date"),
            F.coalesce(
                last_contact < month_start_before(as_of, DORMANT_AFTER_MONTHS),
                F.lit(True),
            ).alias("dormant"),
        )
    )


def _count_contracts_per_property_cell(data: Datasets) -> DataFrame:
    """Count the last full year's contracts in each medium-resolution cell that contains a property."""
    contract_counts = (
        data.contracts.filter(F.year("contract_date") == CURRENT_YEAR)
        .groupBy("property_id")
        .count()
    )
    return (
        with_cell(data.properties, MEDIUM)
        .join(contract_counts, "property_id", "left")
        .groupBy(*CELL_COLUMNS)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_contracts"))
    )


def trade_area_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and 2050 population with last year's contracts in the 19-cell area around each property cell."""
    data = Datasets(spark, data_dir)
    forecast_year = F.col("forecast_year")
    years = (CURRENT_YEAR, HORIZON_YEAR)
    population_cols = {
        f"population_{year}": F.when(forecast_year == year, F.col("population"))
        for year in years
    }
    cell_population = (
        maps.assign_mesh_to_cells(data.mesh_cells, MEDIUM)
        .filter(forecast_year.isin(*years))
        .groupBy(*CELL_COLUMNS)
        .agg(
            *(
                F.sum(population).alias(name)
                for name, population in population_cols.items()
            )
        )
    )
    is_centre = F.bool_or((F.col("ring") == 0) & F.col("n_contracts").isNotNull())
    return (
        explode_grid_disk(
            union_all([_count_contracts_per_property_cell(data), cell_population]),
            TRADE_AREA_RINGS,
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            is_centre.alias("is_centre"),
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("n_contracts", *population_cols)
            ),
        )
        .filter("is_centre")
        .drop("is_centre")
        .withColumn(
            "contracts_per_10000",
            F.try_divide(10_000.0 * F.col("n_contracts"), f"population_{CURRENT_YEAR}"),
        )
    )


def population_contract_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each forecast year's population with last year's contracts across cells that contain properties."""
    data = Datasets(spark, data_dir)
    is_observed = F.col("population").isNotNull() & F.col("n_contracts").isNotNull()
    x, y = (F.when(is_observed, F.col(name)) for name in ("population", "n_contracts"))

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        data.mesh_cells.groupBy(*CELL_COLUMNS, "forecast_year")
        .agg(F.sum("population").alias("population"))
        .join(_count_contracts_per_property_cell(data), CELL_COLUMNS, "left")
        .groupBy("forecast_year")
        .agg(
            F.count(x).alias("n_cells"),
            F.coalesce(F.sum(y), F.lit(0)).alias("n_contracts"),
            F.when(has_variance(x) & has_variance(y), pearson).alias("correlation"),
        )
    )
