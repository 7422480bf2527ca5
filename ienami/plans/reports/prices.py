"""Reports on price drivers: walking time to a station, building age and land value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ienami.datasets import Datasets
from ienami.functions.business import is_finite_positive
from ienami.functions.hexgrid import CELL_COLUMNS, FINE, with_cell
from ienami.models import locations, market, pricing
from ienami.operators.ranking import top_n_overall
from ienami.session import run_concurrently
from ienami.sources.folders import materialize
from ienami.sources.warehouse import Warehouse

NEAR_MINUTES = 5
FAR_MINUTES = 15
GAP_BINS_PER_UNIT = 4
LAST_GAP_BIN = 20

# A rank error of 0.1% for percentiles, and a standard error below 1% for distinct counts.
_PERCENTILE_ACCURACY = 1000
_SKETCH_BITS = 14


def land_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly land price index per municipality from both official series (first year = 100)."""
    return market.land_price_index(Datasets(spark, data_dir).land_prices)


def near_station_cell_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average settled prices per fine cell for properties advertised as within a five-minute walk of a station."""
    data = Datasets(spark, data_dir)
    sales = data.contracts.groupBy("property_id").agg(
        F.count("*").alias("n"), F.sum("settled_price").alias("turnover")
    )
    return (
        with_cell(data.properties.filter(F.col("walk_minutes") <= NEAR_MINUTES), FINE)
        .join(sales, "property_id")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("n").alias("n_contracts"),
            F.count("*").alias("n_properties"),
            (F.sum("turnover") / F.sum("n")).alias("avg_settled_price"),
        )
    )


def approx_area_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles and buyer counts per municipality and type with mergeable sketches to avoid a sort."""
    n_buyers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", _SKETCH_BITS))
    quantile_levels = {"p10_price": 0.1, "median_price": 0.5, "p90_price": 0.9}
    percentiles = F.percentile_approx(
        "settled_price", list(quantile_levels.values()), _PERCENTILE_ACCURACY
    )
    return (
        Datasets(spark, data_dir)
        .sales("area_code", "property_type")
        .groupBy("area_code", "property_type")
        .agg(
            F.count("*").alias("n_contracts"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantile_levels)),
            n_buyers.alias("n_buyers"),
        )
    )


def walk_price_gap_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare settled prices within a five-minute walk of a station with those beyond fifteen, per municipality."""
    is_near = F.col("walk_minutes") <= NEAR_MINUTES
    is_far = F.col("walk_minutes") > FAR_MINUTES
    return (
        Datasets(spark, data_dir)
        .sales("area_code", "walk_minutes")
        .filter(is_near | is_far)
        .groupBy("area_code")
        .agg(
            F.count_if(is_near).alias("n_near"),
            F.count_if(is_far).alias("n_far"),
            F.avg(F.when(is_near, F.col("settled_price"))).alias("avg_near_price"),
            F.avg(F.when(is_far, F.col("settled_price"))).alias("avg_far_price"),
        )
        .withColumn("price_gap", F.col("avg_near_price") - F.col("avg_far_price"))
    )


def walk_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of settled price to walking time per property type using log-log regression."""
    x = F.log("walk_minutes")
    y = F.log("settled_price")
    has_walk_variance, has_price_variance = (
        F.min(name) < F.max(name) for name in ("walk_minutes", "settled_price")
    )
    slope = F.when(has_walk_variance, F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    return (
        Datasets(spark, data_dir)
        .sales("property_type", "walk_minutes")
        .filter(F.col("walk_minutes") > 0)
        .groupBy("property_type")
        .agg(
            F.count("*").alias("n_contracts"),
            slope.alias("elasticity"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            F.when(
                has_price_variance,
                F.try_divide(slope * F.covar_pop(x, y), F.var_pop(y)),
            ).alias("r_squared"),
        )
    )


def age_price_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building age, settled price and flood zone flag for each sale."""
    return (
        Datasets(spark, data_dir)
        .sales("property_type", "built_year", "flood_depth_class")
        .select(
            "contract_id",
            "property_type",
            (F.year("contract_date") - F.col("built_year")).alias("building_age"),
            "settled_price",
            F.col("flood_depth_class").isNotNull().alias("in_flood_zone"),
        )
    )


def _compute_published_price_gaps(data: Datasets) -> DataFrame:
    """Join assessed properties to the nearest published land price point and compute `gap_ratio` against its price."""
    assessed = data.properties.filter(
        is_finite_positive("assessment_price") & is_finite_positive("floor_area")
    )
    published_prices = data.land_prices.filter(F.col("survey") == "L01")
    nearest = locations.nearest_land_prices(
        assessed, published_prices, 1, "area_code", "assessment_price", "floor_area"
    )
    return nearest.withColumn(
        "gap_ratio", locations.assessment_to_land_price_ratio("price_per_m2")
    )


def top_land_price_gaps(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the properties whose assessment deviates most from the nearest published land price."""
    gaps = _compute_published_price_gaps(Datasets(spark, data_dir))
    top_gaps = top_n_overall(
        gaps, [F.abs(F.col("gap_ratio") - 1).desc(), "property_id"], top, "gap_rank"
    )
    return top_gaps.select(
        "property_id", "gap_rank", "landprice_id", "price_per_m2", "gap_ratio"
    )


def land_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the ratio of assessment to published land price per municipality, with bin width 0.25."""
    bin_number = F.floor(
        F.least(F.col("gap_ratio") * GAP_BINS_PER_UNIT, F.lit(LAST_GAP_BIN))
    ).cast("int")
    return (
        _compute_published_price_gaps(Datasets(spark, data_dir))
        .groupBy("area_code", bin_number.alias("bin"))
        .agg(F.count("*").alias("n_properties"))
        .withColumn(
            "share",
            F.col("n_properties")
            / F.sum("n_properties").over(Window.partitionBy("area_code")),
        )
    )


def listing_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict listing prices from property and location features; also store holdout metrics and feature importance."""
    data = Datasets(spark, data_dir)
    properties = data.properties
    feature_tables = run_concurrently(
        spark,
        {
            "rated_properties": lambda: data.rated_properties,
            "stations": lambda: locations.nearest_stations(properties, data.stations),
            "land": lambda: locations.estimate_land_prices(
                properties, data.land_prices
            ),
        },
    )
    examples = materialize(pricing.build_examples(**feature_tables))
    model = pricing.PriceModel(examples)
    predictions = model.predict(examples).select(
        "property_id", "held_out", "listing_price", "predicted_price"
    )
    tables = {
        "price_model_predictions": predictions,
        "price_model_fit": pricing.evaluate_holdout_fit(predictions),
        "price_model_influence": model.influence(),
    }
    return Warehouse(spark, output_dir).replace_all(tables)["price_model_predictions"]
