"""Reports on discount patterns and candidates for price reductions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ienami.config import AS_OF, APARTMENT, NO_HAZARD
from ienami.datasets import Datasets
from ienami.functions.business import (
    days_on_market,
    discount_rate,
    month_start_before,
    month_index,
    month_start,
)
from ienami.models import locations
from ienami.operators.ranking import with_rank_counts

# Lowest flood rank with an expected depth of at least one metre.
DEEP_FLOOD_RANK = 2
RECENT_FLAT_MAX_AGE_YEARS = 10
ON_SALE = "売出中"
RECENT_MONTHS = 3

_MARKET_KEY = ["area_code", "property_type"]


def flood_discount_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices and discounts of properties expected to flood by at least one metre with all others."""
    is_deep_flood = F.coalesce(F.col("flood_rank") >= DEEP_FLOOD_RANK, F.lit(False))
    return (
        Datasets(spark, data_dir)
        .sales("flood_rank")
        .groupBy(is_deep_flood.alias("deep_flood"))
        .agg(
            F.count("*").alias("n_contracts"),
            F.count_distinct("property_id").alias("n_properties"),
            F.avg("settled_price").alias("avg_settled_price"),
            F.avg(discount_rate()).alias("avg_discount_rate"),
        )
    )


def hazard_discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the extra discount for each hazard type relative to hazard-free properties.

    Stratifying by municipality and property type avoids confounding the hazard effect with local price levels.
    """
    is_hazard_free = F.col("hazard_type") == NO_HAZARD
    n = F.col("n")
    return (
        Datasets(spark, data_dir)
        .sales(*_MARKET_KEY, "hazard_type")
        .dropna(subset=[*_MARKET_KEY, "discount_amount"])
        .groupBy(*_MARKET_KEY, "hazard_type")
        .agg(F.count("*").alias("n"), F.avg(discount_rate()).alias("rate"))
        .withColumn(
            "baseline",
            F.max(F.when(is_hazard_free, F.col("rate"))).over(
                Window.partitionBy(*_MARKET_KEY)
            ),
        )
        .filter(~is_hazard_free & F.col("baseline").isNotNull())
        .groupBy("hazard_type")
        .agg(
            F.sum(n).alias("n_contracts"),
            F.count("*").alias("n_strata"),
            (F.sum(n * F.col("rate")) / F.sum(n)).alias("avg_discount_rate"),
            (F.sum(n * F.col("baseline")) / F.sum(n)).alias("avg_baseline_rate"),
        )
        .withColumn(
            "extra_discount", F.col("avg_discount_rate") - F.col("avg_baseline_rate")
        )
    )


def recent_flat_discount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and rolling three-calendar-month discount rates per municipality for flats up to 10 years old."""
    is_recent_build = (
        F.col("built_year") >= F.year("contract_date") - RECENT_FLAT_MAX_AGE_YEARS
    )
    window = (
        Window.partitionBy("area_code")
        .orderBy(month_index(F.col("contract_month")))
        .rangeBetween(-2, 0)
    )
    return (
        Datasets(spark, data_dir)
        .sales(*_MARKET_KEY, "built_year")
        .filter((F.col("property_type") == APARTMENT) & is_recent_build)
        .groupBy("area_code", month_start("contract_date").alias("contract_month"))
        .agg(
            F.count("*").alias("n_contracts"),
            F.count(discount_rate()).alias("n_rates"),
            F.sum(discount_rate()).alias("sum_of_rates"),
        )
        .select(
            *("area_code", "contract_month", "n_contracts"),
            F.try_divide("sum_of_rates", "n_rates").alias("avg_discount_rate"),
            F.try_divide(
                F.sum("sum_of_rates").over(window), F.sum("n_rates").over(window)
            ).alias("rate_3_months"),
        )
    )


def stale_listings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return active listings older than 90% of their peers, with price-cut headroom and recent inquiry counts."""
    data = Datasets(spark, data_dir)
    active_listings = data.properties.filter(
        (F.col("status") == ON_SALE) & F.col("listed_at").isNotNull()
    )
    listings_with_age = active_listings.withColumn(
        "days_on_market", days_on_market(as_of)
    )
    ranked = with_rank_counts(
        listings_with_age, _MARKET_KEY, "days_on_market", ["property_id"]
    )
    stale = ranked.filter(10 * F.col("n_below") >= 9 * F.col("n_peers"))
    recent_inquiry_counts = (
        data.inquiries.filter(
            F.col("inquiry_date") >= month_start_before(as_of, RECENT_MONTHS)
        )
        .groupBy("property_id")
        .count()
    )
    price_premium = F.col("listing_price") - F.col("assessment_price")
    return (
        locations.with_hazard_ratings(stale, data.ratings)
        .join(recent_inquiry_counts, "property_id", "left")
        .select(
            *("property_id", "n_peers", "days_on_market", "hazard_type"),
            F.when(price_premium < 0, 0).otherwise(price_premium).alias("cut_room"),
            F.coalesce("count", F.lit(0)).alias("n_recent_inquiries"),
        )
    )
