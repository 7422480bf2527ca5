"""Listing recommendations for customers with open inquiries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ienami.datasets import Datasets
from ienami.operators.joins import skew_aware_join
from ienami.operators.ranking import top_n_per_group
from ienami.session import run_concurrently
from ienami.sources.folders import materialize

OPEN = "オープン"
ON_SALE = "売出中"

_MARKET_KEY = ["area_code", "property_type"]


def propose_listings(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Recommend the highest-priced unseen listings matching area, type and budget to customers with open inquiries.

    To avoid joining each customer to all candidates, listings are ranked once per market by descending price and
    each budget is mapped to its first affordable rank. Starting at that rank, a customer needs only `top`
    candidates plus one for each property they have already inquired about.
    """
    data = Datasets(spark, data_dir)
    listings = data.rated_properties.filter(F.col("status") == ON_SALE).dropna(
        subset=[*_MARKET_KEY, "listing_price"]
    )
    is_open = F.bool_or(F.col("status") == OPEN).alias("open")
    interactions = data.inquiries.groupBy("customer_id", "property_id").agg(is_open)
    preferences = data.customers.select(
        "customer_id", F.col("residence_area").alias("area_code")
    ).join(
        data.enriched_customers.selectExpr(
            "customer_id", "desired_type AS property_type", "budget_max AS price"
        ),
        "customer_id",
    )
    listings, interactions, preferences = run_concurrently(
        spark,
        {
            "homes": lambda: materialize(
                listings.select(
                    *_MARKET_KEY,
                    "property_id",
                    "listing_price",
                    "hazard_type",
                    "flood_depth_class"
                )
            ).withColumn("price", F.col("listing_price")),
            "contacts": lambda: materialize(interactions),
            "wishes": lambda: materialize(preferences.dropna()),
        },
    ).values()

    # The window runs over each market's distinct prices and budgets rather than individual listings and customers.
    price_key = [*_MARKET_KEY, "price"]
    n_higher_priced = F.sum("n_homes").over(
        Window.partitionBy(*_MARKET_KEY).orderBy(F.desc("price"))
    ) - F.col("n_homes")
    price_levels = materialize(
        listings.select(*price_key, F.lit(1).alias("n_homes"))
        .union(preferences.select(*price_key, F.lit(0)))
        .groupBy(*price_key)
        .agg(F.sum("n_homes").alias("n_homes"))
        .select(*price_key, n_higher_priced.alias("n_dearer"))
    )
    rank_within_price = F.row_number().over(
        Window.partitionBy(*price_key).orderBy("property_id")
    )
    ranked_listings = listings.join(price_levels, price_key).withColumn(
        "number", F.col("n_dearer") + rank_within_price
    )

    activity = interactions.groupBy("customer_id").agg(
        F.bool_or("open").alias("open"), F.count("property_id").alias("seen")
    )
    candidate_ranks = F.sequence(
        F.col("n_dearer") + 1, F.col("n_dearer") + F.col("seen") + top
    )
    prospects = skew_aware_join(
        preferences.join(activity.filter("open"), "customer_id"),
        price_levels,
        price_key,
        spread_by=["customer_id"],
    )
    candidates = skew_aware_join(
        prospects.select(
            "customer_id", *_MARKET_KEY, F.explode(candidate_ranks).alias("number")
        ),
        ranked_listings,
        [*_MARKET_KEY, "number"],
        spread_by=["customer_id"],
    )
    unseen_candidates = candidates.join(
        interactions, ["customer_id", "property_id"], "left_anti"
    )
    return top_n_per_group(
        unseen_candidates, ["customer_id"], ["number"], top, "proposal_rank"
    ).select(
        "customer_id",
        "proposal_rank",
        "property_id",
        "listing_price",
        "hazard_type",
        "flood_depth_class",
    )
