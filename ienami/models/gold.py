"""Gold data marts. Rates are averages of per-contract ratios, never ratios of sums."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.config import AS_OF
from ienami.functions.business import (
    days_on_market,
    discount_rate,
    month_index,
    month_start,
)
from ienami.operators.joins import skew_aware_join
from ienami.operators.summaries import Measure, Summary

ACTIVE_MONTHS = 3
COOLING_MONTHS = 12
HIGH_SPEND_YEN = 100_000_000

OFFICE_SALES = Summary(
    dimensions={
        "office_id": "office_id",
        "sales_month": "trunc(contract_date, 'month')",
    },
    measures={
        "n_contracts": Measure("count", "contract_id"),
        "total_settled_price": Measure("sum", "settled_price"),
        "total_commission": Measure("sum", "commission"),
    },
)

_MARKET_KEY = ["area_code", "property_type"]


def with_property_columns(
    contracts: DataFrame, properties: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join property columns onto contracts, handling skew from frequently sold properties."""
    lookup = properties.select("property_id", *columns)
    return skew_aware_join(
        contracts, lookup, ["property_id"], how, spread_by=["contract_id"]
    )


def office_monthly_sales(contracts: DataFrame, offices: DataFrame) -> DataFrame:
    """Aggregate contract count, sales and commission per office and month. Unknown offices get a null name."""
    totals = OFFICE_SALES.compute(contracts.filter(F.col("office_id").isNotNull()))
    with_office_names = totals.join(
        offices.select("office_id", "office_name"), "office_id", "left"
    )
    return with_office_names.select(
        *OFFICE_SALES.key, "office_name", *OFFICE_SALES.measures
    )


def property_inventory(properties: DataFrame) -> DataFrame:
    """Aggregate inventory per property type and status, dropping rows where either key column is null."""
    return (
        properties.dropna(subset=["property_type", "status"])
        .groupBy("property_type", "status")
        .agg(
            F.count("*").alias("n_properties"),
            F.sum("listing_price").alias("total_listing_price"),
            F.avg("listing_price").alias("avg_listing_price"),
            F.avg("assessment_price").alias("avg_assessment_price"),
        )
    )


def market_linked_margin(
    contracts: DataFrame, properties: DataFrame, market_index: DataFrame
) -> DataFrame:
    """Aggregate monthly discounts and join the market indicators for the same area and property type."""
    indicators = market_index.withColumnRenamed("index_month", "report_month").drop(
        "variable_rate"
    )
    return (
        with_property_columns(
            contracts, properties.dropna(subset=_MARKET_KEY), *_MARKET_KEY
        )
        .groupBy(month_start("contract_date").alias("report_month"), *_MARKET_KEY)
        .agg(
            F.count("*").alias("n_contracts"),
            F.avg("settled_price").alias("avg_settled_price"),
            F.sum("discount_amount").alias("total_discount_amount"),
            F.avg(discount_rate()).alias("avg_discount_rate"),
        )
        .join(indicators, ["report_month", *_MARKET_KEY], "left")
    )


def summarize_property_hazards(
    rated_properties: DataFrame, contracts: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate days on market and discounts per municipality and hazard type.

    Contracts are pre-aggregated by property, so a property with several sales counts once in average days on market.
    """
    sales = contracts.groupBy("property_id").agg(
        F.count("*").alias("n_contracts"),
        F.count(discount_rate()).alias("n_rates"),
        F.sum(discount_rate()).alias("sum_of_rates"),
    )
    return (
        rated_properties.filter(F.col("area_code").isNotNull())
        .join(sales, "property_id", "left")
        .groupBy("area_code", "hazard_type")
        .agg(
            F.count("*").alias("n_properties"),
            F.avg(days_on_market(as_of)).alias("avg_days_on_market"),
            F.coalesce(F.sum("n_contracts"), F.lit(0)).alias("n_contracts"),
            F.try_divide(F.sum("sum_of_rates"), F.sum("n_rates")).alias(
                "avg_discount_rate"
            ),
        )
    )


def contract_discount_score(contracts: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute the z-score of each contract's discount rate within its area and property type."""
    contract_discounts = with_property_columns(
        contracts, properties, *_MARKET_KEY, how="left"
    ).withColumn("discount_rate", discount_rate())
    peer_stats = (
        contract_discounts.dropna(subset=[*_MARKET_KEY, "discount_rate"])
        .groupBy(*_MARKET_KEY)
        .agg(
            F.count("*").alias("n_peers"),
            F.avg("discount_rate").alias("peer_avg_rate"),
            F.stddev_pop("discount_rate").alias("peer_spread"),
        )
    )
    deviation = F.col("discount_rate") - F.col("peer_avg_rate")
    stddev = F.col("peer_spread")
    return skew_aware_join(
        contract_discounts, peer_stats, _MARKET_KEY, "left", spread_by=["contract_id"]
    ).select(
        *("contract_id", "office_id", "property_id", "customer_id", "discount_rate"),
        F.coalesce("n_peers", F.lit(0)).alias("n_peers"),
        "peer_avg_rate",
        F.when(stddev > 0, F.try_divide(deviation, stddev))
        .when(deviation.isNotNull(), 0.0)
        .alias("discount_score"),
    )


def aggregate_customer_activity(
    customers: DataFrame, inquiries: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Add inquiry and contract totals and latest dates to every customer, null where there is no activity."""
    inquiry_stats = inquiries.groupBy("customer_id").agg(
        F.count("*").alias("n_inquiries"),
        F.max("inquiry_date").alias("last_inquiry_date"),
    )
    contract_stats = contracts.groupBy("customer_id").agg(
        F.count("*").alias("n_contracts"),
        F.sum("settled_price").alias("total_settled_price"),
        F.sum("commission").alias("total_commission"),
        F.max("contract_date").alias("last_contract_date"),
    )
    return customers.join(contract_stats, "customer_id", "left").join(
        inquiry_stats, "customer_id", "left"
    )


def customer_rm_segment(
    customers: DataFrame,
    inquiries: DataFrame,
    contracts: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Segment customers with at least one contract by recency of last contact and monetary value (total spend)."""
    months = F.col("months_since_contact")
    recency_tier = (
        F.when(months <= ACTIVE_MONTHS, "active")
        .when(months <= COOLING_MONTHS, "cooling")
        .otherwise("dormant")
    )
    monetary_tier = F.when(
        F.col("total_settled_price") >= HIGH_SPEND_YEN, "high"
    ).otherwise("low")
    return (
        aggregate_customer_activity(customers, inquiries, contracts)
        .filter(F.col("n_contracts").isNotNull())
        .select(
            *("customer_id", "n_contracts", "total_settled_price"),
            F.greatest("last_inquiry_date", "last_contract_date").alias(
                "last_contact_date"
            ),
        )
        .withColumn(
            "months_since_contact",
            month_index(F.lit(as_of)) - month_index(F.col("last_contact_date")),
        )
        .withColumn("rm_segment", F.concat_ws("_", recency_tier, monetary_tier))
    )
