"""Market indices built from public data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ienami.config import APARTMENT, HOUSE, PREFECTURE_NAMES
from ienami.models.maps import normalize_address
from ienami.operators.joins import skew_aware_join

# Maps public trade types to the brokerage's property types.
TRADE_TYPES = {"中古マンション等": APARTMENT, "宅地(土地と建物)": HOUSE}

# Matches the block number (丁目) suffix of a town name.
_BLOCK_NUMBER = r"[0-9一二三四五六七八九十]+丁目\z"
_NATIONAL_INDICATORS = ["fixed_rate", "variable_rate", "construction_index"]


def _rebase_index(
    value_column: str, series_keys: list[str], period_column: str
) -> Column:
    """Rebase each series to 100 in its first period. The window runs over one row per period, not per observation."""
    return (
        100
        * F.col(value_column)
        / F.first(value_column).over(
            Window.partitionBy(*series_keys).orderBy(period_column)
        )
    )


def _map_values(column: str, mapping: dict[str, str]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column) == source, target) for source, target in mapping.items())
    )


def _filter_valid_home_trades(trades: DataFrame) -> DataFrame:
    homes = trades.withColumn("property_type", _map_values("trade_type", TRADE_TYPES))
    return homes.filter("property_type IS NOT NULL AND trade_price > 0 AND area_m2 > 0")


def land_price_index(land_prices: DataFrame) -> DataFrame:
    """Compute the average official land price and its index per municipality and year."""
    return (
        land_prices.filter(F.col("area_code").isNotNull())
        .groupBy("area_code", "survey_year")
        .agg(
            F.count_if(F.col("survey") == "L01").alias("n_l01"),
            F.count_if(F.col("survey") == "L02").alias("n_l02"),
            F.avg("price_per_m2").alias("avg_price_per_m2"),
        )
        .withColumn(
            "land_index",
            _rebase_index("avg_price_per_m2", ["area_code"], "survey_year"),
        )
    )


def market_index(
    trades: DataFrame, land_prices: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Combine quarterly price per square metre, land prices and national rates by month, municipality and type."""
    series_keys = ["area_code", "property_type"]
    monthly_prices = (
        _filter_valid_home_trades(trades)
        .dropna(subset=[*series_keys, "quarter_start"])
        .groupBy(*series_keys, "quarter_start")
        .agg(
            F.count("*").alias("n_trades"),
            F.avg(F.col("trade_price") / F.col("area_m2")).alias("unit_price"),
        )
        .withColumn(
            "price_index", _rebase_index("unit_price", series_keys, "quarter_start")
        )
        .withColumn(
            "index_month",
            F.explode(F.array(*(F.add_months("quarter_start", n) for n in range(3)))),
        )
        .withColumn("survey_year", F.year("index_month"))
    )
    national_indicators = indicators.groupBy("index_month").agg(
        *(F.max(name).alias(name) for name in _NATIONAL_INDICATORS)
    )
    return (
        monthly_prices.join(
            land_price_index(land_prices), ["area_code", "survey_year"], "left"
        )
        .join(national_indicators, "index_month", "left")
        .select(
            "index_month",
            *series_keys,
            "n_trades",
            "unit_price",
            "price_index",
            "land_index",
            *_NATIONAL_INDICATORS,
        )
    )


def seeded_properties(trades: DataFrame, towns: DataFrame) -> DataFrame:
    """Build a property record for each home trade in the target prefectures, geocoded to its town.

    Trades have no block number, so towns are also matched without that suffix. Ties go to the smallest `place_id`.
    """
    address = F.concat(
        _map_values("pref_code", PREFECTURE_NAMES), "municipality", "district"
    )
    homes = (
        _filter_valid_home_trades(trades)
        .filter(F.col("pref_code").isin(*PREFECTURE_NAMES))
        .withColumn("address", address)
    )

    # A town name may itself end in numerals, so try each numeral as the start of the block number.
    suffix_length = F.length(F.regexp_extract("town_key", _BLOCK_NUMBER, 0))
    trim_lengths = F.filter(
        F.sequence(F.lit(0), suffix_length),
        lambda length: (length == 0) | (length > len("丁目")),
    )
    town_lookup = (
        towns.withColumn("cut", F.explode(trim_lengths))
        .groupBy(F.left("town_key", F.length("town_key") - F.col("cut")).alias("key"))
        .agg(F.min(F.struct("place_id", "lat", "lng")).alias("town"))
    )
    with_join_key = homes.withColumn("key", normalize_address(F.col("address")))
    return skew_aware_join(
        with_join_key, town_lookup, ["key"], "left", spread_by=["file_path", "trade_no"]
    ).select(
        *(
            "file_path",
            "trade_no",
            "property_type",
            "area_code",
            "address",
            "area_m2",
            "built_year",
        ),
        F.col("trade_price").alias("listing_price"),
        "town.*",
    )
