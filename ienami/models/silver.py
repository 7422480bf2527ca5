"""Validation, type casting and deduplication for the silver business tables."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.config import FUNNEL_STAGES
from ienami.functions.parsing import parse_iso_date, parse_unsigned_integer
from ienami.functions.sphere import has_valid_coordinates
from ienami.operators.quality import Rules, filter_valid_rows
from ienami.operators.ranking import latest_per_key
from ienami.sources.raw import CONTRACTS, INQUIRIES, OFFICES, PROPERTIES, Feed

EARLIEST_BUILT_YEAR = 1950


def _get_column_conversions(feed: Feed) -> dict[str, Column]:
    """Return conversion expressions for the columns that differ between the raw feed and silver."""
    if feed == OFFICES:
        return {
            axis: F.when(has_valid_coordinates(), F.col(axis))
            for axis in ("lat", "lng")
        }
    if feed == PROPERTIES:
        return {
            name: parse_unsigned_integer(F.trim(name))
            for name in ("built_year", "listing_price")
        }
    if feed == INQUIRIES:
        return {"inquiry_date": parse_iso_date(F.trim("inquiry_date"))}
    if feed == CONTRACTS:
        return {
            "contract_date": parse_iso_date(F.trim("contract_date")),
            "settled_price": parse_unsigned_integer(F.trim("settled_price")),
        }
    return {}


def get_validation_rules(feed: Feed) -> Rules:
    """Return the rules that the feed's raw rows must pass to be loaded into silver."""
    conversions = _get_column_conversions(feed)
    rules = {
        "id_present": reduce(and_, (F.col(column).isNotNull() for column in feed.key))
    }
    if feed == PROPERTIES:
        rules["built_year_ok"] = conversions["built_year"] >= EARLIEST_BUILT_YEAR
        rules["position_ok"] = has_valid_coordinates()
        rules["price_ok"] = conversions["listing_price"] > 0
    elif feed == INQUIRIES:
        rules["date_ok"] = conversions["inquiry_date"].isNotNull()
        rules["stage_ok"] = F.col("funnel_stage").isin(*FUNNEL_STAGES)
    elif feed == CONTRACTS:
        rules["date_ok"] = conversions["contract_date"].isNotNull()
        rules["price_ok"] = conversions["settled_price"] > 0
        rules["within_listing"] = rules["price_ok"] & (
            conversions["settled_price"] <= F.col("listing_price")
        )
    return rules


def cast_columns(feed: Feed, valid_df: DataFrame) -> DataFrame:
    """Cast raw strings to numbers and dates, and set invalid office coordinates to null."""
    return valid_df.withColumns(_get_column_conversions(feed))


def get_latest_valid_records(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each record. This is the batch equivalent of the incremental load.

    Invalid rows are dropped before deduplication, so an invalid update does not replace the previous version.
    """
    valid_df = cast_columns(feed, filter_valid_rows(raw_df, get_validation_rules(feed)))
    return latest_per_key(valid_df, feed.key, feed.version).drop(*feed.version)
