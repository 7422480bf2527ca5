"""Strict parsing of raw strings into numbers and dates. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ienami.functions.text import extract_first_match

# The calendar year before the first year of each Japanese era.
ERA_OFFSETS = {"平成": 1988, "令和": 2018}

_ERA_QUARTER_PATTERN = (
    rf"\A({'|'.join(ERA_OFFSETS)})([0-9]{{1,2}}|元)年第([1-4])四半期\z"
)


def parse_unsigned_integer(text: Column) -> Column:
    """Parse 1 to 12 ASCII digits as a bigint. Values with signs, separators or full-width digits become null."""
    return F.when(text.rlike(r"\A[0-9]{1,12}\z"), text.try_cast("bigint"))


def integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign and surrounding whitespace as `data_type`; null on overflow."""
    return F.when(text.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), text.try_cast(data_type))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_era_quarter_start(period: Column) -> Column:
    """Parse a Japanese era quarter such as 令和6年第1四半期 into its start date. 元 denotes an era's first year."""
    era, year, quarter = (
        extract_first_match(period, _ERA_QUARTER_PATTERN, group) for group in (1, 2, 3)
    )
    offset = F.coalesce(
        *(F.when(era == name, era_offset) for name, era_offset in ERA_OFFSETS.items())
    )
    year_of_era = F.when(year == "元", 1).otherwise(year.try_cast("int"))
    return F.make_date(offset + year_of_era, quarter.cast("int") * 3 - 2, F.lit(1))
