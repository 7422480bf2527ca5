"""Public trade prices: one JSON file per year, quarter and prefecture, with all values stored as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.functions.parsing import parse_era_quarter_start, parse_unsigned_integer
from ienami.functions.text import extract_first_match, nfkc
from ienami.sources import fetched, json_arrays

_FILE_NAME_PATTERN = r"([0-9]{4})_Q([0-9])_([0-9]{2})\.json(?:\.gz)?"
_TRADE_SCHEMA = """
    Type string, Period string, TradePrice string, MunicipalityCode string, Municipality string, Area string,
    DistrictName string, BuildingYear string"""


def decode(files_df: DataFrame) -> DataFrame:
    """Read the records of every trade file."""
    return json_arrays.decode(
        fetched.filter_files_by_name(files_df, "trades", _FILE_NAME_PATTERN), "data"
    )


def trades(decoded: DataFrame) -> DataFrame:
    """Return one typed row per trade. Unparseable numbers and unknown Japanese eras become null."""
    trade = F.col("trade")
    return (
        fetched.explode_records(decoded)
        .withColumn(
            "trade", F.from_json("record", _TRADE_SCHEMA, {"mode": "PERMISSIVE"})
        )
        .withColumn("period", nfkc(trade["Period"]))
        .select(
            "file_path",
            F.col("place").alias("trade_no"),
            fetched.extract_name_group(_FILE_NAME_PATTERN, 1)
            .cast("int")
            .alias("file_year"),
            fetched.extract_name_group(_FILE_NAME_PATTERN, 2)
            .cast("int")
            .alias("file_quarter"),
            fetched.extract_name_group(_FILE_NAME_PATTERN, 3).alias("pref_code"),
            trade["Type"].alias("trade_type"),
            trade["MunicipalityCode"].alias("area_code"),
            trade["Municipality"].alias("municipality"),
            parse_unsigned_integer(trade["TradePrice"]).alias("trade_price"),
            parse_unsigned_integer(trade["Area"]).alias("area_m2"),
            parse_era_quarter_start(F.col("period")).alias("quarter_start"),
            trade["DistrictName"].alias("district"),
            extract_first_match(trade["BuildingYear"], r"\A([0-9]{4})年\z")
            .cast("int")
            .alias("built_year"),
        )
    )
