"""Raw table and business feed definitions. Schemas are declared, never inferred."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ienami.sources.fetched import read_folder
from ienami.sources.folders import Folder

_RINGS_TYPE = "array<array<struct<lng: double, lat: double>>>"

SCHEMAS = {
    "raw_offices": """
        office_id bigint, office_name string, business_type string, prefecture string, municipality string,
        lat double, lng double, updated_at timestamp_ntz""",
    "raw_properties": """
        property_id bigint, office_id bigint, property_type string, prefecture string, municipality string,
        area_code string, address string, lat double, lng double, built_year string, floor_area double,
        land_area double, layout string, nearest_station string, walk_minutes int, energy_grade int,
        insulation_grade int, seismic_grade int, listing_price string, assessment_price bigint, listed_at date,
        status string, updated_at timestamp_ntz""",
    "raw_customers": """
        customer_id bigint, customer_name string, age int, gender string, phone string, residence_area string,
        registered_office_id bigint, first_contact_date date, income_range string, family_type string,
        life_stage string, desired_type string, budget_max bigint, updated_at timestamp_ntz""",
    "raw_market_index": """
        index_month date, area_code string, property_type string, price_index double, land_index double,
        fixed_rate double, variable_rate double, construction_index double, updated_at timestamp_ntz""",
    "raw_inquiries": """
        inquiry_id bigint, customer_id bigint, office_id bigint, property_id bigint, inquiry_date string,
        visit_kind string, funnel_stage string, status string, memo string, topic_label string,
        updated_at timestamp_ntz, drop_date date""",
    "raw_contracts": """
        contract_id bigint, inquiry_id bigint, customer_id bigint, office_id bigint, property_id bigint,
        contract_date string, settled_price string, listing_price bigint, discount_amount bigint,
        commission bigint, payment_method string, updated_at timestamp_ntz, drop_date date""",
    "zone_polygons": f"""
        polygon_id bigint, layer string, pref_code string, class_code int, class_name string, scenario string,
        rings {_RINGS_TYPE}""",
    "area_polygons": f"""
        shape_id bigint, layer string, pref_code string, area_code string, municipality string, mesh_code string,
        forecasts array<struct<forecast_year: int, population: int>>, rings {_RINGS_TYPE}""",
    "land_prices": """
        landprice_id bigint, survey_year int, survey string, area_code string, land_use string,
        price_per_m2 bigint, lat double, lng double""",
    "map_places": """
        place_id bigint, kind string, pref_code string, prefecture string, municipality string, place_name string,
        line_name string, rail_company string, lat double, lng double""",
    "source_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "doc_texts": "file_path string, property_id bigint, updated_at timestamp_ntz, page_texts array<string>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pdf_files": "file_path string, property_id bigint, modified_at timestamp_ntz, file_bytes binary",
}
SCHEMAS["raw_property_changes"] = SCHEMAS["raw_properties"]


def read_raw(spark: SparkSession, data_dir: str | os.PathLike, table: str) -> DataFrame:
    """Read the Parquet file or folder `<data_dir>/<table>.parquet`.

    If the `source_files` table is missing, fall back to the files under `<data_dir>/files`, as in a staged volume.
    """
    folder = Folder(spark, data_dir)
    if table == "source_files" and f"{table}.parquet" not in folder.names():
        return read_folder(spark, (folder / "files").path)
    return spark.read.schema(SCHEMAS[table]).parquet((folder / f"{table}.parquet").path)


@dataclass(frozen=True)
class Feed:
    """A versioned export from the brokerage's source system: either master data or daily transaction batches."""

    name: str
    key: tuple[str, ...]
    daily: bool = False
    bulky: tuple[str, ...] = ()

    @property
    def raw_table(self) -> str:
        """The name of the table that archives every row ever delivered."""
        return f"raw_{self.name}"

    @property
    def bronze_table(self) -> str:
        """The name of the warehouse table of ingested rows."""
        return f"bz_{self.name}"

    @property
    def silver_table(self) -> str:
        """The name of the warehouse table of current, valid records."""
        return f"sl_{self.name}"

    @property
    def schema(self) -> str:
        """The source schema as a DDL string."""
        return SCHEMAS[self.raw_table]

    @property
    def version(self) -> tuple[str, ...]:
        """The columns that order the versions of a record."""
        return ("updated_at", "drop_date") if self.daily else ("updated_at",)


OFFICES = Feed("offices", ("office_id",))
PROPERTIES = Feed("properties", ("property_id",))
CUSTOMERS = Feed("customers", ("customer_id",))
MARKET_INDEX = Feed("market_index", ("index_month", "area_code", "property_type"))
INQUIRIES = Feed("inquiries", ("inquiry_id",), daily=True, bulky=("memo",))
CONTRACTS = Feed("contracts", ("contract_id",), daily=True)

MASTERS = (OFFICES, PROPERTIES, CUSTOMERS, MARKET_INDEX)
DAILY_FEEDS = (INQUIRIES, CONTRACTS)
FEEDS = (*MASTERS, *DAILY_FEEDS)
