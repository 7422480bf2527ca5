"""Warehouse table metadata: descriptions, keys and PII columns."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from ienami.operators.keys import ForeignKey


@dataclass(frozen=True)
class TableInfo:
    """A table's description, its key and the parent table of each foreign key column.

    A logical key may contain nulls, for example when a polygon is too thin to be assigned a grid cell.
    """

    comment: str
    key: tuple[str, ...]
    parents: Mapping[str, str] = field(default_factory=dict)
    key_is_logical: bool = False


def _table_with_logical_key(comment: str, *key_cols: str) -> TableInfo:
    return TableInfo(comment, key_cols, key_is_logical=True)


_OFFICE_FK = {"office_id": "sl_offices"}
_CUSTOMER_FK = {"customer_id": "sl_customers"}
_PROPERTY_FK = {"property_id": "sl_properties"}
_COMMON_FKS = {**_CUSTOMER_FK, **_OFFICE_FK, **_PROPERTY_FK}

TABLES = {
    "sl_offices": TableInfo("Current offices.", ("office_id",)),
    "sl_properties": TableInfo(
        "Current valid properties.", ("property_id",), _OFFICE_FK
    ),
    "sl_customers": TableInfo(
        "Current customers.", ("customer_id",), {"registered_office_id": "sl_offices"}
    ),
    "sl_market_index": TableInfo(
        "Latest market indicators.", ("index_month", "area_code", "property_type")
    ),
    "sl_inquiries": TableInfo(
        "Each inquiry in its current state.", ("inquiry_id",), _COMMON_FKS
    ),
    "sl_contracts": TableInfo(
        "Closed sales as corrected.",
        ("contract_id",),
        {"inquiry_id": "sl_inquiries", **_COMMON_FKS},
    ),
    "bz_audio_transcripts": TableInfo(
        "Recorded talks with their transcripts.", ("file_path",)
    ),
    "bz_doc_parsed": TableInfo("Parsed documents, one VARIANT each.", ("file_path",)),
    "sl_doc_chunks": TableInfo("Searchable pieces of documents.", ("chunk_id",)),
    "sl_inquiries_enriched": TableInfo(
        "Inquiries with topic and transcripts.", ("inquiry_id",), _COMMON_FKS
    ),
    "sl_customers_enriched": TableInfo(
        "Customer profiles completed from memos.", ("customer_id",), _CUSTOMER_FK
    ),
    "sl_property_geo_enriched": TableInfo(
        "Properties with everything the map says.", ("property_id",), _PROPERTY_FK
    ),
    "gd_office_monthly_sales": TableInfo(
        "Sales per office and month.", ("office_id", "sales_month"), _OFFICE_FK
    ),
    "gd_property_inventory": TableInfo(
        "Stock per type and status.", ("property_type", "status")
    ),
    "gd_market_linked_margin": TableInfo(
        "Discounts beside the market.", ("report_month", "area_code", "property_type")
    ),
    "gd_property_hazard_summary": TableInfo(
        "Discounts per area and hazard type.", ("area_code", "hazard_type")
    ),
    "gd_contract_discount_score": TableInfo(
        "Each discount against its peers.",
        ("contract_id",),
        {"contract_id": "sl_contracts", **_COMMON_FKS},
    ),
    "gd_customer_rm_segment": TableInfo(
        "Buyers by recency and money.", ("customer_id",), _CUSTOMER_FK
    ),
    "sl_geo_zoning": _table_with_logical_key(
        "Zoning districts by cell.", "polygon_id", "cell_q", "cell_r"
    ),
    "sl_geo_flood": _table_with_logical_key(
        "Flood zones by cell.", "polygon_id", "cell_q", "cell_r", "class_name"
    ),
    "sl_geo_landslide": _table_with_logical_key(
        "Landslide zones by cell.", "polygon_id", "cell_q", "cell_r", "class_name"
    ),
    "sl_geo_landprice": _table_with_logical_key(
        "Official land prices.", "landprice_id", "survey_year", "survey"
    ),
    "sl_geo_stations": _table_with_logical_key(
        "Railway stations by line.", "station_id"
    ),
    "sl_geo_admin": _table_with_logical_key(
        "Municipalities with a representative point.", "admin_code"
    ),
    "sl_geo_pop_mesh": _table_with_logical_key(
        "Population forecasts by cell.", "shape_id", "cell_q", "cell_r", "forecast_year"
    ),
    "sl_geo_poi": _table_with_logical_key("Shops and schools.", "poi_id"),
}

# Dashboard views and the vector index, refreshed from the tables above.
SERVING_TABLES = {
    "mv_dashboard_kpi": _table_with_logical_key(
        "Sales per month and office.", "report_month", "office_id"
    ),
    "mv_price_heatmap": _table_with_logical_key(
        "Prices on the map.", "cell_q", "cell_r", "report_month", "property_type"
    ),
    "mv_hazard_discount": _table_with_logical_key(
        "Discounts by hazard.", "report_month", "hazard_type", "area_code"
    ),
    "mv_sales_funnel": _table_with_logical_key(
        "Inquiries by stage.", "report_month", "office_id", "funnel_stage"
    ),
    "idx_property_docs": _table_with_logical_key(
        "The vectors of document chunks.", "chunk_id"
    ),
}
AUDITED_TABLES = {
    name: info
    for name, info in (TABLES | SERVING_TABLES).items()
    if not name.startswith("bz_")
}

# Maps each column of the published tables to its description and PII category (None if not PII).
PUBLISHED_COLUMNS = {
    "customer_id": ("The customer's number.", None),
    "customer_name": ("The full name; hidden from all but administrators.", "name"),
    "phone": (
        "The phone number; all but administrators see its last four digits.",
        "phone",
    ),
    "property_id": ("The property's number.", None),
    "address": (
        "The postal address; all but administrators see it up to the town.",
        "address",
    ),
    "admin_code": ("The municipality that the property lies in.", None),
    "lat": ("The latitude, as precisely as the role may know it.", "location"),
    "lng": ("The longitude, as precisely as the role may know it.", "location"),
    "analyst_mask_lat": (
        "The latitude of the surrounding hexagon's centre; hidden from viewers.",
        "coarse_location",
    ),
    "analyst_mask_lng": (
        "The longitude of the surrounding hexagon's centre; hidden from viewers.",
        "coarse_location",
    ),
    "viewer_mask_lat": (
        "The latitude of the point that stands for the municipality.",
        None,
    ),
    "viewer_mask_lng": (
        "The longitude of the point that stands for the municipality.",
        None,
    ),
}


def get_table_keys(tables: Collection[str]) -> dict[str, tuple[str, ...]]:
    """Return the declared key columns of each table, skipping tables that are not in `TABLES`."""
    return {name: TABLES[name].key for name in tables if name in TABLES}


def get_foreign_keys(tables: Collection[str]) -> list[ForeignKey]:
    """Return the declared foreign keys whose child and parent are both in `tables`."""
    return [
        ForeignKey(child, column, parent, TABLES[parent].key[0])
        for child in get_table_keys(tables)
        for column, parent in TABLES[child].parents.items()
        if parent in tables
    ]
