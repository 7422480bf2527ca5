"""Publish masked customer and property data to the three reader roles.

Open-source Spark has no dynamic column masking, so each role gets its own folder of pre-masked tables, and storage
permissions grant each account group access to its folder:

    published/<role>/{customers, properties, property_locations, property_geo_enriched}
    governance_grants        read grants by account group and folder
    governance_columns       comments and PII tags of the published tables
    governance_tables        comments and declared keys of the warehouse tables
    dq_primary_keys, dq_foreign_keys
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.config import ROLE_GROUPS, ROLES
from ienami.datasets import ENRICHED_TABLE, Datasets
from ienami.models import catalog, masking
from ienami.operators import keys
from ienami.operators.frames import create_literal_df, union_all
from ienami.plans.maps.properties import store_geo_enriched
from ienami.sources.raw import CONTRACTS, CUSTOMERS, INQUIRIES, OFFICES, PROPERTIES
from ienami.sources.warehouse import Warehouse


class _PublishedTableSpec(NamedTuple):
    comment: str
    source: str
    mask: Callable[[DataFrame, Sequence[str]], DataFrame]
    key: str
    sensitive: tuple[str, ...]


_PUBLISHED_TABLE_SPECS = {
    "customers": _PublishedTableSpec(
        "Customers and how to reach them.",
        "sl_customers",
        masking.masked_customers,
        "customer_id",
        ("customer_name",),
    ),
    "properties": _PublishedTableSpec(
        "Properties and their addresses.",
        "sl_properties",
        masking.masked_properties,
        "property_id",
        ("lat", "lng"),
    ),
    "property_locations": _PublishedTableSpec(
        "Positions of properties for maps.",
        "sl_property_positions",
        masking.masked_locations,
        "property_id",
        ("lat", "lng"),
    ),
}


def _published_name(role: str, table: str) -> str:
    return f"published/{role}/{table}"


def read_published(
    warehouse: Warehouse,
    table: str,
    user_groups: Iterable[str],
    role_groups: Mapping[str, str] = ROLE_GROUPS,
) -> DataFrame:
    """Read a published table for the role resolved from the user's account groups."""
    return warehouse[
        _published_name(masking.resolve_role(user_groups, role_groups), table)
    ].read()


def publish(
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    role_groups: Mapping[str, str] = ROLE_GROUPS,
) -> DataFrame:
    """Publish the masked tables with their documentation and return the masking audit.

    Primary and foreign key violations in `tables` are reported without failing the run.
    """
    masked_tables = {
        _published_name(role, name): _with_column_metadata(
            spec.mask(tables[spec.source], [role]).drop("role")
        )
        for name, spec in _PUBLISHED_TABLE_SPECS.items()
        for role in ROLES
    }
    published = warehouse.replace_all(
        {
            **masked_tables,
            **_build_documentation_tables(warehouse, masked_tables),
            "governance_grants": _build_grants(warehouse, role_groups),
            "dq_primary_keys": keys.count_key_violations(
                tables, catalog.get_table_keys(tables)
            ),
            "dq_foreign_keys": keys.count_orphans(
                tables, catalog.get_foreign_keys(tables)
            ),
        }
    )
    return _audit_masking(warehouse.spark, published, tables)


def _with_column_metadata(df: DataFrame) -> DataFrame:
    """Add comments and PII tags as column metadata so that they are persisted in the data files."""
    annotated_columns = []
    for name in df.columns:
        comment, pii_tag = catalog.PUBLISHED_COLUMNS[name]
        annotated_columns.append(
            F.col(name).alias(
                name, metadata={"comment": comment, "personal_data": pii_tag or "none"}
            )
        )
    return df.select(*annotated_columns)


def _build_grants(warehouse: Warehouse, role_groups: Mapping[str, str]) -> DataFrame:
    grants = [
        (role, role_groups[role], (warehouse.folder / "published" / role).path)
        for role in ROLES
    ]
    return create_literal_df(
        warehouse.spark, grants, "role string, account_group string, folder string"
    ).coalesce(1)


def _build_documentation_tables(
    warehouse: Warehouse, masked_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    column_docs = [
        (name, spec.comment, column, *catalog.PUBLISHED_COLUMNS[column])
        for name, spec in _PUBLISHED_TABLE_SPECS.items()
        for column in masked_tables[_published_name(ROLES[0], name)].columns
    ]
    table_docs = [
        (
            name,
            info.comment,
            list(info.key),
            info.key_is_logical,
            list(info.parents.items()),
        )
        for name, info in catalog.TABLES.items()
    ]
    contents = {
        "governance_columns": (
            column_docs,
            "table_name string, table_comment string, column_name string, comment string, personal_data string",
        ),
        "governance_tables": (
            table_docs,
            "table_name string, comment string, key array<string>, key_is_logical boolean, parents map<string, string>",
        ),
    }
    return {
        name: create_literal_df(warehouse.spark, rows, schema).coalesce(1)
        for name, (rows, schema) in contents.items()
    }


def _audit_masking(
    spark: SparkSession,
    published: Mapping[str, DataFrame],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Count the rows read back from storage, and those with unmasked sensitive values, per role and table."""
    audit_dfs = [
        create_literal_df(
            spark,
            product(ROLES, _PUBLISHED_TABLE_SPECS),
            "role string, table_name string",
        )
    ]
    for name, spec in _PUBLISHED_TABLE_SPECS.items():
        sensitive_values = F.array(*spec.sensitive)
        published_df = union_all(
            published[_published_name(role, name)].select(
                F.lit(role).alias("role"), spec.key, sensitive_values.alias("shown")
            )
            for role in ROLES
        )
        source_df = tables[spec.source].select(
            spec.key, sensitive_values.alias("secret")
        )
        is_exposed = F.coalesce(
            F.array_compact("shown") == F.col("secret"), F.lit(False)
        )
        audit_dfs.append(
            published_df.join(source_df, spec.key, "left").select(
                "role", F.lit(name).alias("table_name"), is_exposed.alias("exposed")
            )
        )
    return (
        union_all(audit_dfs)
        .groupBy("role", "table_name")
        .agg(
            F.count("exposed").alias("n_rows"), F.count_if("exposed").alias("n_exposed")
        )
    )


def governed_publish_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish customers, properties and property locations to the three roles, and return the masking audit.

    If `data_dir` is a warehouse, the keys of its enriched, gold and map tables are validated as well.
    """
    datasets = Datasets(spark, data_dir)
    tables = {
        name: datasets.warehouse[name].read()
        for name in datasets.warehouse.folder.names()
        if name in catalog.TABLES
    }
    tables |= {
        feed.silver_table: datasets.silver(feed)
        for feed in (OFFICES, INQUIRIES, CONTRACTS)
    }
    tables |= Warehouse(spark).replace_all(
        {
            CUSTOMERS.silver_table: datasets.customers.select(
                "customer_id", "customer_name", "phone", "registered_office_id"
            ),
            PROPERTIES.silver_table: datasets.properties.select(
                "property_id", "address", "lat", "lng", "office_id"
            ),
            "sl_property_positions": datasets.coarse_positions,
        }
    )
    return publish(tables, Warehouse(spark, output_dir))


def mask_property_geo_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the geo-enriched properties to each role, with coordinates and station distances at its precision.

    The stored table is used if `data_dir` or `output_dir` has one, and is otherwise built first.
    """
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    existing_tables = [
        wh[ENRICHED_TABLE]
        for wh in (datasets.warehouse, warehouse)
        if wh[ENRICHED_TABLE].version
    ]
    enriched_df = (
        existing_tables[0].read()
        if existing_tables
        else store_geo_enriched(datasets, warehouse)
    )
    masked_tables = {
        _published_name(role, "property_geo_enriched"): masking.mask_geo_enriched(
            enriched_df, [role]
        )
        for role in ROLES
    }
    published = warehouse.replace_all(
        {**masked_tables, "governance_grants": _build_grants(warehouse, ROLE_GROUPS)}
    )
    return union_all(published[name] for name in masked_tables)
