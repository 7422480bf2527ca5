"""Enrich silver tables with memo, recording, document and geospatial data, and build the three dependent marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ienami.config import AS_OF
from ienami.datasets import ENRICHED_TABLE, POLYGONS_TABLE, Datasets
from ienami.models import catalog, documents, gold, locations, talks, topics
from ienami.operators import keys
from ienami.session import run_concurrently
from ienami.sources.raw import CONTRACTS, CUSTOMERS, INQUIRIES, PROPERTIES
from ienami.sources.warehouse import Warehouse, publish_all
from ienami.streaming.documents import DocumentIndex
from ienami.workflows.geo import get_current_zones


def build_enrichment_tables(
    datasets: Datasets, warehouse: Warehouse, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild the nine enrichment tables from silver in `datasets`. None are committed if a primary key is violated.

    Document versions already synced to the warehouse take precedence over older archived ones. Returns the key
    validation report, which is stored as `dq_enrichment_keys` and includes each table's `n_rows`.
    """
    staged_writes = {}
    report_table = warehouse["dq_enrichment_keys"]

    def stage_table(
        name: str, df: DataFrame, progress: dict[str, int] | None = None
    ) -> DataFrame:
        staged_writes[name] = warehouse[name].draft(df, progress)
        return staged_writes[name].rows

    def validate_keys(staged_dfs: dict[str, DataFrame]) -> None:
        keys.require_valid_keys(
            report_table.replace(
                keys.count_key_violations(
                    staged_dfs, catalog.get_table_keys(staged_dfs)
                )
            )
        )

    def stage_inquiries() -> None:
        recordings_df = stage_table(
            "bz_audio_transcripts",
            talks.recordings(datasets.raw("source_files"), datasets.raw("doc_texts")),
        )
        stage_table(
            "sl_inquiries_enriched",
            talks.enrich_inquiries(
                topics.with_topic(datasets.inquiries), recordings_df
            ),
        )

    def stage_customers() -> None:
        stage_table(
            "sl_customers_enriched",
            talks.enriched_customers(datasets.customers, datasets.inquiries),
        )
        stage_table(
            "gd_customer_rm_segment",
            gold.customer_rm_segment(
                datasets.customers, datasets.inquiries, datasets.contracts, as_of
            ),
        )

    def stage_properties() -> None:
        input_versions = (
            datasets.rating_inputs if datasets.warehouse is warehouse else None
        )
        rated_properties_df = locations.with_hazard_ratings(
            datasets.properties,
            stage_table(ENRICHED_TABLE, datasets.geo_enriched(), input_versions),
        )
        stage_table(
            "gd_property_hazard_summary",
            gold.summarize_property_hazards(
                rated_properties_df, datasets.contracts, as_of
            ),
        )

    def stage_contracts() -> None:
        stage_table(
            "gd_contract_discount_score",
            gold.contract_discount_score(datasets.contracts, datasets.properties),
        )

    def stage_documents() -> None:
        parsed_df = stage_table(
            "bz_doc_parsed",
            documents.to_variant(
                documents.parse_latest_pdfs(datasets.raw("doc_texts"))
            ),
        )
        stage_table(
            "sl_doc_chunks", documents.chunks(documents.from_variant(parsed_df))
        )

    run_concurrently(
        datasets.spark,
        {
            task: task
            for task in (
                stage_inquiries,
                stage_customers,
                stage_properties,
                stage_contracts,
                stage_documents,
            )
        },
    )
    publish_all(staged_writes, validate_keys)
    DocumentIndex(warehouse).catch_up()
    return report_table.read()


def enrichment_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Materialize the silver inputs, run enrichment, and return the row counts of the nine output tables."""
    datasets = Datasets(spark, data_dir)
    silver_warehouse = Warehouse(spark)
    warehouse = Warehouse(spark, output_dir)
    silver_warehouse.replace_all(
        {
            **{
                feed.silver_table: datasets.silver(feed)
                for feed in (PROPERTIES, CUSTOMERS, INQUIRIES, CONTRACTS)
            },
            POLYGONS_TABLE: get_current_zones(datasets.zones, warehouse),
            "sl_geo_landprice": datasets.land_prices,
            "sl_geo_stations": datasets.stations,
            "sl_geo_admin": datasets.admin_areas,
            "sl_geo_pop_mesh": datasets.mesh_cells,
        }
    )
    return build_enrichment_tables(
        Datasets(spark, data_dir, silver_warehouse), warehouse, as_of
    ).select("table_name", "n_rows")
