"""Sync the searchable chunk index with new and revised documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.models import documents
from ienami.sources.raw import read_raw
from ienami.sources.warehouse import Warehouse
from ienami.streaming.documents import DocumentIndex

_BACKFILL_BATCHES = 3


def document_index_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the chunk index from the archive, and return chunk and character counts per document.

    The archive is hash-partitioned into batches, one streaming run each, so document versions may arrive out of order.
    """
    warehouse = Warehouse(spark, output_dir)
    index = DocumentIndex(warehouse)
    input_dir = warehouse.folder / "_backfill" / "doc_texts"
    backfill_no = len(input_dir.names())
    staging_dir = input_dir / f"_pending-{backfill_no}"
    batch_column = F.pmod(
        F.xxhash64("file_path", "updated_at"), F.lit(_BACKFILL_BATCHES)
    )
    archive_df = documents.filter_pdf_texts(read_raw(spark, data_dir, "doc_texts"))
    archive_df.withColumn("batch", batch_column).write.partitionBy("batch").parquet(
        staging_dir.path
    )

    for batch_no in range(_BACKFILL_BATCHES):
        if f"batch={batch_no}" in staging_dir.names():
            (staging_dir / f"batch={batch_no}").move_to(
                input_dir / f"backfill-{backfill_no}-{batch_no}"
            )
        index.sync(input_dir)
    return (
        index.chunks()
        .groupBy("file_path", "doc_kind", "property_id", "updated_at")
        .agg(
            F.count("*").alias("n_chunks"),
            F.sum(F.length("chunk_to_embed")).alias("n_chars"),
        )
    )
