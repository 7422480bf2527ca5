"""Bronze ingestion: load every line of each new CSV file in the landing zone, exactly once and unchanged."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.session import run_concurrently
from ienami.sources.folders import FILE_STREAM_OPTIONS
from ienami.sources.landing import CORRUPT_RECORD_COLUMN, Landing
from ienami.sources.raw import Feed
from ienami.sources.warehouse import Warehouse

AUDIT_COLUMNS = {"_source_file": "string", "_loaded_at": "timestamp", "_load_no": "int"}


def load_bronze(landing: Landing, warehouse: Warehouse, feeds: Sequence[Feed]) -> None:
    """Ingest all unprocessed landing files into bronze, then stop.

    The checkpoint tracks processed files, and the file sink's metadata log hides the output of uncommitted batches.
    """
    run_log_dir = warehouse.folder / "_streams" / "bronze_starts"
    load_no = len(run_log_dir.names()) + 1
    run_log_dir.write_text(f"{load_no:06}.txt", datetime.now(UTC).isoformat())
    audit_columns = {
        "_source_file": F.col("_metadata.file_path"),
        "_loaded_at": F.current_timestamp(),
        "_load_no": F.lit(load_no),
    }

    def load_feed(feed: Feed) -> None:
        (
            landing.stream(feed)
            .withColumns(audit_columns)
            .writeStream.format("parquet")
            .option("checkpointLocation", warehouse.stream_progress(feed.bronze_table))
            .trigger(availableNow=True)
            .start(_bronze_path(warehouse, feed))
            .awaitTermination()
        )

    run_concurrently(
        warehouse.spark, {feed: partial(load_feed, feed) for feed in feeds}
    )


def read_bronze(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's bronze table, including `CORRUPT_RECORD_COLUMN` and the audit columns."""
    return warehouse.spark.read.schema(_bronze_schema(feed)).parquet(
        _bronze_path(warehouse, feed)
    )


def stream_bronze(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's bronze table as a stream, without the audit columns."""
    reader = warehouse.spark.readStream.schema(_bronze_schema(feed)).options(
        **FILE_STREAM_OPTIONS
    )
    return reader.parquet(_bronze_path(warehouse, feed)).drop(*AUDIT_COLUMNS)


def _bronze_path(warehouse: Warehouse, feed: Feed) -> str:
    return (warehouse.folder / feed.bronze_table).path


def _bronze_schema(feed: Feed) -> str:
    return ", ".join(
        [
            feed.schema,
            f"{CORRUPT_RECORD_COLUMN} string",
            *(f"{name} {data_type}" for name, data_type in AUDIT_COLUMNS.items()),
        ]
    )
