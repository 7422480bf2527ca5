"""Silver loads: apply data quality rules, record their metrics, and upsert the valid rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.models import silver
from ienami.operators.frames import create_literal_df
from ienami.operators.quality import filter_valid_rows, count_rule_results
from ienami.operators.upsert import upsert
from ienami.session import run_concurrently
from ienami.sources.landing import CORRUPT_RECORD_COLUMN
from ienami.sources.raw import Feed
from ienami.sources.warehouse import Warehouse
from ienami.streaming.totals import IncrementalAggregate


def process_available_batches(
    stream: DataFrame,
    checkpoint_path: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Call `batch_handler` on each available micro-batch, then stop.

    The last batch is replayed after a failure, so `batch_handler` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(batch_handler).option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def upsert_batch(
    warehouse: Warehouse, feed: Feed, batch_df: DataFrame, batch_id: int | None = None
) -> None:
    """Upsert a batch into the feed's silver table and append its violation counts to `dq_<feed>`.

    The upsert is idempotent, and counts are recorded only once for a given `batch_id`.
    """
    rules = dict(silver.get_validation_rules(feed))
    if CORRUPT_RECORD_COLUMN in batch_df.columns:
        rules["line_ok"] = F.col(CORRUPT_RECORD_COLUMN).isNull()

    def upsert_valid_rows() -> None:
        valid_df = silver.cast_columns(
            feed, filter_valid_rows(batch_df, rules).drop(CORRUPT_RECORD_COLUMN)
        )
        upsert(
            warehouse[feed.silver_table], valid_df, feed.key, feed.version, feed.bulky
        )

    def write_quality_metrics() -> None:
        metrics_table = warehouse[f"dq_{feed.name}"]
        progress = metrics_table.progress
        if batch_id is not None:
            if progress.get("stream_batch") == batch_id:
                return
            progress["stream_batch"] = batch_id
        metrics_table.append(
            count_rule_results(batch_df, rules).withColumn(
                "batch_no", F.lit(metrics_table.version + 1)
            ),
            progress,
        )

    run_concurrently(
        warehouse.spark, {"rows": upsert_valid_rows, "counts": write_quality_metrics}
    )


def load_silver(
    stream: DataFrame,
    warehouse: Warehouse,
    feed: Feed,
    followers: Sequence[IncrementalAggregate] = (),
) -> None:
    """Upsert new rows from the feed's landing or bronze stream into silver, then stop.

    The downstream aggregates in `followers` are refreshed after every batch. Even with no new data, all tables
    are created and the aggregates are brought up to date with their other inputs.
    """

    def refresh_aggregates() -> None:
        run_concurrently(
            warehouse.spark, {aggregate: aggregate.refresh for aggregate in followers}
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The quality metrics and the upsert both read the batch, so cache it to parse its files only once.
        try:
            upsert_batch(warehouse, feed, batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()
        refresh_aggregates()

    process_available_batches(
        stream, warehouse.stream_progress(feed.silver_table), process_batch
    )
    if not warehouse[feed.silver_table].version:
        upsert_batch(
            warehouse, feed, create_literal_df(warehouse.spark, [], feed.schema)
        )
    refresh_aggregates()


def read_silver(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's current silver records, without the version columns."""
    return warehouse[feed.silver_table].read().drop(*feed.version)
