"""Stratified sharding that preserves the corpus's source distribution through proportional interleaving.

Rows are ranked within each source by a seeded hash. Row `r` of a source with `n` rows gets the fractional rank
`(r + phase) / n`. Sorting by fractional rank interleaves the sources evenly, so shard boundaries can fall anywhere.

No single task sorts an entire source or the entire corpus. Ranks are computed within small hash buckets, and the global
order is derived from the bucket counts alone. The full rows are shuffled only once.
"""

import math
import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ienami.llm.tables import draw
from ienami.sources.folders import materialize

ROWS_PER_BUCKET = 256
# A bucket is skewed above this multiple of its expected size, which only happens with heavily duplicated ids.
SKEW_THRESHOLD = 16
# Number of fractional rank ranges to sort separately. Only their row counts are sent to a single task or broadcast.
NUM_BANDS = 16_384


def interleave_into_shards(
    docs: DataFrame, n_shards: int, by: str = "source", seed: int = 0
) -> DataFrame:
    """Add `shard` (0 to `n_shards` - 1) and `slot` (a contiguous, zero-based row index within the shard).

    Shard row counts differ by at most one, and each value of `by` is distributed proportionally, up to rounding.
    Duplicate texts are not co-located. The result depends on the rows and the seed, not on partitioning.

    Nulls in `by` form their own stratum, and any text value is accepted. Some shards are empty if there are fewer rows
    than shards. Existing `shard` and `slot` columns are overwritten, and all other columns are preserved.

    Rows with a duplicate or null id each get a slot, with ties broken by text. If thousands of rows in a source share
    an id, all rows are rehashed using generated row ids and materialized. Only then does partitioning affect the result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_rows = max(docs.count(), 1)
    n_buckets = -(-n_rows // ROWS_PER_BUCKET)
    stratum = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"),
        stratum.alias("stratum"),
        draw("doc_id", seed=seed).alias("draw"),
    )
    bucketed, bucket_sizes = _assign_buckets(rows, n_buckets)
    if not bucket_sizes.filter(
        F.col("size") > SKEW_THRESHOLD * ROWS_PER_BUCKET
    ).isEmpty():
        # Materialize so that retried tasks see the same hash values used for the bucket counts.
        rehashed = materialize(
            rows.withColumn("draw", draw(F.monotonically_increasing_id(), seed=seed))
        )
        bucketed, bucket_sizes = _assign_buckets(rehashed, n_buckets)
    positions = _positions(
        materialize(_with_cumulative_sizes(bucket_sizes, n_buckets)), seed
    )

    bucket_window = Window.partitionBy("stratum", "bucket").orderBy(
        "draw", "row.doc_id", "row.text"
    )
    positioned_rows = (
        bucketed.withColumn("place", F.row_number().over(bucket_window))
        .join(positions.hint("merge"), ["stratum", "bucket"])
        .select("row", F.element_at("positions", F.col("place")).alias("position"))
    )
    shard = _integer_divide(F.col("position") * n_shards, n_rows)
    slot = F.col("position") - _integer_divide(
        shard * n_rows + (n_shards - 1), n_shards
    )
    output_row = (
        F.col("row").withField("shard", shard.cast("int")).withField("slot", slot)
    )
    return positioned_rows.select(output_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str | os.PathLike) -> None:
    """Write Parquet to a new `path`, partitioned by `shard`. Within a shard, file name order matches slot order.

    The number of tasks that write a shard scales with its size.
    """
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(os.fspath(path))


def _assign_buckets(rows: DataFrame, n_buckets: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a `bucket` derived from `draw`, and the materialized `size` per `stratum` and `bucket`."""
    bucketed = rows.withColumn(
        "bucket", F.coalesce(F.floor(F.col("draw") * n_buckets), F.lit(0))
    )
    return bucketed, materialize(
        bucketed.groupBy("stratum", "bucket").agg(F.count("*").alias("size"))
    )


def _with_cumulative_sizes(bucket_sizes: DataFrame, n_buckets: int) -> DataFrame:
    """Add each stratum's cumulative row count through each bucket (`end`) and its overall row count (`total`).

    Uses a two-level prefix sum, first within sections of buckets and then across sections, so window partitions hold
    at most about sqrt(`n_buckets`) rows, even for the largest source.
    """
    buckets = bucket_sizes.withColumn(
        "section", _integer_divide(F.col("bucket"), math.isqrt(n_buckets))
    )
    stratum_window = Window.partitionBy("stratum")
    section_keys = ["stratum", "section"]
    section_offset = F.sum("size").over(stratum_window.orderBy("section")) - F.col(
        "size"
    )
    sections = (
        buckets.groupBy(*section_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *section_keys,
            section_offset.alias("before"),
            F.sum("size").over(stratum_window).alias("total"),
        )
    )
    end = F.col("before") + F.sum("size").over(
        Window.partitionBy(*section_keys).orderBy("bucket")
    )
    return buckets.join(sections, section_keys).select(
        "stratum", "bucket", "size", end.alias("end"), "total"
    )


def _positions(buckets: DataFrame, seed: int) -> DataFrame:
    """Return the ascending row `positions` in the global interleaved order for each `stratum` and `bucket`."""
    # Use a different phase per source. Otherwise, all single-row sources would cluster at the midpoint of the order.
    fractional_rank = (F.col("rank") + draw("stratum", seed=seed)) / F.col("total")
    ranks = buckets.withColumn(
        "rank", F.explode(F.sequence(F.col("end") - F.col("size"), F.col("end") - 1))
    ).select(
        "stratum",
        "bucket",
        fractional_rank.alias("fraction"),
        F.floor(fractional_rank * NUM_BANDS).alias("band"),
    )
    band_offset = F.sum("count").over(Window.orderBy("band")) - F.col("count")
    bands = ranks.groupBy("band").count().select("band", band_offset.alias("before"))
    rank_in_band = F.row_number().over(
        Window.partitionBy("band").orderBy("fraction", "stratum", "bucket")
    )
    return (
        ranks.withColumn("place", rank_in_band)
        .join(F.broadcast(bands), "band")
        .groupBy("stratum", "bucket")
        .agg(
            F.sort_array(F.collect_list(F.col("before") + F.col("place") - 1)).alias(
                "positions"
            )
        )
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
