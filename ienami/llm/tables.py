"""Helpers for reading corpus tables and materializing intermediate results."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.operators.joins import estimate_input_bytes
from ienami.sources.folders import Folder, materialize

# Below this input size, task startup overhead outweighs the gain in parallelism.
MIN_TASK_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(
    spark: SparkSession, data_dir: str | os.PathLike, table_name: str
) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<table_name>.parquet`."""
    return spark.read.parquet((Folder(spark, data_dir) / f"{table_name}.parquet").path)


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a corpus that is too small to give every core an input split; otherwise return it unchanged."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    max_tasks = estimate_input_bytes(docs) // MIN_TASK_BYTES
    return (
        docs.repartition(min(n_cores, max_tasks), "doc_id")
        if 1 < max_tasks < 4 * n_cores
        else docs
    )


def assign_fold(folds: int = 5) -> Column:
    """Assign a fold that other tools can reproduce: the CRC-32 of `doc_id` as a string, modulo `folds`."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def draw(*keys: str | Column, seed: int = 0) -> Column:
    """Hash the keys and seed to a pseudo-random value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, so each query's files are deleted as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and immediately delete its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)
