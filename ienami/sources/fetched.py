"""Shared utilities for reading fetched files.

Each file is a row of `file_path` (section/batch/name), `modified_at` and either `file_bytes` or, for files in storage,
a `file_uri` opened on the executor. Files are decoded across the cluster as streams, one row per record, so no row or
task has to buffer all of a file's records. A corrupt file is reported and all of its records are discarded.
"""

import io
import os
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ienami.operators.frames import create_literal_df
from ienami.operators.joins import skew_aware_join, repartition_if_small
from ienami.session import register_pickle_by_value
from ienami.sources.folders import Folder, materialize

register_pickle_by_value(__name__)

RECORDS_PER_BATCH = 1_000

# Exceptions raised when decoding a corrupt file. Storage failures raise OSError, which fails the task instead.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    EOFError,
    LookupError,
    RuntimeError,
    SyntaxError,
    ValueError,
)
_LISTING_SCHEMA = "file_path string, modified_at timestamp, is_folder boolean"


def read_folder(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Recursively list a folder's files on the executors, with paths relative to that folder.

    Spark's `binaryFile` source would skip empty files and names that start with an underscore or a dot.
    """
    root = Folder(spark, path).uri
    n_partitions = spark.sparkContext.defaultParallelism
    entries = create_literal_df(spark, [("", None, True)], _LISTING_SCHEMA)
    for recursive in (False, False, True):
        entries = entries.mapInArrow(
            partial(_list_entries, root, recursive), _LISTING_SCHEMA
        ).repartition(n_partitions, "file_path")
    escaped = F.replace(
        F.replace(F.url_encode("file_path"), F.lit("+"), F.lit("%20")),
        F.lit("%2F"),
        F.lit("/"),
    )
    return entries.select(
        "file_path",
        F.col("modified_at").cast("timestamp_ntz"),
        F.concat(F.lit(f"{root}/"), escaped).alias("file_uri"),
    )


def content(files: DataFrame) -> Column:
    """Return the input column for `open_content`: the file's URI if available, otherwise its bytes."""
    return F.col("file_uri" if "file_uri" in files.columns else "file_bytes").alias(
        "content"
    )


def open_content(value: pa.Scalar) -> BinaryIO:
    """Open a file's URI or bytes as a seekable stream on an executor."""
    if isinstance(value, pa.StringScalar):
        filesystem, path = fs.FileSystem.from_uri(value.as_py())
        return io.BufferedReader(filesystem.open_input_file(path), 1 << 20)
    return io.BytesIO(value.as_buffer())


def size(files: DataFrame) -> Column:
    """Return each file's size in bytes."""
    if "file_uri" not in files.columns:
        return F.length("file_bytes").cast("bigint")

    def get_file_size(uri: pa.Scalar) -> int:
        with open_content(uri) as stream:
            return stream.seek(0, io.SEEK_END)

    def get_file_sizes(uris: pa.Array) -> pa.Array:
        return pa.array(map(get_file_size, uris), pa.int64())

    return F.arrow_udf(get_file_sizes, "bigint")("file_uri")


def filter_files_by_name(
    files: DataFrame, section: str, name_pattern: str
) -> DataFrame:
    """Return the files in `section` whose name fully matches `name_pattern`."""
    path = F.col("file_path")
    return repartition_if_small(
        files.where(path.startswith(f"{section}/") & path.rlike(rf"/{name_pattern}\z")),
        ["file_path"],
    )


def extract_name_group(name_pattern: str, group: int) -> Column:
    """Extract a capture group of `name_pattern` from the file name."""
    return F.regexp_extract("file_path", rf"/{name_pattern}\z", group)


def decode(
    files: DataFrame,
    parser: Callable[[BinaryIO, str], Iterator],
    record_type: pa.DataType,
) -> DataFrame:
    """Materialize the records from `parser(stream, path)` for each file, adding a final `problem` row if corrupt."""
    result_schema = pa.schema(
        {"place": pa.int32(), "record": record_type, "problem": pa.string()}
    )

    def parse_files(batch: pa.RecordBatch) -> Iterator[tuple]:
        for file_index, (path, value) in enumerate(
            zip(batch["file_path"], batch["content"])
        ):
            with open_content(value) as stream:
                try:
                    for record_index, record in enumerate(parser(stream, path.as_py())):
                        yield file_index, record_index, record, None
                except _CORRUPT_FILE_ERRORS as error:
                    yield file_index, None, None, str(error) or type(error).__name__

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(parse_files(batch), RECORDS_PER_BATCH):
                file_indices, *values = zip(*rows)
                file_metadata = batch.drop_columns("content").take(
                    pa.array(file_indices)
                )
                columns = [
                    *file_metadata.columns,
                    *map(pa.array, values, result_schema.types),
                ]
                yield pa.record_batch(
                    columns, [*file_metadata.column_names, *result_schema.names]
                )

    input_df = files.select("file_path", "modified_at", content(files))
    result_cols = {
        field.name: F.lit(None).cast(from_arrow_type(field.type))
        for field in result_schema
    }
    return materialize(
        input_df.mapInArrow(
            decode_batches, input_df.drop("content").withColumns(result_cols).schema
        )
    )


def explode_records(decoded: DataFrame) -> DataFrame:
    """Return each `record` of the readable files with its zero-based index (`place`), distributed across partitions."""
    records = decoded.where(F.col("problem").isNull()).drop("problem")
    record_key = ["file_path", "place"]
    return repartition_if_small(
        skew_aware_join(
            records,
            unreadable(decoded),
            ["file_path"],
            "left_anti",
            spread_by=record_key,
        ),
        record_key,
    )


def unreadable(decoded: DataFrame) -> DataFrame:
    """Return the `file_path` and error message (`problem`) of each file that failed to decode."""
    return decoded.where(F.col("problem").isNotNull()).select("file_path", "problem")


def _list_entries(
    root_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through and expand each folder into its direct children, or all nested files if `recursive`."""
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        for folder in batch["file_path"].filter(is_folder).to_pylist():
            entries = [
                {
                    "file_path": info.path[len(root) + 1 :],
                    "modified_at": info.mtime,
                    "is_folder": not info.is_file,
                }
                for info in filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{folder}".rstrip("/"), recursive=recursive)
                )
                if info.is_file or not recursive
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)
