"""Stage cached source files as individual, decompressed files on shared storage.

    <volume>/files/<section>/...   the staged files
    <volume>/staged_sections       manifest of completed sections
    <volume>/unstaged_files        files that failed to stage, with the reason

Tasks write each file to a temporary path and then rename it, so a failed task never publishes a partial file.
"""

import gzip
import hashlib
import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.operators.joins import skew_aware_join, repartition_if_small
from ienami.session import register_pickle_by_value
from ienami.sources.fetched import content, open_content, read_folder
from ienami.sources.folders import materialize
from ienami.sources.warehouse import Warehouse

register_pickle_by_value(__name__)


class Volume:
    """A staging folder and its metadata tables."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | None = None):
        """Open the volume at `path`, or create one in scratch space."""
        self.spark = spark
        self.records = Warehouse(spark, path)
        for name in ("files", "_incoming"):
            (self.records.folder / name).create()
        self._uri = self.records.folder.uri

    def stage(self, files_df: DataFrame, force_refresh: bool = False) -> None:
        """Stage files, decompressing those ending in .gz. An uncompressed file takes precedence over its .gz version.

        Sections whose file listing is unchanged since they were staged are skipped without reading any content.
        In other sections, existing files are not overwritten. `force_refresh` rewrites everything.
        """
        path = F.col("file_path")
        files_df = files_df.withColumn("section", F.substring_index(path, "/", 1))
        sections_df = materialize(
            files_df.groupBy("section").agg(
                F.count("*").alias("n_files"),
                F.bit_xor(F.xxhash64(path, "modified_at")).alias("fingerprint"),
            )
        )
        manifest = self.records["staged_sections"]
        if manifest.version and not force_refresh:
            changed_sections_df = sections_df.join(
                manifest.read(), sections_df.columns, "left_anti"
            )
            if changed_sections_df.isEmpty():
                return
            files_df = skew_aware_join(
                files_df,
                changed_sections_df,
                ["section"],
                "left_semi",
                spread_by=["file_path"],
            )

        gzip_paths_df = files_df.filter(~path.endswith(".gz")).select(
            F.concat(path, F.lit(".gz")).alias("file_path")
        )
        duplicates_df = materialize(
            gzip_paths_df.join(files_df, "file_path", "left_semi")
        )
        deduped_df = repartition_if_small(
            files_df.join(duplicates_df, "file_path", "left_anti").select(
                path, content(files_df)
            ),
            ["file_path"],
        )
        errors_df = deduped_df.mapInArrow(
            partial(_place, self._uri, force_refresh),
            "file_path string, problem string",
        )
        self.records["unstaged_files"].replace(errors_df)
        manifest.replace(sections_df)

    def files(self) -> DataFrame:
        """Return the staged files in the format the readers expect."""
        return read_folder(self.spark, (self.records.folder / "files").path)

    def inventory(self) -> DataFrame:
        """Return `file_path`, `section`, `n_bytes` and `sha256` for each stored file, listed and read on executors."""
        stats_df = self.files().mapInArrow(
            _compute_sizes_and_checksums,
            "file_path string, n_bytes bigint, sha256 string",
        )
        return stats_df.select(
            "file_path",
            F.substring_index("file_path", "/", 1).alias("section"),
            "n_bytes",
            "sha256",
        )


def _place(
    volume_uri: str, overwrite: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, volume_path = fs.FileSystem.from_uri(volume_uri)

    def stage_file(source_path: str, value: pa.Scalar) -> str | None:
        relative_path = source_path.removesuffix(".gz")
        if {"", ".", ".."} & set(relative_path.split("/")):
            return "is no plain path inside the folder"
        target_path = f"{volume_path}/files/{relative_path}"
        if not overwrite and file_system.get_file_info(target_path).is_file:
            return None
        with open_content(value) as stream:
            data = stream.read()
        if relative_path != source_path and (data := _gunzip(data)) is None:
            return "cannot be unpacked completely"
        temp_path = f"{volume_path}/_incoming/{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(data)
        file_system.create_dir(posixpath.dirname(target_path))
        file_system.move(temp_path, target_path)
        return None

    for batch in batches:
        errors = pa.array(
            [stage_file(path.as_py(), value) for path, value in zip(*batch.columns)],
            pa.string(),
        )
        yield pa.record_batch(
            {"file_path": batch["file_path"], "problem": errors}
        ).drop_null()


def _gunzip(compressed: bytes) -> bytes | None:
    """Decompress gzip data, returning None if the input is empty, truncated or corrupt."""
    try:
        return gzip.decompress(compressed) if compressed else None
    except (OSError, EOFError, zlib.error):
        return None


def _compute_sizes_and_checksums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests = [], []
        for uri in batch["file_uri"]:
            with open_content(uri) as stream:
                digests.append(hashlib.file_digest(stream, "sha256").hexdigest())
                sizes.append(stream.tell())
        columns = {
            "n_bytes": pa.array(sizes, pa.int64()),
            "sha256": pa.array(digests, pa.string()),
        }
        yield pa.record_batch({"file_path": batch["file_path"], **columns})
