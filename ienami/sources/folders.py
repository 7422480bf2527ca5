"""Folders on shared storage, and scratch space for intermediate results."""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

FILE_STREAM_OPTIONS = {
    # By default, Spark never reads new files dated a week before the newest, such as copies with preserved timestamps.
    "maxFileAge": "365000d",
    # Limit the micro-batch size when processing a backlog.
    "maxBytesPerTrigger": 64 << 30,
}


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, with scheme and authority, which resolves identically in every process."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The `qualified` path, percent-encoded so that tasks can open it with Arrow's file systems."""
        return quote(self.qualified, safe="/:@")

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._hadoop_path):
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entries[i].getPath().getName() for i in range(len(entries)))
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file atomically. An existing file is never overwritten."""
        temp_file = self / f".{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: "Folder") -> None:
        """Move this file or folder to `target`. The target must not exist, but its parent must."""
        if self._file_system.exists(target._hadoop_path):
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Create a temporary folder in the shared checkpoint directory. It is deleted when the application exits."""
        folder = (
            cls(spark, _checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
        ).create()
        folder._file_system.deleteOnExit(folder._hadoop_path)
        return folder


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ienami-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so that it is computed only once.

    Unlike caching, this survives executor loss and gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(rows, Folder.scratch(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch folder when the context exits."""
    folder = Folder.scratch(rows.sparkSession, "step")
    try:
        yield _materialize_to_parquet(rows, folder)
    finally:
        folder._file_system.delete(folder._hadoop_path, True)


def _materialize_to_parquet(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
