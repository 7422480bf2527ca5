"""The landing zone, where the business feeds arrive as CSV.

    <feed>/export-000001/part-*.csv                    master data
    <feed>/export-000002/day=2026-01-03/part-*.csv     a daily partition

Files are immutable once published, since a running load may be reading them. A re-exported day is written to a
later export, which supersedes the earlier partition for that day.
"""

import os
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ienami.sources.folders import FILE_STREAM_OPTIONS, Folder, materialize
from ienami.sources.raw import Feed

# Holds the raw text of a record that does not match the schema; null otherwise.
CORRUPT_RECORD_COLUMN = "_unparsed"

# Multiline CSV files are not splittable, so keep each file small enough for a single task to read quickly.
_ROWS_PER_FILE = 200_000

# RFC 4180 quoting. An unquoted empty field is null and a quoted empty field is an empty string.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": _ROWS_PER_FILE,
}
_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "recursiveFileLookup": True,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    # Spark reads both quoted and unquoted empty fields as null unless nullValue is a sentinel absent from the data.
    "nullValue": "\ufdd0null\ufdd0",
}


def write_csv(rows: DataFrame, folder: Folder, split_by: Sequence[str] = ()) -> None:
    """Write CSV files to a new folder, in a format that round-trips losslessly through `read_csv`."""
    rows.write.options(**_WRITE_OPTIONS).partitionBy(*split_by).csv(folder.path)


def read_csv(
    spark: SparkSession, folders: Sequence[Folder], schema: str | StructType
) -> DataFrame:
    """Recursively read all CSV files in the given folders."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .csv([folder.path for folder in folders])
    )


class PendingExport:
    """Staged files that stay hidden from loads until they are published."""

    def __init__(self, feed_folder: Folder, feed: Feed, rows: DataFrame):
        self._feed_folder = feed_folder
        self._hidden = feed_folder / f"_pending-{uuid.uuid4().hex}"
        if feed.daily:
            write_csv(rows.withColumn("day", F.col("drop_date")), self._hidden, ["day"])
        else:
            write_csv(rows, self._hidden)

    @property
    def days(self) -> list[str]:
        """The dates of the unpublished partitions, in ascending order."""
        return _list_day_partitions(self._hidden)

    def release(self) -> None:
        """Publish all remaining files as one export."""
        self._hidden.move_to(self._next_export())

    def release_days(self, days: Iterable[str]) -> None:
        """Publish the partitions for `days` as one export, skipping days with no pending partition."""
        if days_to_publish := sorted(set(days) & set(self.days)):
            export = self._next_export().create()
            for day in days_to_publish:
                (self._hidden / f"day={day}").move_to(export / f"day={day}")

    def _next_export(self) -> Folder:
        export_numbers = (
            int(export.path.rpartition("-")[2])
            for export in _list_exports(self._feed_folder)
        )
        return self._feed_folder / f"export-{max(export_numbers, default=0) + 1:06}"


class Landing:
    """The folder that holds the exports of all feeds."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | None = None):
        """Open the landing zone at `path`, or create one in scratch space."""
        self.spark = spark
        self.folder = (
            Folder.scratch(spark, "landing") if path is None else Folder(spark, path)
        )

    def prepare(self, feed: Feed, rows: DataFrame) -> PendingExport:
        """Stage an export in one pass over the rows, to be published all at once or day by day."""
        return PendingExport(self.folder / feed.name, feed, rows)

    def export(self, feed: Feed, rows: DataFrame) -> None:
        """Write and publish an export. Its partitions supersede earlier ones for the same days only."""
        self.prepare(feed, rows).release()

    def not_yet_landed(self, feed: Feed, rows: DataFrame) -> DataFrame | None:
        """Return the rows not yet exported, counting duplicates, or None if exports exist and contain every row."""
        exports = _list_exports(self.folder / feed.name)
        if not exports:
            return rows
        missing_df = materialize(
            rows.exceptAll(read_csv(self.spark, exports, feed.schema))
        )
        return None if missing_df.isEmpty() else missing_df

    def read(self, feed: Feed) -> DataFrame:
        """Read the latest partition for each day, or the latest export of a master data feed."""
        exports = _list_exports(self.folder / feed.name)
        latest_partitions = {
            day: export / f"day={day}"
            for export in exports
            for day in _list_day_partitions(export)
        }
        return read_csv(
            self.spark, list(latest_partitions.values()) or exports[-1:], feed.schema
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Stream the records of every export as they arrive, including `CORRUPT_RECORD_COLUMN`."""
        reader = self.spark.readStream.schema(
            f"{feed.schema}, {CORRUPT_RECORD_COLUMN} string"
        ).options(**_READ_OPTIONS)
        return reader.options(**FILE_STREAM_OPTIONS).csv(
            (self.folder / feed.name).create().path
        )


def _list_exports(feed_folder: Folder) -> list[Folder]:
    return [
        feed_folder / name for name in feed_folder.names() if name.startswith("export-")
    ]


def _list_day_partitions(export: Folder) -> list[str]:
    return [
        name.removeprefix("day=") for name in export.names() if name.startswith("day=")
    ]
