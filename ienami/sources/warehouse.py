"""Versioned Parquet tables with atomic overwrites and incremental updates.

Plain Parquet has no MERGE, and overwriting a folder destroys the old table before the new one is complete. Each
write therefore goes to a new folder, and a small commit file then lists the folders that make up the table:

    <table>/v000001-…/              full snapshot
    <table>/v000002-…/_sign=1/      inserted rows
    <table>/v000002-…/_sign=-1/     deleted rows (tombstones)
    <table>/_commits/000002.json

A failed write leaves the table unchanged, an incremental update writes only the changed rows, and no files are
deleted. Each table assumes a single writer at a time.

A table with a numeric key can be partitioned by key range, as in `v000002-…/_range=17/_sign=1/`. A batch then
reads only the ranges containing its keys, and only ranges that have accumulated many deltas are compacted.
"""

import json
import os
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ienami.session import run_concurrently
from ienami.sources.folders import Folder

SIGN_COLUMN = "_sign"
_VERSION_COLUMN = "_version"
_KEY_RANGE_COLUMN = "_range"

# Deltas are compacted into a new snapshot once a table, or one of its key ranges, spans more folders than this.
MAX_PARTS = 60
# Ranges wrap around, so the number of partitions stays bounded even for keys spread over all 64 bits.
KEYS_PER_RANGE = 1 << 22
KEY_RANGES = 1024


def key_range(column: str) -> Column:
    """Return the range partition number for a numeric key column."""
    return F.pmod(
        F.call_function("div", F.col(column), F.lit(KEYS_PER_RANGE)), F.lit(KEY_RANGES)
    ).alias(_KEY_RANGE_COLUMN)


@dataclass(frozen=True)
class _Commit:
    schema: dict
    progress: dict[str, int]
    parts: list[str]
    key: list[str] = field(default_factory=list)
    changed_parts: list[str] | None = None


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write whose rows can be validated before `publish` makes them visible to readers."""

    rows: DataFrame
    publish: Callable[[], None]


class Table:
    """A versioned warehouse table. Versions start at 1; version 0 means the table has never been written."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._commits = folder / "_commits"

    @property
    def version(self) -> int:
        """The latest committed version."""
        return max(
            (int(name.removesuffix(".json")) for name in self._commits.names()),
            default=0,
        )

    @property
    def progress(self) -> dict[str, int]:
        """The input offsets recorded by the latest commit, such as the source table versions it processed."""
        version = self.version
        return self._commit(version).progress if version else {}

    def read(
        self, version: int | None = None, ranges: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table at `version`, or the latest by default. If `ranges` is given, prune all other key ranges."""
        commit = self._commit(self.version if version is None else version)
        if ranges is not None:
            selected_ranges = {None, *ranges}
            commit = replace(
                commit,
                parts=[
                    part
                    for part in commit.parts
                    if _parse_key_range(part) in selected_ranges
                ],
            )
        return self._rows(commit)

    def draft(
        self, rows: DataFrame, progress: Mapping[str, int] | None = None
    ) -> StagedWrite:
        """Stage `rows` as the next full snapshot without committing it."""
        version = self.version + 1
        commit = _Commit(
            rows.schema.jsonValue(), dict(progress or {}), self._write(rows, version)
        )
        return StagedWrite(self._rows(commit), partial(self._publish, commit, version))

    def replace(
        self, rows: DataFrame, progress: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame over the written data."""
        staged_write = self.draft(rows, progress)
        staged_write.publish()
        return staged_write.rows

    def append(
        self, rows: DataFrame, progress: Mapping[str, int] | None = None
    ) -> None:
        """Append `rows` to the table."""
        self.amend(rows.withColumn(SIGN_COLUMN, F.lit(1)), progress=progress)

    def amend(
        self,
        changes_df: DataFrame,
        key: Sequence[str] = (),
        progress: Mapping[str, int] | None = None,
        in_ranges: bool = False,
    ) -> None:
        """Apply signed changes: sign 1 inserts a row, and sign -1 deletes all earlier rows with the same key.

        `progress` is committed atomically with the rows, so an incremental consumer resumes exactly where it stopped.
        `in_ranges` partitions the rows by the `key_range` of the first key column.
        """
        version = self.version + 1
        previous_commit = (
            self._commit(version - 1) if version > 1 else _Commit({}, {}, [])
        )
        range_key = key[0] if in_ranges else None
        changed_parts = self._write(
            changes_df.withColumn(_VERSION_COLUMN, F.lit(version)),
            version,
            range_key,
            SIGN_COLUMN,
        )
        schema = changes_df.drop(SIGN_COLUMN).schema.jsonValue()
        commit = _Commit(
            schema,
            dict(progress or {}),
            previous_commit.parts + changed_parts,
            list(key) or previous_commit.key,
            changed_parts,
        )

        # A part without a key range may contain any key, so if one exists the table is compacted as a whole.
        compaction_group = (
            _parse_key_range
            if None not in map(_parse_key_range, commit.parts)
            else lambda _: None
        )
        part_counts = Counter(map(compaction_group, commit.parts))
        if parts_to_compact := [
            part
            for part in commit.parts
            if part_counts[compaction_group(part)] > MAX_PARTS
        ]:
            compacted_parts = self._write(
                self._rows(replace(commit, parts=parts_to_compact)), version, range_key
            )
            commit = replace(
                commit,
                parts=[
                    *sorted({*commit.parts} - {*parts_to_compact}),
                    *compacted_parts,
                ],
            )
        self._publish(commit, version)

    def changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return the signed changes after `from_version`, up to and including `to_version`."""
        if not from_version:
            return self.read(to_version).withColumn(SIGN_COLUMN, F.lit(1))
        parts_per_commit = [
            self._commit(version).changed_parts
            for version in range(from_version + 1, to_version + 1)
        ]
        if None in parts_per_commit:
            inserts_df = self.read(to_version)
            deletes_df = self.read(from_version)
        else:
            inserts_df, deletes_df = (
                self._scan(self._commit(to_version), parts)
                for parts in _split_parts_by_sign(chain(*parts_per_commit))
            )
        return (
            inserts_df.withColumn(SIGN_COLUMN, F.lit(1))
            .unionByName(deletes_df.withColumn(SIGN_COLUMN, F.lit(-1)))
            .drop(_VERSION_COLUMN)
        )

    def superseded_folders(self) -> list[str]:
        """List the folders not referenced by the current version, which a storage retention policy can expire."""
        commit = self._commit(self.version)
        referenced_folders = {
            part.partition("/")[0]
            for part in ("_commits", *commit.parts, *(commit.changed_parts or ()))
        }
        return [
            (self.folder / name).path
            for name in self.folder.names()
            if name not in referenced_folders
        ]

    def _commit(self, version: int) -> _Commit:
        if not version:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return _Commit(**json.loads(self._commits.read_text(f"{version:06}.json")))

    def _publish(self, commit: _Commit, version: int) -> None:
        self._commits.write_text(f"{version:06}.json", json.dumps(asdict(commit)))

    def _write(
        self,
        rows: DataFrame,
        version: int,
        range_key: str | None = None,
        *split_by: str,
    ) -> list[str]:
        """Write `rows` to a new folder and return the relative paths of its leaf partitions."""
        if range_key:
            split_by = (_KEY_RANGE_COLUMN, *split_by)
            rows = rows.select("*", key_range(range_key)).sortWithinPartitions(
                *split_by, range_key
            )
        parts = [f"v{version:06}-{uuid.uuid4().hex[:12]}"]
        rows.write.partitionBy(*split_by).parquet((self.folder / parts[0]).path)
        for column in split_by:
            parts = [
                f"{part}/{name}"
                for part in parts
                for name in (self.folder / part).names()
                if column in name
            ]
        return parts

    def _scan(self, commit: _Commit, parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema).add(_VERSION_COLUMN, "integer")
        return self.folder.spark.read.schema(schema).parquet(
            *((self.folder / part).path for part in parts)
        )

    def _rows(self, commit: _Commit) -> DataFrame:
        insert_parts, delete_parts = _split_parts_by_sign(commit.parts)
        df = self._scan(commit, insert_parts)
        if delete_parts:
            deletes_df = self._scan(commit, delete_parts)
            is_newer_delete = deletes_df[_VERSION_COLUMN] > F.coalesce(
                df[_VERSION_COLUMN], F.lit(0)
            )
            df = df.join(
                deletes_df,
                [
                    *(df[name].eqNullSafe(deletes_df[name]) for name in commit.key),
                    is_newer_delete,
                ],
                "left_anti",
            )
        return df.drop(_VERSION_COLUMN)


def _parse_key_range(part: str) -> int | None:
    match = re.search(rf"/{_KEY_RANGE_COLUMN}=([0-9]+)", part)
    return int(match[1]) if match else None


def _split_parts_by_sign(parts: Iterable[str]) -> tuple[list[str], list[str]]:
    insert_parts, delete_parts = [], []
    for part in parts:
        (delete_parts if part.endswith(f"{SIGN_COLUMN}=-1") else insert_parts).append(
            part
        )
    return insert_parts, delete_parts


def publish_all(
    staged_writes: Mapping[str, StagedWrite],
    validate: Callable[[dict[str, DataFrame]], object] | None = None,
) -> dict[str, DataFrame]:
    """Commit the staged writes and return their DataFrames. Nothing is committed if `validate` raises."""
    staged_dfs = {
        name: staged_write.rows for name, staged_write in staged_writes.items()
    }
    if validate:
        validate(staged_dfs)
    for staged_write in staged_writes.values():
        staged_write.publish()
    return staged_dfs


class Warehouse:
    """A folder of tables and the checkpoints of the streams that load them."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | None = None):
        """Open the warehouse at `path`, or a new one in scratch space for a trial run."""
        self.spark = spark
        self.folder = (
            Folder.scratch(spark, "warehouse") if path is None else Folder(spark, path)
        )

    def __getitem__(self, name: str) -> Table:
        return Table(self.folder / name)

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        validate: Callable[[dict[str, DataFrame]], object] | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and return DataFrames over the written data.

        `validate` receives the staged tables before any is visible. If it raises, none are committed.
        """
        staged_writes = run_concurrently(
            self.spark,
            {name: partial(self[name].draft, df) for name, df in tables.items()},
        )
        return publish_all(staged_writes, validate)

    def stream_progress(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. It is stored with the tables so both are retained or moved together."""
        return (self.folder / "_streams" / stream_name).path
