"""Upserts of versioned records into a target table."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ienami.operators.joins import estimate_input_bytes, is_broadcastable
from ienami.operators.ranking import latest_per_key
from ienami.sources.folders import materialized
from ienami.sources.warehouse import SIGN_COLUMN, Table, key_range

# Pruning costs an extra scan of the batch, which is worthwhile once the target is this many times the batch size.
PRUNE_FROM_RATIO = 5


def to_signed_changes(
    df: DataFrame, key: Sequence[str], new_row: Column, old_row: Column
) -> DataFrame:
    """Emit the `new_row` struct as an insert (+1) and `old_row` as a retraction (-1) per key, skipping null structs."""
    changes = F.array(
        F.struct(new_row.alias("_row"), F.lit(1).alias(SIGN_COLUMN)),
        F.struct(old_row.alias("_row"), F.lit(-1).alias(SIGN_COLUMN)),
    )
    return (
        df.select(*key, F.inline(changes))
        .filter(F.col("_row").isNotNull())
        .select(*key, "_row.*", SIGN_COLUMN)
    )


def upsert(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
    bulky: Sequence[str] = (),
    wins_ties: bool = False,
) -> None:
    """Upsert the latest version of each key, unless the table already holds the same or a newer version.

    The operation is idempotent and tolerates duplicate and out-of-order records. With `wins_ties`, an incoming row
    also replaces a different row of the same version. Only changed rows are written, partitioned by key range if the
    first key column is a bigint. Stored values of `bulky` columns are never read, so they are null in retractions.
    """
    latest = latest_per_key(rows, key, version_cols)
    in_ranges = isinstance(rows.schema[key[0]].dataType, LongType)
    if not table.version:
        table.amend(latest.withColumn(SIGN_COLUMN, F.lit(1)), key, in_ranges=in_ranges)
        return

    value_fields = [field for field in rows.schema if field.name not in key]
    old_values = (
        F.lit(None).cast(f.dataType).alias(f.name) if f.name in bulky else F.col(f.name)
        for f in value_fields
    )
    new_row = F.struct(*(field.name for field in value_fields))
    old_row = F.col("_old")
    new_version = F.struct(*version_cols)
    old_version = F.struct(*(old_row[column].alias(column) for column in version_cols))
    should_update = (
        (new_version >= old_version) & (new_row != old_row)
        if wins_ties
        else new_version > old_version
    )
    with _read_pruned_target(table, rows, key, in_ranges) as target:
        joined = latest.join(
            target.select(*key, F.struct(*old_values).alias("_old")), list(key), "left"
        )
        changes = to_signed_changes(
            joined.filter(old_row.isNull() | should_update), key, new_row, old_row
        )
        table.amend(
            changes.select(*rows.columns, SIGN_COLUMN), key, in_ranges=in_ranges
        )


@contextmanager
def _read_pruned_target(
    table: Table, rows: DataFrame, key: Sequence[str], in_ranges: bool
) -> Iterator[DataFrame]:
    """Yield the target rows, pruning a large table by the batch's keys to reduce the scan and the shuffle.

    With `in_ranges`, only the batch's key ranges are read. If the batch's keys are small enough to broadcast, a
    semi-join filters the target without a shuffle.
    """
    target = table.read()
    if estimate_input_bytes(target) < PRUNE_FROM_RATIO * estimate_input_bytes(
        rows
    ) or is_broadcastable(target):
        yield target
        return
    with materialized(rows.select(*key)) as keys:
        if in_ranges:
            target = table.read(
                ranges=keys.agg(F.collect_set(key_range(key[0]))).first()[0]
            )
        yield (
            target.join(F.broadcast(keys.distinct()), list(key), "left_semi")
            if is_broadcastable(keys)
            else target
        )


def compute_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the signed changes between two snapshots of distinct rows, omitting unchanged rows."""
    signed = before.withColumn(SIGN_COLUMN, F.lit(-1)).unionByName(
        after.withColumn(SIGN_COLUMN, F.lit(1))
    )
    return (
        signed.groupBy(*after.columns)
        .agg(F.sum(SIGN_COLUMN).cast("int").alias(SIGN_COLUMN))
        .filter(F.col(SIGN_COLUMN) != 0)
    )


def synchronize(table: Table, rows: DataFrame, key: Sequence[str]) -> None:
    """Update the table to match `rows` exactly, writing only the changes. `rows` must be unique by key."""
    if table.version:
        table.amend(compute_changes(table.read(), rows), key)
    else:
        table.append(rows)
