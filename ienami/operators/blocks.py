"""Cogroup two DataFrames by key, splitting large groups into blocks that fit in a single task."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ienami.operators.joins import skew_aware_join
from ienami.sources.folders import materialize

ROWS_PER_BLOCK = 100_000


def count_blocks(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `left_blocks` and `right_blocks` counts for keys that need more than one block on either side."""
    is_left = F.col("is_left")
    tagged_keys = left.select(*key, F.lit(True).alias("is_left")).union(
        right.select(*key, F.lit(False))
    )
    block_counts = (
        F.greatest(F.ceil(F.count_if(side_condition) / ROWS_PER_BLOCK), F.lit(1)).alias(
            name
        )
        for name, side_condition in (
            ("left_blocks", is_left),
            ("right_blocks", ~is_left),
        )
    )
    return materialize(
        tagged_keys.groupBy(*key)
        .agg(*block_counts)
        .filter(F.col("left_blocks") + F.col("right_blocks") > 2)
    )


def apply_to_blocks(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    together: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to every pair of left and right blocks for each key. Blocks may be empty.

    Most keys fit in a single block on both sides. Skewed keys are hash-partitioned into multiple blocks. Right rows
    with equal values in the `together` columns stay in the same block.
    """
    block_counts = count_blocks(left, right, key)
    hash_cols = {"left": left.columns, "right": together or right.columns}

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        block_ids = {
            side: F.pmod(
                F.xxhash64(*hash_cols[side]), F.coalesce(f"{side}_blocks", F.lit(1))
            ),
            other_side: F.explode(
                F.sequence(F.lit(0), F.coalesce(f"{other_side}_blocks", F.lit(1)) - 1)
            ),
        }
        key_exprs = [*map(F.col, key), block_ids["left"], block_ids["right"]]
        group_keys = {f"_{side}_{i}": expr for i, expr in enumerate(key_exprs)}
        joined_df = skew_aware_join(df, block_counts, key, "left", spread_by=df.columns)
        return joined_df.select(
            *df.columns, *(expr.alias(name) for name, expr in group_keys.items())
        ).groupBy(*group_keys)

    return (
        group_by_block_pair(left, "left", "right")
        .cogroup(group_by_block_pair(right, "right", "left"))
        .applyInArrow(func, schema)
    )
