"""Top-N selection, deduplication and ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ienami.operators.joins import skew_aware_join


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col` if given.

    Spark applies a row-number limit in every map task before the shuffle (WindowGroupLimit), so a skewed group
    sends at most `limit` rows per task to its reducer.
    """
    row_number_col = rank_col or "_place"
    ranked = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col(row_number_col) <= limit).drop("_place")


def top_with_ties_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the top-ranked rows of each group, including ties. Spark also applies this limit before the shuffle."""
    ranked = df.withColumn(
        "_place", F.rank().over(Window.partitionBy(*group_cols).orderBy(order_by))
    )
    return ranked.filter(F.col("_place") == 1).drop("_place")


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version_cols`. Nulls are treated as oldest."""
    return top_n_per_group(df, key, [F.desc(column) for column in version_cols], 1)


def top_n_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows with a 1-based row number. Only those rows reach the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_rank_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Add `n_peers` (group size), and `n_below` and `n_above` (rows in the group with a lower or higher value).

    The window runs over a histogram of the values rather than over the rows. For low-cardinality values such as
    counts or durations in days, the histogram stays small regardless of group size. Null keys form their own group.
    """
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_peers = F.sum("_rows").over(group_window)
    running_count = F.sum("_rows").over(running_window)
    rank_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumns(
            {
                "n_peers": n_peers,
                "n_below": running_count - F.col("_rows"),
                "n_above": n_peers - running_count,
            }
        )
        .drop("_rows")
    )
    return skew_aware_join(
        df, rank_counts, [*group_cols, value_col], spread_by=id_cols, nulls_match=True
    )
