"""Utilities for balancing load across tasks, particularly in equi-joins with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the most frequent keys are salted. Any other key holds at most 1 / MAX_HOT_KEYS of the rows. This also bounds
# the size of the hot key list, which is the only data broadcast for salting.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 5_000
MAX_SALTS = 2_048
# Key frequencies are estimated from a 1-in-N sample. Sampling only affects salting; all rows are still joined.
ROWS_PER_OBSERVATION = 100


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files and relations from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(rows) <= threshold


def repartition_if_small(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition a small input across all cores before costly per-row work. Large inputs have enough partitions."""
    if not is_broadcastable(rows):
        return rows
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, F.xxhash64(*by)
    )


def skew_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `fact_df`, whose join keys may be skewed, to `lookup_df`, whose join keys are not.

    The lookup is broadcast if its total input is small, unless its plan contains an explode, in which case adaptive
    query execution decides based on its actual size. A small fact input cannot overload a task and is joined directly.
    Otherwise, one pass detects hot keys. Their fact rows are salted with a hash of the `spread_by` columns, and their
    lookup rows are replicated once per salt. Salts are deterministic, so task retries produce the same output.

    `how` is inner, left, left_semi or left_anti, and `where` is an additional join condition.
    """
    if is_broadcastable(lookup_df) and not _has_explode(lookup_df):
        return _join(fact_df, F.broadcast(lookup_df), on, how, where, nulls_match)
    if is_broadcastable(fact_df):
        return _join(fact_df, lookup_df, on, how, where, nulls_match)

    salt_counts_df = (
        fact_df.filter(
            F.pmod(F.hash(*spread_by, F.lit("observed")), F.lit(ROWS_PER_OBSERVATION))
            == 0
        )
        .groupBy(*on)
        .agg((F.count("*") * ROWS_PER_OBSERVATION).alias("_rows"))
        .filter(F.col("_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("_rows"), *on)
        .limit(MAX_HOT_KEYS)
        .select(
            *on,
            F.least(F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )
    hot_keys_arrow = salt_counts_df.toArrow()
    if not hot_keys_arrow.num_rows:
        return _join(fact_df, lookup_df, on, how, where, nulls_match)
    hot_keys_df = fact_df.sparkSession.createDataFrame(
        hot_keys_arrow, salt_counts_df.schema
    )

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            _join(rows, F.broadcast(hot_keys_df), on, "left", None, True)
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_fact_df = add_salt(fact_df, F.pmod(F.xxhash64(*spread_by), num_salts))
    salted_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(
        salted_fact_df, salted_lookup_df, [*on, "_salt"], how, where, nulls_match
    ).drop("_salt")


def _has_explode(rows: DataFrame) -> bool:
    patterns = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return rows._jdf.queryExecution().analyzed().containsPattern(patterns.GENERATE())


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None,
    nulls_match: bool,
) -> DataFrame:
    right_key_aliases = {column: f"_right_{column}" for column in on}
    conditions = [
        (
            F.col(column).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(column) == F.col(alias)
        )
        for column, alias in right_key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_key_aliases), conditions, how).drop(
        *right_key_aliases.values()
    )
