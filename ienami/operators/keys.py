"""Primary, logical and foreign key checks. Rows are aggregated to per-key counts before any join."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from ienami.operators.frames import create_literal_df, union_all
from ienami.operators.quality import RuleViolation


class ForeignKey(NamedTuple):
    """A column of a child table whose values must exist in a column of a parent table."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def _count_rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))


def _fingerprint(df: DataFrame, ignored: Sequence[str]) -> Column:
    """Return a 64-bit row hash that is sensitive to null positions and array nesting."""
    hash_inputs = [F.lit(0)]
    for field in df.drop(*ignored).schema:
        value = F.col(field.name)
        hash_inputs += [
            value.isNull(),
            value if isinstance(field.dataType, AtomicType) else F.to_json(value),
        ]
    return F.xxhash64(*hash_inputs)


def profile_key(
    df: DataFrame, key_columns: Sequence[str], ignored: Sequence[str] = ()
) -> DataFrame:
    """Return a single row with counts of null, duplicate and conflicting keys.

    A key conflicts if its rows differ outside the `ignored` columns. Rows are compared by fingerprint, so wide
    columns are never shuffled.
    """
    key_not_null = F.lit(True)
    for column in key_columns:
        key_not_null &= F.col(column).isNotNull()
    return (
        df.select(
            *key_columns, _fingerprint(df, [*key_columns, *ignored]).alias("_content")
        )
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("_rows"),
            (F.min("_content") != F.max("_content")).alias("_conflicts"),
        )
        .agg(
            _count_rows_where(F.lit(True)).alias("n_rows"),
            _count_rows_where(~key_not_null).alias("n_null_key_rows"),
            F.count_if(key_not_null).alias("n_keys"),
            F.count_if(key_not_null & (F.col("_rows") > 1)).alias("n_repeated_keys"),
            F.count_if(key_not_null & F.col("_conflicts")).alias("n_conflicting_keys"),
        )
    )


def count_key_violations(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return `n_rows`, `n_null_key_rows` and `n_repeated_keys` for each table in `keys`, treating nulls as equal.

    `n_repeated_rows` counts rows with a duplicate key, and `n_null_or_repeated_rows` those with a null or duplicate key.
    Keys are cast to strings so that all tables share one aggregation.
    """
    spark = next(iter(tables.values())).sparkSession
    string_keys_df = union_all(
        tables[name].select(
            F.lit(name).alias("table_name"),
            F.array(*(F.col(column).cast("string") for column in key)).alias("_key"),
        )
        for name, key in keys.items()
    )
    key_counts_df = string_keys_df.groupBy("table_name", "_key").agg(
        F.count("*").alias("_rows")
    )
    zero_counts_df = create_literal_df(
        spark, [(name, 0) for name in keys], "table_name string, _rows bigint"
    )
    has_null = F.exists("_key", lambda part: part.isNull())
    is_duplicate = F.col("_rows") > 1
    return (
        union_all([key_counts_df, zero_counts_df])
        .groupBy("table_name")
        .agg(
            F.sum("_rows").alias("n_rows"),
            _count_rows_where(has_null).alias("n_null_key_rows"),
            F.count_if(is_duplicate).alias("n_repeated_keys"),
            _count_rows_where(is_duplicate).alias("n_repeated_rows"),
            _count_rows_where(has_null | is_duplicate).alias("n_null_or_repeated_rows"),
        )
    )


def require_valid_keys(violations_df: DataFrame, nulls_allowed: bool = False) -> None:
    """Raise `RuleViolation` if a `count_key_violations` report (one row per table) shows invalid keys."""
    failures = {}
    for row in violations_df.collect():
        if row.n_repeated_keys:
            failures[f"{row.table_name}.key_unique"] = row.n_repeated_keys
        if row.n_null_key_rows and not nulls_allowed:
            failures[f"{row.table_name}.key_present"] = row.n_null_key_rows
    if failures:
        raise RuleViolation(failures)


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return `n_rows`, `n_null`, `n_orphans` and the distinct count `n_missing_keys` for each foreign key.

    Nulls do not count as orphans. Each child and each parent is read once, and all keys share one join.
    """
    spark = next(iter(tables.values())).sparkSession
    parents = sorted({(fk.parent_table, fk.parent_column) for fk in foreign_keys})

    def build_fk_struct(fk: ForeignKey) -> Column:
        return F.struct(
            F.lit(foreign_keys.index(fk)).alias("_link"),
            F.lit(parents.index((fk.parent_table, fk.parent_column))).alias("_parent"),
            F.col(fk.child_column).alias("_value"),
        )

    child_keys_df = union_all(
        tables[child].select(
            F.inline(
                F.array(
                    *(
                        build_fk_struct(fk)
                        for fk in foreign_keys
                        if fk.child_table == child
                    )
                )
            )
        )
        for child in dict.fromkeys(fk.child_table for fk in foreign_keys)
    )
    parent_keys_df = union_all(
        tables[table]
        .select(F.lit(index).alias("_parent"), F.col(column).alias("_value"))
        .distinct()
        for index, (table, column) in enumerate(parents)
    )
    is_orphan = F.col("_value").isNotNull() & F.col("_known").isNull()
    counts_df = (
        child_keys_df.groupBy("_link", "_parent", "_value")
        .agg(F.count("*").alias("_rows"))
        .join(
            parent_keys_df.withColumn("_known", F.lit(True)),
            ["_parent", "_value"],
            "left",
        )
        .groupBy("_link")
        .agg(
            F.sum("_rows").alias("n_rows"),
            _count_rows_where(F.col("_value").isNull()).alias("n_null"),
            _count_rows_where(is_orphan).alias("n_orphans"),
            F.count_if(is_orphan).alias("n_missing_keys"),
        )
    )
    foreign_keys_df = create_literal_df(
        spark,
        [
            (index, fk.child_table, fk.child_column)
            for index, fk in enumerate(foreign_keys)
        ],
        "_link int, child_table string, child_column string",
    )
    return foreign_keys_df.join(counts_df, "_link", "left").drop("_link").fillna(0)
