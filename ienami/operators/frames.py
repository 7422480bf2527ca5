"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals as a relation that the optimizer can inspect and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix all column names except those in `keep`."""
    return df.toDF(*(name if name in keep else prefix + name for name in df.columns))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `n_rows` for each table using a single aggregation."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = create_literal_df(
        spark, [(name, 0) for name in tables], "table_name string, n_rows int"
    )
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), F.lit(1).alias("n_rows"))
        for name, df in tables.items()
    )
    return (
        union_all([zero_counts, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
