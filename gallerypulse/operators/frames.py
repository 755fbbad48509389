"""Build and combine DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. They must all have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a plan literal, avoiding `createDataFrame`'s Python tasks."""
    return spark.sql(
        "SELECT inline(from_json(:rows, :schema))",
        args={"rows": json.dumps(rows), "schema": f"ARRAY<STRUCT<{ddl}>>"},
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], ddl).limit(0)


def join_on_key(
    left: DataFrame, right: DataFrame, key_columns: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe key equality. `right` must have one row per key.

    This tolerates hot keys in `left`. Adaptive query execution only splits a skewed partition if
    both sides come directly from a shuffle, which an aggregate joined on its own grouping columns
    does not. Null-safe keys hash differently, which forces that side to be reshuffled.
    """
    renamed = right.withColumnsRenamed({name: f"other_{name}" for name in key_columns})
    join_condition = expr(
        " AND ".join(f"{name} <=> other_{name}" for name in key_columns)
    )
    return left.join(renamed, join_condition, how).drop(
        *(f"other_{name}" for name in key_columns)
    )
