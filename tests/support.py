"""Helpers for comparing results with reference SQL in DuckDB and inspecting Spark execution."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gallerypulse.schema import INCOMING_TABLES, STORED_TABLES
from gallerypulse.statements import expand_statement_refs


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against a data folder's tables, expanding `{{statement}}` references."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in STORED_TABLES + INCOMING_TABLES:
            path = Path(folder, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table.name)
        return pa.table(conn.sql(expand_statement_refs(sql)))


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return sorted rows, with timestamps as epoch microseconds and dates as epoch days."""

    def normalize_column(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if pa.types.is_date(column.type):
            return column.cast(pa.int32()).to_pylist()
        return column.to_pylist()

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*map(normalize_column, table.columns)), key=lambda row: repr(sort_key(row))
    )


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert rows match in any order, including duplicates. Floats must agree to nine digits."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row)
        assert all(map(values_match, row, expected_row)), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    expected = run_sql(folder, sql)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop shuffle outputs and persisted RDD blocks to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]
