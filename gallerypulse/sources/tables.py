"""A common interface for reading declared tables from a folder, a warehouse or a database."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.operators.frames import union_all
from gallerypulse.schema import FACTS, Fact, Table, get_table


def as_presses(df: DataFrame, fact: Fact, *extra_columns: str) -> DataFrame:
    """Project fact rows onto the common press schema: `PRESS_KEY` plus `extra_columns`."""
    return df.selectExpr(
        f"'{fact.name}' AS fact",
        "time_at",
        "exhibition_id",
        f"{fact.kind_column} AS kind_id",
        *extra_columns,
    )


def as_fact_rows(presses_df: DataFrame, fact: Fact) -> DataFrame:
    """Filter presses to the given fact and select its natural key columns."""
    fact_df = presses_df.filter(f"fact = '{fact.name}'")
    return fact_df.selectExpr(
        "time_at", "exhibition_id", f"kind_id AS {fact.kind_column}"
    )


class TableSource(ABC):
    """Base class for data sources that provide the declared tables."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the full table with its declared schema."""

    def has(self, table: Table) -> bool:
        """Return whether the table exists. Only an uninitialized store has missing tables."""
        return True

    def read_named(self, name: str) -> DataFrame:
        """Read a table by name, rejecting any name that is not a declared table."""
        return self.read(get_table(name))

    def stored_presses(self, facts: Iterable[Fact] = FACTS) -> DataFrame:
        """Return the stored ratings and requests as `PRESS_KEY` plus `fact_id`."""
        return union_all(
            as_presses(
                self.read(fact.stored), fact, f"{fact.stored.id_column} AS fact_id"
            )
            for fact in facts
        )

    def staged_presses(self, facts: Iterable[Fact] = FACTS) -> DataFrame:
        """Return the staged ratings and requests as `PRESS_KEY` plus `batch_id`."""
        return union_all(
            as_presses(self.read(fact.staging), fact, "batch_id") for fact in facts
        )


class DataFolder(TableSource):
    """A folder with one Parquet file or directory per table, named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark)
        self.path = str(path).rstrip("/")

    def path_of(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path_of(table))


Source = str | TableSource


def open_tables(spark: SparkSession, source: Source) -> TableSource:
    """Resolve `source` to a `TableSource`, wrapping a path in a `DataFolder`."""
    return source if isinstance(source, TableSource) else DataFolder(spark, source)


def has_fewer_partitions_than_cores(df: DataFrame) -> bool:
    """Return whether `df` has too few partitions to use every core."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition round-robin across all cores, so that duplicate rows do not cause skew."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def read_for_decoding(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table that costs more to decode than to shuffle, repartitioning it only if small."""
    df = open_tables(spark, source).read(table)
    return repartition_across_cores(df) if has_fewer_partitions_than_cores(df) else df
