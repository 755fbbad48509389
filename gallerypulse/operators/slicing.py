"""Range-partition rows into slices of similar size, regardless of key skew.

Slice boundaries come from a sample, which affects load balance but never results. They are
embedded in the plan as literals, so task retries are deterministic.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, get, lit, when

from gallerypulse.functions.expressions import aliased_columns, struct
from gallerypulse.operators.frames import schema_ddl, join_on_key
from gallerypulse.settings import SLICE_ROWS

MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16
_MAX_SALT_BUCKETS = 1_024

# Boundaries are serialized as JSON, which round-trips numbers exactly but not dates or timestamps.
_TO_NUMERIC_SQL = {"timestamp": "unix_micros({})", "date": "unix_date({})"}


def _compute_slice_count(spark: SparkSession, row_count: int, slice_rows: int) -> int:
    """Return 1 if the rows fit in one slice, otherwise enough slices to balance load over cores."""
    if row_count <= slice_rows:
        return 1
    target_parallelism = min(
        4 * spark.sparkContext.defaultParallelism, 4 * row_count // slice_rows
    )
    return min(
        MAX_SLICES,
        row_count,
        max(math.ceil(row_count / slice_rows), target_parallelism),
    )


@dataclass(frozen=True)
class RangeSlicer:
    """A range partitioner over (key, order), with up to about `MAX_SLICES` boundaries in `cuts`.

    A hot key spans many slices. `is_cut_key` is a SQL predicate that is true for every key with
    rows in more than one slice.
    """

    cuts: Sequence[dict] = ()
    is_cut_key: str = "false"
    sort_key: str = "NULL"
    sort_key_type: str = "VOID"

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_columns: Sequence[str],
        order_by: Sequence[str] = (),
        slice_rows: int = 0,
    ) -> RangeSlicer:
        """Compute slice boundaries from a sample of `df`.

        The input is read twice, so it should come from a plain scan, a cache or a checkpoint.
        """
        spark, row_count = df.sparkSession, df.count()
        slice_count = _compute_slice_count(
            spark, row_count, slice_rows or SLICE_ROWS.of(spark)
        )
        if slice_count == 1:
            return cls()
        dtypes = dict(df.dtypes)
        fields = {
            name: _TO_NUMERIC_SQL.get(dtypes[name], "{}").format(name)
            for name in (*key_columns, *order_by)
        }
        sort_key_type = f"STRUCT<{schema_ddl(df.select(*aliased_columns(**fields)))}>"
        sort_key = f"CAST({struct(**fields)} AS {sort_key_type})"
        key_hash = f"xxhash64({', '.join(key_columns) or 0})"

        stride = min(_SAMPLES_PER_SLICE, row_count // slice_count)
        sample = df.sample(slice_count * stride / row_count, seed=0)
        sorted_sample = (
            f"sort_array(collect_list({struct(sort_key=sort_key, key_hash=key_hash)}))"
        )
        boundaries_expr = f"to_json(filter({sorted_sample}, (row, place) -> (place + 1) % {stride} = 0))"
        boundary_rows = json.loads(sample.selectExpr(boundaries_expr).first()[0])
        if not boundary_rows:
            return cls()
        hashes = ", ".join(sorted({f"{row['key_hash']}L" for row in boundary_rows}))
        boundaries = [row["sort_key"] for row in boundary_rows]
        return cls(boundaries, f"{key_hash} IN ({hashes})", sort_key, sort_key_type)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a `slice` index that is non-decreasing in (key, order)."""
        sliced = df.selectExpr("*", "0 AS slice", f"{self.sort_key} AS sort_key")
        # Binary search over the boundaries, with one projection per level so that codegen applies.
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots_json = json.dumps(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = get(
                from_json(lit(pivots_json), f"ARRAY<{self.sort_key_type}>"), "slice"
            )
            branch_bit = when(pivot <= col("sort_key"), 1).otherwise(0)
            sliced = sliced.withColumn("slice", expr("2 * slice") + branch_bit)
        return sliced.drop("sort_key")


def salted_join(
    left: DataFrame, right: DataFrame, key_columns: Sequence[str], how: str
) -> DataFrame:
    """Join like `join_on_key`, salting the hot keys of `left` to spread them over many tasks.

    Only the `right` rows for those keys are replicated. The salt comes from a row's input
    partition id, so even exact duplicates are spread out.
    """
    salted, replicated, salted_key = _salt_hot_keys(left, right, key_columns)
    return join_on_key(salted, replicated, salted_key, how).drop("salt")


def salted_anti_join(
    left: DataFrame, right: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the `left` rows whose key is not in `right`. Null keys never match.

    Both sides may be skewed. `right` is shuffled once, after map-side deduplication.
    """
    salted, replicated, salted_key = _salt_hot_keys(
        left, right.select(*key_columns), key_columns
    )
    return salted.join(replicated.distinct(), salted_key, "left_anti").select(
        *left.columns
    )


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and their join key, adding a `salt` column if any key could be hot."""
    if left.select(*key_columns).dtypes != right.select(*key_columns).dtypes:
        raise TypeError(
            "both sides need the same key types to agree on which keys are hot"
        )
    slicer = RangeSlicer.of(left, key_columns)
    if not slicer.cuts:
        return left, right, list(key_columns)
    salt_buckets = (
        f"IF({slicer.is_cut_key}, {min(_MAX_SALT_BUCKETS, len(slicer.cuts) + 1)}, 1)"
    )
    salted = left.selectExpr("*", f"spark_partition_id() % {salt_buckets} AS salt")
    replicated = right.selectExpr(
        "*", f"explode(sequence(0, {salt_buckets} - 1)) AS salt"
    )
    return salted, replicated, [*key_columns, "salt"]
