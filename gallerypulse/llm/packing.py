"""Bin-pack document pieces into as few training sequences as possible, without splitting any.

Spark counts the pieces of each length. The resulting histogram has at most `capacity` rows and is
used to build one packing plan for the whole corpus. Spark then numbers the pieces within each
length, and that number determines the piece's slot in the plan.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)

from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.llm.bin_plan import BinGroup, plan_bins
from gallerypulse.llm.documents import unique_column_name, flatten_struct
from gallerypulse.operators.frames import create_literal_df
from gallerypulse.runtime import materialize_to_parquet
from gallerypulse.settings import SLICE_ROWS

_GROUPS_PER_TASK = 4


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` (contiguous from 0) and `offset` to rows of `doc_id`, `piece`, `length`.

    Every row gets its own slot, including duplicates. Pieces of equal length are ordered by a
    hash of their id, so the result does not depend on the partitioning. A length that is null or
    outside 1 to `capacity` raises an error.
    """
    materialized = materialize_to_parquet(
        pieces.select(
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            xxhash64("doc_id", "piece").alias("order"),
            struct("*").alias("row"),
        )
    )
    # Only `capacity` lengths are valid, so one extra row is enough to detect out-of-range values.
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    placement = _piece_placement(plan_bins(histogram, capacity))
    temp_col = unique_column_name(pieces, "seat")
    assigned = _number_within_length(materialized, histogram).select(
        "row.*", placement.alias(temp_col)
    )
    return flatten_struct(assigned, col(temp_col)).drop(temp_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and `parts` (`offset`, `doc_id`, `piece`)."""
    sorted_parts = "sort_array(collect_list(struct(offset, doc_id, piece, ids)))"
    return (
        packed.groupBy("sequence_id")
        .agg(*aliased_columns(parts=sorted_parts))
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
            "transform(parts, part -> struct(part.offset, part.doc_id, part.piece)) AS parts",
        )
    )


def _number_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based `number` within each length, bucketing frequent lengths to avoid skew."""
    spark = pieces.sparkSession
    target_groups = _GROUPS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_group = min(
        SLICE_ROWS.of(spark), 1 + sum(histogram.values()) // target_groups
    )
    group_counts = [
        {"length": length, "groups": -(-n // rows_per_group)}
        for length, n in histogram.items()
    ]
    group_counts_df = create_literal_df(spark, group_counts, "length LONG, groups LONG")
    # Groups are contiguous ranges of `order`, so the group count does not affect the result.
    grouped = pieces.join(broadcast(group_counts_df), "length").withColumn(
        "group", expr("((order >> 32) + 2147483648) * groups >> 32")
    )
    group_offsets = (
        grouped.groupBy("length", "group")
        .count()
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY length ORDER BY group) - count AS first"
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("order")
    )
    number = col("first") + row_number - 1
    return grouped.join(group_offsets, ["length", "group"]).withColumn("number", number)


def _piece_placement(plan: list[BinGroup]) -> Column:
    """Map a piece's `length` and `number` to its `sequence_id` and `offset` in the plan."""
    runs, first_sequence = [], 0
    for bin_group in plan:
        offset = 0
        for length, copies in bin_group.contents:
            runs.append(
                (length, first_sequence, offset, copies, copies * bin_group.count)
            )
            offset += length * copies
        first_sequence += bin_group.count
    lengths, sequences, offsets, per_bin, slot_counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    first_slots = slot_counts.cumsum() - slot_counts

    @arrow_udf("sequence_id LONG, offset LONG")
    def look_up_placement(length: pa.Array, number: pa.Array) -> pa.Array:
        slot = first_slots[lengths.searchsorted(length.to_numpy())] + number.to_numpy()
        run = first_slots.searchsorted(slot, "right") - 1
        bin_index, copy_index = np.divmod(slot - first_slots[run], per_bin[run])
        columns = [sequences[run] + bin_index, offsets[run] + copy_index * lengths[run]]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return look_up_placement("length", "number")
