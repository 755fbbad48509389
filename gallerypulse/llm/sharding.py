"""Partition a corpus into shards of roughly equal byte size using histogram sort.

Documents are ordered by a hash of their text, which mixes sources and keeps duplicates adjacent.
Each pass counts the exact bytes between candidate boundaries and refines the probes wherever a
boundary is still too far from its target (Kale and Krishnan, 1993). The passes read only keys and
sizes; the documents themselves are shuffled once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.llm.documents import text_or_empty, unique_column_name
from gallerypulse.runtime import materialize_to_parquet

# Salt the key's low bits with the id so that a boundary can split a large group of duplicates.
_ID_BITS = 20
_PROBES_PER_PASS = 4_096
_MIN_PROBES_PER_TARGET = 4
_RANGE_TOLERANCE = 0.25


def stored_size() -> Column:
    """Return a document's byte size in a shard: its UTF-8 text plus one separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    range_bytes: int = 512 << 20,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's consecutive index within that shard.

    Each boundary deviates from its target by at most `tolerance` times the shard size or half the
    largest document, whichever is greater. Duplicate texts share a shard unless that bound forces
    a split; rows with the same id and text always do. Some shards are empty if there are fewer
    documents than shards.

    Each shard is sorted in ranges of up to roughly `range_bytes`, so it need not fit in one task.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    sizes_df = materialize_to_parquet(
        docs.select(_sort_key().alias("key"), stored_size().alias("size"))
    )
    total_bytes, max_doc_bytes = sizes_df.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    if total_bytes == 0:
        return docs.withColumns({"shard": lit(0), "slot": lit(0).cast("long")})

    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_per_shard = math.ceil(
        max(total_bytes / range_bytes, 2 * shuffle_partitions) / num_shards
    )
    range_ids = np.arange(num_shards * ranges_per_shard)
    range_size = total_bytes / len(range_ids)
    is_shard_start = range_ids % ranges_per_shard == 0
    max_errors = np.where(
        is_shard_start,
        tolerance * total_bytes / num_shards,
        _RANGE_TOLERANCE * range_size,
    )
    splitters, rows_below = find_splitters(
        sizes_df, range_ids * range_size, np.maximum(max_errors, max_doc_bytes / 2)
    )
    first_slots = rows_below - rows_below[is_shard_start].repeat(ranges_per_shard)

    @arrow_udf("shard INT, first_slot LONG")
    def assign_range(keys: pa.Array) -> pa.Array:
        indices = splitters.searchsorted(keys.to_numpy(), "right") - 1
        columns = [(indices // ranges_per_shard).astype(np.int32), first_slots[indices]]
        return pa.StructArray.from_arrays(columns, ["shard", "first_slot"])

    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "place")
    offset_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id")) - 1
    )
    return (
        docs.withColumn(key_col, _sort_key())
        .withColumn(range_col, assign_range(key_col))
        .withColumn("shard", col(range_col).shard)
        .withColumn("slot", col(range_col).first_slot + offset_in_range)
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with each file sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes_df: DataFrame, targets: np.ndarray, max_errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a splitter key near each target byte offset, and the row count below each key.

    `sizes_df` must be non-empty, with a non-negative `key` and a `size`. A splitter's error exceeds
    its entry in `max_errors` only when a single key holds too many bytes to allow a closer split.
    """
    probes = np.zeros(1, np.int64)
    while True:
        histogram = _Histogram.count(sizes_df, probes)
        bins = histogram.bytes_below.searchsorted(targets, "right") - 1
        undershoot = targets - histogram.bytes_below[bins]
        overshoot = histogram.bytes_below[bins + 1] - targets
        is_splittable = histogram.lowest[bins] < histogram.highest[bins]
        bins_to_refine = bins[
            is_splittable & (np.minimum(undershoot, overshoot) > max_errors)
        ]
        if not len(bins_to_refine):
            nearest = bins + (overshoot < undershoot)
            return histogram.lowest[nearest], histogram.rows_below[nearest]
        bin_edges = histogram.lowest[np.concatenate((bins, bins + 1))]
        probes = np.union1d(bin_edges, histogram.finer_probes(bins_to_refine))


@dataclass(frozen=True)
class _Histogram:
    """The non-empty bins between probes. Every array except `highest` ends with a sentinel."""

    lowest: np.ndarray
    highest: np.ndarray
    bytes_below: np.ndarray
    rows_below: np.ndarray

    @classmethod
    def count(cls, sizes_df: DataFrame, probes: np.ndarray) -> _Histogram:
        @arrow_udf("long")
        def assign_bin(keys: pa.Array) -> pa.Array:
            return pa.array(probes.searchsorted(keys.to_numpy(), "right"))

        aggregates = aliased_columns(
            lowest="min(key)", highest="max(key)", size="sum(size)", rows="count(*)"
        )
        bin_stats = (
            sizes_df.groupBy(assign_bin("key"))
            .agg(*aggregates)
            .toArrow()
            .sort_by("lowest")
        )
        min_keys, max_keys, sizes, row_counts = (
            column.to_numpy() for column in bin_stats.columns[1:]
        )
        running_totals = (
            np.concatenate(([0], column.cumsum())) for column in (sizes, row_counts)
        )
        return cls(np.append(min_keys, max_keys[-1] + 1), max_keys, *running_totals)

    def finer_probes(self, bins: np.ndarray) -> np.ndarray:
        """Return evenly spaced keys within `bins`, with more for bins listed more often."""
        probes_per_target = max(_MIN_PROBES_PER_TARGET, _PROBES_PER_PASS // len(bins))
        probes = []
        for bin_index, num_targets in zip(*np.unique(bins, return_counts=True)):
            min_key = int(self.lowest[bin_index])
            max_key = int(self.highest[bin_index])
            step = max(1, (max_key - min_key) // (probes_per_target * int(num_targets)))
            bin_probes = np.array(range(max_key, min_key, -step), np.int64)
            has_single_text = min_key >> _ID_BITS == max_key >> _ID_BITS
            probes.append(
                bin_probes if has_single_text else bin_probes >> _ID_BITS << _ID_BITS
            )
        return np.concatenate(probes)


def _sort_key() -> Column:
    text_hash_bits = shiftleft(
        shiftrightunsigned(xxhash64(text_or_empty()), _ID_BITS + 2), _ID_BITS
    )
    return text_hash_bits + shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
