"""Link 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, 2016).

Each bit position gets a non-zero label of `radius + 1` bits. Every non-zero vector `v` of that
size defines a mask: the positions whose label has odd parity with `v`. The labels of at most
`radius` differing positions cannot span the whole space, so some `v` is orthogonal to them all,
and its mask excludes every differing bit. This guarantees no false negatives.

Oversized buckets are not compared directly, but split recursively on the bits outside their mask.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, from_json, lit

from gallerypulse.operators.frames import union_all
from gallerypulse.runtime import materialize_to_parquet

MAX_BUCKET_ROWS = 1_024
_BUCKETS_PER_BATCH = 1_024
_BUCKET_KEY = ["mask", "key"]


def build_covering_masks(radius: int, parent_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks that extend `parent_mask`.

    Any set of `radius` bits outside `parent_mask` is excluded by at least one mask.
    """
    # Assign single-bit labels first, so every mask gains bits even when few positions remain.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bits = [1 << position for position in range(63)] + [-1 << 63]
    labelled_bits = list(
        zip((bit for bit in bits if not parent_mask & bit), cycle(vectors))
    )
    return [
        parent_mask
        + sum(bit for bit, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the near-duplicate clusters of distinct `fingerprint`s.

    The connected components are the same as if every pair within `radius` were linked. No task
    compares a bucket larger than `max_bucket_rows`, and each bucket yields fewer edges than rows.
    """
    if radius < 0 or max_bucket_rows < 1 << radius:
        raise ValueError(
            "the radius is at least 0, and a bucket holds at least 2**radius rows"
        )
    df = fingerprints_df.selectExpr("fingerprint", "0L AS mask")
    masks = [0]
    edge_dfs = []
    while masks:
        df = _assign_buckets(df, masks, radius)
        oversized_df = materialize_to_parquet(
            df.groupBy(*_BUCKET_KEY).count().filter(col("count") > max_bucket_rows)
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        within_limit_df = (
            df.join(oversized_df, _BUCKET_KEY, "left_anti") if masks else df
        )
        buckets_df = within_limit_df.groupBy(*_BUCKET_KEY).agg(
            collect_list("fingerprint").alias("members")
        )
        candidates_df = buckets_df.filter("size(members) > 1").select("members")
        edge_dfs.append(
            candidates_df.mapInArrow(
                partial(_link_bucket_members, radius), "a LONG, b LONG"
            )
        )
        if masks:
            df = materialize_to_parquet(df.join(oversized_df, _BUCKET_KEY, "left_semi"))
    return union_all(edge_dfs)


def _assign_buckets(df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each row to one bucket per child mask. The radius alone bounds the number of masks."""
    child_masks_json = json.dumps(
        {mask: build_covering_masks(radius, mask) for mask in masks}
    )
    child_masks = from_json(lit(child_masks_json), "MAP<STRING, ARRAY<LONG>>")
    exploded_df = df.select(
        "fingerprint", explode(child_masks[df.mask.cast("string")]).alias("mask")
    )
    # Deduplicate, since different oversized buckets can produce the same child bucket.
    deduped_df = exploded_df if masks == [0] else exploded_df.distinct()
    return deduped_df.selectExpr("*", "fingerprint & mask AS key")


def _link_bucket_members(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run vectorized comparisons within buckets and link each member to its component's root."""
    for batch in batches:
        for start in range(0, len(batch), _BUCKETS_PER_BATCH):
            buckets = batch["members"][start : start + _BUCKETS_PER_BATCH]
            members = buckets.flatten().to_numpy()
            sizes = buckets.value_lengths().to_numpy()
            bits = members.view(np.uint64)
            bucket_ends = sizes.cumsum().repeat(sizes)
            indices = np.arange(len(members))
            roots = np.arange(len(members))
            for offset in range(1, sizes.max()):
                indices = indices[indices + offset < bucket_ends[indices]]
                matched = indices[
                    np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
                ]
                _union_components(roots, matched, matched + offset)
            is_non_root = members != members[roots]
            yield pa.record_batch(
                {"a": members[is_non_root], "b": members[roots][is_non_root]}
            )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, so `roots` holds each component's smallest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
