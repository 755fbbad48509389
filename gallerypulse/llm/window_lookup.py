"""Distributed lookup of duplicate word windows across blocks of documents.

Windows are hash-partitioned into buckets. A block sends a few hash bytes per window, and the bucket
responds with one duplicate flag per window. Records are batched into one row per (block, bucket).

Block size is fixed while the bucket count grows with the corpus, so at scale each row would hold a
single window and row overhead would dominate. Above `MAX_FAN_OUT` buckets, the shuffle therefore
runs in two stages, each with the square root of the total fan-out. A relay merges the requests from
a range of blocks for one coarse bucket and repartitions them into its sub-buckets (`parts`).
Responses follow the same route back.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gallerypulse.llm.words import run_start_mask

# At this fan-out and the default block size, rows hold about two windows and a second stage pays off.
MAX_FAN_OUT = 262_144

# `note` is opaque metadata attached to a block's first request and echoed back in the response.
REQUEST_SCHEMA = "block LONG, bucket LONG, windows BINARY, note BINARY"
RESPONSE_SCHEMA = "block LONG, bucket LONG, verdicts BINARY, size LONG, note BINARY"


@dataclass(frozen=True)
class WindowLookup:
    """Flags windows shared between blocks or, if `decides`, also found under a lower document id."""

    decides: bool
    buckets: int
    parts: int

    @classmethod
    def over(cls, min_buckets: int, max_fan_out: int, decides: bool) -> WindowLookup:
        """Create a lookup that partitions windows into at least `min_buckets` buckets."""
        if min_buckets <= max_fan_out:
            return cls(decides, min_buckets, parts=1)
        fan_out = math.ceil(math.sqrt(min_buckets))
        return cls(decides, fan_out, parts=fan_out)

    @property
    def record(self) -> np.dtype:
        """The window record dtype. A short key suffices when collisions only add candidates."""
        fields = [("key", "<u4")]
        if self.decides:
            fields += [("check", "<u8"), ("first_doc", "<i8")]
        if self.parts > 1:
            fields += [("part", np.min_scalar_type(self.parts))]
        return np.dtype(fields)

    def addressed(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each 64-bit hash to a record keyed by its low half and a bucket from its high half."""
        records = np.empty(len(hashes), self.record)
        records["key"] = hashes
        bucket_ids = ((hashes >> 32) * (self.buckets * self.parts) >> 32).astype(
            np.int64
        )
        if self.parts > 1:
            bucket_ids, records["part"] = np.divmod(bucket_ids, self.parts)
        return records, bucket_ids

    def answers(self, requests_df: DataFrame) -> DataFrame:
        """Return one `RESPONSE_SCHEMA` row for each `REQUEST_SCHEMA` row."""
        if self.parts == 1:
            return self._from_buckets(requests_df)
        relay_expr = f"block - block % {self.buckets} + bucket AS relay"
        relay_groups = requests_df.selectExpr("*", relay_expr).groupBy("relay")
        forwarded_df = relay_groups.applyInArrow(
            lambda requests: self._pass_on(requests), REQUEST_SCHEMA
        )
        cogrouped = relay_groups.cogroup(
            self._from_buckets(forwarded_df).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda requests, responses: self._pass_back(requests, responses),
            RESPONSE_SCHEMA,
        )

    def _from_buckets(self, requests_df: DataFrame) -> DataFrame:
        return requests_df.groupBy("bucket").applyInArrow(
            lambda requests: self._judge(requests), RESPONSE_SCHEMA
        )

    def _judge(self, requests: pa.Table) -> pa.Table:
        records = self._records(requests)
        is_duplicate = np.empty(len(records), bool)
        if self.decides:
            order = np.lexsort((records["first_doc"], records["check"], records["key"]))
            is_first = run_start_mask(records["key"][order], records["check"][order])
            doc_ids = records["first_doc"][order]
            is_duplicate[order] = doc_ids > doc_ids[is_first][is_first.cumsum() - 1]
        else:
            order = records["key"].argsort()
            is_first = run_start_mask(records["key"][order])
            is_duplicate[order] = ~(is_first & np.append(is_first[1:], True))
        return self._replies(requests, is_duplicate)

    def _pass_on(self, requests: pa.Table) -> pa.Table:
        """Forward a relay's requests to its sub-buckets, using the relay id as the block id."""
        records = self._records(requests.sort_by("block"))
        records = records[records["part"].argsort(kind="stable")]
        sub_bucket_ids = requests["bucket"][0].as_py() * self.parts + records[
            "part"
        ].astype(np.int64)
        return build_request_rows(requests["relay"][0], records, sub_bucket_ids)

    def _pass_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        requests = requests.sort_by("block")
        order = self._records(requests)["part"].argsort(kind="stable")
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = unpack_verdicts(responses)
        return self._replies(requests, is_duplicate)

    def _records(self, requests: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(requests["windows"].to_pylist()), self.record)

    def _replies(self, requests: pa.Table, is_duplicate: np.ndarray) -> pa.Table:
        byte_lengths = pc.binary_length(requests["windows"]).to_numpy().astype(np.int64)
        sizes = byte_lengths // self.record.itemsize
        packed = [
            np.packbits(flags).tobytes()
            for flags in np.split(is_duplicate, sizes.cumsum()[:-1])
        ]
        passthrough_cols = {
            name: requests[name] for name in ("block", "bucket", "note")
        }
        return pa.table({**passthrough_cols, "verdicts": packed, "size": sizes})


def build_request_rows(
    block_id: pa.Scalar,
    records: np.ndarray,
    bucket_ids: np.ndarray,
    note: bytes | None = None,
) -> pa.Table:
    """Serialise a block's records, pre-sorted by bucket, into one row per non-empty bucket."""
    offsets = np.flatnonzero(run_start_mask(bucket_ids))
    payloads = [
        records[start:stop].tobytes()
        for start, stop in pairwise([*offsets, len(records)])
    ]
    return pa.table(
        {
            "block": pa.repeat(block_id, len(payloads)),
            "bucket": bucket_ids[offsets],
            "windows": pa.array(payloads, pa.binary()),
            "note": pa.array(
                [None if offset else note for offset in offsets], pa.binary()
            ),
        }
    )


def unpack_verdicts(responses: pa.Table) -> np.ndarray:
    """Unpack one block's responses into duplicate flags, in record order."""
    responses = responses.sort_by("bucket")
    bucket_flags = map(
        unpack_bits, responses["verdicts"].to_pylist(), responses["size"].to_pylist()
    )
    return np.concatenate(list(bucket_flags))


def unpack_bits(bits: bytes, count: int) -> np.ndarray:
    """Decode `np.packbits` output into a boolean array of length `count`."""
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count).view(bool)
