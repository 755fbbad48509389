"""Remove passages that appear in an earlier document, using level-wise window doubling.

A word window can be duplicated only if both of its halves are. The first level therefore checks
all short windows, and each later level doubles the length and checks only the windows whose halves
were both duplicated.

Documents are hash-partitioned into blocks once, and every level reuses that exchange. A block
sends one lookup request per distinct window (see `window_lookup`), so even a passage that appears
in a third of all documents costs only one entry per block.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from gallerypulse.llm.documents import identity, text_or_empty, unique_column_name
from gallerypulse.llm.window_lookup import (
    RESPONSE_SCHEMA,
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    WindowLookup,
    build_request_rows,
    unpack_bits,
    unpack_verdicts,
)
from gallerypulse.llm.words import (
    TokenizedTexts,
    run_start_mask,
    window_coverage_mask,
    to_utf8_bytes,
)
from gallerypulse.operators.frames import create_empty_df, union_all
from gallerypulse.runtime import materialize_to_parquet

BLOCK_BYTES = 4 << 20
_BLOCKS_PER_BUCKET = 2
_WORD_PATTERN = re.compile(rb"\S+")
_REMOVAL_SCHEMA = "text STRING, n_words LONG, n_removed LONG, removed ARRAY<STRUCT<start LONG, length LONG>>"


def remove_repeats(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input using more than 96 bits of hash. Each removed span includes its
    trailing whitespace; all other text is preserved, and null text stays null. Rows with the same
    id are not deduplicated against each other, and rows with a null id are ordered last.

    Adds `n_words`, `n_removed` and `removed` (the `start` and `length` of each span, in words).
    Lengths double from `first_length`, and the last level overlaps its halves to reach `window`.
    Larger blocks use more task memory and pack more windows into each shuffled row. With more than
    `max_fan_out` buckets, windows are routed through relays. Neither setting affects the result.
    """
    if min(window, first_length) < 1:
        raise ValueError("a window has at least one word")
    corpus = _BlockedCorpus.of(docs, block_bytes, max_fan_out)
    candidates = corpus.everything()
    length = first_length
    while length < window:
        candidates = corpus.extend(candidates, length)
        length *= 2
    candidates = corpus.extend(candidates, window, decides=True)

    output_schema = StructType([corpus.rows.schema["doc"]]).add(
        "cuts", StructType.fromDDL(_REMOVAL_SCHEMA)
    )
    removal_col = unique_column_name(docs, "cuts")
    remove_words = partial(
        _remove_covered_words, to_arrow_type(output_schema["doc"].dataType)
    )
    result_df = corpus.meet(candidates, remove_words, output_schema).select(
        "doc.*", col("cuts").alias(removal_col)
    )
    new_columns = {
        name: col(removal_col)[name] for name in output_schema["cuts"].dataType.names
    }
    return result_df.withColumns(new_columns).drop(removal_col)


def count_repeats_by_length(
    docs: DataFrame, first_length: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count the `windows` of each `length` that also occur under a smaller `doc_id`.

    Useful for choosing a window size. The length doubles until no candidates remain.
    """
    corpus = _BlockedCorpus.of(docs, block_bytes)
    candidates = corpus.everything()
    length = first_length
    count_dfs = []
    while not count_dfs or not candidates.answers.isEmpty():
        duplicates = corpus.extend(candidates, length, decides=True)
        count_dfs.append(
            corpus.meet(
                duplicates, _count_surviving_windows, "length LONG, windows LONG"
            )
        )
        next_candidates = corpus.extend(candidates, length)
        candidates = _Survivors(
            next_candidates.level, materialize_to_parquet(next_candidates.answers)
        )
        length *= 2
    totals_df = (
        union_all(count_dfs).groupBy("length").agg(F.sum("windows").alias("windows"))
    )
    return totals_df.where("windows > 0")


@dataclass(frozen=True)
class _Level:
    """A window length and the lookup used to find duplicate windows of that length."""

    length: int
    lookup: WindowLookup


@dataclass(frozen=True)
class _Survivors:
    """The lookup responses for one level. `level` is None before the first level."""

    level: _Level | None
    answers: DataFrame


@dataclass(frozen=True)
class _BlockedCorpus:
    """Documents hash-partitioned into blocks that fit in task memory."""

    rows: DataFrame
    buckets: int
    max_fan_out: int

    @classmethod
    def of(
        cls, docs: DataFrame, block_bytes: int, max_fan_out: int = MAX_FAN_OUT
    ) -> _BlockedCorpus:
        # Add a per-row overhead to limit how many tiny rows end up in one block.
        total_bytes = (
            docs.agg(F.sum(octet_length(text_or_empty()) + 64)).first()[0] or 0
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(total_bytes / block_bytes), parallelism)
        rows = docs.select(
            pmod(xxhash64(identity()), lit(num_blocks)).alias("block"),
            coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max)).alias(
                "place"
            ),
            col("text").cast("string").alias("text"),
            struct("*").withField("text", lit("")).alias("doc"),
        )
        return cls(rows, math.ceil(num_blocks / _BLOCKS_PER_BUCKET), max_fan_out)

    def everything(self) -> _Survivors:
        return _Survivors(
            None, create_empty_df(self.rows.sparkSession, RESPONSE_SCHEMA)
        )

    def extend(
        self, candidates: _Survivors, length: int, decides: bool = False
    ) -> _Survivors:
        """Look up windows of up to twice the previous length whose halves are both candidates."""
        level = _Level(
            length, WindowLookup.over(self.buckets, self.max_fan_out, decides)
        )
        requests_df = self.meet(
            candidates, partial(_build_lookup_requests, level), REQUEST_SCHEMA
        )
        return _Survivors(level, level.lookup.answers(requests_df))

    def meet(
        self,
        candidates: _Survivors,
        func: Callable[[_Block], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each block with its lookup responses and apply `func`."""
        level = candidates.level
        cogrouped = self.rows.groupBy("block").cogroup(
            candidates.answers.groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda rows, responses: func(_Block(rows, level, responses)), schema
        )


class _Block:
    """One block within a task, sorted deterministically so word positions match across levels."""

    def __init__(
        self, rows: pa.Table, level: _Level | None, responses: pa.Table
    ) -> None:
        self.rows = rows.sort_by([("place", "ascending"), ("text", "ascending")])
        self.texts = self.rows["text"].combine_chunks()
        self.words = TokenizedTexts.of(self.texts.fill_null(""))
        self.hashes = self.words.hashes()
        self.places = np.repeat(self.rows["place"].to_numpy(), self.words.counts)
        self.level = level
        self.surviving = (
            self._read(responses) if responses.num_rows else np.zeros(0, np.int64)
        )

    def windows(self, starts: np.ndarray, level: _Level) -> tuple[np.ndarray, ...]:
        """Return the distinct window records, their buckets, and each start's record index."""
        lookup = level.lookup
        keys = [
            self._keys(starts, level.length, seed) for seed in range(1 + lookup.decides)
        ]
        # A stable sort keeps each window's earliest document first.
        order = np.lexsort(keys[::-1]) if lookup.decides else keys[0].argsort()
        is_first = run_start_mask(*(key[order] for key in keys))
        record_indices = np.empty(len(starts), np.int64)
        record_indices[order] = is_first.cumsum() - 1
        first_indices = order[is_first]
        records, buckets = lookup.addressed(keys[0][first_indices])
        if lookup.decides:
            records["check"], records["first_doc"] = (
                keys[1][first_indices],
                self.places[starts[first_indices]],
            )
        return records, buckets, record_indices

    def flags(self, starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask over the block's words that is true at `starts`."""
        mask = np.zeros(len(self.hashes), bool)
        mask[starts] = True
        return mask

    def _keys(self, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
        keys = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            multiplier = xxh3_64_intdigest(b"%d" % offset, seed=seed) | 1
            keys += self.hashes[offset:][starts] * np.uint64(multiplier)
        return keys

    def _read(self, responses: pa.Table) -> np.ndarray:
        """Return the start positions of the windows flagged as duplicates at this level."""
        request_bitmap = responses["note"].drop_null()[0].as_py()
        starts = np.flatnonzero(unpack_bits(request_bitmap, len(self.hashes)))
        records, _, record_indices = self.windows(starts, self.level)
        in_other_block = unpack_verdicts(responses)[record_indices]
        if self.level.lookup.decides:
            in_this_block = records["first_doc"][record_indices] < self.places[starts]
        else:
            in_this_block = np.bincount(record_indices)[record_indices] > 1
        return starts[in_other_block | in_this_block]


def _build_lookup_requests(level: _Level, block: _Block) -> pa.Table:
    """Pack a block's candidate windows into one request row per non-empty bucket."""
    starts = block.words.window_starts(level.length)
    if block.level:
        is_candidate = block.flags(block.surviving)
        starts = starts[
            is_candidate[starts]
            & is_candidate[starts + level.length - block.level.length]
        ]
    records, buckets, _ = block.windows(starts, level)
    request_bitmap = np.packbits(block.flags(starts)).tobytes()
    return build_request_rows(
        block.rows["block"][0], records, buckets, note=request_bitmap
    )


def _count_surviving_windows(block: _Block) -> pa.Table:
    return pa.table({"length": [block.level.length], "windows": [len(block.surviving)]})


def _remove_covered_words(doc_type: pa.DataType, block: _Block) -> pa.Table:
    """Remove the words covered by duplicate windows from the block's documents."""
    words = block.words
    covered = window_coverage_mask(
        block.surviving, block.level.length, len(words.codes)
    )
    n_removed = words.sums(covered)
    texts = to_utf8_bytes(block.texts)
    removed = [[] for _ in n_removed]
    for doc_index in np.flatnonzero(n_removed):
        doc_mask = covered[words.bounds[doc_index] : words.bounds[doc_index + 1]]
        boundaries = np.flatnonzero(
            np.diff(doc_mask, prepend=False, append=False)
        ).tolist()
        spans = zip(boundaries[::2], boundaries[1::2])
        removed[doc_index] = [
            {"start": start, "length": stop - start} for start, stop in spans
        ]
        texts[doc_index] = (
            b"" if doc_mask.all() else _remove_word_ranges(texts[doc_index], boundaries)
        )
    span_type = pa.struct({"start": pa.int64(), "length": pa.int64()})
    removal_fields = {
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": pa.array(removed, pa.list_(span_type)),
    }
    removal_struct = pc.make_struct(
        *removal_fields.values(), field_names=list(removal_fields)
    )
    # Spark passes timestamps in the session time zone but expects them back in UTC.
    return pa.table({"doc": block.rows["doc"].cast(doc_type), "cuts": removal_struct})


def _remove_word_ranges(text: bytes, boundaries: list[int]) -> bytes:
    """Remove the half-open word ranges given by consecutive (start, stop) pairs in `boundaries`."""
    word_offsets = [word.start() for word in _WORD_PATTERN.finditer(text)] + [len(text)]
    keep_offsets = [0, *(word_offsets[boundary] for boundary in boundaries), len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(keep_offsets[::2], keep_offsets[1::2])
    )
