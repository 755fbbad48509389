"""Executor-side text utilities: size-bounded chunking and vectorised tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 2 << 20


def chunk_ranges(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each at most `max_bytes` excluding its first text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    offsets = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*offsets.tolist(), len(texts)])
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the byte size of their `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_ranges(batch["text"], max_bytes)
    )


def map_text_chunks(
    text_col: Column,
    func: Callable[[Iterable[pa.Array]], Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Apply `func` as an Arrow UDF. It runs once per task and maps chunks to one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts[rows] for texts in batches for rows in chunk_ranges(texts)
        )

    return arrow_udf(process_batches, return_type)(text_col)


def to_list(texts: pa.Array) -> list:
    """Convert to a Python list, about ten times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw UTF-8 bytes of each text without decoding."""
    return to_list(texts.cast(pa.binary()))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal values in sorted columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def window_coverage_mask(
    starts: np.ndarray, window_size: int, mask_size: int
) -> np.ndarray:
    """Return a mask of the positions covered by any window. `starts` must be distinct."""
    deltas = np.zeros(mask_size + 1, np.int32)
    deltas[starts] = 1
    deltas[starts + window_size] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as a flat, dictionary-encoded token array, so each distinct token is processed once.

    The tokens of text `n` are `vocabulary[codes[bounds[n]:bounds[n + 1]]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        bounds = tokens.offsets.to_numpy()
        # Drop the single empty token that each blank text produces.
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        bounds = bounds - empty_indices.searchsorted(bounds)
        return cls(encoded.dictionary, np.delete(codes, empty_indices), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a deterministic 64-bit content hash for each token."""
        vocab_hashes = np.fromiter(
            map(xxh3_64_intdigest, to_utf8_bytes(self.vocabulary)), np.uint64
        )
        return vocab_hashes[self.codes]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start offsets of all `window_size`-token windows that fit within one text."""
        text_ends = np.repeat(self.bounds[1:], self.counts)
        return np.flatnonzero(np.arange(len(self.codes)) + window_size <= text_ends)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer or boolean values for each text."""
        prefix_sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return np.diff(prefix_sums[self.bounds])
