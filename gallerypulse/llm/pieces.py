"""Tokenize documents and split those that exceed the sequence length into pieces."""

import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from gallerypulse.llm.documents import valid_utf8_text
from gallerypulse.llm.words import TokenizedTexts, to_list, iter_chunks

ID_TYPE = np.dtype("<u4")
_CHUNK_BYTES = 8 << 20
_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 128
_PROBE_TEXT = " It's  1 2\tthree,\n\nfour. Five;\r\n\x0b\x0csix... a:b c!? "
_SEPARATOR = "\a"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Encode each text, append `end_id`, and split the ids into pieces of up to `capacity` tokens.

    `tokenizer_path` is a `tokenizers` JSON file and only needs to be readable on the driver.
    Returns `doc_id`, a zero-based `piece`, `start`, `length` and `ids` (little-endian uint32).
    An empty or null text produces a single piece containing only `end_id`.
    """
    if capacity < 1:
        raise ValueError(f"a sequence holds at least one token, not {capacity}")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse a broadcast value across tasks, so an encoder stored in it keeps its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_state.value.pop("encoder", None) or _CachingEncoder(
            broadcast_state.value["definition"]
        )
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            terminated_ids = [
                np.append(ids, np.uint32(end_id))
                for ids in encoder.encode(chunk["text"])
            ]
            yield _build_piece_batch(chunk["doc_id"], terminated_ids, capacity)
            pa.default_memory_pool().release_unused()
        broadcast_state.value["encoder"] = encoder

    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(
        encode_and_split, "doc_id LONG, piece INT, ids BINARY"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: list[np.ndarray], capacity: int
) -> pa.RecordBatch:
    splits = [
        (row, start)
        for row, tokens in enumerate(ids)
        for start in range(0, len(tokens), capacity)
    ]
    rows, starts = np.array(splits).T
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": (starts // capacity).astype(np.int32),
            "ids": [
                ids[row][start : start + capacity].astype(ID_TYPE).tobytes()
                for row, start in splits
            ],
        }
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each distinct word.

    Caching is only valid for tokenizers that discard whitespace and split letters from
    punctuation, which is checked with a probe text. Other tokenizers encode the full texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._whole(_SEPARATOR)
        self._forget()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        self._goes_by_word = len(self._divider) == 1 and np.array_equal(
            self._by_word(pa.array([probe]))[0], self._whole(probe)
        )

    def encode(self, texts: pa.Array) -> list[Sequence[int]]:
        return (
            self._by_word(texts)
            if self._goes_by_word
            else [*map(self._whole, to_list(texts))]
        )

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts.of(
            pc.replace_substring_regex(texts, "([A-Za-z])([.,;:!?])", r"\1 \2")
        )
        ids = self._look_up(words.vocabulary).take(words.codes)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds[1:-1]]
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Look up cached words in the vocabulary so the hash table is built on the smaller side.
        matches = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = map(self._each, batched(to_list(new_words), _WORDS_PER_CALL))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _each(self, words: Sequence[str]) -> pa.ListArray:
        """Encode separator-joined words in one call, since call overhead costs as much as a word."""
        ids = np.array(self._whole(f" {_SEPARATOR} ".join(["", *words, ""])), np.uint32)
        separator_indices = np.flatnonzero(ids == self._divider[0])
        if len(separator_indices) != len(words) + 1:
            return pa.array(map(self._whole, words), self._ids.type)
        offsets = (separator_indices - np.arange(len(separator_indices))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )
