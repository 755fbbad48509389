"""Greedy string tiling of two token sequences with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A contiguous run of tokens common to both sequences."""

    item_start: int
    doc_start: int
    length: int


def karp_rabin(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the polynomial rolling hash, modulo 2**64, of every window of `length` tokens."""
    num_windows = max(0, len(tokens) - length + 1)
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * np.full(len(tokens), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    return (prefix_sums[length:] - prefix_sums[:num_windows]) * np.full(
        num_windows, _HASH_BASE_INVERSE, np.uint64
    ).cumprod()


def find_greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to `min_match` tokens.

    Ties are broken by earliest position in the item, then in the document. The search length
    starts at the item's length and halves each pass, so long tiles are marked before any short
    matches are enumerated.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles, search_length = [], 2 * len(item)
    while search_length > min_match and item_unmarked.sum() >= min_match:
        search_length = max(min_match, search_length // 2)
        heap = sorted(
            _find_maximal_matches(item, doc, item_unmarked, doc_unmarked, search_length)
        )
        while heap:
            neg_length, item_pos, doc_pos = heapq.heappop(heap)
            item_slice = slice(item_pos, item_pos - neg_length)
            doc_slice = slice(doc_pos, doc_pos - neg_length)
            unmarked = item_unmarked[item_slice] & doc_unmarked[doc_slice]
            if unmarked.all():
                item_unmarked[item_slice] = doc_unmarked[doc_slice] = False
                tiles.append(Tile(item_pos, doc_pos, -neg_length))
                continue
            boundaries = np.flatnonzero(
                np.diff(unmarked, prepend=False, append=False)
            ).tolist()
            for start, stop in zip(boundaries[::2], boundaries[1::2]):
                if stop - start >= search_length:
                    heapq.heappush(
                        heap, (start - stop, item_pos + start, doc_pos + start)
                    )
    return tiles


def _find_maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield `(-length, item_pos, doc_pos)` per unmarked match of `search_length` or more tokens."""

    def is_unmarked_match(item_pos: int, doc_pos: int) -> bool:
        in_bounds = 0 <= item_pos < len(item) and 0 <= doc_pos < len(doc)
        return (
            in_bounds
            and item[item_pos] == doc[doc_pos]
            and item_unmarked[item_pos]
            and doc_unmarked[doc_pos]
        )

    starts_by_hash = defaultdict(list)
    for item_pos, window_hash in enumerate(karp_rabin(item, search_length).tolist()):
        if item_unmarked[item_pos]:
            starts_by_hash[window_hash].append(item_pos)
    for doc_pos, window_hash in enumerate(karp_rabin(doc, search_length).tolist()):
        for item_pos in starts_by_hash.get(window_hash, ()):
            if is_unmarked_match(item_pos - 1, doc_pos - 1):
                continue
            length = 0
            while is_unmarked_match(item_pos + length, doc_pos + length):
                length += 1
            if length >= search_length:
                yield -length, item_pos, doc_pos
