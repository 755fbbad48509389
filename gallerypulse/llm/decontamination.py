"""Detect documents that contain a benchmark item, even if it is reordered or partially edited.

Tokens are lowercased alphanumeric runs, and a seed is the hash of `min_match` consecutive tokens.
A single pass reduces each document to an excerpt: the spans whose seeds pass a Bloom filter built
from the benchmark. Excerpts and items are joined on seed, and each candidate pair is scored by
greedy string tiling. No step drops a pair that meets the threshold, and neither table has to fit
on one machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, struct, udf, xxhash64

from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.llm.documents import (
    IDENTITY_TYPE,
    identity,
    join_by_identity,
    valid_utf8_text,
)
from gallerypulse.llm.tiling import find_greedy_tiles, karp_rabin
from gallerypulse.llm.words import (
    TokenizedTexts,
    iter_chunks,
    window_coverage_mask,
    map_text_chunks,
)
from gallerypulse.operators.frames import join_on_key
from gallerypulse.runtime import materialize_to_parquet

MIN_MATCH = 4
THRESHOLD = 0.6

_FILTER_WORDS_PER_SEED = 4
_MAX_FILTER_WORDS = 1 << 22
_FILTER_SHIFTS = (46, 52, 58)
_GAP_TOKEN = 0
_INT64_LIST_TYPE = pa.list_(pa.int64())
_TILES_TYPE = "ARRAY<STRUCT<item_start: LONG, doc_start: LONG, length: LONG>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Return the document-item pairs whose tiles cover at least `threshold` of the item.

    `benchmark` has `item_id` and `text`. The result has the document's `identity`, `item_id`,
    `coverage` and `tiles`, with tile starts and lengths in tokens. Duplicate rows in either table
    count once. Items with fewer than `min_match` tokens, including null texts, never match.
    """
    if not 0 < threshold <= 1 or min_match < 1:
        raise ValueError(
            "the threshold is a share above 0, and a match has at least one token"
        )
    items = materialize_to_parquet(_tokenize_benchmark(benchmark, min_match))
    texts = docs.select(identity().alias("identity"), valid_utf8_text().alias("text"))
    excerpts = materialize_to_parquet(
        texts.mapInArrow(
            partial(_extract_excerpts, _build_seed_filter(items), min_match),
            f"identity {IDENTITY_TYPE}, "
            "excerpt ARRAY<LONG>, positions ARRAY<LONG>, seeds ARRAY<LONG>",
        )
    )

    @udf(_TILES_TYPE, useArrow=True)
    def compute_tiles(
        tokens: list[int], excerpt: list[int], positions: list[int]
    ) -> list[tuple]:
        item, doc = (
            np.array(signed, np.int64).view(np.uint64) for signed in (tokens, excerpt)
        )
        tiles = find_greedy_tiles(item, doc, min_match)
        return sorted(
            (start, int(positions[excerpt_start]), length)
            for start, excerpt_start, length in tiles
        )

    return (
        _find_candidate_pairs(excerpts, items, threshold, min_match)
        .join(excerpts.drop("seeds"), "identity")
        .join(items.drop("seeds"), "item")
        # Mark the UDF nondeterministic so the filter below does not evaluate it a second time.
        .withColumn(
            "tiles",
            compute_tiles.asNondeterministic()("tokens", "excerpt", "positions"),
        )
        .selectExpr(
            "identity",
            "item.item_id",
            "aggregate(tiles, 0L, (sum, tile) -> sum + tile.length) / size(tokens) AS coverage",
            "tiles",
        )
        .filter(col("coverage") >= threshold)
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the highest-coverage item for each row.

    The item's `item_id`, `coverage` and `tiles` are null for clean documents, including empty
    ones. Ties on coverage are broken by the smallest item id.
    """
    best_match = (
        "min_by(struct(item_id, coverage, tiles), struct(-coverage, item_id, tiles))"
    )
    leaks = find_leaks(docs, benchmark, threshold, min_match)
    leak_summary = leaks.groupBy("identity").agg(
        *aliased_columns(n_items="count(*)", best=best_match)
    )
    return join_on_key(
        docs.select(identity().alias("identity")), leak_summary, ["identity"], "left"
    ).selectExpr(
        "identity.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Drop documents that contain a benchmark item and return the other rows unchanged."""
    contaminated_keys = materialize_to_parquet(
        find_leaks(docs, benchmark, threshold, min_match).select("identity")
    )
    return join_by_identity(docs, contaminated_keys, "left_anti").select("doc.*")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def _tokenize_benchmark(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return each distinct `item` with its `tokens` and its `seeds`, indexed by start token."""

    def tokenize(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for words in map(_tokenize, chunks):
            items = np.split(words.hashes(), words.bounds[1:-1])
            tokens = pa.array([item.view(np.int64) for item in items], _INT64_LIST_TYPE)
            seeds = pa.array(
                [karp_rabin(item, min_match).view(np.int64) for item in items],
                _INT64_LIST_TYPE,
            )
            yield pa.StructArray.from_arrays([tokens, seeds], ["tokens", "seeds"])

    distinct_items = benchmark.select(
        "item_id", valid_utf8_text().alias("text")
    ).distinct()
    tokenized = map_text_chunks(
        col("text"), tokenize, "tokens ARRAY<LONG>, seeds ARRAY<LONG>"
    )
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    return distinct_items.select(
        item_key.alias("item"), tokenized.alias("parts")
    ).select("item", "parts.*")


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A blocked Bloom filter in which each seed sets three bits of one 64-bit word."""

    words: np.ndarray

    def admits(self, seeds: np.ndarray) -> np.ndarray:
        words = self.words[(seeds >> 16) % len(self.words)]
        bits = (words >> (seeds >> shift & 63) & 1 for shift in _FILTER_SHIFTS)
        return np.logical_and.reduce(list(bits))


def _build_seed_filter(items: DataFrame) -> _SeedBloomFilter:
    """Build a Bloom filter of at most 32 MB. Saturating it only makes the excerpts longer."""
    seeds = items.selectExpr("explode(seeds) AS seed")
    size = min(_MAX_FILTER_WORDS, 1 + _FILTER_WORDS_PER_SEED * seeds.count())
    bitmask = " | ".join(
        f"shiftleft(1L, int((seed >>> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    by_word_index = seeds.groupBy(*aliased_columns(place=f"(seed >>> 16) % {size}"))
    nonzero_words = by_word_index.agg(*aliased_columns(word=f"bit_or({bitmask})"))
    indices, values = (column.to_numpy() for column in nonzero_words.toArrow().columns)
    words = np.zeros(size, np.int64)
    words[indices] = values
    return _SeedBloomFilter(words.view(np.uint64))


def _extract_excerpts(
    seed_filter: _SeedBloomFilter, min_match: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document with Bloom filter hits, yield the seeds, covered tokens and positions."""
    for chunk in iter_chunks(batches):
        words = _tokenize(chunk["text"])
        tokens = words.hashes()
        starts = words.window_starts(min_match)
        seeds = karp_rabin(tokens, min_match)
        starts = starts[seed_filter.admits(seeds[starts])]
        covered = window_coverage_mask(starts, min_match, len(tokens))
        # End each span with a gap token so a match cannot extend into the next span.
        keep_mask = covered | np.roll(covered, 1)
        tokens = np.where(covered, tokens, _GAP_TOKEN)
        seed_rows = words.bounds.searchsorted(starts, "right") - 1
        rows, first_indices = np.unique(seed_rows, return_index=True)
        columns = {"excerpt": [], "positions": [], "seeds": []}
        for row, doc_starts in zip(rows, np.split(starts, first_indices[1:])):
            doc_slice = slice(words.bounds[row], words.bounds[row + 1])
            columns["excerpt"].append(
                tokens[doc_slice][keep_mask[doc_slice]].view(np.int64)
            )
            columns["positions"].append(np.flatnonzero(keep_mask[doc_slice]))
            columns["seeds"].append(np.unique(seeds[doc_starts]).view(np.int64))
        arrays = {
            name: pa.array(values, _INT64_LIST_TYPE) for name, values in columns.items()
        }
        yield pa.record_batch({"identity": chunk["identity"].take(rows), **arrays})


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, threshold: float, min_match: int
) -> DataFrame:
    """Return the (`identity`, `item`) pairs that share a selective seed.

    An item's most frequent seeds are excluded from the join as long as their combined coverage
    stays below the threshold. Any leak must contain one of the remaining seeds, and boilerplate
    phrases generate no candidates.
    """

    @udf("ARRAY<LONG>", useArrow=True)
    def select_probe_seeds(
        seeds: list[int], starts: list[int], n_tokens: int
    ) -> list[int]:
        covered = set()
        for rank, start in enumerate(starts):
            covered.update(range(start, start + min_match))
            if len(covered) / n_tokens >= threshold:
                return sorted(set(map(int, seeds[rank:])))
        return []

    doc_seeds = excerpts.selectExpr("identity", "explode(seeds) AS seed")
    item_seeds = items.selectExpr(
        "item", "size(tokens) AS n_tokens", "posexplode(seeds) AS (start, seed)"
    )
    ranked = (
        join_on_key(item_seeds, doc_seeds.groupBy("seed").count(), ["seed"], "inner")
        .groupBy("item", "n_tokens")
        .agg(
            *aliased_columns(
                common_first="sort_array(collect_list(struct(count, start, seed)), false)"
            )
        )
    )
    probe_seeds = select_probe_seeds(
        "common_first.seed", "common_first.start", "n_tokens"
    )
    probes = ranked.select("item", explode(probe_seeds).alias("seed"))
    return doc_seeds.join(probes, "seed").select("identity", "item").distinct()
