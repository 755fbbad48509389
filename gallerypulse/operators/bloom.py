"""A split block Bloom filter stored as a DataFrame, so it can scale beyond a single machine.

Each row is a block of eight 64-bit words. A key hashes to one block and sets one bit in each of its
words (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Building is a
`bit_or` aggregation and probing is an equi-join on the block index.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gallerypulse.functions.expressions import aliased_columns

_WORDS = tuple(f"word_{i}" for i in range(8))
_BLOCK_BITS = 64 * len(_WORDS)

# Gives a false positive rate of about 0.4%.
BITS_PER_KEY = 12


def _block_index(key_cols: Sequence[str], block_count: int) -> str:
    return f"pmod(xxhash64({', '.join(key_cols)}), {block_count})"


def _bit_masks(key_cols: Sequence[str]) -> dict[str, str]:
    """Return SQL for each word's bit mask, using six bits of a hash independent of the block hash."""
    hash_expr = f"xxhash64('bits', {', '.join(key_cols)})"
    return {
        word: f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i, word in enumerate(_WORDS)
    }


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the `key` columns. Only non-empty blocks are stored."""

    blocks: DataFrame
    block_count: int
    key: Sequence[str]

    @classmethod
    def build(cls, df: DataFrame, key_cols: Sequence[str]) -> BloomFilter:
        """Build a filter over `key_cols`, sized for the row count of `df`."""
        block_count = max(1, math.ceil(df.count() * BITS_PER_KEY / _BLOCK_BITS))
        word_aggs = {
            word: f"bit_or({mask})" for word, mask in _bit_masks(key_cols).items()
        }
        blocks_df = df.groupBy(
            *aliased_columns(block=_block_index(key_cols, block_count))
        ).agg(*aliased_columns(**word_aggs))
        return cls(
            blocks_df.selectExpr(f"{block_count}L AS block_count", "*"),
            block_count,
            key_cols,
        )

    @classmethod
    def from_blocks(cls, blocks_df: DataFrame, key_cols: Sequence[str]) -> BloomFilter:
        """Restore a filter from previously saved `blocks`."""
        first_block = blocks_df.first()
        return cls(blocks_df, first_block.block_count if first_block else 1, key_cols)

    def screen(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col`: true if the key might be in the filter, false if it is definitely not."""
        all_bits_set = " AND ".join(
            f"{word} & {mask} != 0" for word, mask in _bit_masks(self.key).items()
        )
        return (
            df.selectExpr("*", f"{_block_index(self.key, self.block_count)} AS block")
            .join(self.blocks, "block", "left")
            .selectExpr(*df.columns, f"coalesce({all_bits_set}, false) AS {output_col}")
        )
