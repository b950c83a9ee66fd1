"""A size-bounded, blocked Bloom filter for pruning non-matching rows before a join.

The filter has no false negatives. Exceeding its capacity only raises the false positive rate, so join
results do not depend on its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright

MAX_FILTER_BYTES = 32 << 20

# A key sets one bit in each quarter of a 64-bit block. Its low 16 bits select the bits; higher bits select the block.
_QUARTERS = range(4)
_CELL_SHIFT = 16
_KEYS_PER_CELL = 5
_MIN_CELLS = 1 << 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit blocks in ``cells``, whose length is a power of two."""

    cells: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is false for hashes that are definitely not in the filter."""
        keys = keys.view(np.int64)
        low_bits = np.arange(1 << _CELL_SHIFT)
        masks = sum(1 << 16 * n + (low_bits >> 4 * n & 15) for n in _QUARTERS).take(
            keys & low_bits[-1]
        )
        return (
            self.cells.take(keys >> _CELL_SHIFT & len(self.cells) - 1) & masks == masks
        )


def build_bloom_filter(
    df: DataFrame, column: str, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a filter from a column of well-mixed 64-bit hashes. ``df`` is scanned twice, so materialize it first."""
    n_target_blocks = max(_MIN_CELLS, 1 << (df.count() // _KEYS_PER_CELL).bit_length())
    blocks = np.zeros(
        min(n_target_blocks, 1 << (max_bytes // 16).bit_length()), np.int64
    )
    key, one = col(column), lit(1).cast("long")
    bit_positions = [
        shiftright(key, 4 * n).bitwiseAND(15).cast("int") + 16 * n for n in _QUARTERS
    ]
    masks = [call_function("shiftleft", one, position) for position in bit_positions]
    block_idx = shiftright(key, _CELL_SHIFT).bitwiseAND(len(blocks) - 1).cast("int")
    block_masks = (
        df.groupBy(block_idx)
        .agg(bit_or(reduce(lambda left, right: left.bitwiseOR(right), masks)))
        .toArrow()
    )
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return BloomFilter(blocks)
