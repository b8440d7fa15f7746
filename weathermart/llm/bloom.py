"""Blocked Bloom filters, in which each hash sets four bits of one 64-bit block.

Because a hash touches a single block, a filter of any size can be built as a distributed table of
blocks. Only the finished filter is collected to the driver, after folding it to a bounded size.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 4
# This load factor gives a false positive rate of about 0.5%.
_HASHES_PER_BLOCK = 4


def required_block_count(num_hashes: int) -> int:
    """Return the number of blocks needed to hold ``num_hashes`` hashes, as a power of two."""
    return 1 << (num_hashes // _HASHES_PER_BLOCK).bit_length()


def get_block_indices(hashes: np.ndarray, num_blocks: int) -> np.ndarray:
    """Return the block index of each unsigned hash, taken from its low bits."""
    return (hashes & np.uint64(num_blocks - 1)).view(np.int64)


def get_bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return each unsigned hash's mask, with one bit per 16-bit lane chosen by its high bits."""
    high_bits = np.arange(1 << 16, dtype=np.int64)
    masks = sum(
        1 << (16 * lane + (high_bits >> 4 * lane & 15)) for lane in range(BITS_PER_HASH)
    )
    return masks[(hashes >> np.uint64(48)).view(np.int64)]


@dataclass(frozen=True)
class BloomFilter:
    """An in-memory Bloom filter. Lookups may give false positives, but never false negatives."""

    blocks: np.ndarray

    @classmethod
    def gather(cls, table: DataFrame, num_blocks: int, max_bytes: int) -> Self:
        """Fold and collect a filter of ``num_blocks`` blocks stored as (``block``, ``bits``) rows.

        The result is sized to the row count and capped at ``max_bytes``. Folding can only add
        false positives.
        """
        max_blocks = 1 << max(0, (max_bytes // 8).bit_length() - 1)
        size = min(num_blocks, 2 * required_block_count(table.count()), max_blocks)
        folded = table.groupBy((F.col("block") % size).alias("block"))
        rows = folded.agg(F.bit_or("bits").alias("bits")).toArrow()
        dense = np.zeros(size, np.int64)
        dense[rows["block"].to_numpy()] = rows["bits"].to_numpy()
        return cls(dense)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each unsigned hash might be in the filter."""
        masks = get_bit_masks(hashes)
        return self.blocks[get_block_indices(hashes, len(self.blocks))] & masks == masks
