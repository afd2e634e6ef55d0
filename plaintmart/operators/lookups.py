"""Lookup tables that track their size, so they are only broadcast when small enough."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, octet_length, pmod, xxhash64

from plaintmart.session import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Per-row memory overhead in a hash table, excluding the key string.
ROW_OVERHEAD_BYTES = 96

# Blocked Bloom filter: a key sets one bit in each 64-bit word of its block. The false positive rate is about 0.3%.
_KEYS_PER_BLOCK = 40
_BLOOM_WORD_COLUMNS = [f"bloom_word_{index}" for index in range(8)]


@dataclass(frozen=True)
class Lookup:
    """A lookup table with a unique join key, and its estimated size in memory."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def measured(cls, rows: DataFrame, key: str) -> Lookup:
        """Checkpoint ``rows`` and estimate their size, assuming a string ``key`` and a few numeric columns."""
        rows = checkpoint(rows)
        [(size_bytes,)] = rows.select(
            F.sum(octet_length(key) + ROW_OVERHEAD_BYTES)
        ).collect()
        return cls(rows, size_bytes or 0)

    def for_join(self) -> DataFrame:
        """Return the rows with a join strategy hint, for use as the right side of a join.

        A small table is broadcast. A larger one uses a sort-merge join, where adaptive query execution
        splits skewed partitions, including those of null keys, across multiple tasks.
        """
        return self.rows.hint(
            "broadcast" if self.size_bytes <= MAX_BROADCAST_BYTES else "merge"
        )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys`` and those whose key definitely is not.

    ``rows`` are never shuffled: they probe a broadcast Bloom filter of at most ``MAX_BROADCAST_BYTES``. If the keys
    exceed its capacity, the false positive rate rises. Null is treated as a regular key. The key column must have
    the same type on both sides.
    """
    max_blocks = MAX_BROADCAST_BYTES // (
        ROW_OVERHEAD_BYTES + 8 * len(_BLOOM_WORD_COLUMNS)
    )
    num_blocks = max(min(keys.count() // _KEYS_PER_BLOCK, max_blocks), 1)
    hashes = {
        "bloom_block": pmod(F.hash(key), lit(num_blocks)),
        "bloom_hash": xxhash64(key),
    }
    bit_masks = {
        word: f"shiftleft(1L, int(shiftright(bloom_hash, {6 * index}) & 63))"
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    }

    # Repartition before aggregating. Otherwise each task would shuffle its own partial aggregate of most blocks.
    by_block = (
        keys.withColumns(hashes)
        .select(*hashes)
        .repartition("bloom_block")
        .groupBy("bloom_block")
    )
    bloom_filter = by_block.agg(
        *(expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items())
    )
    probed = rows.withColumns(hashes).join(
        broadcast(bloom_filter), "bloom_block", "left"
    )
    might_contain = expr(
        " AND ".join(f"({word} & {mask}) != 0" for word, mask in bit_masks.items())
    ).eqNullSafe(True)
    return probed.filter(might_contain).drop(*hashes, *bit_masks), probed.filter(
        ~might_contain
    ).drop(*hashes, *bit_masks)
