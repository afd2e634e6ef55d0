"""Bloom filter cascades (Larisch et al., IEEE S&P 2017), built and probed with built-in Spark functions.

The first level stores the member keys. The second stores the first level's false positives from the key
universe, the third stores the member keys that pass the second, and so on until a level has no false
positives. Membership tests are then exact for every key in the universe, at a few bytes per member key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substr,
    transform,
    when,
    xxhash64,
)

from plaintmart.llm.frames import settle

# A rate of 1/2 would need the fewest bits, but five times as many levels, and each level is a Spark job.
FALSE_POSITIVE_RATE = 1 / 32


@dataclass(frozen=True)
class BloomFilter:
    """A bit array indexed by ``hashes`` hash functions derived from ``seed``."""

    bits: bytes
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, count: int, false_positive_rate: float, seed: int
    ) -> BloomFilter:
        """Build a filter sized for about ``count`` values of ``key``. Only its bits are collected to the driver."""
        num_hashes = math.ceil(-math.log2(false_positive_rate))
        bits = bytearray(8 * math.ceil(count * num_hashes / math.log(2) / 64))
        positions = transform(
            _numbers(num_hashes),
            lambda hash_index: _bit_position(col("key"), seed, hash_index, len(bits)),
        )
        positions_by_word = keys.select(explode(positions).alias("place")).groupBy(
            shiftright("place", 6)
        )
        for index, word in positions_by_word.agg(
            expr("bit_or(shiftleft(1L, int(place % 64)))")
        ).collect():
            bits[8 * index : 8 * index + 8] = word.to_bytes(8, "little", signed=True)
        return cls(bytes(bits), num_hashes, seed)

    def may_hold(self, key: Column) -> Column:
        """Test whether the filter may contain ``key``, with no false negatives. Stops at the first unset bit."""

        def is_bit_set(hash_index: Column) -> Column:
            position = _bit_position(key, self.seed, hash_index, len(self.bits))
            byte = substr(
                lit(self.bits), shiftright(position, 3).cast("int") + 1, lit(1)
            )
            return (
                getbit(
                    conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
                )
                == 1
            )

        return forall(_numbers(self.hashes), is_bit_set)


@dataclass(frozen=True)
class BloomFilterCascade:
    """A sequence of Bloom filters whose levels alternate between member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> BloomFilterCascade:
        """Build a cascade from the ``key`` column of ``members``, exact for those keys and all keys in ``universe``.

        The first level is sized using ``universe_size``, an upper bound, so that expected false positives don't
        outnumber the members. The universe is therefore scanned once, and only the few keys that pass are shuffled.
        """
        count = members.count()
        if not count:
            return cls(())
        levels = [
            BloomFilter.of(
                members,
                count,
                min(FALSE_POSITIVE_RATE, count / max(universe_size, 1)),
                seed=0,
            )
        ]
        positives = universe.filter(levels[0].may_hold(col("key"))).select(
            "key", lit(False).alias("is_listed")
        )
        labelled_keys = positives.union(members.select("key", lit(True)))
        unresolved, _ = settle(
            labelled_keys.groupBy("key").agg(F.max("is_listed").alias("is_listed"))
        )
        while True:
            false_positives = unresolved.filter(
                col("is_listed") == (len(levels) % 2 == 0)
            )
            count = false_positives.count()
            if not count:
                return cls(tuple(levels))
            levels.append(
                BloomFilter.of(
                    false_positives, count, FALSE_POSITIVE_RATE, seed=len(levels)
                )
            )
            unresolved, _ = settle(unresolved.filter(levels[-1].may_hold(col("key"))))

    def holds(self, key: Column) -> Column:
        """Test whether ``key`` is a member. The parity of the first level that rejects it determines the result."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = when(level.may_hold(key), is_member).otherwise(depth % 2 == 1)
        return is_member


def _numbers(count: int) -> Column:
    return sequence(lit(1), lit(count))


def _bit_position(
    key: Column, seed: int, hash_index: Column, size_bytes: int
) -> Column:
    return pmod(xxhash64(lit(seed), hash_index, key), lit(8 * size_bytes))
