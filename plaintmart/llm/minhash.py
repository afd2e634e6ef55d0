"""Text shingling, MinHash labels for an LSH forest, and exact intersection sizes of shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from plaintmart.llm.arrays import counts_to_offsets, hash_binary_values, concat_ranges
from plaintmart.llm.words import WHITESPACE_DELIMITED_UNCASED

# Number of one-byte digits per label. Each digit comes from a separate MinHash function.
LABEL_DIGITS = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    A text shorter than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = WHITESPACE_DELIMITED_UNCASED.split(texts)
    word_hashes = hash_binary_values(words.vocabulary)[words.ids]
    hashes = word_hashes.copy()
    for shift in range(1, shingle_size):
        hashes = mix64(hashes)
        hashes[:-shift] += word_hashes[shift:] * (words.remaining[:-shift] > shift)

    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_size + 1, 1))
    shingles = hashes[concat_ranges(words.bounds[:-1], counts)].view(np.int64)
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    keep_mask = np.ones(len(shingles) + 1, bool)
    keep_mask[1:-1] = shingles[1:] != shingles[:-1]
    keep_mask[offsets] = True
    keep_indices = np.flatnonzero(keep_mask)
    return pa.ListArray.from_arrays(
        np.searchsorted(keep_indices, offsets).astype(np.int32),
        shingles[keep_indices[:-1]],
    )


def fingerprints(sets: pa.ListArray) -> pa.Array:
    """Return a 128-bit hash of each shingle set. Equal sets have equal hashes."""
    return pa.array(map(xxhash.xxh3_128_digest, _iter_shingle_sets(sets)), pa.binary())


def compute_forest_labels(sets: pa.ListArray, num_trees: int) -> pa.ListArray:
    """Compute each set's label per tree, first digit in the most significant byte. Empty sets get no labels."""
    shingles = (sets.values.to_numpy() >> 32).astype(np.uint32)
    is_non_empty = sets.value_lengths().to_numpy() > 0
    starts = sets.offsets.to_numpy()[:-1][is_non_empty].astype(np.int64)

    multipliers = (
        mix64(mix64(np.arange(1, num_trees * LABEL_DIGITS + 1, dtype=np.uint64))) | 1
    ).astype(np.uint32)
    digits = np.empty((len(starts), len(multipliers)), np.uint8)
    permuted = np.empty_like(shingles)
    for i, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
        digits[:, i] = min_hashes * _HASH_MULTIPLIER >> 56
    labels = digits.ravel().view(">i8").astype(np.int64)
    return pa.ListArray.from_arrays(
        counts_to_offsets(is_non_empty * num_trees).astype(np.int32), labels
    )


def overlaps(sets: pa.Array, other_sets: pa.Array) -> pa.Array:
    """Return the row-wise intersection sizes of ``sets`` and ``other_sets``."""

    def count_intersection(left: np.ndarray, right: np.ndarray) -> int:
        merged = np.concatenate((left, right))
        merged.sort(kind="stable")
        return np.count_nonzero(merged[1:] == merged[:-1])

    return pa.array(
        map(
            count_intersection, _iter_shingle_sets(sets), _iter_shingle_sets(other_sets)
        ),
        pa.int64(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    return values ^ values >> 29


def _iter_shingle_sets(sets: pa.ListArray) -> Iterator[np.ndarray]:
    shingles = sets.values.to_numpy()
    return (
        shingles[start:stop]
        for start, stop in pairwise(sets.offsets.to_numpy().tolist())
    )
