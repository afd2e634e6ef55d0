"""A bounded cache of token ids per word, backed by flat arrays."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plaintmart.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    hash_binary_values,
    concat_ranges,
)


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices`` as a contiguous ragged array."""
        starts = self.bounds[indices]
        counts = self.bounds[1:][indices] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, counts)], counts_to_offsets(counts)
        )


class _RaggedArrayBuffer:
    """A ragged array that grows in place to avoid holding two copies in memory."""

    def __init__(self, typecode: str):
        self._values = array(typecode)
        self._bounds = array("q", [0])

    def view(self) -> RaggedArray:
        return RaggedArray(
            np.frombuffer(self._values, self._values.typecode),
            np.frombuffer(self._bounds, np.int64),
        )

    def extend(self, rows: Iterable[Iterable[int]]) -> None:
        values = self._values
        append_offset = self._bounds.append
        for row in rows:
            values.extend(row)
            append_offset(len(values))

    def extend_flat(self, rows: RaggedArray) -> None:
        self._bounds.frombytes((rows.bounds[1:] + len(self._values)).tobytes())
        self._values.frombytes(rows.values.tobytes())

    def keep_first(self, count: int) -> None:
        del self._values[self._bounds[count] :], self._bounds[count + 1 :]


class WordTokenCache:
    """A cache of token ids per word, limited to about ``max_bytes``. Lookups go by hash, then check equality."""

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._words = _RaggedArrayBuffer("B")
        self._ids = _RaggedArrayBuffer("I")
        # Sorted entries with the word's hash in the high 32 bits and its entry id in the low 32 bits.
        self._index = np.zeros(0, np.uint64)

    def recall(
        self,
        distinct_words: pa.Array,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
    ) -> RaggedArray:
        """Return the token ids of each word, calling ``encode`` for cache misses."""
        keys = hash_binary_values(distinct_words) << 32
        order = np.argsort(keys)
        keys = keys[order]
        distinct_words = distinct_words.take(order)
        slots = np.searchsorted(self._index, keys)
        entry_ids = self._numbers(distinct_words, slots)

        misses = np.flatnonzero(entry_ids < 0)
        entry_ids[misses] = len(self._index) + np.arange(len(misses))
        self._learn(distinct_words.take(misses), encode)
        self._index = np.insert(
            self._index, slots[misses], keys[misses] | entry_ids[misses].view(np.uint64)
        )

        entry_ids[order] = entry_ids.copy()
        token_ids = self._ids.view().take(entry_ids)
        while len(self._index) and self._size_bytes() > self._max_bytes:
            self._keep_first(len(self._index) * 3 // 4)
        return token_ids

    def _numbers(self, words: pa.Array, slots: np.ndarray) -> np.ndarray:
        if not len(self._index):
            return np.full(len(words), -1)
        candidate_ids = (self._index.take(slots, mode="clip") & 0xFFFFFFFF).view(
            np.int64
        )
        return np.where(
            pc.equal(to_binary_array(*self._words.view()).take(candidate_ids), words),
            candidate_ids,
            -1,
        )

    def _learn(
        self, words: pa.Array, encode: Callable[[list[str]], Iterable[Sequence[int]]]
    ) -> None:
        self._ids.extend(
            encode(
                [
                    word.decode(errors="replace")
                    for word in words.to_numpy(zero_copy_only=False)
                ]
            )
        )
        self._words.extend_flat(RaggedArray(*flatten_bytes(words)))

    def _size_bytes(self) -> int:
        return sum(
            buffer.nbytes
            for buffer in (*self._words.view(), *self._ids.view(), self._index)
        )

    def _keep_first(self, count: int) -> None:
        """Evict all but the oldest ``count`` entries, since frequent words tend to be cached first."""
        self._words.keep_first(count)
        self._ids.keep_first(count)
        self._index = self._index[self._index & 0xFFFFFFFF < count]
