"""NumPy and Arrow helpers shared by tasks: ragged arrays and dictionary-encoded tokenised texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a flattened array, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. An empty segment sums to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split all elements into slices that cost at most ``budget``. An element over budget gets its own slice."""
    cumulative_costs = counts_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, side="right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment of ``data``. ``offsets`` counts elements, not bytes."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def to_struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array from the equal-length arrays in ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` into ``row_count`` lists. ``row_indices`` gives each value's row and must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenised texts. The words of text ``t`` are ``vocabulary[ids[bounds[t]:bounds[t + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def numbered(cls, words: pa.Array, bounds: np.ndarray) -> TokenizedTexts:
        """Dictionary-encode ``words`` so that identical words share an id."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), bounds
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.ids))
