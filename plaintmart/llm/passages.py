"""Prefix-filtered set similarity join between benchmark passages and sliding windows over a batch of documents.

Sort a passage's n distinct shingles by ascending frequency. A window that contains at least o of them must
contain one of the first n - o + 1, so only that prefix is joined (Chaudhuri, Ganti and Kaushik, ICDE 2006).
Length and positional filters prune the candidates, and the rest are verified exactly. Shingles are
dictionary-encoded rather than hashed, so collisions cannot cause false positives or false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.compute as pc

from plaintmart.llm.arrays import (
    TokenizedTexts,
    counts_to_offsets,
    parent_indices,
    slice_by_budget,
    concat_ranges,
    segment_sums,
)

# Number of shingles materialised per batch. More candidates need more batches, not more memory.
SHINGLES_PER_BATCH = 500_000


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document span to a benchmark item.

    An item's *passages* are its sliding windows of ``window_words`` words. If the item is shorter, or
    ``window_words`` is None, the whole item is one passage. A document window of the same length matches if
    it contains at least the fraction ``min_containment`` of the passage's distinct shingles of
    ``shingle_words`` words. With ``verbatim``, it must also have the same words in the same order.
    """

    window_words: int | None = 10
    shingle_words: int = 3
    min_containment: float = 1.0
    verbatim: bool = True

    def __post_init__(self) -> None:
        if not 0 < self.min_containment <= 1 or (
            self.verbatim and self.min_containment < 1
        ):
            raise ValueError(
                "min_containment is above 0 and at most 1, and exactly 1 for verbatim matches."
            )
        if self.shingle_words < 1 or (
            self.window_words is not None and self.window_words < 1
        ):
            raise ValueError("Windows and shingles hold at least one word.")


class Matches(NamedTuple):
    """The benchmark item, word range within the batch, and containment score of each matching window."""

    item: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    containment: np.ndarray


class ShingleVocabulary:
    """Integer ids for all n-grams of one to ``size`` words in the benchmark items."""

    def __init__(self, items: TokenizedTexts, size: int):
        self.items, self.size = items, size
        self.count = len(items.vocabulary)
        self._longer: list[tuple[int, pd.Index]] = []
        positions = np.arange(len(items.ids))
        shingle_ids = items.ids
        for offset in range(1, size):
            in_bounds = items.remaining[positions] > offset
            positions = positions[in_bounds]
            shingle_ids, keys = pd.factorize(
                shingle_ids[in_bounds] * len(items.vocabulary)
                + items.ids[positions + offset]
            )
            self._longer.append((self.count, pd.Index(keys)))
            shingle_ids = shingle_ids + self.count
            self.count = self.count + len(keys)

    def find(self, words: TokenizedTexts) -> np.ndarray:
        """Return a matrix whose row ``n - 1`` holds the id of the n-gram starting at each word, or -1 if unknown."""
        shingle_ids = np.full((self.size, len(words.ids)), -1, np.int32)
        shingle_ids[0] = (
            pc.index_in(words.vocabulary, self.items.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        for offset, (first_id, keys) in enumerate(self._longer, 1):
            head = shingle_ids[offset - 1, :-offset]
            tail = shingle_ids[0, offset:]
            positions = np.flatnonzero(
                (head >= 0) & (tail >= 0) & (words.remaining[:-offset] > offset)
            )
            key_indices = keys.get_indexer(
                head[positions].astype(np.int64) * len(self.items.vocabulary)
                + tail[positions]
            )
            shingle_ids[offset, positions] = np.where(
                key_indices < 0, -1, key_indices + first_id
            )
        return shingle_ids


class PassageIndex:
    """Inverted index of benchmark passages, keyed by their rarest shingles according to corpus ``frequency``."""

    def __init__(
        self, shingles: ShingleVocabulary, frequency: np.ndarray, config: MatchConfig
    ):
        self._shingles = shingles
        self._matching = config
        items = shingles.items
        self._item_shingles = shingles.find(items)

        lengths = np.minimum(items.counts, config.window_words or len(items.ids))
        passages_per_item = np.where(items.counts > 0, items.counts - lengths + 1, 0)
        self._item = parent_indices(passages_per_item)
        self._start = concat_ranges(items.bounds[:-1], passages_per_item)
        self._length = lengths[self._item]
        self._row = np.minimum(self._length, shingles.size) - 1
        self._slots = self._length - self._row

        self._set_size = np.zeros(len(self._item), np.int64)
        prefixes = [
            self._prefixes(batch, frequency)
            for batch in slice_by_budget(self._slots, SHINGLES_PER_BATCH)
        ]
        shingle, passage, offset = np.hstack([np.zeros((3, 0), np.int64), *prefixes])
        order = np.argsort(shingle, kind="stable")
        self._posted_passage = passage[order]
        self._posted_offset = offset[order]
        # The extra trailing entry stays zero, so the unknown shingle id -1 has no postings.
        self._postings = np.bincount(shingle, minlength=shingles.count + 1)
        self._first_posting = counts_to_offsets(self._postings)

    def matches(self, words: TokenizedTexts) -> Iterator[Matches]:
        """Yield all windows that match a passage, in bounded batches. A window may be yielded more than once."""
        shingle_ids = self._shingles.find(words)
        known_prefix_sums = np.stack(
            [counts_to_offsets(row >= 0) for row in shingle_ids]
        )
        rows, positions = np.nonzero(self._postings[shingle_ids])
        hits = shingle_ids[rows, positions]
        for batch in slice_by_budget(self._postings[hits], SHINGLES_PER_BATCH):
            posting_counts = self._postings[hits[batch]]
            posting_indices = concat_ranges(
                self._first_posting[hits[batch]], posting_counts
            )
            for passage, start, stop in self._windows(
                words, np.repeat(positions[batch], posting_counts), posting_indices
            ):
                row = self._row[passage]
                # Positional filter: a window's overlap cannot exceed its number of positions with a known shingle.
                may_match = known_prefix_sums[row, stop - row] - known_prefix_sums[
                    row, start
                ] >= self._needed(passage)
                yield self._verified(
                    words,
                    shingle_ids,
                    passage[may_match],
                    start[may_match],
                    stop[may_match],
                )

    def _needed(self, passage: np.ndarray | slice) -> np.ndarray:
        return np.ceil(
            self._matching.min_containment * self._set_size[passage] - 1e-9
        ).astype(np.int64)

    def _sets(
        self,
        shingle_ids: np.ndarray,
        row: np.ndarray,
        start: np.ndarray,
        shingle_counts: np.ndarray,
    ) -> np.ndarray:
        """Encode each (window, shingle) pair as a composite key in one flat array, keeping duplicates."""
        window = parent_indices(shingle_counts)
        return (
            window * (self._shingles.count + 1)
            + shingle_ids[row[window], concat_ranges(start, shingle_counts)]
            + 1
        )

    def _prefixes(self, batch: slice, frequency: np.ndarray) -> np.ndarray:
        """Store the set sizes of these passages, and return their prefixes as rows of shingle, passage and offset."""
        shingle_counts = self._slots[batch]
        all_keys = self._sets(
            self._item_shingles, self._row[batch], self._start[batch], shingle_counts
        )
        keys, first_index = np.unique(all_keys, return_index=True)
        passage, shingle = np.divmod(keys - 1, self._shingles.count + 1)
        sizes = self._set_size[batch] = np.bincount(passage)
        rarest_first = np.lexsort((frequency[shingle], passage))
        prefix = rarest_first[
            concat_ranges(
                counts_to_offsets(sizes)[:-1], sizes - self._needed(batch) + 1
            )
        ]
        return np.stack(
            (
                shingle,
                passage + batch.start,
                first_index - counts_to_offsets(shingle_counts)[passage],
            )
        )[:, prefix]

    def _windows(
        self, words: TokenizedTexts, positions: np.ndarray, posting_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield passage-sized candidate windows around index hits. A text shorter than the passage is one window."""
        passage = self._posted_passage[posting_indices]
        text_index = words.texts[positions]
        length = np.minimum(self._length[passage], words.counts[text_index])
        shingle_counts = length - self._row[passage]
        min_start = positions - shingle_counts + 1
        max_start = positions
        if self._matching.verbatim:
            min_start = max_start = positions - self._posted_offset[posting_indices]
        min_start = np.maximum(min_start, words.bounds[text_index])
        max_start = np.minimum(max_start, words.bounds[text_index + 1] - length)
        long_enough = shingle_counts >= (
            self._slots[passage] if self._matching.verbatim else self._needed(passage)
        )
        window_counts = np.where(
            long_enough, np.maximum(max_start - min_start + 1, 0), 0
        )
        for batch in slice_by_budget(
            window_counts * self._slots[passage], SHINGLES_PER_BATCH
        ):
            hit = parent_indices(window_counts[batch]) + batch.start
            start = concat_ranges(min_start[batch], window_counts[batch])
            _, unique_indices = np.unique(
                passage[hit] * len(words.ids) + start, return_index=True
            )
            hit = hit[unique_indices]
            start = start[unique_indices]
            for sub_batch in slice_by_budget(
                self._slots[passage[hit]], SHINGLES_PER_BATCH
            ):
                yield passage[hit[sub_batch]], start[sub_batch], start[
                    sub_batch
                ] + length[hit[sub_batch]]

    def _verified(
        self,
        words: TokenizedTexts,
        shingle_ids: np.ndarray,
        passage: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
    ) -> Matches:
        row = self._row[passage]
        passage_keys = self._sets(
            self._item_shingles, row, self._start[passage], self._slots[passage]
        )
        shared_keys = np.intersect1d(
            passage_keys, self._sets(shingle_ids, row, start, stop - start - row)
        )
        overlap = np.bincount(
            shared_keys // (self._shingles.count + 1), minlength=len(passage)
        )
        is_match = overlap >= self._needed(passage)
        if self._matching.verbatim:
            length = stop - start
            mismatches = (
                shingle_ids[0, concat_ranges(start, length)]
                != self._item_shingles[0, concat_ranges(self._start[passage], length)]
            )
            is_match &= segment_sums(mismatches, counts_to_offsets(length)) == 0
        passage = passage[is_match]
        return Matches(
            self._item[passage],
            start[is_match],
            stop[is_match],
            overlap[is_match] / self._set_size[passage],
        )
