"""Re-Pair grammar compression of token ids (Larsson and Moffat, 2000), with random-access decoding.

The serialized format is little-endian::

    magic "RPG1" | terminals, rules, symbols, bits per symbol: 4 x uint32
    token id of each terminal: uint32 | expansion length of each rule: uint32
    left sides, right sides and the start sequence, bit-packed at the given bits per symbol

Symbol ids below the number of terminals refer to terminals. The remaining ids refer to the rules, in order.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from plaintmart.llm.arrays import counts_to_offsets

# Break-even point: at this many occurrences, a rule saves about as much space as it takes to store.
MIN_PAIR_COUNT = 4

_HEADER = struct.Struct("<4s4I")
_MAGIC = b"RPG1"


@dataclass(frozen=True)
class Grammar:
    """A start sequence of ``symbols``, and ``rules`` (left sides, right sides) with their expansion ``lengths``."""

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> Grammar:
        """Build a grammar by replacing frequent pairs with new symbols until no frequent pair remains.

        Each iteration replaces a batch of pairs: every occurrence of a frequent pair that outranks the two
        pairs it overlaps. An infrequent pair can never become frequent, so it is not counted again.
        """
        is_present = np.bincount(tokens) > 0
        terminals = np.flatnonzero(is_present).astype(np.uint32)
        symbols = (np.cumsum(is_present, dtype=np.int32) - 1)[tokens]
        rules = [np.zeros((2, 0), np.int32)]
        lengths = np.ones(len(terminals), np.uint32)
        is_candidate = np.ones(len(symbols), bool)
        while True:
            positions, pair_ids, counts, keys = _find_frequent_pairs(
                symbols, np.flatnonzero(is_candidate[:-1])
            )
            if not len(positions):
                return cls(
                    terminals, np.hstack(rules), lengths[len(terminals) :], symbols
                )
            selected = np.flatnonzero(
                _select_non_overlapping(positions, pair_ids, counts)
            )
            replaced_positions = positions[selected]
            pair_ids = pair_ids[selected]
            is_used = np.bincount(pair_ids, minlength=len(keys)) > 0

            symbols[replaced_positions] = (len(lengths) - 1 + np.cumsum(is_used))[
                pair_ids
            ]
            rules.append(
                np.stack((keys[is_used] >> 32, keys[is_used] & 0xFFFFFFFF)).astype(
                    np.int32
                )
            )
            lengths = np.concatenate(
                (lengths, lengths[rules[-1][0]] + lengths[rules[-1][1]])
            )

            is_candidate = np.zeros(len(symbols), bool)
            retained = np.ones(len(symbols), bool)
            is_candidate[positions] = is_candidate[replaced_positions - 1] = True
            retained[replaced_positions + 1] = False
            retained = np.flatnonzero(retained)
            symbols = symbols[retained]
            is_candidate = is_candidate[retained]

    def __len__(self) -> int:
        return int(self._symbol_bounds[-1])

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        stop = len(self) if stop is None else min(stop, len(self))
        tokens = np.empty(max(stop - start, 0), np.int32)
        if not len(tokens):
            return self.terminals[tokens]
        first, last = np.searchsorted(
            self._symbol_bounds, (start, stop - 1), side="right"
        )
        symbols = self.symbols[first - 1 : last]
        offsets = self._symbol_bounds[first - 1 : last] - start
        while len(symbols):
            if len(tokens) < len(self):
                in_range = (offsets < len(tokens)) & (
                    offsets + self._symbol_lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            # Nonterminals are written too, then overwritten by their expansions.
            tokens[np.maximum(offsets, 0)] = symbols
            pending = np.flatnonzero(symbols >= len(self.terminals))
            (left, right), offsets = (
                self.rules.take(symbols[pending] - len(self.terminals), axis=1),
                offsets[pending],
            )
            symbols = np.concatenate((left, right))
            offsets = np.concatenate((offsets, offsets + self._symbol_lengths[left]))
        return self.terminals[tokens]

    def to_bytes(self) -> bytes:
        """Serialize the grammar to its binary format."""
        bit_width = (len(self.terminals) + len(self.lengths)).bit_length()
        symbols = np.concatenate((self.rules.ravel(), self.symbols)).astype("<u4")
        bits = np.unpackbits(symbols.view(np.uint8), bitorder="little").reshape(-1, 32)[
            :, :bit_width
        ]
        header = _HEADER.pack(
            _MAGIC, len(self.terminals), len(self.lengths), len(self.symbols), bit_width
        )
        tables = np.concatenate((self.terminals, self.lengths)).astype("<u4")
        return (
            header + tables.tobytes() + np.packbits(bits, bitorder="little").tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        """Deserialize a grammar. Raise ValueError if ``data`` has the wrong format or length."""
        if len(data) < _HEADER.size or data[: len(_MAGIC)] != _MAGIC:
            raise ValueError("This is not a token grammar.")
        _, terminals, rules, sequence_length, bit_width = _HEADER.unpack_from(data)
        count = 2 * rules + sequence_length
        packed_offset = _HEADER.size + 4 * (terminals + rules)
        if len(data) != packed_offset + (count * bit_width + 7) // 8:
            raise ValueError("The token grammar is not as long as its header says.")
        tables = np.frombuffer(data, "<u4", terminals + rules, _HEADER.size)
        packed = np.frombuffer(data[packed_offset:], np.uint8)
        bits = np.zeros((count, 32), np.uint8)
        bits[:, :bit_width] = np.unpackbits(
            packed, count=count * bit_width, bitorder="little"
        ).reshape(count, bit_width)
        symbols = np.packbits(bits, bitorder="little").view("<i4")
        return cls(
            tables[:terminals],
            symbols[: 2 * rules].reshape(2, rules),
            tables[terminals:],
            symbols[2 * rules :],
        )

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate((np.ones(len(self.terminals), np.int64), self.lengths))

    @cached_property
    def _symbol_bounds(self) -> np.ndarray:
        return counts_to_offsets(self._symbol_lengths[self.symbols])


def _find_frequent_pairs(
    symbols: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the ``positions`` that start a frequent pair, their pair ids, and counts and keys indexed by pair id."""
    pair_ids, keys = pd.factorize(
        symbols[positions].astype(np.int64) << 32 | symbols[1:][positions],
        size_hint=len(positions) // 4,
    )
    counts = np.bincount(pair_ids)
    frequent = np.flatnonzero((counts >= MIN_PAIR_COUNT)[pair_ids])
    return positions[frequent], pair_ids[frequent], counts, keys


def _select_non_overlapping(
    positions: np.ndarray, pair_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return a mask of non-overlapping occurrences, preferring more frequent pairs.

    Ties are broken by a hash of the pair id, so that each iteration compresses a long repeat along its
    whole length. In a run of identical symbols, every other pair is selected.
    """
    rank = (counts << 32 | np.arange(len(counts)) * 0x9E3779B1 & 0xFFFFFFFF)[
        pair_ids
    ] << 1 | positions & 1
    is_disjoint = np.diff(positions) > 1
    outranks_next = rank[:-1] > rank[1:]
    is_selected = np.ones(len(positions), bool)
    is_selected[:-1] = is_disjoint | outranks_next
    is_selected[1:] &= is_disjoint | ~outranks_next
    return is_selected
