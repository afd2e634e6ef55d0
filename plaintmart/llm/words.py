"""Word splitting rules. All delimiters are ASCII characters, so UTF-8 can be split byte by byte."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from plaintmart.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
)


@dataclass(frozen=True)
class WordRule:
    """Defines a word as a maximal run of the character class ``letters``. ``fold_case`` lowercases ASCII letters."""

    letters: str
    fold_case: bool

    def count(self, text: Column | str) -> Column:
        """Count words using built-in Spark functions. Null text has zero words."""
        return coalesce(regexp_count(text, lit(f"{self.letters}+")), lit(0)).cast(
            "long"
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split a batch of ``texts`` into words inside a Spark task. Null texts produce no words."""
        data, offsets = flatten_bytes(
            pc.ascii_lower(texts) if self.fold_case else texts
        )
        in_word = np.frombuffer(data.tobytes().translate(self._is_letter), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
        word_ends = np.flatnonzero(in_word & ~continues_word[1:])
        return TokenizedTexts.numbered(
            to_binary_array(
                data[in_word], counts_to_offsets(word_ends - word_starts + 1)
            ),
            np.searchsorted(word_starts, offsets),
        )

    @cached_property
    def _is_letter(self) -> bytes:
        return bytes(
            re.fullmatch(self.letters, chr(byte)) is not None for byte in range(256)
        )


WHITESPACE_DELIMITED = WordRule(r"[^\x20\x09-\x0D]", fold_case=False)
WHITESPACE_DELIMITED_UNCASED = WordRule(WHITESPACE_DELIMITED.letters, fold_case=True)
ALPHANUMERIC = WordRule(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", fold_case=True)
