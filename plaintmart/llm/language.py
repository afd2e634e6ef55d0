"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text. The phrase
count, times the bits needed to encode one phrase, estimates the text's cross-entropy under that language.
The language that needs the fewest bits is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    explode,
    lit,
    regexp_extract_all,
    row_number,
)

from plaintmart.llm.arrays import (
    counts_to_offsets,
    flatten_bytes,
    concat_ranges,
    segment_sums,
    to_struct_array,
)
from plaintmart.llm.frames import deterministic_uniform
from plaintmart.llm.suffix_automaton import build_automaton, count_phrases
from plaintmart.llm.tasks import distribute_package, with_text_fields

UNDETERMINED = "und"

# Labelled text is sampled in passages of this length, so that each reference text covers many documents.
PASSAGE_CHARS = 250

# Caps the broadcast size: each language's automaton takes about 1 MB at the default sample size.
MAX_LANGUAGES = 256

# Parsing is vectorized over fixed-size segments, so the number of steps does not depend on text length.
SEGMENT_BYTES = 256

# Bits to encode a phrase's length, in addition to its offset in the reference text.
PHRASE_LENGTH_BITS = 8

# A margin of this many bits, about a third of a phrase, doubles a language's odds.
BITS_PER_DOUBLING = 8

_FIELDS = {"lang_pred": "string", "score": "double", "match_length": "double"}
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton of each language's reference text and its bits per phrase, in ``languages`` order."""

    languages: tuple[str, ...]
    automata: tuple[np.ndarray, ...]
    phrase_bits: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, passages_per_language: int = 400
    ) -> LanguageModel:
        """Fit the model on at most ``passages_per_language`` distinct passages of ``text`` per ``lang``.

        Sampling is hash-based, so it is deterministic and duplicates count once. Rows with no language or
        no letters are dropped. Raise ValueError if there are more than ``MAX_LANGUAGES`` languages.
        """
        distribute_package(labelled_df.sparkSession)
        valid_df = labelled_df.select(
            col("lang").cast("string"), col("text").cast("string")
        ).dropna()
        valid_df = valid_df.filter(has_letter(col("text")))
        counts = (
            valid_df.groupBy("lang")
            .agg(approx_count_distinct("text"))
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
        if not counts:
            return cls((), (), np.zeros(0))

        lang_text_count = create_map(*(lit(value) for row in counts for value in row))[
            col("lang")
        ]
        sampled_df = valid_df.filter(
            deterministic_uniform("text") * lang_text_count < passages_per_language + 20
        )
        passage_col = explode(
            regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
        )
        passages_df = (
            sampled_df.select("lang", passage_col.alias("text"))
            .filter(has_letter(col("text")))
            .distinct()
        )
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(F.hash("text"), "text")
        )
        train_df = passages_df.withColumn("rank", rank).filter(
            col("rank") <= passages_per_language
        )
        rows = sorted(
            train_df.groupBy("lang")
            .applyInArrow(_build, "lang string, size int, automaton binary")
            .collect()
        )
        return cls(
            tuple(row.lang for row in rows),
            tuple(np.frombuffer(row.automaton, np.uint32) for row in rows),
            np.log2([row.size for row in rows]) + PHRASE_LENGTH_BITS,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output columns of ``identify_language`` for a batch of texts."""
        labels = pa.array([*self.languages, UNDETERMINED])
        zeros = np.zeros(len(texts))
        if not self.languages:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=zeros,
                match_length=zeros,
            )
        data, offsets = _normalize_bytes(texts)
        segments, segment_offsets = _split_into_segments(data, offsets)
        counts = np.stack(
            [
                segment_sums(count_phrases(table, segments), segment_offsets)
                for table in self.automata
            ]
        )
        bits = counts * self.phrase_bits[:, None]
        best_lang = bits.argmin(axis=0)
        odds = np.exp2((bits.min(axis=0) - bits) / BITS_PER_DOUBLING)
        letter_mask = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return to_struct_array(
            lang_pred=labels.take(
                np.where(letter_mask, best_lang, len(self.languages))
            ),
            score=letter_mask / odds.sum(axis=0),
            match_length=letter_mask
            * np.diff(offsets)
            / np.maximum(counts[best_lang, np.arange(len(texts))], 1),
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language prediction columns, based only on each row's full ``text``. Does not shuffle.

    - ``lang_pred``: the trained language that needs the fewest bits, with ties broken alphabetically.
    - ``score``: that language's odds normalized over all trained languages, from 0 to 1.
    - ``match_length``: its mean phrase length in bytes. A value near 1 means no trained language matches.

    The result is ``und`` with zeros if the text is null or has no letters, or if the model is empty.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_fields(
        docs,
        "text",
        _FIELDS,
        lambda texts: model_bc.value.predict(texts),
        2 * 1024 * 1024,
    )


def is_identified(min_score: float = 0.5, min_match_length: float = 1.2) -> Column:
    """Return a predicate that selects confident predictions in the output of ``identify_language``."""
    return (col("score") > min_score) & (col("match_length") >= min_match_length)


def has_letter(text: Column) -> Column:
    """Check whether ``text`` contains a letter of any script."""
    return text.rlike(r"\p{L}")


def _build(passages: pa.Table) -> pa.Table:
    reference, _ = _normalize_bytes(
        pa.array([" ".join(sorted(passages["text"].to_pylist()))])
    )
    automaton = build_automaton(reference.tobytes()).tobytes()
    size = pa.array([len(reference)], pa.int32())
    return pa.table(
        {"lang": passages["lang"][:1], "size": size, "automaton": [automaton]}
    )


def _normalize_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of ASCII non-letters to a space. Return the bytes and offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    keep_mask = np.ones(len(data) + 1, bool)
    keep_mask[1:-1] = (data[1:] != ord(" ")) | (data[:-1] != ord(" "))
    keep_mask[offsets] = True
    keep_indices = np.flatnonzero(keep_mask)
    return data[keep_indices[:-1]], np.searchsorted(keep_indices, offsets)


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one zero-padded ``SEGMENT_BYTES`` segment per column, and the texts' column offsets."""
    lengths = np.diff(offsets)
    segment_offsets = counts_to_offsets(-(-lengths // SEGMENT_BYTES))
    padded = np.zeros(segment_offsets[-1] * SEGMENT_BYTES, np.uint8)
    padded[concat_ranges(segment_offsets[:-1] * SEGMENT_BYTES, lengths)] = data
    return np.ascontiguousarray(padded.reshape(-1, SEGMENT_BYTES).T), segment_offsets
