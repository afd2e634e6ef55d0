"""Quality filters based on tokeniser fertility: low-quality text tokenises differently from normal prose.

Symbol noise, all-caps text and link lists split into many short tokens, broken encodings trigger byte
fallback, and repetitive text uses few distinct tokens. Normal values vary widely between languages, so each
document is checked against bounds computed from the corpus for its language, falling back to its script.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    percentile,
    size,
    struct,
    when,
)

from plaintmart.llm.arrays import (
    TokenizedTexts,
    flatten_bytes,
    parent_indices,
    segment_sums,
    to_struct_array,
)
from plaintmart.llm.tasks import with_text_fields
from plaintmart.llm.vocabularies import CACHE_BYTES, Vocabulary, load_vocabulary
from plaintmart.llm.words import WHITESPACE_DELIMITED
from plaintmart.operators.lookups import Lookup
from plaintmart.session import checkpoint

SYMBOLS = b"#*$%&|<>"

# UTF-8 lead bytes of the letters in each script.
SCRIPT_LEAD_BYTES = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD4)],
    "hebrew": [0xD7],
    "arabic": [*range(0xD8, 0xDC)],
    "brahmic": [0xE0],
    "han": [*range(0xE3, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
}

# A text's token entropy plateaus at about this many tokens.
ENTROPY_SATURATION_TOKENS = 256

# Minimum spread per metric, so that a very uniform peer group doesn't produce a zero-width range.
MIN_SPREADS = {"chars_per_token": 0.05, "fallback_share": 0.02, "token_entropy": 0.03}

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FIELDS = {
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    "script": "string",
    **dict.fromkeys(MIN_SPREADS, "double"),
}


def measure_fertility(
    docs: DataFrame, tokenizer_files: Sequence[str | Path]
) -> DataFrame:
    """Add counts and token metrics for ``text``. Null and blank texts get zeros and the script ``other``.

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words delimited by ASCII whitespace, their code
      points, and characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``script``: the script with the most letters.
    - ``chars_per_token``, ``fallback_share`` (fraction of byte-fallback tokens) and ``token_entropy``
      (normalised for text length): each averaged over the tokenisers. Words are encoded individually,
      so whitespace layout has no effect.
    """
    cache_bytes_per_tokenizer = CACHE_BYTES // len(tokenizer_files)
    broadcast_vocabularies = docs.sparkSession.sparkContext.broadcast(
        [load_vocabulary(file, cache_bytes_per_tokenizer) for file in tokenizer_files]
    )
    return with_text_fields(
        docs,
        "text",
        _FIELDS,
        lambda texts: _compute_text_metrics(texts, broadcast_vocabularies.value),
    )


def evaluate_fertility(
    docs: DataFrame,
    tokenizer_files: Sequence[str | Path],
    max_z_score: float = 4.0,
    min_peers: int = 30,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, the ``measure_fertility`` columns and the quality check results for each row.

    - ``base_failed``: the text has fewer than ``min_words`` words (including null and empty texts), or more
      than ``max_repeat_percent`` of its words are repeated.
    - ``peers``: the peer group whose bounds apply. This is the documents with the same ``lang`` that pass the
      base rules, if there are at least ``min_peers``, and otherwise those with the same script. If both groups
      are too small, it is null and no bounds apply.
    - ``outside``: the metrics more than ``max_z_score`` robust standard deviations from the peer median: in
      either direction for characters per token, above for fallback share, and below for entropy.
    - ``kept``: the document passes the base rules and has no outlier metrics.

    Rows are not deduplicated before computing the bounds. The texts are read once and never shuffled.
    """
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    doc_metrics = measure_fertility(
        docs.select("doc_id", "lang", "text"), tokenizer_files
    )
    doc_metrics = checkpoint(
        doc_metrics.drop("text").withColumn("base_failed", base_failed)
    )

    group_keys = [concat(lit(f"{column}:"), column) for column in ("lang", "script")]
    peer_bounds = Lookup.measured(
        _compute_peer_bounds(
            doc_metrics.where("NOT base_failed"), group_keys, max_z_score, min_peers
        ),
        "peers",
    )
    for name, group_key in zip(("by_lang", "by_script"), group_keys, strict=True):
        group_bounds = peer_bounds.for_join().select(struct("*").alias(name))
        doc_metrics = doc_metrics.join(
            group_bounds, col(f"{name}.peers") == group_key, "left"
        )

    bounds = coalesce("by_lang", "by_script")
    outlier_checks = {
        "chars_per_token": ~col("chars_per_token").between(
            bounds.chars_per_token.low, bounds.chars_per_token.high
        ),
        "fallback_share": col("fallback_share") > bounds.fallback_share.high,
        "token_entropy": col("token_entropy") < bounds.token_entropy.low,
    }
    outlier_metrics = array_compact(
        array(*(when(is_outlier, name) for name, is_outlier in outlier_checks.items()))
    )
    result_cols = {
        "peers": bounds.peers,
        "outside": outlier_metrics,
        "kept": ~col("base_failed") & (size(outlier_metrics) == 0),
    }
    return doc_metrics.withColumns(result_cols).drop("by_lang", "by_script")


def _compute_peer_bounds(
    doc_metrics: DataFrame,
    group_keys: Sequence[Column],
    max_z_score: float,
    min_peers: int,
) -> DataFrame:
    """Compute the ``low`` and ``high`` bounds of every metric for each ``peers`` group."""

    def metric_bounds(metric: str) -> Column:
        # Rounding bounds the size of the histogram behind the exact quartiles, which is combined map-side.
        quartiles = percentile(F.round(metric, 3), [0.25, 0.5, 0.75])
        margin = max_z_score * greatest(
            (quartiles[2] - quartiles[0]) / 1.349, lit(MIN_SPREADS[metric])
        )
        return struct(
            (quartiles[1] - margin).alias("low"), (quartiles[1] + margin).alias("high")
        ).alias(metric)

    peer_metrics = doc_metrics.select(
        explode(array_compact(array(*group_keys))).alias("peers"), *MIN_SPREADS
    )
    peer_bounds = peer_metrics.groupBy("peers").agg(
        count("*").alias("members"), *map(metric_bounds, MIN_SPREADS)
    )
    return peer_bounds.where(col("members") >= min_peers)


def _compute_text_metrics(
    texts: pa.Array, vocabularies: Sequence[Vocabulary]
) -> pa.StructArray:
    words = WHITESPACE_DELIMITED.split(texts)
    count_bytes = _make_byte_counter(texts)
    # Each UTF-8 character has exactly one byte that is not a continuation byte.
    word_chars = count_bytes(
        [byte for byte in range(256) if byte >> 6 != 2 and not bytes([byte]).isspace()]
    )
    letter_counts = np.stack(
        [np.zeros(len(texts)), *map(count_bytes, SCRIPT_LEAD_BYTES.values())]
    )
    token_metrics = np.mean(
        [
            _compute_token_metrics(words, word_chars, vocabulary)
            for vocabulary in vocabularies
        ],
        axis=0,
    )
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=count_bytes(list(SYMBOLS)),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
        script=pa.array(["other", *SCRIPT_LEAD_BYTES]).take(
            letter_counts.argmax(axis=0)
        ),
        **dict(zip(MIN_SPREADS, token_metrics, strict=True)),
    )


def _make_byte_counter(texts: pa.Array) -> Callable[[Sequence[int]], np.ndarray]:
    """Return a function that counts the occurrences of the given byte values in each text."""
    data, offsets = flatten_bytes(texts)
    text_indices, byte_values, counts = _count_values_by_text(data, offsets, 256)
    return lambda values: np.bincount(
        text_indices, counts * np.isin(byte_values, values), len(texts)
    ).astype(np.int64)


def _count_values_by_text(
    values: np.ndarray, offsets: np.ndarray, cardinality: int
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text index, value and count for each distinct (text, value) pair."""
    pair_counts = pc.value_counts(
        parent_indices(np.diff(offsets)) * cardinality + values
    )
    return (
        *np.divmod(pair_counts.field("values").to_numpy(), cardinality),
        pair_counts.field("counts").to_numpy(),
    )


def _compute_token_metrics(
    words: TokenizedTexts, word_chars: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    tokens, offsets = vocabulary.encode_words(words)
    text_indices, token_ids, counts = _count_values_by_text(
        tokens, offsets, len(vocabulary.is_fallback)
    )
    n_tokens = np.maximum(np.diff(offsets), 1)
    probabilities = counts / n_tokens[text_indices]
    entropy = np.bincount(
        text_indices, probabilities * np.log2(1 / probabilities), len(n_tokens)
    )
    return (
        word_chars / n_tokens,
        np.bincount(
            text_indices, counts * vocabulary.is_fallback[token_ids], len(n_tokens)
        )
        / n_tokens,
        entropy / np.log2(np.clip(n_tokens, 2, ENTROPY_SATURATION_TOKENS)),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = TokenizedTexts.numbered(
        lines_by_text.flatten(), lines_by_text.offsets.to_numpy()
    )
    has_word = pc.match_substring_regex(
        lines.vocabulary, WHITESPACE_DELIMITED.letters
    ).to_numpy(zero_copy_only=False)
    is_duplicate = pd.Index(
        lines.texts * len(lines.vocabulary) + lines.ids
    ).duplicated()
    return segment_sums(is_duplicate & has_word[lines.ids], lines.bounds)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(words.remaining >= 3)
    bigram_ids, _ = pd.factorize(
        (words.texts[starts] * vocab_size + words.ids[starts]) * vocab_size
        + words.ids[starts + 1]
    )
    starts = starts[
        pd.Index(bigram_ids * vocab_size + words.ids[starts + 2]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return segment_sums(is_repeated, words.bounds)
