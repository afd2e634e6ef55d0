"""Benchmark contamination detection using a prefix-filtered set join.

The benchmark is the query set. It is broadcast in blocks sized by bytes, and each block takes two scans of
the corpus: one to count its shingle frequencies, and one to join on the rarest shingles.
Documents are never shuffled, so duplicates and common passages create no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode_outer,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from plaintmart.llm.arrays import to_list_array, to_struct_array
from plaintmart.llm.frames import temp_column_name
from plaintmart.llm.passages import (
    Matches,
    MatchConfig,
    PassageIndex,
    ShingleVocabulary,
)
from plaintmart.llm.tasks import distribute_package, iter_text_blocks, with_text_fields
from plaintmart.llm.words import ALPHANUMERIC
from plaintmart.operators.frames import union_all
from plaintmart.session import checkpoint

# In each worker, an index uses about twenty times as much memory as its source text.
BENCHMARK_BLOCK_BYTES = 8 * 1024 * 1024

VERBATIM_TEN_WORDS = MatchConfig()
EDITED_ITEMS = MatchConfig(
    window_words=None, shingle_words=5, min_containment=0.8, verbatim=False
)

_SPANS_SCHEMA = "array<struct<first_word: bigint, end_word: bigint, item_id: string, containment: double>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    match_config: MatchConfig = VERBATIM_TEN_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add columns that locate passages from ``benchmark(item_id, text)`` in each document's ``text``.

    - ``n_words``: the number of alphanumeric words. Words are compared with A-Z lowercased.
    - ``spans``: a sorted array of ``first_word``, ``end_word`` (zero-based, end exclusive), ``item_id`` as a
      string and the highest ``containment``. Overlapping or adjacent windows of one benchmark text are merged.
    - ``n_hit``: the number of words covered by any span.

    Null and empty texts, on either side, have no words and match nothing. Benchmark rows are deduplicated,
    several texts may share an id, and a null id becomes ``''``. An empty benchmark produces no matches.
    """
    distribute_package(docs.sparkSession)
    blocks = _split_benchmark(benchmark, block_bytes)
    annotated = _with_spans(docs, next(blocks), match_config)
    extra_spans = [_find_spans_by_digest(docs, block, match_config) for block in blocks]
    if extra_spans:
        digest_col = temp_column_name()
        extra_spans_col = temp_column_name()
        spans_by_digest = (
            union_all(extra_spans)
            .groupBy("digest")
            .agg(flatten(collect_list("spans")))
            .toDF(digest_col, extra_spans_col)
        )
        annotated = (
            annotated.join(
                checkpoint(spans_by_digest),
                sha2("text", 256) == col(digest_col),
                "left",
            )
            .withColumn("spans", concat("spans", coalesce(extra_spans_col, array())))
            .drop(digest_col, extra_spans_col)
        )

    def count_new_words(acc: Column, span: Column) -> Column:
        new_words = greatest(
            span.end_word - greatest(acc.end_word, span.first_word), lit(0)
        )
        return struct(
            (acc.words + new_words).alias("words"),
            greatest(acc.end_word, span.end_word).alias("end_word"),
        )

    initial_value = struct(lit(0), lit(0)).cast(
        "struct<words: bigint, end_word: bigint>"
    )
    with_sorted_spans = annotated.withColumn(
        "spans", sort_array(array_distinct("spans"))
    )
    return with_sorted_spans.withColumn(
        "n_hit", aggregate("spans", initial_value, count_new_words).words
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the benchmark items and hash-partition them into one or more blocks of about ``block_bytes``."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = (
        benchmark.select(item_id.alias("item_id"), col("text").cast("string"))
        .filter("text != ''")
        .distinct()
    )
    [(total_bytes,)] = items.select(
        F.sum(octet_length("item_id") + octet_length("text"))
    ).collect()
    block_count = max(1, math.ceil((total_bytes or 0) / block_bytes))
    return (
        items.filter(pmod(xxhash64("*"), block_count) == block).toArrow()
        for block in range(block_count)
    )


def _find_spans_by_digest(
    docs: DataFrame, items: pa.Table, match_config: MatchConfig
) -> DataFrame:
    """Return ``digest`` and ``spans`` for each distinct matching text, checkpointed so the index can be released."""
    annotated = _with_spans(docs.select("text"), items, match_config)
    spans = annotated.select(
        sha2("text", 256).alias("digest"), explode_outer("spans").alias("span")
    ).dropna()
    return checkpoint(spans.groupBy("digest").agg(collect_set("span").alias("spans")))


def _with_spans(
    docs: DataFrame, items: pa.Table, match_config: MatchConfig
) -> DataFrame:
    shingles = ShingleVocabulary(
        ALPHANUMERIC.split(items["text"].combine_chunks()), match_config.shingle_words
    )
    index = PassageIndex(shingles, _count_corpus_shingles(docs, shingles), match_config)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (index, items["item_id"].combine_chunks())
    )
    fields = {"n_words": "bigint", "spans": _SPANS_SCHEMA}
    return with_text_fields(
        docs, "text", fields, lambda texts: _find_spans(texts, *broadcast_index.value)
    )


def _count_corpus_shingles(docs: DataFrame, shingles: ShingleVocabulary) -> np.ndarray:
    """Count the occurrences of each benchmark shingle across all documents."""
    broadcast_shingles = docs.sparkSession.sparkContext.broadcast(shingles)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(broadcast_shingles.value.count, np.int64)
        for texts in (batch["text"] for batch in batches):
            for block in iter_text_blocks(texts):
                shingle_ids = broadcast_shingles.value.find(
                    ALPHANUMERIC.split(texts[block])
                )[-1]
                np.add.at(counts, shingle_ids[shingle_ids >= 0], 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_partition, "shingle bigint, uses bigint"
    )
    totals = (
        partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses")).toArrow()
    )
    broadcast_shingles.unpersist()
    frequency = np.zeros(shingles.count, np.int64)
    frequency[totals["shingle"].to_numpy()] = totals["uses"].to_numpy()
    return frequency


def _find_spans(
    texts: pa.Array, index: PassageIndex, item_ids: pa.Array
) -> pa.StructArray:
    words = ALPHANUMERIC.split(texts)
    match_batches = [
        _merge_overlapping_matches(batch, words.texts) for batch in index.matches(words)
    ]
    empty_matches = Matches(*np.zeros((3, 0), np.int64), np.zeros(0))
    item, start, stop, containment = _merge_overlapping_matches(
        Matches(*map(np.concatenate, zip(empty_matches, *match_batches))), words.texts
    )
    text_indices = words.texts[start]
    order = np.argsort(start, kind="stable")
    spans = to_struct_array(
        first_word=start - words.bounds[text_indices],
        end_word=stop - words.bounds[text_indices],
        item_id=item_ids.take(item),
        containment=containment,
    )
    return to_struct_array(
        n_words=words.counts,
        spans=to_list_array(spans.take(order), text_indices[order], len(texts)),
    )


def _merge_overlapping_matches(matches: Matches, word_to_text: np.ndarray) -> Matches:
    """Merge overlapping or adjacent windows that belong to the same item and text."""
    if not len(matches.item):
        return matches
    item, start, stop, containment = (
        column[np.lexsort((matches.start, matches.item))] for column in matches
    )
    # Offset each (item, text) pair into its own range, with gaps so that intervals never merge across pairs.
    offset = (
        item.astype(np.int64) * (len(word_to_text) + word_to_text[-1] + 2)
        + word_to_text[start]
    )
    max_stop = np.maximum.accumulate(stop + offset)
    group_starts = np.flatnonzero(
        np.concatenate(([True], (start + offset)[1:] > max_stop[:-1]))
    )
    return Matches(
        item[group_starts],
        start[group_starts],
        np.maximum.reduceat(stop, group_starts),
        np.maximum.reduceat(containment, group_starts),
    )
