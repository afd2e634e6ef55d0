"""Test word splitting, block slicing and the shared DataFrame helpers."""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from plaintmart.llm.arrays import slice_by_budget
from plaintmart.llm.frames import bounded_sample, choose_rows, running_totals
from plaintmart.llm.words import (
    ALPHANUMERIC,
    WHITESPACE_DELIMITED,
    WHITESPACE_DELIMITED_UNCASED,
)
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    plain_words,
    spaced_words,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text(" \t\n\x0b\x1c\x85\u00a0aAÉ_[@0😀\x00")),
    st.integers(0, 2),
)
def test_block_split_matches_per_text_split(texts, offset):
    reference_splitters = {
        WHITESPACE_DELIMITED: spaced_words,
        WHITESPACE_DELIMITED_UNCASED: lambda text: spaced_words(text, True),
        ALPHANUMERIC: plain_words,
    }
    for rule, split in reference_splitters.items():
        words = rule.split(pa.array(texts, pa.string())[offset:])
        flat_words = [
            word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
        ]
        assert [flat_words[start:stop] for start, stop in pairwise(words.bounds)] == [
            *map(split, texts[offset:])
        ]


def test_spark_word_counts_match_reference_implementation(spark):
    counts_df = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"a": WHITESPACE_DELIMITED.count("text"), "b": ALPHANUMERIC.count("text")}
    )
    expected = [
        (len(spaced_words(text)), len(plain_words(text))) for text in EDGE_CASE_TEXTS
    ]
    assert [(row.a, row.b) for row in collect_sorted(counts_df)] == expected


def test_slices_cover_all_items_and_respect_budget_where_possible():
    assert [
        (chunk.start, chunk.stop)
        for chunk in slice_by_budget(np.array([2, 3, 9, 1, 0, 4, 1]), 5)
    ] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_running_totals_handles_varying_array_lengths(spark):
    arrays_df = spark.range(20).select(
        F.slice(sequence(lit(5), lit(30)), 1, col("id").cast("int")).alias("given")
    )
    for input_values, totals in arrays_df.withColumn(
        "totals", running_totals(col("given"))
    ).collect():
        assert totals == list(accumulate(input_values))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        values(
            bounded_sample(spark.range(0, 5000, 1, num_partitions), col("id"), 50), "id"
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50


def test_choose_rows_preserves_columns_overwritten_by_filter(spark):
    docs_df = documents(spark, ["keep", "drop"], score=["mine", "theirs"])
    filtered_df = choose_rows(
        docs_df,
        ["text"],
        lambda df: df.withColumn("score", lit(1)).filter("text = 'keep'"),
    )
    assert filtered_df.collect() == docs_df.limit(1).collect()
