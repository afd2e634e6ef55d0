"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    lit,
    sequence,
    substr,
    xxhash64,
)


def find_single_edit_pairs(strings: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that connect all ``strings(node, form)`` at edit distance 1.

    Strings must be distinct and must not contain '?'. Each is expanded into wildcard patterns by replacing
    one character with '?' or inserting a '?'. Two strings share a pattern exactly when they differ by one
    substitution, insertion or deletion, so linking each to the pattern's minimum node preserves connectivity.
    A pattern matches at most one string per character of the alphabet, plus one, so there are no hot keys.
    Patterns are shuffled as two 64-bit hashes, regardless of string length.
    """
    prefix_length = col("kept")
    masked_length = col("hidden")
    pattern = concat(
        left("form", prefix_length),
        lit("?"),
        substr("form", prefix_length + masked_length + 1),
    )
    return (
        strings.withColumn("kept", explode(sequence(lit(0), length("form"))))
        .withColumn("hidden", explode(lit([0, 1])))
        .filter(prefix_length + masked_length <= length("form"))
        .select(
            "node",
            xxhash64(pattern).alias("hash"),
            xxhash64(prefix_length, pattern).alias("second_hash"),
        )
        .select(
            F.min("node").over(Window.partitionBy("hash", "second_hash")).alias("a"),
            col("node").alias("b"),
        )
        .filter("a != b")
    )
