"""Gapless surrogate keys and row numbers, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    stack,
)

from plaintmart.operators.lookups import ROW_OVERHEAD_BYTES, Lookup
from plaintmart.operators.ranking import SortOrder
from plaintmart.session import checkpoint

NaturalKeys = Mapping[str, Sequence[str]]


def assign_surrogate_keys(
    df: DataFrame, natural_keys: NaturalKeys
) -> dict[str, Lookup]:
    """Assign surrogate keys from 1 to the distinct members of several dimensions, in one pass over ``df``.

    ``natural_keys`` maps each surrogate key's name to the string columns that identify and order its
    members. Rows where the first of those columns is null are excluded from that dimension.

    The members are range-partitioned, sorted and checkpointed, which fixes their positions within each
    partition. Only per-partition statistics are collected, to convert those positions into keys.
    """
    part_cols = [
        f"part_{index}" for index in range(max(map(len, natural_keys.values())))
    ]
    sorted_members = _range_partition_and_sort(
        _distinct_members(df, natural_keys, part_cols), ["key_name", *part_cols]
    )
    partition_stats = (
        sorted_members.groupBy("key_name", "slice")
        .agg(
            count("*").alias("members"),
            F.min("place").alias("first_place"),
            F.sum(octet_length(concat_ws("", *part_cols)) + ROW_OVERHEAD_BYTES).alias(
                "size_bytes"
            ),
        )
        .collect()
    )

    lookups = {}
    for key_name, columns in natural_keys.items():
        dimension_stats = [row for row in partition_stats if row.key_name == key_name]
        surrogate_key = (
            col("place")
            + lit(_compute_partition_offsets(dimension_stats))[col("slice")]
        ).cast("int")
        rows = sorted_members.filter(col("key_name") == key_name).select(
            surrogate_key, *part_cols[: len(columns)]
        )
        lookups[key_name] = Lookup(
            rows.toDF(key_name, *columns),
            sum(row.size_bytes for row in dimension_stats),
        )
    return lookups


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group sorted by ``order_by``. Keys must be non-null.

    ``row_number()`` would sort each group in one task. Here a large group is range-partitioned across
    tasks, and only the partition row counts go through a running sum.
    """
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order_by])
    row_count = col("size")
    partition_stats = sorted_df.groupBy(*group_cols, "slice").agg(
        count("*").alias("size"), F.min("place").alias("first_place")
    )
    preceding_count = (
        F.sum(row_count).over(Window.partitionBy(*group_cols).orderBy("slice"))
        - row_count
    )
    offsets = partition_stats.select(
        *group_cols, "slice", (preceding_count + 1 - col("first_place")).alias("shift")
    )
    position = (col("place") + col("shift")).cast("int")
    return sorted_df.join(offsets, [*group_cols, "slice"]).select(
        *df.columns, position.alias("position")
    )


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort the rows and add a partition ID (``slice``) and a row ID that is consecutive within it (``place``).

    The result is checkpointed so that both IDs are stable.
    """
    id_columns = {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
    return checkpoint(df.orderBy(*order_by).withColumns(id_columns))


def _distinct_members(
    df: DataFrame, natural_keys: NaturalKeys, part_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the distinct members of all dimensions into ``key_name`` and the natural key columns ``part_cols``."""
    stack_args = []
    for key_name, columns in natural_keys.items():
        stack_args += [
            lit(key_name),
            *columns,
            *[lit("")] * (len(part_cols) - len(columns)),
        ]
    stacked = df.select(
        stack(lit(len(natural_keys)), *stack_args).alias("key_name", *part_cols)
    )
    return stacked.filter(isnotnull(part_cols[0])).distinct()


def _compute_partition_offsets(partition_stats: Sequence[Row]) -> np.ndarray:
    """Return the offsets that convert row IDs to surrogate keys, indexed by partition ID."""
    offsets = np.zeros(
        max((row.slice for row in partition_stats), default=0) + 1, dtype=np.int64
    )
    next_key = 1
    for row in sorted(partition_stats, key=lambda row: row.slice):
        offsets[row.slice] = next_key - row.first_place
        next_key += row.members
    return offsets
