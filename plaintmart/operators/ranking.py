"""Deduplication, top-N selection, ranking and consecutive run detection within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, isnotnull, isnull, rank, when

from plaintmart.operators.frames import count_by

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group sorted by ``order_by``, with the row number in ``position``.

    Spark applies the limit on both sides of the shuffle, so each input partition sends at most
    ``limit`` rows of even the largest group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values in the ``version`` columns. Nulls rank lowest."""
    return top_n_per_group(df, key_cols, [desc(column) for column in version], 1).drop(
        "position"
    )


def rank_non_null(value_col: str, group_col: str, member_col: str) -> Column:
    """Rank the members of each group by descending ``value_col``. Null values get a null rank.

    Intended for values from a small lookup table. Rows with a null value are also partitioned by
    ``member_col``, so they are not sorted with the rest of their group.
    """
    window = Window.partitionBy(group_col, when(isnull(value_col), col(member_col)))
    return when(isnotnull(value_col), rank().over(window.orderBy(desc(value_col))))


def rank_by_count(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    rank_col: str,
    total: str = "",
) -> DataFrame:
    """Add ``rank_col``, the rank of each row within its group by descending ``count_col``. Keys must be non-null.

    ``rank()`` would sort each group in one task. This sorts only the distinct counts, at most
    sqrt(2n) for a group that sums to n, and joins their ranks back. If given, ``total`` names an
    additional column for the group sum.
    """
    window = Window.partitionBy(*group_cols)
    tie_count = col("tied")
    new_columns = {
        rank_col: (
            F.sum(tie_count).over(window.orderBy(desc(count_col))) - tie_count + 1
        ).cast("int")
    }
    if total:
        new_columns[total] = F.sum(tie_count * col(count_col)).over(window)
    ranks = (
        count_by(df, *group_cols, count_col, name="tied")
        .withColumns(new_columns)
        .drop("tied")
    )
    return df.join(ranks, [*group_cols, count_col])


def label_consecutive_runs(
    df: DataFrame, group_cols: Sequence[str], date_col: str, step_days: int
) -> DataFrame:
    """Add ``run``, a label shared by consecutive rows of a group that are ``step_days`` apart (gaps and islands).

    Assumes at most one row per group and day, so the calendar length bounds the size of each window partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(date_col))
    return df.withColumn("run", date_sub(date_col, row_number * step_days))
