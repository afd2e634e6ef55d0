"""Common DataFrame helpers: small literal tables, counts, zero-filled grids and repartitioning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

ColumnTypes = Mapping[str, str]


def to_ddl(columns: ColumnTypes) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def create_dataframe(
    spark: SparkSession, columns: ColumnTypes, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame from local rows. They are sent to the JVM via Arrow, so no Python worker is started."""
    rows = list(rows)
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    )
    return spark.createDataFrame(table, to_ddl(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def count_by(
    df: DataFrame, *keys: Column | str, name: str = "complaint_count"
) -> DataFrame:
    """Count the rows for each distinct combination of ``keys``."""
    return df.groupBy(*keys).count().withColumnRenamed("count", name)


def fill_grid(counts: DataFrame, grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``counts`` onto ``grid`` and fill missing measures with 0."""
    measures = [column for column in counts.columns if column not in keys]
    return grid.join(counts, list(keys), "left").fillna(0, measures)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan evenly across all cores before expensive per-row work.

    A scan with no more partitions than cores runs in a single wave of tasks, so its largest partition
    determines the runtime. Larger inputs are balanced by task scheduling and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
