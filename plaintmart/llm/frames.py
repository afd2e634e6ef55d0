"""DataFrame and column helpers shared by the corpus operators, using built-in Spark functions."""

from __future__ import annotations

import operator
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

from plaintmart.operators.lookups import ROW_OVERHEAD_BYTES, Lookup
from plaintmart.session import checkpoint

ROWS_PER_TASK = 20_000


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct: Column, names: Iterable[str]) -> DataFrame:
    """Evaluate ``struct`` once per row and add the named fields, replacing input columns with the same names."""
    temp_col, names = temp_column_name(), list(names)
    with_struct = df.withColumn(temp_col, struct).drop(*names)
    return with_struct.select(
        "*", *(col(temp_col)[name].alias(name) for name in names)
    ).drop(temp_col)


def running_totals(
    values: Column, add: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the prefix sums of an array, using any associative ``add`` whose identity is 0.

    The stride doubles at each step, so the cost is O(n log n).
    """
    last_step = floor(log2(greatest(size(values), lit(1)))).cast("int")

    def apply_scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            totals,
            lambda total, index: add(
                total, coalesce(get(totals, index - stride), lit(0))
            ),
        )

    return aggregate(sequence(lit(0), last_step), values, apply_scan_step)


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudo-random number in [0, 1) that is stable across retries and reruns."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return a deterministic sample for model fitting: at most ``max_rows`` rows with the lowest ``key`` hashes.

    Rows are pre-filtered within each partition, so only about twice ``max_rows`` of them are sorted.
    """
    return (
        df.filter(deterministic_uniform(key) < (2 * max_rows + 20) / max(df.count(), 1))
        .orderBy(deterministic_uniform(key))
        .limit(max_rows)
    )


def settle(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` to shared storage and return it, coalesced to suit its size, along with its row count."""
    checkpointed = checkpoint(df)
    parallelism = checkpointed.sparkSession.sparkContext.defaultParallelism
    row_count = checkpointed.coalesce(parallelism).count()
    return (
        checkpointed.coalesce(max(parallelism, row_count // ROWS_PER_TASK)),
        row_count,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare ``df`` as the right side of a join: broadcast if its row count is small, otherwise sort-merge.

    The size estimate assumes that each row holds only a few numeric values.
    """
    checkpointed, row_count = settle(df)
    return Lookup(checkpointed, row_count * ROW_OVERHEAD_BYTES).for_join()


def choose_rows(
    df: DataFrame,
    input_cols: Iterable[Column | str],
    select_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter or duplicate rows by applying ``select_rows`` to ``input_cols``, preserving all original columns."""
    temp_col = temp_column_name()
    return select_rows(df.select(F.struct("*").alias(temp_col), *input_cols)).select(
        f"{temp_col}.*"
    )
