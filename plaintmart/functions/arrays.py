"""Array column operations that Spark's built-in functions do not provide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_size,
    concat,
    element_at,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

# Each append copies the accumulated array, so results are built in chunks of this size to limit the cost.
_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each element of an array."""
    return transform(F.array(value), lambda x: body(x))[0]


def filter_with_state(
    values: Column,
    initial_state: Column,
    update_state: Callable[[Column, Column], Column],
    predicate: Callable[[Column, Column], Column],
) -> Column:
    """Filter ``values`` by ``predicate(state, value)``, applying ``update_state(state, value)`` after each element."""

    def make_accumulator(state: Column, matches: Column) -> Column:
        return struct(state.alias("state"), matches.alias("kept"))

    def fold_element(acc: Column, value: Column) -> Column:
        matches = when(
            predicate(acc.state, value), array_append(acc.kept, value)
        ).otherwise(acc.kept)
        return make_accumulator(update_state(acc.state, value), matches)

    def filter_array(array: Column) -> Column:
        empty = F.slice(array, 1, 0)

        def fold_chunk(acc: Column, offset: Column) -> Column:
            def merge_chunk(chunk_acc: Column) -> Column:
                return make_accumulator(
                    chunk_acc.state, concat(acc.kept, chunk_acc.kept)
                )

            return aggregate(
                F.slice(array, offset + 1, _CHUNK_SIZE),
                make_accumulator(acc.state, empty),
                fold_element,
                merge_chunk,
            )

        offsets = sequence(lit(0), array_size(array), lit(_CHUNK_SIZE))
        return aggregate(
            offsets, make_accumulator(initial_state, empty), fold_chunk
        ).kept

    return let(values, filter_array)


def solve_linear_system(augmented_matrix: Column) -> Column:
    """Solve a positive definite linear system, given as augmented matrix rows, by Gauss-Jordan elimination."""

    def eliminate_column(matrix: Column, pivot_idx: Column) -> Column:
        pivot_row = matrix[pivot_idx]

        def reduce_row(row: Column, row_idx: Column) -> Column:
            return when(
                row_idx == pivot_idx, transform(row, lambda x: x / pivot_row[pivot_idx])
            ).otherwise(
                zip_with(
                    row,
                    pivot_row,
                    lambda x, y: x - row[pivot_idx] * y / pivot_row[pivot_idx],
                )
            )

        return transform(matrix, reduce_row)

    def solve(matrix: Column) -> Column:
        reduced_matrix = aggregate(
            sequence(lit(0), size(matrix) - 1), matrix, eliminate_column
        )
        return transform(reduced_matrix, lambda row: element_at(row, -1))

    return let(augmented_matrix, solve)
