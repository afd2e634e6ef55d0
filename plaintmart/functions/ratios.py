"""Ratio calculations on counts that avoid floating-point precision errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, nullifzero, when


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage, rounded once (half up) to one decimal place, or null if ``denominator`` is 0.

    Integer division preserves exact ties such as 23 / 80 (28.75%), which a double puts just below the midpoint.
    """
    tenths = call_function(
        "div", 2000 * numerator + denominator, nullifzero(2 * denominator)
    )
    return tenths / 10


def per_100k(count_col: str, population_col: str) -> Column:
    """Return the count per 100,000 residents, or null unless the population is positive."""
    population = col(population_col)
    return when(population > 0, 100_000.0 * col(count_col) / population)


def ratio_exceeds(left: tuple[str, str], right: tuple[str, str]) -> Column:
    """Check whether the ratio ``left`` exceeds ``right``, using exact arithmetic.

    Each is a (numerator, denominator) pair of column names. Both denominators must be positive.
    """
    (left_num, left_den), (right_num, right_den) = left, right
    return col(left_num).cast("decimal(19)") * col(right_den) > col(right_num).cast(
        "decimal(19)"
    ) * col(left_den)
