"""Least squares with two crossed factors: unpenalised levels and L2-regularised unit effects.

The fit minimises sum((outcome - level - effect)^2) + penalty * sum(effect^2). Given the levels, each
effect has a closed form. Substituting it leaves a linear system in the levels alone, which is solved on
DataFrames by the conjugate gradient method. Neither units nor levels are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from plaintmart.session import checkpoint

_RELATIVE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


def fit_regularised_effects(cells: DataFrame, penalty: float) -> DataFrame:
    """Return ``unit``, ``n``, ``total`` and ``effect`` for ``cells(unit, level, n, total)``.

    Each cell holds the row count and the sum of outcomes for one unit and level.
    """
    cells = checkpoint(cells)
    residual = col("total") - col("n") * col("value")
    return (
        cells.join(_solve_level_effects(cells, penalty), "level")
        .groupBy("unit")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            _regularised_mean(residual, penalty),
        )
    )


def _regularised_mean(amount: Column, penalty: float) -> Column:
    return (F.sum(amount) / (F.sum("n") + penalty)).alias("effect")


def _compute_absorbed_amounts(
    cells: DataFrame, weighted_cells: DataFrame, amount: Column, penalty: float
) -> DataFrame:
    """Compute, per level, how much of ``amount`` (evaluated on ``weighted_cells``) the unit effects explain."""
    effects = weighted_cells.groupBy("unit").agg(_regularised_mean(amount, penalty))
    return (
        cells.join(effects, "unit")
        .groupBy("level")
        .agg(F.sum(col("n") * col("effect")).alias("absorbed"))
    )


def _solve_level_effects(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve for the ``value`` of each ``level`` by conjugate gradients, preconditioned with per-level row counts."""
    size, value, residual, direction, matvec = map(
        col, ["size", "value", "residual", "direction", "response"]
    )
    state = checkpoint(
        cells.groupBy("level")
        .agg(F.sum("n").alias("size"), F.sum("total").alias("total"))
        .join(_compute_absorbed_amounts(cells, cells, col("total"), penalty), "level")
        .select(
            "level",
            "size",
            lit(0.0).alias("value"),
            (col("total") - col("absorbed")).alias("residual"),
        )
        .withColumn("direction", residual / size)
    )
    # These four inner products give both the step size and the next error, so one aggregation covers both.
    inner_product_terms = [
        residual * residual / size,
        direction * matvec,
        residual * matvec / size,
        matvec * matvec / size,
    ]
    threshold = None
    for _ in range(_MAX_ITERATIONS):
        cells_with_direction = cells.join(state.select("level", "direction"), "level")
        state = state.join(
            _compute_absorbed_amounts(
                cells, cells_with_direction, col("n") * direction, penalty
            ),
            "level",
        )
        state = checkpoint(
            state.withColumn("response", size * direction - col("absorbed")).drop(
                "absorbed"
            )
        )
        [(error, curvature, cross_term, quadratic_term)] = state.select(
            *map(F.sum, inner_product_terms)
        ).collect()
        if not error:
            return state.select("level", "value")
        threshold = threshold or error * _RELATIVE_TOLERANCE**2
        step_size = error / curvature
        state = state.withColumns(
            {
                "value": value + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        next_error = (
            error - 2 * step_size * cross_term + step_size * step_size * quadratic_term
        )
        if next_error <= threshold:
            return state.select("level", "value")
        state = state.withColumn(
            "direction", residual / size + next_error / error * direction
        )
    raise RuntimeError(f"The levels did not converge in {_MAX_ITERATIONS} steps.")
