"""Forecasts of each state's mortgage complaint volume 30 to 60 days ahead.

Most states have too few complaints for their own model, so the forecast is top-down. A Poisson regression on
trend, weekends and lagged rate changes predicts the national total, which is allocated by each state's
baseline share. Both steps use all history up to the forecast origin, weighted by recency, and no later data.
The regressions for all origins are fitted together, with one aggregation per Newton step.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    date_add,
    datediff,
    exists,
    exp,
    explode,
    expm1,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    transform,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
    zip_with,
)

from plaintmart.analytics.mortgages import DAYS_AFTER, is_mortgage
from plaintmart.functions.arrays import solve_linear_system
from plaintmart.functions.calendar import day_literal, months_before
from plaintmart.operators.frames import count_by, fill_grid, named
from plaintmart.session import checkpoint

RECENT_DAYS = 31

_HALF_LIFE_DAYS = 365
_NEWTON_STEPS = 5
_RIDGE_PENALTY = 5.0
_FEATURES = (
    "1D",
    "-age / 365",
    "int(weekday(day) >= 5)",
    "rise_bp / 100",
    "cut_bp / 100",
)

# State-level spikes are capped per four-week block.
_BLOCK_DAYS = 28


def month_end_origins(as_of: date, months: int = 24) -> list[date]:
    """Return the month-end dates of the ``months`` full months before the month of ``as_of``."""
    return [
        months_before(as_of, offset) - timedelta(1)
        for offset in reversed(range(months))
    ]


def forecast_mortgage_volume(
    staged: DataFrame, decisions: DataFrame, states: DataFrame, origins: Sequence[date]
) -> DataFrame:
    """Return the recent, predicted and (once available) actual counts for each state and origin."""
    states = states.select("state")
    # Non-mortgage complaints are grouped under a null state. They are only used to find the latest date in the data.
    counts = checkpoint(
        count_by(
            staged, when(is_mortgage(), col("state")).alias("state"), "date_received"
        )
    )
    daily = counts.join(states, "state", "left_semi")
    grid = states.select("state", _explode_origins(origins)).join(
        forecast_national_volume(daily, decisions, origins), "origin", "left"
    )

    has_actuals = (
        date_add("origin", DAYS_AFTER[-1])
        <= counts.select(F.max("date_received")).scalar()
    )
    share = col("usual_count") / greatest(
        F.sum("usual_count").over(Window.partitionBy("origin")), lit(1)
    )
    return fill_grid(
        _compute_state_counts(daily.select("*", _explode_origins(origins))),
        grid,
        ["state", "origin"],
    ).select(
        "state",
        "origin",
        "recent_count",
        when(has_actuals, col("coming_count")).alias("actual_count"),
        (zeroifnull("national") * share).alias("predicted_count"),
    )


def forecast_national_volume(
    daily: DataFrame, decisions: DataFrame, origins: Sequence[date]
) -> DataFrame:
    """Forecast the ``national`` total for days 30 to 60 after each ``origin`` that has any history.

    ``daily`` holds ``complaint_count`` by ``date_received``. Counts far above the fitted mean are capped as
    outliers. The coefficients take one row per origin, so the number of origins bounds the broadcast size.
    """
    days = checkpoint(
        _days(daily, decisions, origins).sortWithinPartitions("origin", "age")
    )
    history = days.filter("age >= 0")
    observed = col("complaint_count")
    mean = col("mean")
    features = [col("features")[i] for i in range(len(_FEATURES))]
    coefs = [col("fit")[i] for i in range(len(_FEATURES))]
    expected = exp(
        _clip(
            sum(feature * coef for feature, coef in zip(features, coefs, strict=True)),
            50,
        )
    )

    sample_weight = _recency_weight(col("age"))
    residual = least(observed, 2 * mean + 3 * sqrt(mean) + 1) - mean
    equations = []
    for row, (feature, coef) in enumerate(zip(features, coefs, strict=True)):
        penalty = _RIDGE_PENALTY if row else 1e-9
        hessian_row = [F.sum(col("curvature") * feature * other) for other in features]
        hessian_row[row] += penalty
        equations.append(
            array(*hessian_row, F.sum(col("residual") * feature) - penalty * coef)
        )
    updated_coefs = zip_with(
        "fit",
        solve_linear_system(col("equations")),
        lambda coef, step: coef + _clip(step, 1),
    )

    initial_intercept = log(expm1(avg(log1p(observed))))
    models = history.groupBy("origin").agg(
        array(initial_intercept, *[lit(0.0)] * (len(coefs) - 1)).alias("fit")
    )
    for _ in range(_NEWTON_STEPS):
        models = (
            history.join(broadcast(models), "origin")
            .withColumn("mean", expected)
            .withColumns(
                {
                    "curvature": sample_weight * mean,
                    "residual": sample_weight * residual,
                }
            )
            .groupBy("origin", "fit")
            .agg(array(*equations).alias("equations"))
            .select("origin", updated_coefs.alias("fit"))
        )
    horizon = days.filter("age < 0").join(broadcast(models), "origin")
    return checkpoint(horizon.groupBy("origin").agg(F.sum(expected).alias("national")))


def _days(daily: DataFrame, decisions: DataFrame, origins: Sequence[date]) -> DataFrame:
    """Build the ``age``, count and ``features`` of every historical and forecast day for each ``origin``.

    History starts at the first complaint and restarts after any calendar year with none, so an outlier date does
    not add centuries of empty rows. The calendar bounds the rows per origin, and one task sums them in a fixed order.
    """
    day, origin = col("day"), col("origin")
    national = daily.groupBy(col("date_received").alias("day")).agg(
        F.sum("complaint_count").alias("complaint_count")
    )
    history = national.select("*", _explode_origins(origins)).filter(day <= origin)

    def generate_observed_days(first_day: Column) -> Column:
        year_start = trunc(first_day, "year")
        has_previous_year = exists(
            "firsts", lambda other: year(other) == year(first_day) - 1
        )
        last_day = least(F.last_day(add_months(year_start, 11)), origin)
        return sequence(
            when(has_previous_year, year_start).otherwise(first_day), last_day
        )

    first_day_by_year = history.groupBy(origin, year(day)).agg(
        F.min(day).alias("first")
    )
    first_days_by_origin = first_day_by_year.groupBy(origin).agg(
        collect_list("first").alias("firsts")
    )
    date_spine = concat(
        flatten(transform("firsts", generate_observed_days)),
        _forecast_window_days(origin),
    )
    combined = (
        first_days_by_origin.select(
            origin, *named(day=explode(date_spine), is_wanted=lit(1))
        )
        .unionByName(history, allowMissingColumns=True)
        .unionByName(
            _expand_lagged_rate_changes(decisions, origins), allowMissingColumns=True
        )
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("is_wanted", "complaint_count", "rise_bp", "cut_bp")
    )
    days = (
        combined.repartition("origin")
        .groupBy(origin, day)
        .agg(*totals)
        .filter("is_wanted > 0")
    )
    days_with_age = days.withColumn("age", datediff(origin, day))
    return days_with_age.select(
        origin, "age", "complaint_count", array(*map(expr, _FEATURES)).alias("features")
    )


def _expand_lagged_rate_changes(
    decisions: DataFrame, origins: Sequence[date]
) -> DataFrame:
    """Explode each rate decision's ``rise_bp`` and ``cut_bp`` to every ``day`` in its lag window, per ``origin``.

    The first decision after the origin is imputed from the mean interval and mean size of past decisions.
    """
    change = col("change_bp")
    change_cols = named(
        rise_bp=greatest(change, lit(0)), cut_bp=greatest(-change, lit(0))
    )
    history = decisions.select(
        _explode_origins(origins), "decided_on", *change_cols
    ).filter("decided_on <= origin")

    interval = try_divide(
        datediff(F.max("decided_on"), F.min("decided_on")), F.count("*") - 1
    ).cast("int")
    next_date = when(
        F.count("*") > 1,
        greatest(date_add(F.max("decided_on"), interval), date_add("origin", 1)),
    )
    imputed = history.groupBy("origin").agg(
        next_date, F.round(avg("rise_bp")), F.round(avg("cut_bp"))
    )
    return (
        history.union(imputed)
        .withColumn("day", explode(_forecast_window_days(col("decided_on"))))
        .drop("decided_on")
    )


def _compute_state_counts(daily: DataFrame) -> DataFrame:
    """Compute the recent, forecast-window and baseline counts for each state and ``origin``.

    For the baseline (``usual_count``), each block is capped at about three times the state's overall share of the
    national block total, so that a past spike does not inflate its share for years.
    """
    age = datediff("origin", "date_received")
    count = col("complaint_count")
    blocks = daily.filter(age >= -DAYS_AFTER[-1]).groupBy(
        "state", "origin", floor(age / _BLOCK_DAYS).alias("block")
    )
    block_counts = blocks.agg(
        F.sum(when(age >= 0, count)).alias("past"),
        F.sum(when(age.between(0, RECENT_DAYS - 1), count)).alias("recent"),
        F.sum(when(age <= -DAYS_AFTER[0], count)).alias("coming"),
    )

    def sum_history_by(*partition_cols: str) -> Column:
        return F.sum("past").over(Window.partitionBy("origin", *partition_cols))

    cap = 3 * sum_history_by("block") * (sum_history_by("state") / sum_history_by()) + 3
    # Scale to integers so that the sum does not depend on row order.
    baseline = ceil(
        1000 * _recency_weight(col("block") * _BLOCK_DAYS) * least("past", cap)
    )
    totals = named(
        recent_count=F.sum("recent"),
        coming_count=F.sum("coming"),
        usual_count=F.sum("usual"),
    )
    return (
        block_counts.repartition("origin")
        .withColumn("usual", baseline)
        .groupBy("state", "origin")
        .agg(*totals)
    )


def _explode_origins(origins: Sequence[date]) -> Column:
    return explode(array(*map(day_literal, origins))).alias("origin")


def _forecast_window_days(day: Column) -> Column:
    return sequence(date_add(day, DAYS_AFTER[0]), date_add(day, DAYS_AFTER[-1]))


def _recency_weight(age: Column) -> Column:
    return F.pow(0.5, age / _HALF_LIFE_DAYS)


def _clip(value: Column, bound: int) -> Column:
    return greatest(least(value, lit(bound)), lit(-bound))
