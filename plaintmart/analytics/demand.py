"""Lagged correlation between a market's complaints and searches for competing offers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    datediff,
    explode,
    floor,
    greatest,
    inline_outer,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from plaintmart.functions.calendar import DayRange, day_literal
from plaintmart.functions.parsing import all_non_empty
from plaintmart.models.staging import filter_by_received_date
from plaintmart.operators.frames import named
from plaintmart.session import checkpoint

_MARKET_KEYS = ["state", "product_category"]


def compute_lagged_demand_correlation(
    enriched: DataFrame,
    demand: DataFrame,
    date_range: DayRange,
    max_lag_weeks: int = 13,
) -> DataFrame:
    """Correlate weekly changes in complaints with later changes in searches, by market and lag.

    Uses first differences because both series trend upward. Covers complete weeks from the start of
    ``date_range`` to its latest complaint. A market needs both a complaint and a ``demand`` record in those
    weeks; redelivered records are deduplicated. ``correlation`` is null if either differenced series is constant.
    """
    first_monday = date_range.first + timedelta(-date_range.first.weekday() % 7)

    def to_week_index(date_col: str) -> Column:
        return (
            floor(datediff(date_col, day_literal(first_monday)) / 7)
            .cast("int")
            .alias("week")
        )

    by_week = filter_by_received_date(enriched, date_range).groupBy(
        *_MARKET_KEYS, to_week_index("date_received")
    )
    complaints = checkpoint(
        by_week.agg(*named(figure=count("*"), latest=F.max("date_received")))
    )
    [(latest_date,)] = complaints.select(F.max("latest")).collect()
    num_weeks = DayRange(first_monday, latest_date or date_range.first).length // 7
    demand_in_range = demand.filter(
        DayRange(first_monday, first_monday + timedelta(7 * num_weeks - 1)).covers(
            "search_day"
        )
    )
    deduplicated_demand = demand_in_range.select(
        "line_id", *_MARKET_KEYS, to_week_index("search_day"), "searches"
    ).distinct()
    searches = deduplicated_demand.groupBy(*_MARKET_KEYS, "week").agg(
        F.sum("searches").alias("figure")
    )

    lag = col("lag_weeks")
    num_pairs = greatest(num_weeks - 1 - lag, lit(0))
    lagged_pairs = arrays_zip(
        *named(
            x=F.slice("complaints", 1, num_pairs),
            y=F.slice("searches", lag + 1, num_pairs),
        )
    )
    return (
        _compute_weekly_changes(complaints, num_weeks, "complaints")
        .join(_compute_weekly_changes(searches, num_weeks, "searches"), _MARKET_KEYS)
        .withColumn("lag_weeks", explode(sequence(lit(0), lit(max_lag_weeks))))
        .select(
            *_MARKET_KEYS,
            lag,
            num_pairs.alias("week_pairs"),
            inline_outer(lagged_pairs),
        )
        .groupBy(*_MARKET_KEYS, lag, "week_pairs")
        .agg(F.round(_pearson_correlation("x", "y"), 9).alias("correlation"))
    )


def _compute_weekly_changes(
    weekly_totals: DataFrame, num_weeks: int, output_col: str
) -> DataFrame:
    """Build an array of week-over-week changes in ``figure`` per market. The date range bounds the array size."""
    valid_totals = weekly_totals.filter(
        all_non_empty(*_MARKET_KEYS) & col("week").between(0, num_weeks - 1)
    )
    series = valid_totals.groupBy(*_MARKET_KEYS).agg(
        map_from_entries(collect_list(struct("week", "figure"))).alias(output_col)
    )

    def compute_change(week: Column) -> Column:
        return zeroifnull(col(output_col)[week + 1]) - zeroifnull(col(output_col)[week])

    return series.withColumn(
        output_col,
        transform(sequence(lit(0), lit(max(num_weeks - 2, 0))), compute_change),
    )


def _pearson_correlation(x_col: str, y_col: str) -> Column:
    """Compute the Pearson correlation of integer columns, using exact sums to detect zero variance reliably."""

    def compute_scaled_covariance(left_col: str, right_col: str) -> Column:
        a, b = (col(name).cast("decimal(19)") for name in (left_col, right_col))
        return (count(a) * F.sum(a * b) - F.sum(a) * F.sum(b)).cast("double")

    return try_divide(
        compute_scaled_covariance(x_col, y_col),
        sqrt(
            compute_scaled_covariance(x_col, x_col)
            * compute_scaled_covariance(y_col, y_col)
        ),
    )
