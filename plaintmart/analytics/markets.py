"""State-level complaint rates, spikes and signals for campaign targeting."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lag,
    min_by,
    sqrt,
    trunc,
    unix_date,
    year,
    zeroifnull,
)

from plaintmart.functions.calendar import (
    DayRange,
    day_literal,
    explode_periods,
    received_period_start,
)
from plaintmart.functions.categories import counts_by_category, explode_categories
from plaintmart.functions.parsing import all_non_empty
from plaintmart.functions.ratios import per_100k, ratio_exceeds
from plaintmart.models.staging import filter_by_received_date
from plaintmart.operators.frames import count_by, fill_grid, named
from plaintmart.operators.ranking import label_consecutive_runs, rank_non_null


def get_populated_states(population: DataFrame) -> DataFrame:
    """Return states with a positive population, since per-capita rates are undefined for the rest."""
    return population.filter(col("population") > 0)


def compute_rates_per_capita(
    staged: DataFrame, population: DataFrame, date_range: DayRange
) -> DataFrame:
    """Compute each state's yearly complaints per 100,000 residents and its rank within the year."""
    filtered_complaints = filter_by_received_date(
        staged.filter(isnotnull("state")), date_range
    )
    return (
        count_by(filtered_complaints, "state", year("date_received").alias("year"))
        .join(population, "state", "left")
        .withColumn("per_100k", per_100k("complaint_count", "population"))
        .withColumn("rate_rank", rank_non_null("per_100k", "year", "state"))
    )


def build_weekly_heatmap(enriched: DataFrame, date_range: DayRange) -> DataFrame:
    """Pivot complaint counts to one row per week and state, with a column for each category."""
    by_week_and_state = filter_by_received_date(enriched, date_range).groupBy(
        received_period_start("week"), "state"
    )
    return by_week_and_state.agg(*named(**counts_by_category(), total=F.count("*")))


def find_above_average_markets(
    staged: DataFrame, population: DataFrame, min_z_score: float = 2.0
) -> DataFrame:
    """Find state-product pairs with significantly more complaints than expected at the national rate."""
    markets = get_populated_states(population)
    count = col("complaint_count")
    expected = col("expected_count")
    return (
        count_by(staged.filter(all_non_empty("product")), "state", "product")
        .join(markets, "state")
        .withColumn("residents", markets.select(F.sum("population")).scalar())
        .withColumn(
            "national_count",
            F.sum(count).over(Window.partitionBy("product")).cast("double"),
        )
        .select(
            "state",
            "product",
            count,
            per_100k("complaint_count", "population").alias("per_100k"),
            per_100k("national_count", "residents").alias("national_per_100k"),
            (col("national_count") * col("population") / col("residents")).alias(
                "expected_count"
            ),
        )
        .withColumn("z_score", (count - expected) / sqrt(expected))
        .filter(col("z_score") > min_z_score)
    )


def campaign_signals(
    enriched: DataFrame, population: DataFrame, demand: DataFrame, quarters: DayRange
) -> DataFrame:
    """Flag budget increases by state, category and quarter.

    An increase requires above-baseline, rising complaints and high search demand. The first of the ``quarters``
    only supplies the lag value for the second. Redelivered ``demand`` records are deduplicated.
    """
    join_keys = ["state", "product_category", "quarter_start"]
    complaints = count_by(
        filter_by_received_date(enriched, quarters),
        "state",
        "product_category",
        received_period_start("quarter"),
    )
    searches = (
        demand.filter(quarters.covers("search_day"))
        .withColumn("quarter_start", trunc("search_day", "quarter"))
        .select("line_id", *join_keys, "searches")
        .distinct()
        .groupBy(*join_keys)
        .agg(F.sum("searches").alias("searches"))
    )
    grid = (
        get_populated_states(population)
        .select("*", explode_categories())
        .select("*", explode_periods(quarters, "quarter"))
    )

    national_window = Window.partitionBy("product_category", "quarter_start")
    quarterly_window = Window.partitionBy("state", "product_category").orderBy(
        "quarter_start"
    )
    window_cols = {
        "residents": F.sum("population").over(national_window),
        "all_complaints": F.sum("complaint_count").over(national_window),
        "all_searches": F.sum("searches").over(national_window),
        "previous": lag("complaint_count").over(quarterly_window),
    }
    return (
        fill_grid(searches, fill_grid(complaints, grid, join_keys), join_keys)
        .withColumns(window_cols)
        .filter(isnotnull("previous"))
        .select(
            *join_keys,
            "complaint_count",
            per_100k("complaint_count", "population").alias("per_100k"),
            per_100k("all_complaints", "residents").alias("baseline_per_100k"),
            "searches",
            ratio_exceeds(
                ("complaint_count", "population"), ("all_complaints", "residents")
            ).alias("above_baseline"),
            (col("complaint_count") > col("previous")).alias("rising"),
            ratio_exceeds(
                ("searches", "population"), ("all_searches", "residents")
            ).alias("high_intent"),
        )
        .withColumn(
            "raise_budget", col("above_baseline") & col("rising") & col("high_intent")
        )
    )


def detect_spike_episodes(
    enriched: DataFrame,
    date_range: DayRange,
    baseline_weeks: int = 8,
    min_count: int = 3,
    factor: int = 2,
) -> DataFrame:
    """Find runs of consecutive weeks with counts above ``factor`` times the trailing mean, by state and category.

    A week is evaluated only if its entire baseline window falls within ``date_range``.
    """
    market_keys = ["state", "product_category"]
    count = col("complaint_count")
    baseline_window = (
        Window.partitionBy(*market_keys)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    spikes = (
        count_by(
            filter_by_received_date(
                enriched.filter(all_non_empty("state")), date_range
            ),
            *market_keys,
            received_period_start("week"),
        )
        .withColumn("count_before", zeroifnull(F.sum(count).over(baseline_window)))
        .filter(
            col("week_start")
            >= day_literal(date_range.first + timedelta(weeks=baseline_weeks))
        )
        .filter(
            (count >= min_count)
            & (count * baseline_weeks > factor * col("count_before"))
        )
    )
    return (
        label_consecutive_runs(spikes, market_keys, "week_start", step_days=7)
        .groupBy(*market_keys, "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.sum(count).alias("complaint_count"),
            F.max(count).alias("peak_count"),
            (min_by("count_before", "week_start") / baseline_weeks).alias("baseline"),
        )
        .drop("run")
    )
