"""Complaint volume trends by category, product and issue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from plaintmart.functions.calendar import (
    COVID_PERIOD,
    RATE_HIKE_PERIOD,
    DayRange,
    explode_periods,
    received_period_start,
)
from plaintmart.functions.categories import CATEGORIES, explode_categories
from plaintmart.functions.parsing import all_non_empty
from plaintmart.models.dimensions import with_natural_keys
from plaintmart.models.staging import filter_by_received_date
from plaintmart.operators.frames import count_by, fill_grid, create_dataframe
from plaintmart.operators.ranking import rank_by_count
from plaintmart.session import checkpoint

_QUARTERS = (1, 2, 3, 4)


def category_trends(enriched: DataFrame, date_range: DayRange) -> DataFrame:
    """Compute each category's monthly count, month-over-month change and three-month moving average."""
    counts = count_by(
        filter_by_received_date(enriched, date_range),
        "product_category",
        received_period_start("month"),
    )
    categories = create_dataframe(
        enriched.sparkSession,
        {"product_category": "string"},
        ([name] for name in CATEGORIES),
    )
    grid = categories.select("*", explode_periods(date_range, "month"))

    count = col("complaint_count")
    change = col("month_change")
    monthly_window = Window.partitionBy("product_category").orderBy("month_start")
    lag_1 = lag(count).over(monthly_window)
    lag_2 = lag(count, 2).over(monthly_window)
    return (
        fill_grid(counts, grid, ["product_category", "month_start"])
        .withColumn("month_change", count - lag_1)
        .withColumn(
            "direction",
            when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat"),
        )
        .withColumn("moving_avg_3", (count + lag_1 + lag_2) / 3)
    )


def product_yearly_growth(staged: DataFrame, date_range: DayRange) -> DataFrame:
    """Compute each product's yearly count, year-over-year growth and share of the annual total."""
    counts = count_by(
        filter_by_received_date(staged, date_range),
        "product",
        F.year("date_received").alias("year"),
    )
    year = col("year")
    count = col("complaint_count")
    previous_count = col("previous_count")
    # Both maps have at most one entry per year in the date range.
    counts_by_year = map_from_entries(collect_list(struct(year, count)))
    totals = (
        counts.groupBy(year)
        .agg(F.sum(count).alias("complaint_count"))
        .select(counts_by_year)
        .scalar()
    )
    product_counts = col("own")
    return (
        counts.groupBy("product")
        .agg(counts_by_year.alias("own"))
        .withColumn("year", explode(lit(list(date_range.years)).cast("array<int>")))
        .withColumn("complaint_count", zeroifnull(product_counts[year]))
        .withColumn(
            "previous_count",
            when(year > date_range.first.year, zeroifnull(product_counts[year - 1])),
        )
        .withColumn(
            "growth_pct", try_divide(100.0 * (count - previous_count), previous_count)
        )
        .withColumn("share_pct", 100.0 * count / totals[year])
        .drop("own")
    )


def period_daily_rates(enriched: DataFrame, date_range: DayRange) -> DataFrame:
    """Compute complaints per observed day by category and economic period, with lift over the 'other' period."""
    period = (
        when(COVID_PERIOD.covers("date_received"), "covid")
        .when(RATE_HIKE_PERIOD.covers("date_received"), "rate_hike")
        .otherwise("other")
    )
    counts = checkpoint(
        filter_by_received_date(enriched, date_range)
        .groupBy("product_category", period.alias("period"))
        .agg(
            F.count("*").alias("complaint_count"),
            F.max("date_received").alias("latest"),
        )
    )
    [(latest_date,)] = counts.select(F.max("latest")).collect()
    observed_range = DayRange(date_range.first, latest_date or date.min)
    period_days = {
        "covid": observed_range.overlap(COVID_PERIOD).length,
        "rate_hike": observed_range.overlap(RATE_HIKE_PERIOD).length,
    }
    period_days["other"] = observed_range.length - sum(period_days.values())
    periods = create_dataframe(
        enriched.sparkSession, {"period": "string", "days": "int"}, period_days.items()
    )

    baseline_rate = F.max(when(col("period") == "other", col("per_day"))).over(
        Window.partitionBy("product_category")
    )
    return (
        fill_grid(
            counts.drop("latest"),
            periods.select("*", explode_categories()),
            ["product_category", "period"],
        )
        .withColumn("per_day", try_divide("complaint_count", "days"))
        .withColumn("lift", try_divide("per_day", baseline_rate))
    )


def seasonal_index(staged: DataFrame, completed_years: DayRange) -> DataFrame:
    """Compute each product's ratio of a quarter's count to that year's quarterly mean, averaged across years."""
    quarter_counts = [
        count_if(F.quarter("date_received") == quarter).alias(str(quarter))
        for quarter in _QUARTERS
    ]
    rank_window = Window.partitionBy("product").orderBy(
        desc("complaint_count"), "quarter"
    )
    return (
        filter_by_received_date(
            staged.filter(all_non_empty("product")), completed_years
        )
        .groupBy("product", F.year("date_received").alias("year"))
        .agg(F.count("*").alias("in_year"), *quarter_counts)
        .unpivot(["product", "year", "in_year"], None, "quarter", "in_quarter")
        .groupBy("product", col("quarter").cast("int").alias("quarter"))
        .agg(
            F.sum("in_quarter").alias("complaint_count"),
            F.count("*").cast("int").alias("years"),
            avg(len(_QUARTERS) * col("in_quarter") / col("in_year")).alias(
                "seasonal_index"
            ),
        )
        .withColumn("is_peak", row_number().over(rank_window) == 1)
    )


def issue_shares(staged: DataFrame) -> DataFrame:
    """Compute each sub-issue's share of its issue, and each issue's share and rank within its product."""
    valid_complaints = with_natural_keys(staged).filter(
        isnotnull("product") & isnotnull("issue")
    )
    counts = count_by(valid_complaints, "product", "issue", "sub_issue")
    issue_count = col("issue_count")
    issue_totals = counts.groupBy("product", "issue").agg(
        F.sum("complaint_count").alias("issue_count")
    )
    ranked_issues = rank_by_count(
        issue_totals, ["product"], "issue_count", "issue_rank", total="product_count"
    )
    return counts.join(ranked_issues, ["product", "issue"]).select(
        *counts.columns,
        (col("complaint_count") / issue_count).alias("share_of_issue"),
        (issue_count / col("product_count")).alias("issue_share"),
        "issue_rank",
    )
