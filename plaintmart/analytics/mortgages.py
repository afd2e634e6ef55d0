"""Impact of interest-rate announcements on mortgage complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    date_add,
    date_sub,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    sequence,
    struct,
    try_divide,
    when,
)

from plaintmart.functions.parsing import all_non_empty
from plaintmart.operators.frames import count_by, fill_grid
from plaintmart.session import checkpoint

# Day offsets from a rate announcement: the baseline window, and the window in which it affects borrowers.
DAYS_BEFORE = range(-31, 0)
DAYS_AFTER = range(30, 61)


def is_mortgage() -> Column:
    """Return a predicate matching products that contain "mortgage", case-insensitively."""
    return lower("product").contains("mortgage")


def rate_decision_impact(staged: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compare each state's mortgage complaints before each rate announcement and 30 to 60 days after it.

    Each announcement is exploded into its 62 window dates, turning the range join into an equi-join on daily counts.
    """
    mortgages = staged.filter(
        is_mortgage() & all_non_empty("state") & isnotnull("date_received")
    )
    daily_counts = checkpoint(count_by(mortgages, "state", "date_received"))

    offsets = concat(
        *(sequence(lit(days[0]), lit(days[-1])) for days in (DAYS_BEFORE, DAYS_AFTER))
    )
    days_since = col("days_since")
    count = col("complaint_count")
    counts = (
        decisions.select("decided_on", explode(offsets).alias("days_since"))
        .withColumn("date_received", date_add("decided_on", days_since))
        .join(daily_counts, "date_received")
        .groupBy("decided_on", "state")
        .agg(
            F.sum(when(days_since < 0, count)).alias("before_count"),
            F.sum(when(days_since > 0, count)).alias("after_count"),
        )
    )

    # There is at most one announcement per day, so the date range bounds the size of this list.
    announcements = decisions.select(
        collect_list(struct("decided_on", "change_bp"))
    ).scalar()
    states = (
        daily_counts.select("state")
        .distinct()
        .withColumn("announcements", announcements)
    )
    first_day, last_day = (
        daily_counts.select(agg_fn("date_received")).scalar()
        for agg_fn in (F.min, F.max)
    )
    has_full_coverage = col("decided_on").between(
        date_sub(first_day, DAYS_BEFORE[0]), date_sub(last_day, DAYS_AFTER[-1])
    )
    return (
        fill_grid(
            counts,
            states.select("state", inline("announcements")),
            ["decided_on", "state"],
        )
        .withColumn("lift", try_divide("after_count", "before_count"))
        .withColumn("complete", has_full_coverage)
    )
