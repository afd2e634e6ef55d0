"""Comparisons of companies. Their number grows with the data, so no step gathers all of them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    grouping,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    month,
    regexp_replace,
    struct,
    try_divide,
    when,
    year,
)

from plaintmart.functions.calendar import DayRange, received_period_start
from plaintmart.functions.parsing import all_non_empty
from plaintmart.functions.ratios import percent, ratio_exceeds
from plaintmart.models.staging import filter_by_received_date
from plaintmart.operators.components import connected_components
from plaintmart.operators.frames import count_by, fill_grid
from plaintmart.operators.ranking import rank_by_count, rank_non_null, top_n_per_group
from plaintmart.operators.spelling import find_single_edit_pairs
from plaintmart.session import checkpoint

# Below this many letters and digits, one edit too often separates different firms.
MIN_TYPO_LENGTH = 10


def compute_monthly_trend(staged: DataFrame, calendar: DayRange) -> DataFrame:
    """Per company and month with a complaint: the count, the last twelve months' total and the rank."""
    counts = count_by(
        filter_by_received_date(staged.filter(all_non_empty("company")), calendar),
        "company",
        received_period_start("month"),
    )
    month_number = year("month_start") * 12 + month("month_start")
    twelve_months = (
        Window.partitionBy("company").orderBy(month_number).rangeBetween(-11, 0)
    )
    return rank_by_count(
        counts, ["month_start"], "complaint_count", "month_rank"
    ).select(
        *counts.columns,
        F.sum("complaint_count").over(twelve_months).alias("trailing_12_count"),
        "month_rank",
    )


def compute_share_trend(
    staged: DataFrame, earlier: DayRange, recent: DayRange
) -> DataFrame:
    """Each company's share of the complaints in two spans, and whether it is improving or declining."""
    in_earlier = earlier.covers("date_received")
    in_recent = recent.covers("date_received")
    counts = (
        filter_by_received_date(
            staged.filter(all_non_empty("company")),
            DayRange(earlier.first, recent.last),
        )
        .filter(in_earlier | in_recent)
        .groupBy("company")
        .agg(
            count_if(in_earlier).alias("earlier_count"),
            count_if(in_recent).alias("recent_count"),
        )
    )
    # An empty span counts as 1, which makes all of its shares 0.
    totals = struct(
        *(
            greatest(F.sum(f"{span}_count"), lit(1)).alias(span)
            for span in ("earlier", "recent")
        )
    )
    before = ("earlier_count", "total.earlier")
    after = ("recent_count", "total.recent")
    verdict = (
        when(col("earlier_count") == 0, "new")
        .when(ratio_exceeds(before, after), "improving")
        .when(ratio_exceeds(after, before), "declining")
        .otherwise("steady")
    )
    return counts.withColumn("total", counts.select(totals).scalar()).select(
        *counts.columns,
        try_divide(*before).alias("earlier_share"),
        try_divide(*after).alias("recent_share"),
        verdict.alias("verdict"),
    )


def build_scorecard(star: DataFrame) -> DataFrame:
    """One row per company: volume, timeliness, disputes, narratives, reach and leading product.

    One pass counts each company's complaints twice: by product, and by state.
    """
    flags = {
        "timely": "timely_response",
        "disputed": "consumer_disputed",
        "narrative": "has_narrative",
    }
    by_product = ["company_name", "product"]
    by_state = ["company_name", "state_abbrev"]
    breakdowns = (
        star.filter(isnotnull("company_name"))
        .groupingSets([by_product, by_state], "company_name", "product", "state_abbrev")
        .agg(
            (grouping("product") == 0).alias("is_by_product"),
            F.count("*").alias("complaint_count"),
            *(count_if(flag).alias(name) for name, flag in flags.items()),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )

    def total(count: str) -> Column:
        return F.sum(when(col("is_by_product"), col(count)))

    return breakdowns.groupBy("company_name").agg(
        total("complaint_count").alias("complaint_count"),
        *(
            percent(total(name), total("complaint_count")).alias(f"pct_{name}")
            for name in flags
        ),
        count_if(all_non_empty("state_abbrev")).alias("states"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        min_by(
            "product", when(all_non_empty("product"), _frequency_sort_key("product"))
        ).alias("top_product"),
    )


def rank_companies_by_product(staged: DataFrame, limit: int = 5) -> DataFrame:
    """Each product's most complained-about companies, with their own and their cumulative share."""
    counts = count_by(
        staged.filter(all_non_empty("product", "company")), "product", "company"
    )
    count = col("complaint_count")
    total = col("total")
    leaders = top_n_per_group(counts, ["product"], [count.desc(), "company"], limit)
    return leaders.join(
        counts.groupBy("product").agg(F.sum(count).alias("total")), "product"
    ).select(
        "product",
        "position",
        "company",
        count,
        (count / total).alias("share"),
        (
            F.sum(count).over(Window.partitionBy("product").orderBy("position")) / total
        ).alias("cumulative_share"),
    )


def compute_rates_per_loan_volume(staged: DataFrame, volumes: DataFrame) -> DataFrame:
    """Complaints per billion dollars lent, for each company and year that reports its lending.

    Only large firms report, so ``volumes`` bounds what is ranked, whatever the number of companies.
    """
    key = ["company", "report_year"]
    volume = col("loan_volume_usd")
    lent = volumes.distinct().groupBy(*key).agg(F.sum(volume).alias("loan_volume_usd"))
    return (
        fill_grid(
            count_by(staged, "company", year("date_received").alias("report_year")),
            lent,
            key,
        )
        .withColumn(
            "per_billion", when(volume > 0, 1e9 * col("complaint_count") / volume)
        )
        .withColumn("year_rank", rank_non_null("per_billion", "report_year", "company"))
    )


def group_name_variants(staged: DataFrame) -> DataFrame:
    """Group the spellings of each company, and name the group after its most frequent one.

    A name's form is its ASCII letters and digits in lower case. Names belong together when their
    forms are equal, or long enough and one edit apart, through a chain of any length.
    """
    names = checkpoint(
        count_by(
            staged.filter(isnotnull("company")), col("company").alias("company_name")
        )
        .withColumn("form", lower(regexp_replace("company_name", "[^A-Za-z0-9]+", "")))
        .withColumn("name_id", monotonically_increasing_id())
    )
    forms = (
        names.filter(all_non_empty("form"))
        .groupBy("form")
        .agg(F.min("name_id").alias("node"))
    )
    components = connected_components(
        find_single_edit_pairs(forms.filter(length("form") >= MIN_TYPO_LENGTH))
    )
    members = checkpoint(
        names.join(forms.join(components, "node", "left"), "form", "left").select(
            "company_name",
            "complaint_count",
            coalesce("component", "node", "name_id").alias("group_id"),
        )
    )
    groups = members.groupBy("group_id").agg(
        min_by("company_name", _frequency_sort_key("company_name")).alias("group_name"),
        F.count("*").alias("group_size"),
        F.sum("complaint_count").alias("group_complaints"),
    )
    # Stored, the groups enter the join as a plain side, so that a huge group can be split over tasks.
    return members.join(checkpoint(groups), "group_id").drop("group_id")


def _frequency_sort_key(label: str) -> Column:
    return struct(-col("complaint_count"), label)
