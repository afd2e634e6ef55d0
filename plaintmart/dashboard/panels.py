"""The seven dashboard panels. Each takes denormalized rows that are already filtered.

Nulls form their own group. Ties in a top-N list are broken by label, ascending with nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    lpad,
    min_by,
    stack,
    struct,
    when,
    zeroifnull,
)

from plaintmart.functions.ratios import percent
from plaintmart.functions.states import state_name
from plaintmart.operators.frames import count_by, named
from plaintmart.operators.numbering import number_rows
from plaintmart.operators.ranking import top_n_per_group

TOP_LIST_LENGTH = 10
NO_CATEGORY = "N/A"

# Chart labels for the economic periods.
COVID_LABEL = "COVID Period (Mar 2020 – Jun 2021)"
RATE_HIKE_LABEL = "Rate Hike Period (Mar 2022 – Jul 2023)"
OTHER_PERIOD_LABEL = "Other Period"

COUNT_COLUMNS = ("complaint_count", "disputed_count", "timely_count")


def kpi_summary(star_df: DataFrame) -> DataFrame:
    """Return one row with the complaint count and the disputed and timely response percentages."""
    return star_df.select(
        F.count("*").alias("total_complaints"),
        _percent_true("consumer_disputed").alias("pct_disputed"),
        _percent_true("timely_response").alias("pct_timely"),
    )


def top_category(star_df: DataFrame) -> DataFrame:
    """Return one row with the most frequent category and its complaint count."""
    return count_by(star_df, "product_category").select(
        top_category_agg().alias("product_category"),
        zeroifnull(F.max("complaint_count")).alias("cnt"),
    )


def monthly_volume(star_df: DataFrame) -> DataFrame:
    """Count complaints per non-empty month, in chronological order. Undated complaints come last, under a null month."""
    return (
        count_by(star_df, "year", "month")
        .withColumn("period", _month_label())
        .orderBy(asc_nulls_last("period"))
    )


def top_products(star_df: DataFrame) -> DataFrame:
    """Return the products with the most complaints, aggregated across sub-products."""
    return _order_by_count_desc(count_by(star_df, "product"), "product").limit(
        TOP_LIST_LENGTH
    )


def complaints_by_state(star_df: DataFrame) -> DataFrame:
    """Count complaints per state code, sorted by count descending."""
    states_df = count_by(star_df, "state_abbrev").select(
        "state_abbrev",
        state_name("state_abbrev").alias("state_name"),
        "complaint_count",
    )
    return _order_by_count_desc(states_df, "state_abbrev")


def response_breakdown(star_df: DataFrame) -> DataFrame:
    """Return the most frequent non-null company responses, each with its timely response percentage."""
    responses_df = (
        star_df.filter(isnotnull("company_response"))
        .groupBy("company_response")
        .agg(
            F.count("*").alias("complaint_count"),
            _percent_true("timely_response").alias("timely_rate"),
        )
    )
    return _order_by_count_desc(responses_df, "company_response").limit(TOP_LIST_LENGTH)


def economic_period_volume(star_df: DataFrame) -> DataFrame:
    """Count complaints per economic period, sorted by count descending and not normalized by period length."""
    return _order_by_count_desc(
        count_by(star_df, _period_label().alias("period")), "period"
    )


def build_all_panels(star_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute all seven panels, keyed by ``panel`` and ``position``, in a single pass over ``star_df``.

    For pre-aggregated input, ``weight`` names the column holding each row's complaint count.
    """
    return rank_panels(
        compute_panel_counts(star_df, weight),
        star_df.sparkSession.range(1, numPartitions=1).select(),
    )


def compute_panel_counts(
    star_df: DataFrame, weight: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` grouped by ``panel``, ``label`` and the ``by`` columns.

    Aggregates to the finest grain first, so the seven-way unpivot expands cells instead of individual complaints.
    """
    label_cols = named(
        top_category=col("product_category"),
        monthly_volume=_month_label(),
        top_products=col("product"),
        complaints_by_state=col("state_abbrev"),
        response_breakdown=col("company_response"),
        economic_period_volume=_period_label(),
    )
    row_weight = col(weight) if weight else lit(1)
    count_aggs = named(
        complaint_count=F.sum(row_weight),
        disputed_count=F.sum(when(col("consumer_disputed"), row_weight).otherwise(0)),
        timely_count=F.sum(when(col("timely_response"), row_weight).otherwise(0)),
    )
    return (
        star_df.groupBy(*by, *label_cols)
        .agg(*count_aggs, lit(None).cast("string").alias("kpi_summary"))
        .unpivot([*by, *COUNT_COLUMNS], None, "panel", "label")
        .groupBy(*by, "panel", "label")
        .agg(*sum_count_columns())
        .filter((col("panel") != "response_breakdown") | isnotnull("label"))
    )


def sum_count_columns() -> list[Column]:
    """Return a sum expression for each of the ``COUNT_COLUMNS``."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def rank_panels(counts_df: DataFrame, dashboards_df: DataFrame) -> DataFrame:
    """Rank ``compute_panel_counts`` output and apply top-N limits per dashboard, keyed by the columns of ``dashboards_df``."""
    panel = col("panel")
    count = col("complaint_count")
    keys = dashboards_df.columns
    # KPI panels always need a row. These placeholders sort last, so they are dropped when a real row exists.
    kpi_defaults = stack(
        *map(lit, (2, "kpi_summary", None, "top_category", NO_CATEGORY))
    ).alias("panel", "label")
    placeholders_df = dashboards_df.select(
        *keys, kpi_defaults, *(lit(0).alias(name) for name in COUNT_COLUMNS)
    )

    order_by = [when(panel != "monthly_volume", count).desc(), asc_nulls_last("label")]
    is_kpi = panel.isin("kpi_summary", "top_category")
    is_top_n = is_kpi | panel.isin("top_products", "response_breakdown")
    top_n_df = top_n_per_group(
        counts_df.filter(is_top_n).unionByName(placeholders_df),
        [*keys, "panel"],
        order_by,
        TOP_LIST_LENGTH,
    )
    panels_df = counts_df.filter(~is_top_n).unionByName(
        top_n_df.filter(~is_kpi | (col("position") == 1)).drop("position")
    )

    pct_timely, pct_disputed = (
        percent(col(name), count) for name in ("timely_count", "disputed_count")
    )
    return number_rows(panels_df, [*keys, "panel"], order_by).select(
        *keys,
        panel,
        "position",
        "label",
        count,
        when(panel.isin("kpi_summary", "response_breakdown"), pct_timely).alias(
            "pct_timely"
        ),
        when(panel == "kpi_summary", pct_disputed).alias("pct_disputed"),
    )


def top_category_agg() -> Column:
    """Aggregate per-category rows to the ``product_category`` with the highest ``complaint_count``, or N/A if empty."""
    sort_key = struct(
        -col("complaint_count"), isnull("product_category"), "product_category"
    )
    return when(F.count("*") == 0, NO_CATEGORY).otherwise(
        min_by("product_category", sort_key)
    )


def _percent_true(flag_col: str) -> Column:
    return percent(count_if(flag_col), F.count("*"))


def _month_label() -> Column:
    return concat(col("year").cast("string"), lit("-"), lpad("month", 2, "0"))


def _period_label() -> Column:
    return (
        when(col("is_covid_period"), COVID_LABEL)
        .when(col("is_rate_hike_period"), RATE_HIKE_LABEL)
        .otherwise(OTHER_PERIOD_LABEL)
    )


def _order_by_count_desc(counts_df: DataFrame, label: str) -> DataFrame:
    return counts_df.orderBy(desc("complaint_count"), asc_nulls_last(label))
