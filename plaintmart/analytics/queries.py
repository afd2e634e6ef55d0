"""Named analytics queries over a data directory.

Queries count staged complaints, including duplicates, and use exact string matching. Those that take ``as_of``
cover the reporting calendar up to that date. Weeks start on Monday, and tied values share a rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plaintmart.analytics import (
    companies,
    consumers,
    demand,
    estimates,
    markets,
    mortgages,
    trends,
)
from plaintmart.defaults import AS_OF
from plaintmart.functions.calendar import (
    DayRange,
    calendar_until,
    completed_periods,
    twelve_months_before,
)
from plaintmart.models.queries import (
    int_complaints_enriched,
    live_star_rows,
    stg_complaints,
)
from plaintmart.models.staging import enrich, stage
from plaintmart.sources.inputs import read_input
from plaintmart.storage.warehouse import Warehouse


def category_trends(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the monthly complaint volume trend for each category.

    One row per category and month, including months with no complaints, with the month-over-month change
    and a three-month moving average. Partial months are not adjusted.
    """
    return trends.category_trends(
        int_complaints_enriched(spark, data_dir), calendar_until(as_of)
    )


def product_yearly_growth(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each product's yearly complaint count, growth and share of the annual total.

    One row per product and year, including years with no complaints. Growth is null after such a year.
    """
    return trends.product_yearly_growth(
        stg_complaints(spark, data_dir), calendar_until(as_of)
    )


def period_daily_rates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each category's daily complaint rate across economic periods.

    The periods differ in length, so raw counts are not comparable. Days are counted up to the latest
    complaint, and ``lift`` is the ratio of a period's rate to that of the 'other' period.
    """
    return trends.period_daily_rates(
        int_complaints_enriched(spark, data_dir), calendar_until(as_of)
    )


def seasonal_index(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each product's quarterly seasonal index and peak quarter over all completed years.

    An index of 1 is an average quarter, and a product's four indices sum to 4. Years are weighted equally.
    """
    return trends.seasonal_index(
        stg_complaints(spark, data_dir), completed_periods(as_of, "year")
    )


def issue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each product's complaints down by issue and sub-issue.

    One row per product, issue and sub-issue, with the sub-issue's share of its issue, and the issue's
    share and rank within the product.
    """
    return trends.issue_shares(stg_complaints(spark, data_dir))


def company_monthly_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each company's monthly complaint count, trailing 12-month total and rank.

    One row per named company and month with at least one complaint.
    """
    return companies.compute_monthly_trend(
        stg_complaints(spark, data_dir), calendar_until(as_of)
    )


def company_trajectory(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each company's share of complaints in the last 12 complete months with the previous 12.

    Using shares controls for overall market growth. The ``verdict`` is 'new', 'improving' when the
    share fell, 'declining' when it rose, or 'steady'.
    """
    recent = twelve_months_before(as_of)
    earlier = twelve_months_before(recent.first)
    in_date_range = DayRange(earlier.first, recent.last).covers_text("date_received")
    return companies.compute_share_trend(
        stage(read_input(spark, data_dir, "raw_complaints").filter(in_date_range)),
        earlier,
        recent,
    )


def company_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize each company's volume, timeliness, disputes, coverage and top product.

    Percentages are rounded to match the dashboard. Coverage is the number of ``states`` and the first and last date.
    """
    return companies.build_scorecard(live_star_rows(spark, data_dir, as_of))


def top_companies_by_product(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return each product's top companies by complaint count, with their shares.

    Ties are broken by company name in ascending order, so no product has more than ``limit`` rows.
    """
    return companies.rank_companies_by_product(stg_complaints(spark, data_dir), limit)


def complaints_per_loan_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each company's yearly complaint count by its loan volume.

    One row per reporting company and year, across all its business lines, ranked by ``per_billion``.
    """
    return companies.compute_rates_per_loan_volume(
        stg_complaints(spark, data_dir), read_input(spark, data_dir, "company_volumes")
    )


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each company's name variants so that its complaints can be aggregated.

    One row per reported name, with its group's canonical name, size and complaint count. Matching
    ignores case, punctuation and whitespace, and tolerates single typos.
    """
    return companies.group_name_variants(stg_complaints(spark, data_dir))


def state_rates_per_capita(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each state's yearly complaints per 100,000 residents.

    Per-capita rates control for state size. State codes with no population have a null rate and rank.
    """
    population = read_input(spark, data_dir, "state_population")
    return markets.compute_rates_per_capita(
        stg_complaints(spark, data_dir), population, calendar_until(as_of)
    )


def state_category_heatmap(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a pivot table of weekly complaint counts by state and category.

    One row per week and state with complaints, with a column for each category and their ``total``.
    """
    return markets.build_weekly_heatmap(
        int_complaints_enriched(spark, data_dir), calendar_until(as_of)
    )


def above_average_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states whose complaint rate for a product is significantly above the national rate.

    ``z_score`` is the excess over the expected count in Poisson standard deviations, and must be above 2.
    """
    return markets.find_above_average_markets(
        stg_complaints(spark, data_dir), read_input(spark, data_dir, "state_population")
    )


def campaign_signals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag whether to raise the campaign budget for each market, category and completed quarter.

    ``raise_budget`` is true when complaints per capita exceed the national baseline, the complaint
    count rose quarter over quarter, and searches per capita also exceed the national rate.
    """
    return markets.campaign_signals(
        int_complaints_enriched(spark, data_dir),
        read_input(spark, data_dir, "state_population"),
        read_input(spark, data_dir, "search_demand"),
        completed_periods(as_of, "quarter"),
    )


def complaint_demand_lead(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Correlate each market's complaints with searches for competing offers at lags of up to 13 weeks.

    One row per state, category and lag, with the correlation between the weekly changes in both series.
    """
    enriched = int_complaints_enriched(spark, data_dir)
    return demand.compute_lagged_demand_correlation(
        enriched, read_input(spark, data_dir, "search_demand"), calendar_until(as_of)
    )


def rate_decision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in mortgage complaints after each rate announcement, by state.

    ``lift`` is the ratio of complaints 30 to 60 days after an announcement to those in the 31 days before it.
    It is reliable only when the data covers both windows, as indicated by ``complete``.
    """
    decisions = read_input(spark, data_dir, "rate_decisions")
    return mortgages.rate_decision_impact(stg_complaints(spark, data_dir), decisions)


def state_spike_episodes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect weekly spikes per state and category, and merge consecutive ones into episodes.

    A spike week has at least 3 complaints and more than twice the mean of the previous eight weeks. One row
    per episode, with its total, peak and initial baseline.
    """
    return markets.detect_spike_episodes(
        int_complaints_enriched(spark, data_dir), calendar_until(as_of)
    )


def narrative_keyword_trends(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = consumers.PAIN_POINT_KEYWORDS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Track how often narratives mention known pain points, by quarter and category.

    Keywords match whole words, case-insensitively, and count once per narrative.
    """
    return consumers.compute_keyword_trends(
        int_complaints_enriched(spark, data_dir), calendar_until(as_of), keywords
    )


def tagged_group_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tagged consumer group's product mix with the overall mix.

    One row per tag and product. A ``lift`` above 1 means the product is overrepresented in the group's complaints.
    """
    return consumers.tagged_group_mix(read_input(spark, data_dir, "raw_complaints"))


def approx_company_reach(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, location: str | None = None
) -> DataFrame:
    """Store mergeable sketches per category and year, and estimate distinct ids, companies and ZIP codes.

    Rows with a null year cover all years. They are computed by merging the stored sketches, avoiding a second scan.
    """
    sketches = estimates.reach_sketches(
        int_complaints_enriched(spark, data_dir), calendar_until(as_of)
    )
    return estimates.estimate_distinct_counts(
        Warehouse(spark, location).save("summary", "reach_sketches", sketches)
    )


def approx_forwarding_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail percentiles of the days taken to forward a complaint to the company.

    One row per channel and year received. Null and negative delays are excluded.
    """
    return estimates.compute_forwarding_delay_stats(
        read_input(spark, data_dir, "raw_complaints")
    )


def frequent_company_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company-issue pairs that account for at least 0.5% of all complaints."""
    return estimates.find_frequent_pairs(stg_complaints(spark, data_dir))


def sampled_kpi_preview(
    spark: SparkSession, data_dir: str, seed: int = 0, location: str | None = None
) -> DataFrame:
    """Store a 10% random sample of the complaints and estimate each category's KPIs from it.

    The sample is deterministic for a given input and ``seed``.
    """
    sample = enrich(
        stage(
            estimates.sample_rows(read_input(spark, data_dir, "raw_complaints"), seed)
        )
    )
    return estimates.estimate_kpis(
        Warehouse(spark, location).save("summary", "complaint_sample", sample)
    )
