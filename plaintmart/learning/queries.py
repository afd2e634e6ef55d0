"""Named queries that fit and apply the models to the inputs in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from plaintmart.defaults import AS_OF
from plaintmart.functions.calendar import calendar_until, day_literal
from plaintmart.functions.parsing import all_non_empty
from plaintmart.learning import themes
from plaintmart.learning.dispute_risk import DisputeModel
from plaintmart.learning.forecast import forecast_mortgage_volume, month_end_origins
from plaintmart.learning.narrative_category import NarrativeClassifier
from plaintmart.learning.segments import build_market_profiles, segment_markets
from plaintmart.learning.timeliness import compute_adjusted_timeliness
from plaintmart.models.queries import int_complaints_enriched, stg_complaints
from plaintmart.sources.inputs import read_input

TRAINED_BEFORE = date(2025, 1, 1)


def adjusted_company_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare companies' timely response rates, adjusted for product mix and sample size.

    Returns one row per company with its raw ``timely_rate`` and its ``adjusted_rate``, which is not clipped to 1.
    """
    return compute_adjusted_timeliness(stg_complaints(spark, data_dir))


def market_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Cluster three-digit ZIP areas by category mix, so that similar areas can share a campaign.

    Returns one row per area with at least ten complaints: its five category shares, segment and centroid distance.
    """
    return segment_markets(
        build_market_profiles(int_complaints_enriched(spark, data_dir)), segments
    )


def mortgage_volume_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each state's mortgage complaints from each of the last 24 month ends, with actuals for backtesting.

    ``predicted_count`` and ``actual_count`` cover days 30 to 60 after the ``origin``.
    ``recent_count`` covers the 31 days ending on the origin and serves as the naive benchmark.
    """
    return forecast_mortgage_volume(
        stg_complaints(spark, data_dir),
        read_input(spark, data_dir, "rate_decisions"),
        read_input(spark, data_dir, "state_population"),
        month_end_origins(as_of),
    )


def dispute_risk_model(
    spark: SparkSession, data_dir: str, trained_before: date = TRAINED_BEFORE
) -> DataFrame:
    """Train the dispute model on complaints received before ``trained_before`` and score those from that date on.

    A high ``risk`` flags a consumer who may be ready to switch provider. Undated complaints are excluded.
    """
    enriched = int_complaints_enriched(spark, data_dir)
    is_before_cutoff = col("date_received") < day_literal(trained_before)
    scored = DisputeModel.fit(enriched.filter(is_before_cutoff)).score(
        enriched.filter(~is_before_cutoff)
    )
    return scored.select(
        "complaint_id", "date_received", "company_response", "consumer_disputed", "risk"
    )


def narrative_category_model(
    spark: SparkSession, data_dir: str, trained_before: date = TRAINED_BEFORE
) -> DataFrame:
    """Train on narratives before ``trained_before``, then classify later ones and those missing a date or product.

    ``product_category`` holds the keyword-based category for cross-checking. It is null if the product is missing.
    """
    narratives = (
        int_complaints_enriched(spark, data_dir)
        .filter("has_narrative")
        .withColumn(
            "product_category", when(all_non_empty("product"), col("product_category"))
        )
        .select(
            "complaint_id",
            "date_received",
            "product_category",
            "consumer_complaint_narrative",
        )
    )
    is_before_cutoff = (col("date_received") < day_literal(trained_before)).eqNullSafe(
        True
    )
    is_training = is_before_cutoff & isnotnull("product_category")
    classifier = NarrativeClassifier.fit(narratives.filter(is_training))
    return classifier.predict(narratives.filter(~is_training)).drop(
        "consumer_complaint_narrative"
    )


def narrative_themes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Discover recurring themes in the narratives and track their prevalence by quarter and category.

    Returns one row per theme, category and quarter, with the theme's top ``terms`` and its share of all mentions
    in that category and quarter. Each ``theme`` is named after its most frequent word. The number of themes
    depends on the data, and rare themes are included.
    """
    return themes.discover_themes(
        int_complaints_enriched(spark, data_dir), calendar_until(as_of)
    )
