"""Named data quality and profiling queries over a data directory. ``plaintmart.quality.suite`` defines the checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plaintmart.defaults import AS_OF
from plaintmart.functions.calendar import calendar_until
from plaintmart.models.queries import stg_complaints
from plaintmart.models.staging import find_rejected_rows
from plaintmart.quality import failures, profile
from plaintmart.quality.checks import Models
from plaintmart.quality.suite import (
    MODEL_CHECKS,
    VIEWS_AND_UNMATERIALISED_FACT,
    run_suite,
    build_unmaterialised_models,
    build_view_models,
)
from plaintmart.sources.inputs import read_input
from plaintmart.storage.warehouse import Warehouse


def _build_models(spark: SparkSession, data_dir: str, as_of: date) -> Models:
    return build_unmaterialised_models(
        stg_complaints(spark, data_dir), calendar_until(as_of)
    )


def quality_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, strict: bool = False
) -> DataFrame:
    """Run the check suite on the models and report which checks pass, warn or fail.

    Returns one row per check with its ``failures`` count. Errors are logged. With ``strict`` they also
    raise ``ChecksFailedError`` with the report attached; warnings never raise.
    """
    results = run_suite(
        _build_models(spark, data_dir, as_of), VIEWS_AND_UNMATERIALISED_FACT
    )
    if strict:
        results.raise_on_error()
    return results.rows


def check_not_null(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List the rows that fail a not-null check, with their complaint id. A row appears once per failed check."""
    return failures.find_null_rows(
        _build_models(spark, data_dir, as_of),
        MODEL_CHECKS,
        "complaint_id",
        VIEWS_AND_UNMATERIALISED_FACT,
    )


def check_unique(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """List the duplicate key values in each model, with their row counts."""
    return failures.find_duplicate_values(
        _build_models(spark, data_dir, as_of),
        MODEL_CHECKS,
        VIEWS_AND_UNMATERIALISED_FACT,
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state codes and categories outside their allowed lists, with their row counts."""
    return failures.find_unaccepted_values(
        build_view_models(stg_complaints(spark, data_dir)), MODEL_CHECKS
    )


def staging_rejects(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, location: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that staging drops or that have no matching calendar date.

    They keep all their columns and get a ``reason``: 'bad_id', 'bad_date' or 'outside_calendar'.
    """
    rejected_rows = find_rejected_rows(
        read_input(spark, data_dir, "raw_complaints"), calendar_until(as_of)
    )
    return Warehouse(spark, location).save(
        "quarantine", "staging_rejects", rejected_rows.hint("rebalance")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, padded and distinct values in every raw column.

    The load stores missing values as empty strings, which pass every not-null check and are only reported here.
    """
    return profile.profile_columns(read_input(spark, data_dir, "raw_complaints"))


def export_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types the source sends, to detect schema drift."""
    return profile.profile_json_fields(read_input(spark, data_dir, "api_exports"))


def raw_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the formats of ids, dates and flags in the raw table, and how many rows of each staging accepts."""
    return profile.profile_type_casts(read_input(spark, data_dir, "raw_complaints"))


def category_rule_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each product's category, and where it was decided by keyword rule precedence."""
    return profile.profile_categories(stg_complaints(spark, data_dir))
