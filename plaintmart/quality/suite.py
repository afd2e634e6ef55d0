"""The data quality checks that every build of the models must pass."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from plaintmart.functions.calendar import DayRange
from plaintmart.functions.categories import CATEGORIES
from plaintmart.functions.states import STATE_NAMES
from plaintmart.models.dimensions import build_all_dimensions
from plaintmart.models.mart import FACT, resolve_keys
from plaintmart.models.staging import ENRICHED, STAGED, enrich
from plaintmart.quality.checks import Check, CheckResults, Kind, Models, run_checks


def _primary_key_checks(model: str, column: str) -> tuple[Check, ...]:
    return Check(model, column, Kind.NOT_NULL), Check(model, column, Kind.UNIQUE)


def _foreign_key_checks(
    column: str, parent: str, severity: str = "error"
) -> tuple[Check, ...]:
    return (
        Check(FACT, column, Kind.NOT_NULL, severity),
        Check(FACT, column, Kind.RELATIONSHIPS, severity, parent=parent),
    )


def _dimension_checks(
    model: str, key_column: str, label_column: str
) -> tuple[Check, ...]:
    return *_primary_key_checks(model, key_column), Check(
        model, label_column, Kind.NOT_NULL
    )


# Consumers may omit their state and the company, so checks on those two fields only warn.
MODEL_CHECKS = (
    *_primary_key_checks(STAGED, "complaint_id"),
    Check(STAGED, "date_received", Kind.NOT_NULL),
    Check(STAGED, "product", Kind.NOT_NULL),
    Check(STAGED, "state", Kind.ACCEPTED_VALUES, "warn", accepted=tuple(STATE_NAMES)),
    *_primary_key_checks(ENRICHED, "complaint_id"),
    Check(ENRICHED, "product_category", Kind.NOT_NULL),
    Check(ENRICHED, "product_category", Kind.ACCEPTED_VALUES, accepted=CATEGORIES),
    *_dimension_checks("dim_date", "date_key", "full_date"),
    *_dimension_checks("dim_product", "product_key", "product"),
    *_dimension_checks("dim_company", "company_key", "company_name"),
    *_dimension_checks("dim_geography", "state_key", "state_abbrev"),
    *_dimension_checks("dim_issue", "issue_key", "issue"),
    *_primary_key_checks(FACT, "complaint_id"),
    *_foreign_key_checks("date_key", "dim_date"),
    *_foreign_key_checks("product_key", "dim_product"),
    *_foreign_key_checks("company_key", "dim_company", "warn"),
    *_foreign_key_checks("state_key", "dim_geography", "warn"),
    *_foreign_key_checks("issue_key", "dim_issue"),
)

# Models that differ only in their columns, narrowest first. A materialised fact table is scanned separately.
VIEWS = (STAGED, ENRICHED)
VIEWS_AND_UNMATERIALISED_FACT = (*VIEWS, FACT)


def build_view_models(staged: DataFrame) -> Models:
    """Return the staging and enriched models, keyed by the names the checks use."""
    return {STAGED: staged, ENRICHED: enrich(staged)}


def build_unmaterialised_models(staged: DataFrame, calendar: DayRange) -> Models:
    """Build all models without publishing them. The fact keeps the views' columns so their checks can share a scan."""
    dimensions = build_all_dimensions(staged, calendar)
    dim_tables = {name: lookup.rows for name, lookup in dimensions.items()}
    return {
        **build_view_models(staged),
        **dim_tables,
        FACT: resolve_keys(enrich(staged), dimensions, calendar),
    }


def run_suite(models: Models, same_rows: Collection[str] = VIEWS) -> CheckResults:
    """Run all ``MODEL_CHECKS``."""
    return run_checks(models, MODEL_CHECKS, same_rows)
