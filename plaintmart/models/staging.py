"""Staging and enriched models: typed, categorised complaints, one per raw row with a valid ID.

Both are available as DataFrame transformations and as catalog views, built from the same select lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, isnotnull, when

from plaintmart.functions.calendar import DayRange
from plaintmart.functions.categories import category_of, category_sql
from plaintmart.functions.parsing import (
    parse_day_sql,
    filled_sql,
    parse_id_sql,
    parse_day,
    is_yes_sql,
)
from plaintmart.storage.warehouse import Warehouse

STAGED = "stg_complaints"
ENRICHED = "int_complaints_enriched"

STAGED_SCHEMA = {
    "complaint_id": "bigint",
    "date_received": "date",
    "product": "string",
    "sub_product": "string",
    "issue": "string",
    "sub_issue": "string",
    "consumer_complaint_narrative": "string",
    "company_public_response": "string",
    "company": "string",
    "state": "string",
    "zip_code": "string",
    "submitted_via": "string",
    "company_response": "string",
    "timely_response": "boolean",
    "consumer_disputed": "boolean",
    "has_narrative": "boolean",
}
ENRICHED_SCHEMA = {**STAGED_SCHEMA, "product_category": "string"}

_HAS_USABLE_ID = f"{parse_id_sql('complaint_id')} IS NOT NULL"

# Staged columns that are renamed or transformed from the raw data. The filter has already validated the ID.
_DERIVED_COLUMNS = {
    "complaint_id": "try_cast(complaint_id AS bigint)",
    "date_received": parse_day_sql("date_received"),
    "company_response": "company_response_to_consumer",
    "timely_response": is_yes_sql("timely_response"),
    "consumer_disputed": is_yes_sql("consumer_disputed"),
    "has_narrative": filled_sql("consumer_complaint_narrative"),
}
_SELECT_LIST = [
    f"{_DERIVED_COLUMNS[name]} AS {name}" if name in _DERIVED_COLUMNS else name
    for name in STAGED_SCHEMA
]


def has_usable_id() -> Column:
    """Return the staging filter condition: true if the raw ID parses as a 64-bit integer."""
    return expr(_HAS_USABLE_ID)


def stage(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast raw rows to the staging schema, preceded by the pass-through columns in ``carry``.

    Only rows without a valid ID are dropped. Duplicates are kept, invalid dates become null,
    and '' remains distinct from null.
    """
    return raw.filter(_HAS_USABLE_ID).selectExpr(*carry, *_SELECT_LIST)


def enrich(staged: DataFrame) -> DataFrame:
    """Add ``product_category``, which is never null."""
    return staged.withColumn("product_category", category_of("product"))


def filter_by_received_date(staged: DataFrame, date_range: DayRange) -> DataFrame:
    """Return the staged rows received within ``date_range``.

    Spark would push a plain filter below the staging projection and re-parse the date for each comparison.
    The explode blocks predicate pushdown, so the date is parsed once.
    """
    return staged.withColumn("date_received", explode(array("date_received"))).filter(
        date_range.covers("date_received")
    )


def find_rejected_rows(raw: DataFrame, calendar: DayRange) -> DataFrame:
    """Return raw rows with an invalid ID or no date within ``calendar``, with the first applicable ``reason``."""
    reason = (
        when(~has_usable_id(), "bad_id")
        .when(parse_day("date_received").isNull(), "bad_date")
        .when(~calendar.covers_text("date_received"), "outside_calendar")
    )
    return raw.withColumn("reason", reason).filter(isnotnull("reason"))


def publish_staging_views(warehouse: Warehouse, raw_table: str) -> dict[str, str]:
    """Publish both models as views over ``raw_table`` and return their catalog names by model."""
    staged_view = warehouse.publish_view(
        "staging",
        STAGED,
        f"SELECT {', '.join(_SELECT_LIST)} FROM {raw_table} WHERE {_HAS_USABLE_ID}",
    )
    enriched_view = warehouse.publish_view(
        "staging",
        ENRICHED,
        f"SELECT *, {category_sql('product')} AS product_category FROM {staged_view}",
    )
    return {STAGED: staged_view, ENRICHED: enriched_view}
