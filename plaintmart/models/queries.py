"""Named queries that build the models from a data directory.

String comparisons are exact: they are case- and whitespace-sensitive, and '' is a regular value.
Dimension surrogate keys are consecutive from 1, assigned in code point order of the members.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plaintmart.defaults import AS_OF
from plaintmart.functions.calendar import calendar_until
from plaintmart.models import dimensions
from plaintmart.models.mart import (
    Mart,
    build_mart,
    build_star,
    describe_mart,
    derive_star_from_staging,
)
from plaintmart.models.publishing import get_or_create_mart, run_sql, store_mart
from plaintmart.models.staging import enrich, stage
from plaintmart.operators.frames import count_by, fill_grid
from plaintmart.sources.inputs import read_input
from plaintmart.storage.warehouse import Warehouse

ISSUES_BY_REGION_SQL = """
    SELECT
        region,
        issue,
        count(*) AS complaint_count,
        count_if(has_narrative) AS narrative_count,
        count(DISTINCT company_key) AS companies
    FROM fct_complaints
    JOIN dim_date USING (date_key)
    LEFT JOIN dim_geography USING (state_key)
    LEFT JOIN dim_issue USING (issue_key)
    WHERE full_date BETWEEN :first_day AND :last_day
    GROUP BY region, issue
"""
ISSUES_BY_REGION_PARAMETERS = {
    "first_day": date(2022, 3, 1),
    "last_day": date(2026, 3, 31),
}


def stg_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw complaints to the staging schema, dropping only rows without a valid ID.

    The ID is cast to an integer and the date is parsed, or null if invalid. The timely and disputed flags
    are true for 'yes' (case-insensitive), and ``has_narrative`` for any non-empty narrative. Duplicates are kept.
    """
    return stage(read_input(spark, data_dir, "raw_complaints"))


def int_complaints_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product category to each staged complaint.

    Product keywords are matched in priority order: Lending, Cards, Banking, Debt. The default is Other.
    """
    return enrich(stg_complaints(spark, data_dir))


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: dimensions.Dimension
) -> DataFrame:
    return dimensions.build_member_dimensions(
        stg_complaints(spark, data_dir), [dimension]
    )[dimension.name].rows


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key and category to each product and sub-product. A null sub-product becomes Unknown."""
    return _build_dimension(spark, data_dir, dimensions.PRODUCT)


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each company name, spelled as reported."""
    return _build_dimension(spark, data_dir, dimensions.COMPANY)


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each state code in the data, and add its name and region.

    An unrecognised code is used as the state name, with region Other.
    """
    return _build_dimension(spark, data_dir, dimensions.GEOGRAPHY)


def dim_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each issue and sub-issue. A null sub-issue becomes Unknown."""
    return _build_dimension(spark, data_dir, dimensions.ISSUE)


def calendar_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the date dimension with the number of complaints received on each day."""
    dim_date = dimensions.build_date_dimension(spark, calendar_until(as_of)).rows
    counts = count_by(
        stg_complaints(spark, data_dir), col("date_received").alias("full_date")
    )
    return fill_grid(counts, dim_date, ["full_date"]).select(
        *dim_date.columns, "complaint_count"
    )


def _mart(spark: SparkSession, data_dir: str, as_of: date) -> Mart:
    return build_mart(stg_complaints(spark, data_dir), calendar_until(as_of))


def fct_complaints(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Resolve the five dimension keys of every staged complaint.

    All rows are kept. A key is null if its source value is null. The date key is also null outside the calendar.
    """
    return _mart(spark, data_dir, as_of).fact


def star_join(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Join the fact table to the date, product, company and geography dimensions.

    A null key leaves that dimension's columns null, so a complaint without a product has no category.
    """
    return build_star(stg_complaints(spark, data_dir), calendar_until(as_of))


def live_star_rows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Derive the star join rows in one scan of the raw table, so reports can run without a mart build."""
    return derive_star_from_staging(
        stg_complaints(spark, data_dir), calendar_until(as_of)
    )


def publish_mart(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, location: str | None = None
) -> DataFrame:
    """Rebuild and store the star schema, and return statistics for the stored tables.

    One row per table: its size, key count, key range and the number of fact rows that reference it.
    """
    return describe_mart(
        store_mart(Warehouse(spark, location), _mart(spark, data_dir, as_of))
    )


def query_mart(
    spark: SparkSession,
    data_dir: str,
    query: str = ISSUES_BY_REGION_SQL,
    parameters: Mapping[str, Any] = ISSUES_BY_REGION_PARAMETERS,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Run parameterised SQL on the published mart: by default, issues by region within a date range.

    The mart is built first only if none is published at ``location``.
    """
    mart = get_or_create_mart(
        Warehouse(spark, location), lambda: _mart(spark, data_dir, as_of)
    )
    return run_sql(mart, query, parameters)
