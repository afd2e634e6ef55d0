"""The five dimensions. Surrogate keys are assigned in member order, so they are only valid within one build."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, isnotnull, lit, when

from plaintmart.functions.calendar import (
    DayRange,
    date_attributes,
    date_key,
    day_literal,
)
from plaintmart.functions.categories import category_of
from plaintmart.functions.states import state_name, state_region
from plaintmart.operators.lookups import Lookup
from plaintmart.operators.numbering import assign_surrogate_keys

UNKNOWN = "Unknown"

_DATE_ROW_BYTES = 128


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are derived from the complaints.

    The ``natural_key`` columns, as named by ``with_natural_keys``, identify a member. A complaint has no
    member if the first of these columns is null. The ``attributes`` are derived from that first column.
    """

    name: str
    key: str
    natural_key: tuple[str, ...]
    attributes: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def describe(self, df: DataFrame) -> DataFrame:
        """Add the attribute columns. They are null for rows without a dimension member."""
        source_column = self.natural_key[0]
        attribute_columns = (
            when(isnotnull(source_column), derive(source_column)).alias(name)
            for name, derive in self.attributes.items()
        )
        return df.select("*", *attribute_columns)


PRODUCT = Dimension(
    "dim_product",
    "product_key",
    ("product", "sub_product"),
    {"product_category": category_of},
)
COMPANY = Dimension("dim_company", "company_key", ("company_name",))
GEOGRAPHY = Dimension(
    "dim_geography",
    "state_key",
    ("state_abbrev",),
    {"state_name": state_name, "region": state_region},
)
ISSUE = Dimension("dim_issue", "issue_key", ("issue", "sub_issue"))

MEMBER_DIMENSIONS = (PRODUCT, COMPANY, GEOGRAPHY, ISSUE)
DIMENSION_KEYS = {
    "dim_date": "date_key",
    **{dimension.name: dimension.key for dimension in MEMBER_DIMENSIONS},
}


def with_natural_keys(staged_df: DataFrame) -> DataFrame:
    """Add the natural key columns of all dimensions to the staged rows.

    A null sub-product or sub-issue defaults to Unknown if its parent is not null. '' remains a distinct value.
    """
    child_columns = {
        child: when(isnotnull(parent), coalesce(child, lit(UNKNOWN)))
        for parent, child in (PRODUCT.natural_key, ISSUE.natural_key)
    }
    return staged_df.withColumns(
        {**child_columns, "company_name": col("company"), "state_abbrev": col("state")}
    )


def build_date_spine(
    spark: SparkSession, days: DayRange, column_name: str
) -> DataFrame:
    """Generate one row per day in the range, in a column named ``column_name``."""
    offsets = spark.range(0, days.length, numPartitions=1)
    return offsets.select(
        date_add(day_literal(days.first), col("id").cast("int")).alias(column_name)
    )


def build_date_dimension(spark: SparkSession, calendar: DayRange) -> Lookup:
    """Build the date dimension with a yyyymmdd key, date parts and economic period flags."""
    dates_df = build_date_spine(spark, calendar, "full_date").select(
        date_key("full_date").alias("date_key"), "full_date"
    )
    return Lookup(
        dates_df.withColumns(date_attributes("full_date")),
        calendar.length * _DATE_ROW_BYTES,
    )


def build_member_dimensions(
    staged_df: DataFrame, dimensions: Sequence[Dimension] = MEMBER_DIMENSIONS
) -> dict[str, Lookup]:
    """Build ``dimensions`` in a single pass over the staged complaints and return them keyed by name."""
    keyed_lookups = assign_surrogate_keys(
        with_natural_keys(staged_df),
        {dimension.key: dimension.natural_key for dimension in dimensions},
    )
    return {
        dimension.name: Lookup(dimension.describe(lookup.rows), lookup.size_bytes)
        for dimension, lookup in zip(dimensions, keyed_lookups.values(), strict=True)
    }


def build_all_dimensions(staged_df: DataFrame, calendar: DayRange) -> dict[str, Lookup]:
    """Build the date dimension and the four member dimensions, keyed by name."""
    return {
        "dim_date": build_date_dimension(staged_df.sparkSession, calendar),
        **build_member_dimensions(staged_df),
    }
