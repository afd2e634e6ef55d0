"""The star schema and its denormalized view for reporting."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from plaintmart.functions.calendar import DayRange, date_attributes, date_key
from plaintmart.models.dimensions import (
    COMPANY,
    DIMENSION_KEYS,
    GEOGRAPHY,
    MEMBER_DIMENSIONS,
    PRODUCT,
    build_all_dimensions,
    build_date_dimension,
    build_member_dimensions,
    with_natural_keys,
)
from plaintmart.operators.frames import union_all
from plaintmart.operators.lookups import Lookup

FACT = "fct_complaints"
TABLE_KEYS = {**DIMENSION_KEYS, FACT: "complaint_id"}

_FACT_ATTRIBUTES = {
    "submitted_via": "string",
    "timely_response": "boolean",
    "consumer_disputed": "boolean",
    "has_narrative": "boolean",
    "company_response": "string",
}
FACT_SCHEMA = {
    "complaint_id": "bigint",
    **dict.fromkeys(DIMENSION_KEYS.values(), "int"),
    **_FACT_ATTRIBUTES,
}

# The year of the date key. In a stored fact table, it is derived from the partition column.
FACT_YEAR = "received_year"

# Columns each dimension adds to the denormalized view. Reports don't use the issue dimension.
_STAR_ATTRIBUTES = {
    "dim_date": (
        "full_date",
        "year",
        "quarter",
        "month",
        "is_covid_period",
        "is_rate_hike_period",
    ),
    "dim_product": ("product", "sub_product", "product_category"),
    "dim_company": ("company_name",),
    "dim_geography": ("state_abbrev", "state_name", "region"),
}
_STAR_DIMENSIONS = tuple(_STAR_ATTRIBUTES)


@dataclass(frozen=True)
class Mart:
    """One build of the star schema. Surrogate keys are consistent within a build, but not across builds."""

    dimensions: Mapping[str, Lookup]
    fact_with_year: DataFrame

    @property
    def fact(self) -> DataFrame:
        """The fact table: one row per staged complaint, with its five foreign keys."""
        return self.fact_with_year.drop(FACT_YEAR)

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All six tables keyed by name, with the fact table last."""
        return {
            **{name: lookup.rows for name, lookup in self.dimensions.items()},
            FACT: self.fact,
        }

    def of_years(self, years: Collection[int]) -> Mart:
        """Return the mart with its facts filtered to ``years``. A stored mart prunes the other years' partitions."""
        return Mart(
            self.dimensions, self.fact_with_year.filter(col(FACT_YEAR).isin(*years))
        )

    def star(self, dimensions: Sequence[str] = _STAR_DIMENSIONS) -> DataFrame:
        """Return one denormalized row per fact row. A null foreign key leaves that dimension's columns null.

        Spark does not eliminate unused joins, so pass only the ``dimensions`` you need.
        """
        denormalized_df = self.fact
        for name in dimensions:
            denormalized_df = denormalized_df.join(
                self.dimensions[name].for_join(), DIMENSION_KEYS[name], "left"
            )
        return denormalized_df.selectExpr(*_star_columns(dimensions))


def build_mart(staged_df: DataFrame, calendar: DayRange) -> Mart:
    """Build the dimensions eagerly and the fact table lazily, with exactly one fact row per staged row."""
    dimensions = build_all_dimensions(staged_df, calendar)
    fact_df = resolve_keys(staged_df, dimensions, calendar)
    return Mart(
        dimensions, fact_df.selectExpr(*FACT_SCHEMA, f"year(full_date) AS {FACT_YEAR}")
    )


def resolve_keys(
    staged_df: DataFrame, dimensions: Mapping[str, Lookup], calendar: DayRange
) -> DataFrame:
    """Add the five foreign keys to the staged rows. The date key is derived from the date, so it needs no join."""
    keyed_df = _with_calendar_day(with_natural_keys(staged_df), calendar).withColumn(
        "date_key", date_key("full_date")
    )
    for dimension in MEMBER_DIMENSIONS:
        keys_df = (
            dimensions[dimension.name]
            .for_join()
            .select(dimension.key, *dimension.natural_key)
        )
        keyed_df = keyed_df.join(keys_df, list(dimension.natural_key), "left")
    return keyed_df


def build_star(staged_df: DataFrame, calendar: DayRange) -> DataFrame:
    """Return the rows of ``build_mart(staged_df, calendar).star()`` using one natural key join per dimension."""
    dimensions = (PRODUCT, COMPANY, GEOGRAPHY)
    date_dimension = build_date_dimension(staged_df.sparkSession, calendar)
    denormalized_df = _with_calendar_day(with_natural_keys(staged_df), calendar).join(
        date_dimension.for_join(), "full_date", "left"
    )
    for dimension, lookup in zip(
        dimensions, build_member_dimensions(staged_df, dimensions).values(), strict=True
    ):
        denormalized_df = denormalized_df.join(
            lookup.for_join(), list(dimension.natural_key), "left"
        )
    return denormalized_df.selectExpr(*_star_columns(_STAR_DIMENSIONS))


def derive_star_from_staging(
    staged_df: DataFrame, calendar: DayRange, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``build_mart(staged_df, calendar).star()`` without building the mart.

    Columns listed in ``carry`` are passed through. Every attribute is derived from the complaint's own
    values, so a report on raw data needs a single scan and no surrogate keys or joins.
    """
    dated_df = _with_calendar_day(with_natural_keys(staged_df), calendar).withColumns(
        date_attributes("full_date")
    )
    return GEOGRAPHY.describe(PRODUCT.describe(dated_df)).selectExpr(
        *carry, *_star_columns(_STAR_DIMENSIONS)
    )


def describe_mart(mart: Mart) -> DataFrame:
    """Return each table's row count, key statistics and the number of fact rows that join to it.

    For the fact table itself, ``linked_facts`` counts the rows with a match in all five dimensions.
    """
    keys_df = union_all(
        df.select(
            lit(name).alias("table_name"),
            col(TABLE_KEYS[name]).cast("bigint").alias("key"),
        )
        for name, df in mart.tables.items()
    )
    table_stats = keys_df.groupBy("table_name").agg(
        count("*").alias("row_count"),
        count_distinct("key").alias("distinct_keys"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
    )

    joined_df = mart.fact
    for name, key in DIMENSION_KEYS.items():
        joined_df = joined_df.join(
            mart.dimensions[name].for_join().select(key, lit(True).alias(name)),
            key,
            "left",
        )
    match_counts = (
        joined_df.withColumn(FACT, reduce(and_, map(col, DIMENSION_KEYS)))
        .select(*(count_if(name).alias(name) for name in TABLE_KEYS))
        .unpivot([], None, "table_name", "linked_facts")
    )
    return table_stats.join(match_counts, "table_name", "right").fillna(
        0, ["row_count", "distinct_keys"]
    )


def _with_calendar_day(staged_df: DataFrame, calendar: DayRange) -> DataFrame:
    return staged_df.withColumn(
        "full_date", when(calendar.covers("date_received"), col("date_received"))
    )


def _star_columns(dimensions: Sequence[str]) -> list[str]:
    return [
        "complaint_id",
        *_FACT_ATTRIBUTES,
        *(column for name in dimensions for column in _STAR_ATTRIBUTES[name]),
    ]
