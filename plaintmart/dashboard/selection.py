"""Dashboard filter selections and the available facet values."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count_if, size, when

from plaintmart.functions.calendar import DayRange
from plaintmart.models.mart import FACT_YEAR, Mart
from plaintmart.operators.numbering import number_rows

# Maps each facet to its column in the denormalized rows.
FACET_COLUMNS = {
    "category": "product_category",
    "year": "year",
    "state": "state_abbrev",
}

# No panel uses the company or issue dimensions.
PANEL_DIMENSIONS = ("dim_date", "dim_product", "dim_geography")

# An unselected value in a sample of this size proves that a facet is not fully selected, which avoids a full scan.
_PROBE_ROWS = 10_000


@dataclass(frozen=True)
class Selection:
    """The selected values of the three facets. Order, duplicates and nulls in a list are ignored.

    Selecting no values or exactly the available ones disables the filter, so rows where the facet is
    null are kept too. Any other list keeps only rows matching one of its values. ``days`` further
    restricts the rows to those received in a date range.
    """

    categories: Collection[str] = ()
    years: Collection[int] = ()
    states: Collection[str] = ()
    days: DayRange | None = None

    def ticked(self) -> dict[str, list]:
        """Return the sorted, distinct, non-null selected values by column, omitting facets with none."""
        facet_selections = zip(
            FACET_COLUMNS.values(),
            (self.categories, self.years, self.states),
            strict=True,
        )
        return {
            column: sorted(values)
            for column, raw_values in facet_selections
            if (values := set(raw_values) - {None})
        }


def filter_star(star_df: DataFrame, selection: Selection) -> DataFrame:
    """Filter denormalized rows by ``selection``. The available facet values are those present in ``star_df``."""
    selected = selection.ticked()
    candidates = {
        column: selected[column]
        for column in _find_covered_facets(selected, star_df.limit(_PROBE_ROWS))
    }
    fully_selected = _find_fully_selected_facets(candidates, star_df)
    return _apply_filters(
        star_df,
        {
            column: values
            for column, values in selected.items()
            if column not in fully_selected
        },
        selection.days,
    )


def get_mart_facet_values(mart: Mart) -> DataFrame:
    """Return the available facet values from two dimensions and the fact partitions, without reading fact data columns."""
    categories_df = mart.dimensions["dim_product"].rows.select("product_category")
    states_df = mart.dimensions["dim_geography"].rows.select("state_abbrev")
    years_df = mart.fact_with_year.select(col(FACT_YEAR).alias("year"))
    return categories_df.unionByName(years_df, allowMissingColumns=True).unionByName(
        states_df, allowMissingColumns=True
    )


def filter_mart(
    mart: Mart, selection: Selection, dimensions: Sequence[str] = PANEL_DIMENSIONS
) -> DataFrame:
    """Return the mart's denormalized rows that match ``selection``, with the columns of ``dimensions``."""
    selected = selection.ticked()
    fully_selected = _find_fully_selected_facets(selected, get_mart_facet_values(mart))
    filters = {
        column: values
        for column, values in selected.items()
        if column not in fully_selected
    }
    if years := filters.pop("year", None):
        mart = mart.of_years(years)
    if selection.days:
        mart = mart.of_years(selection.days.years)
    return _apply_filters(mart.star(dimensions), filters, selection.days)


def list_facet_values(star_df: DataFrame) -> DataFrame:
    """Return one row per ``facet`` and distinct non-null ``value``, with its sort ``position`` within the facet."""
    facet_values_df = (
        star_df.select(
            *(
                col(column).cast("string").alias(facet)
                for facet, column in FACET_COLUMNS.items()
            )
        )
        .unpivot([], None, "facet", "value")
        .dropna()
        .distinct()
    )
    return number_rows(facet_values_df, ["facet"], ["value"])


def _find_covered_facets(selected: Mapping[str, list], df: DataFrame) -> dict[str, int]:
    """Map each column with no unselected values in ``df`` to its distinct value count, using a single aggregation."""

    def count_distinct_if_covered(column: str) -> Column:
        is_selected = col(column).isin(selected[column])
        return when(
            count_if(~is_selected) == 0,
            size(collect_set(when(is_selected, col(column)))),
        )

    counts = (
        df.select(*selected)
        .distinct()
        .select(*map(count_distinct_if_covered, selected))
        .collect()[0]
        if selected
        else ()
    )
    return {
        column: count
        for column, count in zip(selected, counts, strict=True)
        if count is not None
    }


def _find_fully_selected_facets(
    selected: Mapping[str, list], df: DataFrame
) -> set[str]:
    return {
        column
        for column, count in _find_covered_facets(selected, df).items()
        if count == len(selected[column])
    }


def _apply_filters(
    star_df: DataFrame, filters: Mapping[str, list], date_range: DayRange | None
) -> DataFrame:
    for column, values in filters.items():
        star_df = star_df.filter(col(column).isin(values))
    return star_df.filter(date_range.covers("full_date")) if date_range else star_df
