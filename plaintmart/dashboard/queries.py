"""Dashboard reports as named queries over a data directory.

The queries count the denormalized star-join rows that match a ``Selection``, including duplicates. If a mart
is published at ``location``, they read it as is, without scanning raw data. Otherwise a single report derives
its rows directly from the raw table, which is cheaper than building a mart for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from plaintmart.dashboard import panels
from plaintmart.dashboard.cube import (
    query_selection_panels,
    query_selection_kpis,
    build_facet_cube,
    build_panel_cube,
)
from plaintmart.dashboard.selection import (
    PANEL_DIMENSIONS,
    Selection,
    filter_mart,
    filter_star,
    get_mart_facet_values,
    list_facet_values,
)
from plaintmart.defaults import AS_OF
from plaintmart.functions.calendar import calendar_until
from plaintmart.models.mart import Mart, build_mart
from plaintmart.models.publishing import is_published, get_or_create_mart, open_mart
from plaintmart.models.queries import live_star_rows, stg_complaints
from plaintmart.session import checkpoint
from plaintmart.sources.inputs import read_input
from plaintmart.storage.warehouse import Warehouse

NO_FILTER = Selection()
BANKING_AND_DEBT = Selection(
    categories=("Banking", "Debt"), states=("CA", "FL", "GA", "NY", "TX", "")
)
LENDING_AND_CARDS = Selection(
    categories=("Lending", "Cards"), years=(2021, 2022, 2023, 2024)
)


def _open_mart_if_published(spark: SparkSession, location: str | None) -> Mart | None:
    warehouse = location and Warehouse(spark, location)
    return open_mart(warehouse) if warehouse and is_published(warehouse) else None


def _get_or_build_mart(
    spark: SparkSession, data_dir: str, as_of: date, location: str | None
) -> Mart:
    warehouse = Warehouse(spark, location)
    return get_or_create_mart(
        warehouse,
        lambda: build_mart(stg_complaints(spark, data_dir), calendar_until(as_of)),
    )


def _load_selected_rows(
    spark: SparkSession,
    data_dir: str,
    selection: Selection,
    as_of: date,
    location: str | None,
    dimensions: Sequence[str] = PANEL_DIMENSIONS,
) -> DataFrame:
    if mart := _open_mart_if_published(spark, location):
        return filter_mart(mart, selection, dimensions)
    return filter_star(live_star_rows(spark, data_dir, as_of), selection)


def filter_options(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, location: str | None = None
) -> DataFrame:
    """List the available values for the category, year and state filters.

    Returns one row per ``facet`` and non-null ``value`` with at least one complaint, numbered in ascending order.
    """
    mart = _open_mart_if_published(spark, location)
    return list_facet_values(
        get_mart_facet_values(mart) if mart else live_star_rows(spark, data_dir, as_of)
    )


def facet_filter(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = BANKING_AND_DEBT,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """List the complaints that match a filter selection."""
    return _load_selected_rows(
        spark, data_dir, selection, as_of, location, (*PANEL_DIMENSIONS, "dim_company")
    ).select(
        "complaint_id",
        "full_date",
        "year",
        "product",
        "product_category",
        "company_name",
        "state_abbrev",
        "company_response",
    )


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Compute the KPIs: total complaints and the disputed and timely response percentages.

    Percentages are rounded half up to one decimal place, and are null when there are no complaints.
    """
    return panels.kpi_summary(
        _load_selected_rows(spark, data_dir, selection, as_of, location)
    )


def top_category(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Return the category with the most complaints, or N/A when there are none."""
    return panels.top_category(
        _load_selected_rows(spark, data_dir, selection, as_of, location)
    )


def monthly_volume(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Count complaints per calendar month. Empty months are omitted, and undated complaints are grouped under null."""
    return panels.monthly_volume(
        _load_selected_rows(spark, data_dir, selection, as_of, location)
    )


def top_products(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """List the ten products with the most complaints."""
    return panels.top_products(
        _load_selected_rows(spark, data_dir, selection, as_of, location)
    )


def complaints_by_state(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Count complaints per state code for the map. Complaints without a state are grouped under null."""
    return panels.complaints_by_state(
        _load_selected_rows(spark, data_dir, selection, as_of, location)
    )


def response_breakdown(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """List the ten most frequent company responses and their timely response rates."""
    return panels.response_breakdown(
        _load_selected_rows(spark, data_dir, selection, as_of, location)
    )


def economic_period_volume(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Count complaints per economic period: COVID, rate hike and other."""
    return panels.economic_period_volume(
        _load_selected_rows(spark, data_dir, selection, as_of, location)
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = LENDING_AND_CARDS,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Compute all seven panels for one filter selection from the mart, publishing it first if none exists.

    Returns one row per ``panel`` and ``position``, with its ``label``, count and any percentages the panel shows.
    """
    return panels.build_all_panels(
        filter_mart(_get_or_build_mart(spark, data_dir, as_of, location), selection)
    )


def serve_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, location: str | None = None
) -> DataFrame:
    """Return the filter options, plus all seven panels for every user selection, from one published mart.

    The mart is published first if none exists. Filter options have a null ``selection_id`` and appear under the
    panels 'category_options', 'year_options' and 'state_options'.
    """
    mart = _get_or_build_mart(spark, data_dir, as_of, location)
    cube_df = checkpoint(build_panel_cube(mart.star(PANEL_DIMENSIONS)))
    panels_df = query_selection_panels(
        cube_df, read_input(spark, data_dir, "filter_selections")
    )
    panel = concat("facet", lit("_options")).alias("panel")
    options_df = list_facet_values(get_mart_facet_values(mart)).select(
        panel, "position", col("value").alias("label")
    )
    return panels_df.unionByName(options_df, allowMissingColumns=True)


def dashboard_cube(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, location: str | None = None
) -> DataFrame:
    """Materialize the counts for every combination of the three facets, with subtotals.

    Filtered metrics can then be aggregated from this table without scanning the complaints.
    """
    cube_df = build_facet_cube(live_star_rows(spark, data_dir, as_of))
    return Warehouse(spark, location).save("summary", "dashboard_cube", cube_df)


def selection_kpis(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the KPIs for every user-submitted filter selection.

    Returns one row per ``selection_id``, including its number of active filters and its top category.
    """
    cube_df = checkpoint(build_facet_cube(live_star_rows(spark, data_dir, as_of)))
    return query_selection_kpis(
        cube_df, read_input(spark, data_dir, "filter_selections")
    )
