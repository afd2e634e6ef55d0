"""Pre-aggregated cubes over the three facets, used to evaluate filter selections in bulk."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    grouping,
    isnotnull,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from plaintmart.dashboard.panels import (
    COUNT_COLUMNS,
    NO_CATEGORY,
    top_category_agg,
    compute_panel_counts,
    rank_panels,
    sum_count_columns,
)
from plaintmart.dashboard.selection import FACET_COLUMNS
from plaintmart.functions.ratios import percent
from plaintmart.session import checkpoint

_SELECTION_COLUMNS = ("categories", "years", "states")
_SUBTOTAL_FLAGS = ("all_categories", "all_years", "all_states")
_FACETS = list(FACET_COLUMNS.values())

# Sentinel join keys for rolled-up facets. The subtotal flags distinguish them from real values.
_ANY_YEAR, _ANY_STATE = 0, ""


def build_facet_cube(star_df: DataFrame) -> DataFrame:
    """Aggregate counts by every subset of the facets. The ``all_*`` flags distinguish subtotals from null groups.

    Aggregates to the finest grain first, so the eight grouping sets expand cells instead of individual complaints.
    """
    cells_df = star_df.groupBy(*_FACETS).agg(
        count("*").alias("complaint_count"),
        count_if("consumer_disputed").alias("disputed_count"),
        count_if("timely_response").alias("timely_count"),
    )
    return _with_subtotals(cells_df)


def build_panel_cube(star_df: DataFrame) -> DataFrame:
    """Build the same cube as ``build_facet_cube`` for each dashboard ``panel`` and ``label``."""
    return _with_subtotals(compute_panel_counts(star_df, by=_FACETS), "panel", "label")


def query_selection_kpis(cube_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Compute the KPIs for every row of ``selections_df`` from a stored or checkpointed ``cube_df``.

    Selections are deduplicated by a hash of their filter lists, so each distinct setting is computed once.
    """
    requests_df, settings_df = _deduplicate_selections(selections_df, cube_df)
    active_filters = sum((~col(flag)).cast("int") for flag in _SUBTOTAL_FLAGS)
    kpis_df = (
        settings_df.select("setting", active_filters.alias("active_filters"))
        .join(_aggregate_kpis(settings_df, cube_df), "setting", "left")
        .fillna({"total_complaints": 0, "top_category": NO_CATEGORY})
    )
    # Checkpointing makes this side of the join a plain scan, so a skewed setting key can be split across tasks.
    return (
        requests_df.select("selection_id", "setting")
        .join(checkpoint(kpis_df), "setting")
        .drop("setting")
    )


def query_selection_panels(cube_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Compute all seven panels for every row of ``selections_df`` from stored or checkpointed ``build_panel_cube`` output."""
    requests_df, settings_df = _deduplicate_selections(
        selections_df, cube_df.filter("panel = 'kpi_summary'")
    )
    counts_df = (
        _join_matching_cells(settings_df, cube_df)
        .groupBy("setting", "panel", "label")
        .agg(*sum_count_columns())
    )
    panels_df = checkpoint(rank_panels(counts_df, settings_df.select("setting")))
    return (
        requests_df.select("selection_id", "setting")
        .join(panels_df, "setting")
        .drop("setting")
    )


def _with_subtotals(cells_df: DataFrame, *group_cols: str) -> DataFrame:
    grouping_sets = [
        [*group_cols, *facets]
        for size in range(len(_FACETS) + 1)
        for facets in combinations(_FACETS, size)
    ]
    flags = [
        (grouping(facet) == 1).alias(flag)
        for flag, facet in zip(_SUBTOTAL_FLAGS, _FACETS, strict=True)
    ]
    subtotals_df = cells_df.groupingSets(grouping_sets, *group_cols, *_FACETS).agg(
        *flags, *sum_count_columns()
    )
    return subtotals_df.select(*_SUBTOTAL_FLAGS, *_FACETS, *group_cols, *COUNT_COLUMNS)


def _deduplicate_selections(
    selections_df: DataFrame, cube_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the selections with a ``setting`` hash of their normalized lists, and the distinct resolved settings."""
    normalized = {
        name: sort_array(array_distinct(array_compact(coalesce(name, array()))))
        for name in _SELECTION_COLUMNS
    }
    requests_df = selections_df.withColumns(normalized).withColumn(
        "setting", sha2(to_json(struct(*_SELECTION_COLUMNS)), 256)
    )
    return requests_df, checkpoint(
        _resolve_filters(
            requests_df.select("setting", *_SELECTION_COLUMNS).distinct(), cube_df
        )
    )


def _resolve_filters(settings_df: DataFrame, cube_df: DataFrame) -> DataFrame:
    """Flag unfiltered facets, and replace unfiltered year and state lists with the sentinel subtotal keys.

    Categories are bounded by the business rules and years by the calendar, so both are collected to the
    driver. State codes are free text, so they are compared with the available values using a join.
    """
    is_available_state = (
        col("all_categories") & col("all_years") & isnotnull("state_abbrev")
    )
    [(categories, years, state_count)] = cube_df.select(
        collect_set("product_category"),
        collect_set("year"),
        count_if(is_available_state),
    ).collect()
    all_categories = lit(sorted(categories))
    all_years = lit(sorted(years))
    state_matches_df = (
        settings_df.filter(F.size("states") == state_count)
        .select("setting", explode("states").alias("state_abbrev"))
        .join(cube_df.filter(is_available_state), "state_abbrev", "left_semi")
        .groupBy("setting")
        .agg(count("*").alias("offered_states"))
    )
    flags = {
        "all_categories": (F.size("categories") == 0)
        | (col("categories") == all_categories),
        "all_years": (F.size("years") == 0) | (col("years") == all_years),
        "all_states": (F.size("states") == 0)
        | col("offered_states").eqNullSafe(state_count),
    }
    join_keys = {
        "years": when(col("all_years"), lit([_ANY_YEAR])).otherwise(
            array_intersect("years", all_years)
        ),
        "states": when(col("all_states"), lit([_ANY_STATE])).otherwise(col("states")),
    }
    return (
        settings_df.join(state_matches_df, "setting", "left")
        .withColumns(flags)
        .withColumns(join_keys)
        .drop("offered_states")
    )


def _join_matching_cells(settings_df: DataFrame, cube_df: DataFrame) -> DataFrame:
    """Join each setting to the category-level cube cells that match its filters.

    An equi-join on year and state avoids comparing every setting with every cell.
    """
    exploded_df = settings_df.withColumn("year", explode("years")).withColumn(
        "state_abbrev", explode("states")
    )
    join_keys = {
        "year": when(col("all_years"), _ANY_YEAR).otherwise(col("year")),
        "state_abbrev": when(col("all_states"), _ANY_STATE).otherwise(
            col("state_abbrev")
        ),
    }
    cells_df = (
        cube_df.filter(~col("all_categories"))
        .drop("all_categories")
        .withColumns(join_keys)
    )
    joined_df = exploded_df.join(
        cells_df, ["all_years", "year", "all_states", "state_abbrev"]
    )
    return joined_df.filter(
        col("all_categories") | array_contains("categories", col("product_category"))
    )


def _aggregate_kpis(settings_df: DataFrame, cube_df: DataFrame) -> DataFrame:
    """Aggregate the KPIs for each setting that matches at least one complaint."""
    total = F.sum("complaint_count")
    return (
        _join_matching_cells(settings_df, cube_df)
        .groupBy("setting", "product_category")
        .agg(*sum_count_columns())
        .groupBy("setting")
        .agg(
            total.alias("total_complaints"),
            percent(F.sum("disputed_count"), total).alias("pct_disputed"),
            percent(F.sum("timely_count"), total).alias("pct_timely"),
            top_category_agg().alias("top_category"),
        )
    )
