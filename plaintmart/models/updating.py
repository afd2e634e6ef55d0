"""Incremental updates of the live mart for reloaded days, preserving surrogate keys and unaffected history."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, struct, to_csv

from plaintmart.functions.calendar import FIRST_DAY, DayRange, calendar_until
from plaintmart.loading.raw_table import RawTable
from plaintmart.models.dimensions import (
    DIMENSION_KEYS,
    MEMBER_DIMENSIONS,
    Dimension,
    build_date_dimension,
    with_natural_keys,
)
from plaintmart.models.mart import Mart, resolve_keys
from plaintmart.models.publishing import UNDATED_PERIOD, LiveBuild
from plaintmart.models.staging import stage
from plaintmart.operators.frames import union_all
from plaintmart.operators.lookups import ROW_OVERHEAD_BYTES, Lookup
from plaintmart.operators.numbering import assign_surrogate_keys
from plaintmart.session import run_concurrently


class _DimensionStats(NamedTuple):
    members: int
    highest_key: int
    size_bytes: int


def update_mart(raw: RawTable, days: Collection[date], as_of: date) -> Mart:
    """Refresh ``days`` in the live mart from ``raw``, and extend its calendar through ``as_of``.

    Existing dimension members keep their keys, even if no longer referenced. New members get keys above the current
    maximum, in natural key order, and are written before the facts. Only fact partitions containing ``days`` are read
    and rewritten, plus the undated rows if the calendar was extended. The next call resumes an interrupted update.
    """
    build = LiveBuild(raw.warehouse)
    published = build.open()
    current_stats = _collect_dimension_stats(published)
    update_state = build.begin_update(
        lambda: {"extents": current_stats, "days": sorted(map(str, days))}
    )
    initial_stats = {
        name: _DimensionStats(*values)
        for name, values in update_state["extents"].items()
    }
    days = {*days, *map(date.fromisoformat, update_state["days"])}

    first_new_day = FIRST_DAY + timedelta(initial_stats["dim_date"].members)
    calendar = calendar_until(max(as_of, first_new_day - timedelta(1)))
    new_days = DayRange(first_new_day, calendar.last)
    refresh_days = {day for day in days if day in calendar} | {
        first_new_day + timedelta(n) for n in range(new_days.length)
    }
    # Facts outside the calendar have no date key to filter on, so they must all be refreshed together.
    refresh_undated = new_days.length > 0 or not refresh_days.issuperset(days)
    staged = stage(
        raw.on_days(refresh_days).union(raw.outside(calendar))
        if refresh_undated
        else raw.on_days(refresh_days)
    )

    def append_missing_rows(name: str, new_members: Lookup) -> tuple[str, int]:
        build.add_members(
            name,
            new_members.rows.join(
                published.dimensions[name].rows, DIMENSION_KEYS[name], "left_anti"
            ),
        )
        return name, current_stats[name].size_bytes + new_members.size_bytes

    def update_dimension(dimension: Dimension) -> tuple[str, int]:
        name = dimension.name
        # Gaps in the keys indicate an interrupted append, so redo key assignment from the pre-update state.
        baseline = (
            current_stats[name]
            if current_stats[name].members == current_stats[name].highest_key
            else initial_stats[name]
        )
        return append_missing_rows(
            name,
            _assign_new_member_keys(
                staged, dimension, published.dimensions[name].rows, baseline.highest_key
            ),
        )

    dimension_updates = [
        partial(update_dimension, dimension) for dimension in MEMBER_DIMENSIONS
    ]
    dimension_updates.append(
        partial(
            append_missing_rows,
            "dim_date",
            build_date_dimension(staged.sparkSession, new_days),
        )
    )
    build.note_sizes(dict(run_concurrently(staged.sparkSession, *dimension_updates)))

    new_facts = resolve_keys(staged, build.open().dimensions, calendar)
    date_keys = {int(f"{day:%Y%m%d}") for day in refresh_days}
    build.replace_facts(
        date_keys | {UNDATED_PERIOD} if refresh_undated else date_keys, new_facts
    )
    build.end_update()
    return build.open()


def _collect_dimension_stats(mart: Mart) -> dict[str, _DimensionStats]:
    row_size = octet_length(to_csv(struct("*"))) + ROW_OVERHEAD_BYTES
    members = union_all(
        lookup.rows.select(lit(name), DIMENSION_KEYS[name], row_size).toDF(
            "name", "key", "size"
        )
        for name, lookup in mart.dimensions.items()
    )
    stats = (
        members.groupBy("name").agg(count("*"), F.max("key"), F.sum("size")).collect()
    )
    return dict.fromkeys(mart.dimensions, _DimensionStats(0, 0, 0)) | {
        name: _DimensionStats(*values) for name, *values in stats
    }


def _assign_new_member_keys(
    staged: DataFrame, dimension: Dimension, stored_members: DataFrame, highest_key: int
) -> Lookup:
    """Assign surrogate keys above ``highest_key`` to the members of ``staged`` that had none before the update."""
    natural_key = list(dimension.natural_key)
    existing_members = stored_members.filter(col(dimension.key) <= highest_key)
    new_members = (
        with_natural_keys(staged)
        .select(*natural_key)
        .distinct()
        .join(existing_members, natural_key, "left_anti")
    )
    [lookup] = assign_surrogate_keys(new_members, {dimension.key: natural_key}).values()
    rows = lookup.rows.withColumn(dimension.key, col(dimension.key) + highest_key)
    return Lookup(dimension.describe(rows), lookup.size_bytes)
