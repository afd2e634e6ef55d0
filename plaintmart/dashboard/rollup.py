"""Incrementally maintained rollup of the dashboard counts.

The mart needs a full rebuild because its surrogate keys are reassigned. The rollup has no such keys: it
aggregates each raw table partition by the labels the panels show. After a daily load only the
latest partitions are recomputed, regardless of how much history there is.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plaintmart.dashboard.panels import build_all_panels
from plaintmart.dashboard.selection import Selection, filter_star
from plaintmart.functions.calendar import calendar_until
from plaintmart.loading.raw_table import PARTITION_COLUMN, UNDATED_PARTITION, RawTable
from plaintmart.models.mart import derive_star_from_staging
from plaintmart.models.staging import stage
from plaintmart.operators.frames import count_by
from plaintmart.storage.table import Table, TableSpec, read_without_recovery
from plaintmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_DIMENSION_COLUMNS = {
    PARTITION_COLUMN: "string",
    "year": "int",
    "month": "int",
    "is_covid_period": "boolean",
    "is_rate_hike_period": "boolean",
    "product": "string",
    "product_category": "string",
    "state_abbrev": "string",
    "company_response": "string",
    "timely_response": "boolean",
    "consumer_disputed": "boolean",
}
ROLLUP = TableSpec(
    "summary", "dashboard_rollup", {**_DIMENSION_COLUMNS, "complaints": "bigint"}
)

_ROLLUP_STATE_KEY = "dashboard_rollup/counted"


def update_rollup(raw_table: RawTable, as_of: date) -> set[str]:
    """Re-aggregate the partitions of ``raw_table`` that changed since the last update, and return their names.

    Changes are detected from file fingerprints, regardless of which job made them. A partition at or
    beyond the end of the calendar also becomes stale when the calendar is extended.
    """
    rollup_table = Table(raw_table.warehouse, ROLLUP)
    state_store = raw_table.warehouse.folder
    calendar = calendar_until(as_of)
    last_period = raw_table.period_of(calendar.last)
    current = {
        period: [
            fingerprint,
            (
                calendar.last.isoformat()
                if period != UNDATED_PARTITION and period >= last_period
                else None
            ),
        ]
        for period, fingerprint in raw_table.fingerprints().items()
    }
    previous = state_store.read_note(_ROLLUP_STATE_KEY) or {}
    stale = {
        period
        for period in current.keys() | previous.keys()
        if current.get(period) != previous.get(period)
    }
    if stale:
        unchanged_df = rollup_table.read().filter(
            col(PARTITION_COLUMN).isin(sorted(current.keys() - stale))
        )
        star_df = derive_star_from_staging(
            stage(raw_table.of_periods(stale), carry=[PARTITION_COLUMN]),
            calendar,
            carry=[PARTITION_COLUMN],
        )
        rollup_table.replace(
            unchanged_df.unionByName(
                count_by(star_df, *_DIMENSION_COLUMNS, name="complaints")
            )
        )
        state_store.write_note(_ROLLUP_STATE_KEY, current)
    logger.info(
        "Counted %d partitions again; the raw table has %d.", len(stale), len(current)
    )
    return stale


def query_rollup_panels(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return all seven panels in ``build_all_panels`` format, as of the last rollup update."""
    if selection.days:
        raise ValueError(
            "The rollup knows months but not days. Filter a date range on the mart."
        )
    return build_all_panels(
        filter_star(read_without_recovery(warehouse, ROLLUP), selection),
        weight="complaints",
    )
