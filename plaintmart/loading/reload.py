"""Scheduled incremental load: reload a lookback window to pick up late-arriving and corrected complaints."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from plaintmart.functions.calendar import FIRST_DAY, DayRange
from plaintmart.loading.quarantine import quarantine
from plaintmart.loading.raw_table import RawTable, latest_day, is_received_on
from plaintmart.session import checkpoint, run_concurrently
from plaintmart.sources.exports import (
    MISDATED,
    validate_files,
    get_latest_valid_runs,
    source_rows,
)
from plaintmart.sources.inputs import RAW_COLUMNS
from plaintmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOOKBACK = timedelta(days=7)


@dataclass(frozen=True)
class LoadResult:
    """A load's window and the days in it that had a valid export."""

    window: DayRange
    days_replaced: tuple[date, ...]


def compute_load_window(watermark: date | None, as_of: date) -> DayRange:
    """Return the window from a week before ``watermark``, the latest stored day, through ``as_of``.

    For an empty table, the window starts at ``FIRST_DAY``.
    """
    if watermark is None:
        return DayRange(FIRST_DAY, as_of)
    return DayRange(max(watermark, date.min + LOOKBACK) - LOOKBACK, as_of)


def get_or_create_raw_table(
    warehouse: Warehouse, seed_df: DataFrame, grain: str = "month"
) -> RawTable:
    """Return the warehouse's raw table, seeding it from ``seed_df`` if it is new.

    History is partitioned by ``grain``. Partitions are daily from the start of the next load window,
    so loads rewrite only the days they replace.
    """
    return RawTable(
        warehouse,
        grain,
        lambda: compute_load_window(latest_day(seed_df), date.max).first,
    ).seed(seed_df)


def load_complaints(raw_table: RawTable, exports: DataFrame, as_of: date) -> LoadResult:
    """Reload the lookback window of ``raw_table`` from ``exports``. An empty table gets a full load.

    The window is persisted the first time an as-of date is loaded, so a restart uses the same window
    even though the load moves the watermark.
    """
    window_start = raw_table.warehouse.folder.remember(
        f"load_windows/{as_of}",
        lambda: compute_load_window(raw_table.latest_day(), as_of).first.isoformat(),
    )
    return reload_days(
        raw_table, exports, DayRange(date.fromisoformat(window_start), as_of)
    )


def reload_days(
    raw_table: RawTable, exports: DataFrame, window: DayRange
) -> LoadResult:
    """Overwrite each day in ``window`` that has a valid export with its source rows. Other days are unchanged.

    Exports are validated before any stored row is deleted. Invalid files and misdated hits are quarantined.
    """
    exports = exports.filter(window.covers("request_day"))
    files = checkpoint(validate_files(exports, MISDATED))
    runs = get_latest_valid_runs(files)
    run_concurrently(
        raw_table.warehouse.spark,
        lambda: quarantine(raw_table.warehouse, files, MISDATED),
        lambda: raw_table.replace_days(runs.keys(), source_rows(exports, runs)),
    )
    logger.info(
        "Replaced %d of the %d days from %s through %s.",
        len(runs),
        window.length,
        window.first,
        window.last,
    )
    return LoadResult(window, tuple(sorted(runs)))


def preview_load(raw_df: DataFrame, exports: DataFrame, as_of: date) -> DataFrame:
    """Return the rows ``load_complaints`` would leave in a table containing ``raw_df``, without writing anything."""
    exports = exports.filter(
        compute_load_window(latest_day(raw_df), as_of).covers("request_day")
    )
    runs = get_latest_valid_runs(validate_files(exports))
    return raw_df.filter(~is_received_on(runs.keys())).unionByName(
        source_rows(exports, runs).selectExpr(*RAW_COLUMNS)
    )
