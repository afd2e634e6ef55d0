"""Replay fetch runs that were never loaded."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plaintmart.functions.calendar import time_literal
from plaintmart.loading.quarantine import validate_and_quarantine_files
from plaintmart.loading.raw_table import RawTable, received_day
from plaintmart.loading.reload import compute_load_window
from plaintmart.operators.frames import create_dataframe
from plaintmart.session import run_concurrently
from plaintmart.sources.exports import MISDATED, judge_exports, source_rows
from plaintmart.storage.table import Table, TableSpec

logger = logging.getLogger(__name__)

RUN_LOG = TableSpec(
    "audit",
    "load_runs",
    {
        "run_at": "timestamp_ntz",
        "window_start": "date",
        "window_end": "date",
        "days_replaced": "int",
        "rows_deleted": "bigint",
        "rows_inserted": "bigint",
        "rows_after": "bigint",
    },
)
_PENDING_COMMIT_PATH = "replay/unfinished"


@dataclass(frozen=True)
class _Commit:
    """Log rows for a batch of runs, and the final run for each replaced day. Dates and timestamps are ISO strings."""

    log_rows: list[list[str | int]] = field(default_factory=list)
    run_by_day: dict[str, str] = field(default_factory=dict)


def replay_runs(
    raw_table: RawTable, exports: DataFrame, runs_per_commit: int = 31
) -> DataFrame:
    """Load the runs in ``exports`` that are missing from the run log, oldest first, and return the log.

    Each run uses only its own exports and derives its window from the table state after the previous
    run. Runs overlap, so writing after each one would repeatedly rewrite the same partitions. Instead,
    batches of ``runs_per_commit`` runs are planned from daily row counts, and only their net effect is
    written. The plan is persisted before it is applied, so a restart applies the same plan.
    """
    metadata_store = raw_table.warehouse.folder
    run_log = Table(raw_table.warehouse, RUN_LOG)
    if pending_commit := metadata_store.read_note(_PENDING_COMMIT_PATH):
        _apply_commit(_Commit(**pending_commit), raw_table, exports, run_log)

    unlogged_df = (
        exports.select("run_at").distinct().join(run_log.read(), "run_at", "left_anti")
    )
    pending_runs = sorted(row.run_at for row in unlogged_df.collect())
    for offset in range(0, len(pending_runs), runs_per_commit):
        commit = _plan_commit(
            raw_table, exports, pending_runs[offset : offset + runs_per_commit]
        )
        metadata_store.write_note(_PENDING_COMMIT_PATH, asdict(commit))
        _apply_commit(commit, raw_table, exports, run_log)
    return run_log.read()


def _plan_commit(
    raw_table: RawTable, exports: DataFrame, runs: Sequence[datetime]
) -> _Commit:
    """Compute each run's window and row changes. Only counts per day and per (run, day) are collected."""
    exports = exports.filter(col("run_at").isin(*map(time_literal, runs)))
    daily_count_rows, valid_exports = run_concurrently(
        raw_table.warehouse.spark,
        raw_table.read().groupBy(received_day()).count().collect,
        lambda: judge_exports(
            validate_and_quarantine_files(raw_table.warehouse, exports, MISDATED)
        )
        .filter("sound")
        .collect(),
    )
    table_counts: dict[date | None, int] = dict(daily_count_rows)
    source_counts_by_run: dict[datetime, dict[date, int]] = defaultdict(dict)
    for export in valid_exports:
        source_counts_by_run[export.run_at][export.request_day] = export.usable_hits

    commit = _Commit()
    for run_at in runs:
        watermark = max(
            (day for day, row_count in table_counts.items() if day and row_count),
            default=None,
        )
        window = compute_load_window(watermark, run_at.date())
        incoming_counts = {
            day: row_count
            for day, row_count in source_counts_by_run[run_at].items()
            if day in window
        }
        rows_deleted = sum(table_counts.get(day, 0) for day in incoming_counts)
        table_counts.update(incoming_counts)
        iso_times = [value.isoformat() for value in (run_at, window.first, window.last)]
        commit.log_rows.append(
            [
                *iso_times,
                len(incoming_counts),
                rows_deleted,
                sum(incoming_counts.values()),
                sum(table_counts.values()),
            ]
        )
        commit.run_by_day.update(
            {day.isoformat(): run_at.isoformat() for day in incoming_counts}
        )
    return commit


def _apply_commit(
    commit: _Commit, raw_table: RawTable, exports: DataFrame, run_log: Table
) -> None:
    runs = {
        date.fromisoformat(day): datetime.fromisoformat(run_at)
        for day, run_at in commit.run_by_day.items()
    }
    raw_table.replace_days(runs.keys(), source_rows(exports, runs))
    run_log.append_new(
        create_dataframe(run_log.spark, RUN_LOG.columns, commit.log_rows), ["run_at"]
    )
    raw_table.warehouse.folder.write_note(_PENDING_COMMIT_PATH, None)
    logger.info(
        "Replayed %d runs, which replaced %d days.", len(commit.log_rows), len(runs)
    )
