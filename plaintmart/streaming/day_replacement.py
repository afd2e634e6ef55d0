"""Stream exports into the raw table, replacing each day with its latest valid export.

A late-arriving file can invalidate an export. The day must then fall back to an earlier export,
or to the rows it had before the stream started. To support this, the job stores a ledger of
validation results, the files of every export, and a snapshot of each day's original rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    bool_and,
    col,
    collect_set,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from plaintmart.loading.quarantine import validate_and_quarantine_files
from plaintmart.loading.raw_table import RawTable, is_received_on
from plaintmart.session import run_concurrently
from plaintmart.sources.exports import EXPORT_KEY, MISDATED, judge_exports, source_rows
from plaintmart.sources.inputs import RAW_COLUMNS, SCHEMAS
from plaintmart.storage.table import Table, TableSpec
from plaintmart.streaming.runner import batch_table_spec, with_batch_id, start_stream

LEDGER = TableSpec(
    "stream",
    "export_ledger",
    {
        "request_day": "date",
        "run_at": "timestamp_ntz",
        "sound": "boolean",
        "batch_id": "bigint",
    },
)
EXPORT_FILES = batch_table_spec("stream", "export_files", SCHEMAS["api_exports"])
ORIGINAL_ROWS = batch_table_spec("stream", "original_rows", SCHEMAS["raw_complaints"])

_ORIGINALS_BATCH_KEY = "day_replacement/originals_saved_by"


def start_day_replacement_stream(
    raw_table: RawTable, exports_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep ``raw_table`` in sync with a stream of export files. Days are replaced regardless of age."""
    return start_stream(
        raw_table.warehouse,
        "day_replacement",
        exports_df,
        DayReplacementWriter(raw_table).apply,
        trigger_interval,
    )


class DayReplacementWriter:
    """Idempotently writes each micro-batch of export files to the raw table."""

    def __init__(self, raw_table: RawTable):
        self._raw = raw_table
        self._warehouse = raw_table.warehouse
        self._ledger = Table(raw_table.warehouse, LEDGER)
        self._files = Table(raw_table.warehouse, EXPORT_FILES)
        self._originals = Table(raw_table.warehouse, ORIGINAL_ROWS)

    def apply(self, exports_df: DataFrame, batch_id: int) -> None:
        """Record the batch's files, then rewrite the days whose latest valid export changed or gained files."""
        run_concurrently(
            self._warehouse.spark,
            lambda: self._files.overwrite(with_batch_id(exports_df, batch_id)),
            lambda: self._record_verdicts(exports_df, batch_id),
        )
        days = self._standings(batch_id)
        self._save_originals(
            [day for day in days if day.first_batch == batch_id], batch_id
        )
        days = [day for day in days if day.winner != day.earlier_winner]
        fetched_df = self._fetched_rows([day for day in days if day.winner])
        restored_df = self._original_rows([day for day in days if not day.winner])
        self._raw.replace_days(
            [day.request_day for day in days], fetched_df.unionByName(restored_df)
        )

    def _record_verdicts(self, exports_df: DataFrame, batch_id: int) -> None:
        # A replayed batch appends duplicate rows, which don't affect which export is selected.
        self._ledger.append(
            with_batch_id(
                judge_exports(
                    validate_and_quarantine_files(self._warehouse, exports_df, MISDATED)
                ),
                batch_id,
            )
        )

    def _standings(self, batch_id: int) -> list[Row]:
        """For each day in the batch, return its first batch and its latest valid export before and after this batch."""

        def latest_valid_export(validity_column: str, batches: Column) -> Column:
            return max_by(
                struct("run_at", batches.alias("batches")),
                when(col(validity_column), col("run_at")),
            )

        return (
            self._ledger.read()
            .groupBy(*EXPORT_KEY)
            .agg(
                bool_and("sound").alias("sound"),
                bool_and(when(col("batch_id") < batch_id, col("sound"))).alias(
                    "was_sound"
                ),
                collect_set("batch_id").alias("batches"),
            )
            .groupBy("request_day")
            .agg(
                F.min(array_min("batches")).alias("first_batch"),
                F.max(array_max("batches")).alias("last_batch"),
                latest_valid_export("sound", col("batches")).alias("winner"),
                latest_valid_export(
                    "was_sound", array_remove("batches", batch_id)
                ).alias("earlier_winner"),
            )
            .filter(col("last_batch") == batch_id)
            .collect()
        )

    def _save_originals(self, new_days: list[Row], batch_id: int) -> None:
        # A replayed batch must not retake the snapshot: the days may already contain fetched rows.
        metadata = self._warehouse.folder
        if new_days and metadata.read_note(_ORIGINALS_BATCH_KEY) != batch_id:
            self._originals.overwrite(
                with_batch_id(
                    self._raw.on_days([day.request_day for day in new_days]), batch_id
                )
            )
            metadata.write_note(_ORIGINALS_BATCH_KEY, batch_id)

    def _fetched_rows(self, days: list[Row]) -> DataFrame:
        files_df = self._files.read(
            {batch for day in days for batch in day.winner.batches}
        )
        return source_rows(
            files_df, {day.request_day: day.winner.run_at for day in days}
        ).selectExpr(*RAW_COLUMNS)

    def _original_rows(self, days: list[Row]) -> DataFrame:
        snapshot_df = self._originals.read({day.first_batch for day in days})
        return snapshot_df.filter(
            is_received_on([day.request_day for day in days])
        ).drop("batch_id")
