"""Named ingestion queries over a data directory.

Queries that write data use the warehouse at ``location``, or a new warehouse if it is omitted. A warehouse
without a raw table is seeded from the one in the data directory: recent days get daily partitions, and
history is partitioned by ``grain``, 'month' or 'day'. See ``plaintmart.sources.exports`` for the
definitions of *file*, *export*, *valid export* (the ``sound`` column) and *source rows*.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from plaintmart.defaults import AS_OF
from plaintmart.functions.calendar import DayRange
from plaintmart.loading import audits
from plaintmart.loading.landing import LandingZone
from plaintmart.loading.quarantine import validate_and_quarantine_files
from plaintmart.loading.raw_table import RawTable, received_period
from plaintmart.loading.reload import (
    load_complaints,
    compute_load_window,
    reload_days,
    get_or_create_raw_table,
)
from plaintmart.loading.replay import replay_runs
from plaintmart.loading.upsert import CurrentComplaints
from plaintmart.operators.frames import count_by, repartition_small_scan
from plaintmart.session import checkpoint
from plaintmart.sources.exports import (
    EXPORT_KEY,
    judge_exports,
    get_latest_valid_runs,
    read_hits,
    source_rows,
)
from plaintmart.sources.inputs import RAW_COLUMNS, read_input
from plaintmart.storage.warehouse import Warehouse

SCANNED_DAYS = DayRange(date(2026, 7, 10), date(2026, 8, 20))
BACKFILLED_DAYS = DayRange(date(2025, 8, 1), date(2026, 7, 28))
DELETED_DAYS = DayRange(date(2023, 1, 15), date(2023, 4, 10))


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_exports")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_complaints")


def _open_raw_table(
    spark: SparkSession, data_dir: str, location: str | None, grain: str = "month"
) -> RawTable:
    return get_or_create_raw_table(
        Warehouse(spark, location), _raw(spark, data_dir), grain
    )


def validate_exports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate every export file and quarantine invalid ones so they are not mistaken for empty days.

    Returns one row per file: its ``status``, its ``hit_count`` (null if invalid) and whether its export is valid.
    """
    files = validate_and_quarantine_files(
        Warehouse(spark, location), _read_exports(spark, data_dir)
    )
    return files.join(judge_exports(files), EXPORT_KEY).select(
        "file_id",
        "run_at",
        "request_day",
        "status",
        "hit_count",
        col("sound").alias("export_sound"),
    )


def map_api_fields(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Map each hit in the valid export files to the 18 raw string columns, and quarantine invalid files.

    Returns one row per ``file_id`` and ``hit_index``. Missing and falsy fields become '', so no string is null.
    """
    exports = _read_exports(spark, data_dir)
    validate_and_quarantine_files(Warehouse(spark, location), exports)
    return read_hits(exports).drop(*EXPORT_KEY)


def scan_date_window(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = SCANNED_DAYS,
    location: str | None = None,
) -> DataFrame:
    """Write the exports to the landing zone by request day, then read the complaints in a date range.

    Returns the source rows for ``days``, each with its request day and run. Only the matching partitions
    are scanned, and invalid files in them are quarantined.
    """
    warehouse = Warehouse(spark, location)
    landing = LandingZone(warehouse)
    landing.land(_read_exports(spark, data_dir))
    exports = landing.read().filter(days.covers("request_day"))
    runs = get_latest_valid_runs(validate_and_quarantine_files(warehouse, exports))
    return source_rows(repartition_small_scan(exports), runs).selectExpr(
        *EXPORT_KEY, *RAW_COLUMNS
    )


def first_load(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    location: str | None = None,
    grain: str = "month",
) -> DataFrame:
    """Create the raw table and load the full history from the exports.

    Returns the table: the source rows for every day from the start of the calendar through ``as_of``.
    """
    raw_table = RawTable(
        Warehouse(spark, location),
        grain,
        lambda: compute_load_window(as_of, as_of).first,
    )
    load_complaints(raw_table, _read_exports(spark, data_dir), as_of)
    return raw_table.read()


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    location: str | None = None,
    grain: str = "month",
) -> DataFrame:
    """Reload the raw table's lookback window and return the full table.

    The window starts a week before the latest stored day. Each day in it with a valid export is
    overwritten, which picks up new, corrected and withdrawn complaints. Older changes are missed.
    """
    raw_table = _open_raw_table(spark, data_dir, location, grain)
    load_complaints(raw_table, _read_exports(spark, data_dir), as_of)
    return raw_table.read()


def backfill_window(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = BACKFILLED_DAYS,
    location: str | None = None,
    grain: str = "month",
) -> DataFrame:
    """Backfill a historical date range in the raw table and return the full table.

    This repairs the gaps and missed corrections reported by ``load_gaps`` and ``reconcile_source``.
    """
    raw_table = _open_raw_table(spark, data_dir, location, grain)
    reload_days(raw_table, _read_exports(spark, data_dir), days)
    return raw_table.read()


def delete_window(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = DELETED_DAYS,
    location: str | None = None,
) -> DataFrame:
    """Delete a date range from the raw table and return the remaining rows.

    Both bounds are inclusive, regardless of the time of day. Rows without a valid date are retained.
    """
    raw_table = _open_raw_table(spark, data_dir, location)
    raw_table.delete(days)
    return raw_table.read()


def append_raw(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the latest run's hits to the raw table and return monthly row counts before and after.

    Nothing is overwritten or deduplicated; ``distinct_ids`` below ``rows_after`` indicates duplicates.
    Rows without a valid date are counted under a null month.
    """
    warehouse = _open_raw_table(spark, data_dir, location).warehouse
    # Reopen the table as a later job would: it is only created if missing, so existing rows are preserved.
    raw_table = RawTable(warehouse)
    month = received_period("month")
    counts_before = checkpoint(
        count_by(raw_table.read(), month.alias("earlier_month"), name="rows_before")
    )

    exports = _read_exports(spark, data_dir)
    raw_table.append(
        read_hits(
            exports.filter(col("run_at") == exports.select(F.max("run_at")).scalar())
        )
    )

    return (
        raw_table.read()
        .groupBy(month.alias("received_month"))
        .agg(
            count("*").alias("rows_after"),
            count_distinct("complaint_id").alias("distinct_ids"),
        )
        .join(
            counts_before,
            col("received_month").eqNullSafe(col("earlier_month")),
            "left",
        )
        .fillna(0, "rows_before")
        .select("received_month", "rows_before", "rows_after", "distinct_ids")
    )


def replay_load_runs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Replay missed loads in run order and return the run log.

    The log has one row per run: its window, the number of days replaced, the rows deleted and inserted,
    and the table's resulting row count.
    """
    return replay_runs(
        _open_raw_table(spark, data_dir, location), _read_exports(spark, data_dir)
    )


def upsert_complaints(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the fetched records into the stored complaints, keeping one current row per id.

    The latest hit per id is used, and any hit takes precedence over a raw row. ``action`` records whether
    the id was 'inserted', 'updated' or 'kept'.
    """
    complaints = CurrentComplaints(Warehouse(spark, location)).seed(
        _raw(spark, data_dir)
    )
    complaints.merge(_read_exports(spark, data_dir))
    return complaints.read()


def load_plan(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Dry-run the next incremental load and return the planned action for each day.

    A day is kept if it has no valid export, cleared if that export is empty, and replaced otherwise.
    """
    return audits.plan_load(
        _raw(spark, data_dir), _read_exports(spark, data_dir), as_of
    )


def load_gaps(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find date ranges with no stored complaints and report whether the exports can backfill them.

    Returns one row per gap before the latest stored day. ``refillable_days`` counts its days with source rows.
    """
    return audits.find_gaps(
        _raw(spark, data_dir), _read_exports(spark, data_dir), as_of
    )


def reconcile_source(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile the raw table against the source by day to find changes the lookback window misses.

    Returns one row per day with a valid export, counting distinct ids: ``missing`` from the table,
    ``withdrawn`` at the source, ``changed`` or ``unchanged``. Null and '' compare as equal. The next load
    will not fix differences on days where ``in_window`` is false.
    """
    return audits.reconcile(
        _raw(spark, data_dir), _read_exports(spark, data_dir), as_of
    )


def response_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each complaint's company response from overlapping exports.

    Returns one row per complaint and response ``version``, valid from the first run that returned it
    until the run that returned a different one. The raw table keeps only the latest version.
    """
    return audits.build_response_history(_read_exports(spark, data_dir))
