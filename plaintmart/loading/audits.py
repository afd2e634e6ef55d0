"""Read-only load audits: preview the next load and find data that earlier loads missed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from plaintmart.functions.calendar import FIRST_DAY, DayRange
from plaintmart.functions.parsing import parse_id
from plaintmart.loading.raw_table import latest_day, received_day, is_received_on
from plaintmart.loading.reload import compute_load_window
from plaintmart.models.dimensions import build_date_spine
from plaintmart.models.staging import has_usable_id
from plaintmart.operators.frames import count_by, fill_grid, create_dataframe
from plaintmart.operators.ranking import latest_per_key
from plaintmart.session import checkpoint, run_concurrently
from plaintmart.sources.exports import (
    MISDATED,
    judge_exports,
    validate_files,
    get_latest_valid_runs,
    read_hits,
    source_rows,
)
from plaintmart.sources.inputs import RAW_COLUMNS


def _count_stored_rows_by_day(raw: DataFrame) -> tuple[DataFrame, date | None]:
    """Return the ``stored_rows`` count per ``day`` and the latest day, using a single scan."""
    daily_counts = checkpoint(
        count_by(raw, received_day().alias("day"), name="stored_rows")
    )
    return daily_counts, daily_counts.select(F.max("day")).collect()[0][0]


def _summarise_exports_by_day(exports: DataFrame) -> DataFrame:
    """Return the latest valid export's run timestamp and row count, and the number of invalid exports, per ``day``."""
    valid_run_at = when(col("sound"), col("run_at"))
    return (
        judge_exports(validate_files(exports, MISDATED))
        .groupBy(col("request_day").alias("day"))
        .agg(
            F.max(valid_run_at).alias("run_at"),
            max_by("usable_hits", valid_run_at).alias("source_rows"),
            count_if(~col("sound")).alias("unsound_exports"),
        )
    )


def plan_load(raw: DataFrame, exports: DataFrame, as_of: date) -> DataFrame:
    """Return one row per day in the next load window, with its ``action``: 'keep', 'clear' or 'replace'."""
    stored_counts, latest_stored_day = _count_stored_rows_by_day(raw)
    load_window = compute_load_window(latest_stored_day, as_of)
    action = (
        when(isnull("run_at"), "keep")
        .when(col("source_rows") == 0, "clear")
        .otherwise("replace")
    )
    return (
        build_date_spine(raw.sparkSession, load_window, "day")
        .join(stored_counts, "day", "left")
        .join(
            _summarise_exports_by_day(
                exports.filter(load_window.covers("request_day"))
            ),
            "day",
            "left",
        )
        .fillna(0, ["stored_rows", "unsound_exports"])
        .withColumnRenamed("day", "load_day")
        .withColumn("action", action)
    )


def find_gaps(raw: DataFrame, exports: DataFrame, as_of: date) -> DataFrame:
    """Return one row per range of days with no stored rows, with the number of days the exports can backfill."""
    stored_counts, latest_stored_day = _count_stored_rows_by_day(raw)
    expected_days = build_date_spine(
        raw.sparkSession,
        DayRange(FIRST_DAY, min(latest_stored_day or date.min, as_of)),
        "day",
    )
    missing_days = expected_days.join(stored_counts, "day", "left_anti")
    # Missing days are bounded by the calendar, so they are safe to broadcast. Other days' exports are never parsed.
    backfill_summary = _summarise_exports_by_day(
        exports.join(
            broadcast(missing_days.toDF("request_day")), "request_day", "left_semi"
        )
    )
    return (
        _find_consecutive_day_ranges(missing_days)
        .toDF("gap_start", "gap_end")
        .withColumn("day", explode(sequence("gap_start", "gap_end")))
        .join(backfill_summary, "day", "left")
        .groupBy("gap_start", "gap_end")
        .agg(
            count("*").cast("int").alias("gap_days"),
            count_if(col("source_rows") > 0).cast("int").alias("refillable_days"),
        )
    )


def _find_consecutive_day_ranges(days: DataFrame) -> DataFrame:
    """Return the first and last ``day`` of each consecutive range. The collected list is bounded by the calendar."""
    collected_days = days.select(sort_array(collect_list("day")).alias("days"))
    range_starts = array_except("days", transform("days", lambda day: day + 1))
    range_ends = array_except("days", transform("days", lambda day: day - 1))
    return collected_days.select(inline(arrays_zip(range_starts, range_ends)))


def reconcile(raw: DataFrame, exports: DataFrame, as_of: date) -> DataFrame:
    """Count the ids that are missing, withdrawn, changed or unchanged in ``raw``, for each day with a valid export.

    Complaint versions are compared by a 64-bit hash to avoid shuffling narratives.
    """
    spark = raw.sparkSession
    latest_stored_day, runs_by_day = run_concurrently(
        spark,
        lambda: latest_day(raw),
        lambda: get_latest_valid_runs(validate_files(exports)),
    )
    combined_rows = (
        raw.filter(is_received_on(runs_by_day.keys()))
        .withColumn("at_source", lit(False))
        .unionByName(
            source_rows(exports, runs_by_day).selectExpr(
                *RAW_COLUMNS, "true AS at_source"
            )
        )
    )
    in_source = col("fetched")
    in_raw = col("stored")
    hashes_match = col("agrees")
    counts = (
        combined_rows.filter(has_usable_id())
        .fillna("")
        .withColumn("content", xxhash64(*RAW_COLUMNS[2:]))
        .groupBy(received_day().alias("request_day"), parse_id("complaint_id"))
        .agg(
            bool_or("at_source").alias("fetched"),
            bool_or(~col("at_source")).alias("stored"),
            (F.min("content") == F.max("content")).alias("agrees"),
        )
        .groupBy("request_day")
        .agg(
            count_if(~in_raw).alias("missing"),
            count_if(~in_source).alias("withdrawn"),
            count_if(in_raw & in_source & ~hashes_match).alias("changed"),
            count_if(in_raw & in_source & hashes_match).alias("unchanged"),
        )
    )
    days = create_dataframe(
        spark, {"request_day": "date"}, ([day] for day in runs_by_day)
    )
    in_window = compute_load_window(latest_stored_day, as_of).covers("request_day")
    return fill_grid(counts, days, ["request_day"]).withColumn("in_window", in_window)


def build_response_history(exports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per complaint and span of runs with the same company response.

    Hits are deduplicated within each run first, so the windows see at most one row per id and run.
    """
    hits = (
        read_hits(exports, ["complaint_id", "company_response_to_consumer"])
        .filter(has_usable_id())
        .withColumn("complaint_id", parse_id("complaint_id"))
        .withColumnRenamed("company_response_to_consumer", "company_response")
    )
    complaint_window = Window.partitionBy("complaint_id")
    run_order_window = complaint_window.orderBy("run_at")
    return (
        latest_per_key(
            hits, ["complaint_id", "run_at"], version=["file_id", "hit_index"]
        )
        .withColumn(
            "starts_spell",
            ~col("company_response").eqNullSafe(
                lag("company_response").over(run_order_window)
            ),
        )
        .withColumn(
            "version", count_if("starts_spell").over(run_order_window).cast("int")
        )
        .groupBy("complaint_id", "version", "company_response")
        .agg(F.min("run_at").alias("valid_from"), count("*").alias("observations"))
        .withColumn(
            "valid_to", lead("valid_from").over(complaint_window.orderBy("version"))
        )
        .select(
            "complaint_id",
            "version",
            "company_response",
            "valid_from",
            "valid_to",
            "observations",
        )
    )
