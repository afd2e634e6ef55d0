"""Tests for raw table loads: overwritten data, preserved data and failure recovery."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from plaintmart.functions.calendar import DayRange
from plaintmart.loading import queries
from plaintmart.loading.landing import LandingZone
from plaintmart.loading.quarantine import BAD_FILES, REJECTED_HITS
from plaintmart.loading.raw_table import RawTable
from plaintmart.loading.reload import load_complaints, compute_load_window, preview_load
from plaintmart.loading.replay import RUN_LOG, replay_runs
from plaintmart.loading.upsert import CurrentComplaints
from plaintmart.sources.inputs import RAW_COLUMNS, read_input
from plaintmart.storage.table import Table
from plaintmart.verification import build_reference_sql
from tests.builders import (
    add_parquet_file,
    make_complaint,
    list_parquet_files,
    make_export_file,
    make_input_df,
    values,
)
from tests.comparison import assert_same_table, run_duckdb
from tests.faults import simulate_restart, stopping

AS_OF = date(2024, 2, 6)
RUN_AT = "2024-02-06T06:00"

STORED_COMPLAINTS = [
    make_complaint("old", "2023-06-01", product="stored"),
    make_complaint("before window", "2024-01-28", product="stored"),
    make_complaint("edited", "2024-01-29", product="stored"),
    make_complaint("withdrawn", "2024-02-01", product="stored"),
    make_complaint("bad export", "2024-02-02", product="stored"),
    make_complaint("no export", "2024-02-05", product="stored"),
    make_complaint("undated", "", product=None),
]
EXPORTS = [
    make_export_file(
        1,
        RUN_AT,
        "2024-01-28",
        [make_complaint("before window", "2024-01-28", product="fetched")],
    ),
    make_export_file(
        2,
        RUN_AT,
        "2024-01-29",
        [make_complaint("edited", "2024-01-29", product="fetched")],
    ),
    make_export_file(
        3,
        RUN_AT,
        "2024-01-31",
        [
            make_complaint("late", "2024-01-31"),
            make_complaint("misdated", "2024-01-30"),
        ],
    ),
    make_export_file(4, RUN_AT, "2024-02-01", []),
    make_export_file(
        5,
        RUN_AT,
        "2024-02-02",
        [make_complaint("bad export", "2024-02-02", product="fetched")],
    ),
    make_export_file(6, RUN_AT, "2024-02-02", "[{"),
    make_export_file(
        7, RUN_AT, "2024-02-06", [make_complaint("new", "2024-02-06T23:00:00-05:00")]
    ),
    make_export_file(
        8, RUN_AT, "2024-02-07", [make_complaint("after window", "2024-02-07")]
    ),
]
EXPECTED_LOADED_ROWS = [
    ("bad export", "stored"),
    ("before window", "stored"),
    ("edited", "fetched"),
    ("late", ""),
    ("new", ""),
    ("no export", "stored"),
    ("old", "stored"),
    ("undated", None),
]


@pytest.fixture
def stored(spark):
    return make_input_df(spark, "raw_complaints", STORED_COMPLAINTS)


@pytest.fixture
def exports(spark):
    return make_input_df(spark, "api_exports", EXPORTS)


def test_load_window_starts_one_week_before_latest_stored_day():
    assert compute_load_window(None, AS_OF) == DayRange(date(2020, 1, 1), AS_OF)
    assert compute_load_window(date(2020, 1, 3), AS_OF).first == date(2019, 12, 27)
    assert compute_load_window(date(2030, 1, 1), AS_OF).length == 0
    assert compute_load_window(date.min, AS_OF).first == date.min


@pytest.mark.parametrize("grain", ["month", "day"])
def test_load_overwrites_valid_days_in_window_and_is_idempotent(
    warehouse, location, stored, exports, grain
):
    raw = RawTable(warehouse, grain).seed(stored)
    historical_files = {
        path for path in list_parquet_files(location) if "=2024" not in path.parent.name
    }

    for _ in range(2):
        result = load_complaints(raw, exports, AS_OF)
        assert result.window == DayRange(date(2024, 1, 29), AS_OF)
        assert values(raw.read(), "complaint_id", "product") == EXPECTED_LOADED_ROWS

    assert len(historical_files) == 2 and historical_files < list_parquet_files(
        location
    )
    assert values(Table(warehouse, BAD_FILES).read(), "file_id", "status", "body") == [
        (6, "bad_json", "[{")
    ]
    assert values(
        Table(warehouse, REJECTED_HITS).read(), "file_id", "hit_index", "reason"
    ) == [(3, 1, "misdated")]
    assert RawTable(simulate_restart(warehouse)).grain == grain


def test_incremental_load_rewrites_only_affected_partitions(spark, location, tmp_path):
    data_dir = add_parquet_file(tmp_path / "data", "raw_complaints", STORED_COMPLAINTS)
    queries.incremental_load(
        spark,
        add_parquet_file(tmp_path / "data", "api_exports", []),
        AS_OF,
        str(location),
    )
    files_before = list_parquet_files(location / "raw")

    loaded_df = queries.incremental_load(
        spark,
        add_parquet_file(Path(data_dir), "api_exports", EXPORTS),
        AS_OF,
        str(location),
    )

    assert values(loaded_df, "complaint_id", "product") == EXPECTED_LOADED_ROWS
    assert {
        file.parent.name[-10:] for file in files_before - list_parquet_files(location)
    } == {"2024-01-29", "2024-02-01"}


def test_json_injection_in_export_body_does_not_delete_stored_rows(spark, raw):
    # Synthetic malformed body that closes the enclosing JSON envelope early.
    malformed_export = make_export_file(
        1, RUN_AT, "2024-02-01", '[],null],"complete":true} <html>junk'
    )
    raw.seed(make_input_df(spark, "raw_complaints", [make_complaint(1, "2024-02-01")]))
    load_complaints(raw, make_input_df(spark, "api_exports", [malformed_export]), AS_OF)
    assert values(raw.read(), "complaint_id") == ["1"]


def test_preview_matches_load_result(stored, exports):
    assert (
        values(preview_load(stored, exports, AS_OF), "complaint_id", "product")
        == EXPECTED_LOADED_ROWS
    )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the overwrite", "after the overwrite"]
)
def test_interrupted_load_resumes_with_same_window(
    warehouse, raw, stored, exports, after
):
    raw.seed(stored)
    with stopping(Table, "_insert", lambda table, _: table.name == raw.name, after):
        load_complaints(raw, exports, AS_OF)

    raw = RawTable(simulate_restart(warehouse))
    assert load_complaints(raw, exports, AS_OF).window.first == date(2024, 1, 29)
    assert values(raw.read(), "complaint_id", "product") == EXPECTED_LOADED_ROWS


def test_next_load_derives_window_from_updated_table(raw, stored, exports):
    load_complaints(raw.seed(stored), exports, AS_OF)
    assert load_complaints(raw, exports, date(2024, 2, 7)).window.first == date(
        2024, 1, 30
    )
    assert raw.latest_day() == date(2024, 2, 7)


def test_load_can_empty_a_month_partition(spark, warehouse, raw, exports):
    raw.seed(
        make_input_df(
            spark,
            "raw_complaints",
            [make_complaint(1, "2023-06-01"), make_complaint(2, "2024-02-01")],
        )
    )
    load_complaints(raw, exports.filter("file_id = 4"), AS_OF)

    raw = RawTable(simulate_restart(warehouse))
    assert values(raw.read(), "complaint_id") == ["1"]
    assert raw.latest_day() == date(2023, 6, 1)


def test_delete_physically_removes_only_rows_in_date_range(spark, raw, location):
    deleted_dates = ["2023-01-15", "2023-02-10", "2023-04-10T23:59:59-05:00"]
    retained_dates = [
        None,
        "",
        "2021-01-01",
        "2023-01-14T23:59:59",
        "2023-02-30",
        "2023-04-11",
    ]
    raw.seed(
        make_input_df(
            spark,
            "raw_complaints",
            [make_complaint(None, day) for day in deleted_dates + retained_dates],
        )
    )
    historical_files = list_parquet_files(
        location / "raw/complaints/received_period=2021-01"
    )

    for window in [DayRange(date(2023, 1, 15), date(2023, 4, 10))] * 2 + [
        DayRange(date(2021, 1, 2), date(2021, 1, 1))
    ]:
        raw.delete(window)
        assert values(raw.read(), "date_received") == retained_dates

    assert (
        values(
            spark.read.parquet(*map(str, list_parquet_files(location))), "date_received"
        )
        == retained_dates
    )
    assert historical_files and historical_files < list_parquet_files(location)


def test_date_range_filter_prunes_landing_partitions(warehouse, location, exports):
    landing = LandingZone(warehouse)
    landing.land(exports)
    landing.land(exports)
    for out_of_range_file in list_parquet_files(
        location / "landing/api_exports/request_day=2024-01-28"
    ):
        out_of_range_file.write_text(
            "Deliberately corrupted: reading this file would fail."
        )

    in_range_df = landing.read().filter(
        DayRange(date(2024, 1, 29), date(2024, 2, 2)).covers("request_day")
    )
    assert [
        row.asDict() for row in in_range_df.orderBy("file_id").collect()
    ] == EXPORTS[1:6]


def replay_row_by_row(data_dir: str) -> tuple[list[tuple], Counter]:
    """Replay the runs sequentially in plain Python and return the expected run log and final rows."""
    table = run_duckdb(data_dir, build_reference_sql("raw_parsed")).to_pylist()
    files = run_duckdb(data_dir, build_reference_sql("validate_exports")).to_pylist()
    hits = run_duckdb(data_dir, build_reference_sql("export_hits")).to_pylist()
    run_log = []
    for run_at in sorted({file["run_at"] for file in files}):
        window_start = max(
            (row["day"] - timedelta(7) for row in table if row["day"]),
            default=date(2020, 1, 1),
        )
        valid_days = {
            file["request_day"]
            for file in files
            if file["run_at"] == run_at and file["export_sound"]
        }
        reload_days = {
            day for day in valid_days if window_start <= day <= run_at.date()
        }
        retained_rows = [row for row in table if row["day"] not in reload_days]
        run_hits = [
            {**hit, "day": hit["request_day"]}
            for hit in hits
            if hit["run_at"] == run_at
        ]
        new_rows = [
            hit
            for hit in run_hits
            if hit["day"] in reload_days
            and hit["date_received"].startswith(str(hit["day"]))
        ]
        run_log.append(
            (
                run_at,
                window_start,
                run_at.date(),
                len(reload_days),
                len(table) - len(retained_rows),
                len(new_rows),
                len(retained_rows + new_rows),
            )
        )
        table = retained_rows + new_rows
    return run_log, Counter(
        tuple(row[column] for column in RAW_COLUMNS) for row in table
    )


def assert_matches_replay(raw, run_log_df, data_dir):
    expected_log, expected_rows = replay_row_by_row(data_dir)
    assert values(run_log_df, *RUN_LOG.columns) == expected_log
    assert Counter(map(tuple, raw.read().collect())) == expected_rows


def test_batch_replay_matches_sequential_loads(spark, raw, sample_dir):
    raw.seed(read_input(spark, sample_dir, "raw_complaints"))
    assert_matches_replay(
        raw, replay_runs(raw, read_input(spark, sample_dir, "api_exports")), sample_dir
    )


def test_replay_interrupted_before_log_write_resumes_pending_runs(
    spark, warehouse, raw, odd_dir
):
    exports = read_input(spark, odd_dir, "api_exports")
    raw.seed(read_input(spark, odd_dir, "raw_complaints"))
    with stopping(Table, "_insert", lambda table, _: table.spec == RUN_LOG):
        replay_runs(raw, exports, runs_per_commit=2)

    raw = RawTable(simulate_restart(warehouse))
    replay_runs(raw, exports, runs_per_commit=2)
    assert_matches_replay(raw, replay_runs(raw, exports), odd_dir)


def test_upserts_are_idempotent_and_order_independent(
    spark, warehouse, location, odd_dir
):
    stored = read_input(spark, odd_dir, "raw_complaints")
    exports = read_input(spark, odd_dir, "api_exports")
    CurrentComplaints(warehouse).seed(stored).merge(
        exports.filter("run_at > '2026-08-10'")
    )
    files_before = list_parquet_files(location / "raw")
    complaints = CurrentComplaints(simulate_restart(warehouse)).seed(stored)
    complaints.merge(exports)
    assert files_before < list_parquet_files(location / "raw")

    def count_rows(query_name: str, condition: str = "true") -> int:
        return run_duckdb(
            odd_dir, f"{build_reference_sql(query_name)} WHERE {condition}"
        ).num_rows

    assert_same_table(
        complaints.read().toArrow(),
        run_duckdb(odd_dir, build_reference_sql("upsert_complaints")),
    )
    assert (
        warehouse.load("quarantine", "unkeyed_complaints").count()
        == count_rows("raw_parsed", "id IS NULL")
        > 0
    )
    assert (
        Table(warehouse, REJECTED_HITS).read().count()
        == count_rows("export_hits") - count_rows("keyed_hits")
        > 0
    )
    assert (
        Table(warehouse, BAD_FILES).read().count()
        == count_rows("validate_exports", "hit_count IS NULL")
        > 0
    )
