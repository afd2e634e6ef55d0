"""Tests for streaming queries with multiple micro-batches, out-of-order data and restarts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from plaintmart.catalog import get_area_queries
from plaintmart.loading.quarantine import BAD_FILES, REJECTED_HITS
from plaintmart.loading.raw_table import RawTable
from plaintmart.sources.inputs import SCHEMAS, stream_input
from plaintmart.storage.keyed import KeyedTable
from plaintmart.storage.table import Table
from plaintmart.streaming import queries
from plaintmart.streaming.exports import STAGED_HITS, start_staging_stream
from plaintmart.streaming.runner import MAX_STATE_PARTITIONS
from plaintmart.verification import build_reference_sql
from tests.builders import (
    add_parquet_file,
    make_complaint,
    list_parquet_files,
    make_export_file,
    make_scrape_result,
    values,
)
from tests.comparison import assert_same_table, run_duckdb
from tests.faults import simulate_restart, stopping

# Maps each stream to its source table and the class and method that perform a micro-batch's final write.
STREAMS = {
    "incremental_stream": ("api_exports", RawTable, "replace_days"),
    "stream_staging": ("api_exports", Table, "overwrite"),
    "stream_monthly_volume": ("api_exports", Table, "overwrite"),
    "stream_threshold_alerts": ("raw_complaints", Table, "merge"),
    "stream_market_windows": ("raw_complaints", Table, "merge"),
    "stream_page_upsert": ("scrape_results", KeyedTable, "merge"),
}


@pytest.mark.parametrize("name", get_area_queries("streaming"))
def test_out_of_order_and_replayed_batches_match_reference(
    spark, warehouse, odd_dir, tmp_path, name
):
    source_table, sink_class, write_method = STREAMS[name]
    query = getattr(queries, name)
    data_dir = tmp_path / "data"
    tables = {
        table: pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }
    reversed_rows = tables.pop(source_table)[::-1]
    for table, rows in tables.items():
        add_parquet_file(data_dir, table, rows)

    query(
        spark,
        add_parquet_file(data_dir, source_table, reversed_rows[0::3]),
        warehouse.path(),
    )
    with stopping(sink_class, write_method, after=True):
        query(
            spark,
            add_parquet_file(data_dir, source_table, reversed_rows[1::3]),
            warehouse.path(),
        )
    result_df = query(
        spark,
        add_parquet_file(data_dir, source_table, reversed_rows[2::3]),
        simulate_restart(warehouse).path(),
        files_per_batch=1,
    )

    assert_same_table(
        result_df.toArrow(), run_duckdb(odd_dir, build_reference_sql(name))
    )


def test_each_late_bad_file_rolls_day_back_to_previous_version(
    spark, location, tmp_path
):
    day = "2024-01-05"
    add_parquet_file(
        tmp_path / "data",
        "raw_complaints",
        [make_complaint("original"), make_complaint("other day", "2024-01-06")],
    )
    steps = [
        (
            make_export_file(
                1, "2024-02-02", day, [make_complaint(2), make_complaint(2)]
            ),
            ["2", "2"],
            [2],
        ),
        (make_export_file(2, "2024-02-01", day, [make_complaint(1)]), ["2", "2"], [2]),
        (make_export_file(3, "2024-02-02", day, "[{"), ["1"], [1]),
        (make_export_file(4, "2024-02-01", day, None), ["original"], []),
        (make_export_file(5, "2024-01-31", day, []), [], []),
    ]
    for export_file, expected_ids, expected_counts in steps:
        data_dir = add_parquet_file(tmp_path / "data", "api_exports", [export_file])
        assert values(
            queries.incremental_stream(spark, data_dir, str(location)), "complaint_id"
        ) == [*expected_ids, "other day"]
        assert (
            values(
                queries.stream_monthly_volume(spark, data_dir, str(location)),
                "complaint_count",
            )
            == expected_counts
        )


def test_superseded_export_is_skipped_and_new_export_rewrites_only_its_partition(
    spark, location, tmp_path
):
    def ingest_and_list_files(*exports: dict) -> set:
        data_dir = add_parquet_file(tmp_path / "data", "api_exports", exports)
        queries.incremental_stream(spark, data_dir, str(location), grain="day")
        return list_parquet_files(location / "raw")

    stored_days = ("2024-01-04", "2024-01-05", "2025-01-01")
    add_parquet_file(
        tmp_path / "data",
        "raw_complaints",
        [make_complaint(1, day) for day in stored_days],
    )
    files_before = ingest_and_list_files(
        make_export_file(1, "2024-02-02", "2024-01-05", [make_complaint(2)])
    )
    stale_export = make_export_file(2, "2024-02-01", "2024-01-05", [])
    malformed_export = make_export_file(3, "2024-02-03", "2024-01-05", "[")
    assert ingest_and_list_files(stale_export, malformed_export) == files_before
    changed_files = files_before ^ ingest_and_list_files(
        make_export_file(4, "2024-02-02", "2024-01-05", [make_complaint(3)])
    )
    assert {file.parent.name for file in changed_files} == {
        "received_period=2024-01-05"
    }


def test_monthly_volume_rewrites_only_affected_year_partitions(
    spark, location, tmp_path
):
    def ingest_and_get_volume(*exports: dict) -> list:
        data_dir = add_parquet_file(tmp_path / "data", "api_exports", exports)
        return values(
            queries.stream_monthly_volume(spark, data_dir, str(location)),
            "period",
            "complaint_count",
        )

    def list_output_files() -> set:
        return list_parquet_files(location / "summary") | list_parquet_files(
            location / "stream"
        )

    days = ("2023-05-01", "2024-01-05", "2024-02-05")
    ingest_and_get_volume(
        *(
            make_export_file(n, "2024-03-01", day, [make_complaint(n, day)])
            for n, day in enumerate(days, 1)
        )
    )
    files_before = list_output_files()

    volume = ingest_and_get_volume(
        make_export_file(
            4, "2024-03-02", "2024-01-05", [make_complaint(4), make_complaint(5)]
        )
    )

    assert volume == [("2023-05", 1), ("2024-01", 2), ("2024-02", 1)]
    assert {file.parent.name for file in files_before ^ list_output_files()} == {
        "year=2024"
    }


def test_page_upsert_does_not_rewrite_existing_files(spark, location, tmp_path):
    existing_pages = [
        {
            "url": f"u{n}",
            "title": "",
            "markdown": "old",
            "scraped_at": datetime(2026, 1, 2),
        }
        for n in range(100)
    ]
    add_parquet_file(tmp_path / "data", "scraped_content", existing_pages)
    queries.stream_page_upsert(
        spark, add_parquet_file(tmp_path / "data", "scrape_results", []), str(location)
    )
    files_before = list_parquet_files(location)

    scrape_results = [
        make_scrape_result(n, f"2026-01-0{1 + n % 3}", f"u{n}", "new")
        for n in range(70, 130)
    ]
    pages_df = queries.stream_page_upsert(
        spark,
        add_parquet_file(tmp_path / "data", "scrape_results", scrape_results),
        str(location),
    )

    assert files_before < list_parquet_files(location)
    assert values(pages_df, "markdown") == ["new"] * 50 + ["old"] * 80


def test_running_stream_quarantines_invalid_input_and_continues(
    spark, warehouse, tmp_path
):
    data_dir = add_parquet_file(
        tmp_path / "data",
        "api_exports",
        [make_export_file(1, "2024-01-06", "2024-01-05", "<html>")],
    )
    stream = start_staging_stream(
        warehouse, stream_input(spark, data_dir, "api_exports"), every="1 second"
    )
    try:
        stream.processAllAvailable()
        hits = [make_complaint("n/a"), make_complaint(7)]
        add_parquet_file(
            tmp_path / "data",
            "api_exports",
            [make_export_file(2, "2024-01-06", "2024-01-05", hits)],
        )
        stream.processAllAvailable()
        stream.processAllAvailable()
    finally:
        stream.stop()

    assert values(
        Table(warehouse, STAGED_HITS).read(), "file_id", "hit_index", "complaint_id"
    ) == [(2, 1, 7)]
    assert values(Table(warehouse, BAD_FILES).read(), "file_id", "status") == [
        (1, "bad_json")
    ]
    assert values(Table(warehouse, REJECTED_HITS).read(), "complaint_id", "reason") == [
        ("n/a", "bad_id")
    ]


def test_state_store_and_file_counts_stay_bounded_with_many_shuffle_partitions(
    spark, odd_dir, location, configure
):
    configure({"spark.sql.shuffle.partitions": "5000"})
    queries.stream_market_windows(spark, odd_dir, str(location))

    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert (
        len(list(location.glob("_streams/market_windows/state/0/[0-9]*")))
        == MAX_STATE_PARTITIONS
    )
    files = list_parquet_files(location / "summary/market_windows")
    assert len(files) == len({file.parent for file in files})
