"""The command line, from saved responses to the dashboard."""

import json

import pytest

from plaintmart.catalog import get_named_queries
from plaintmart.cli import main
from plaintmart.loading.raw_table import RawTable
from plaintmart.storage.warehouse import Warehouse
from tests.builders import (
    add_parquet_file,
    make_complaint,
    make_export_file,
    make_scrape_result,
    values,
)

REQUIRED_FIELDS = {
    "product": "Mortgage",
    "issue": "Fees",
    "company": "Acme",
    "state": "CA",
}


def run(*args) -> int:
    return main([str(arg) for arg in args])


def save_response(responses_dir, file_id, run_at, day, complaint_ids):
    path = responses_dir / run_at / day / f"{file_id}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        json.dumps(
            [
                {"_source": make_complaint(complaint_id, day, **REQUIRED_FIELDS)}
                for complaint_id in complaint_ids
            ]
        )
    )


def test_pipeline_ingests_responses_serves_queries_and_reports_failed_check(
    spark, location, tmp_path, capsys
):
    responses_dir = tmp_path / "responses"
    save_response(responses_dir, 1, "20240106T060000", "2024-01-05", [1, 2])
    assert run("init", location, "--grain", "day") == 0
    assert run("land", location, responses_dir) == 0
    assert run("refresh", location, "--as-of", "2024-01-06") == 0
    assert "fct_complaints" in capsys.readouterr().out

    assert (
        run(
            "dashboard",
            location,
            "--years",
            2024,
            "--states",
            "CA",
            "TX",
            "--output",
            tmp_path / "panels",
        )
        == 0
    )
    assert set(
        values(spark.read.parquet(str(tmp_path / "panels")), "complaint_count")
    ) == {2}
    assert (
        run(
            "sql",
            location,
            "SELECT * FROM dim_geography WHERE region = :r",
            "--parameter",
            "r",
            "West",
        )
        == 0
    )
    assert "California" in capsys.readouterr().out

    save_response(responses_dir, 2, "20240107T060000", "2024-01-06", [2])
    assert run("land", location, responses_dir) == 0
    assert run("update", location, "--as-of", "2024-01-07") == 0
    assert run("check", location, "--as-of", "2024-01-07") == 1
    assert run("options", location, "--output", tmp_path / "options") == 0
    assert values(spark.read.parquet(str(tmp_path / "options")), "value") == [
        "2024",
        "CA",
        "Lending",
    ]
    assert run("load", location, "--as-of", "2024-01-07") == 0
    assert run("publish", location, "--as-of", "2024-01-07") == 0
    assert run("check", location, "--as-of", "2024-01-07") == 1


def test_follow_replay_backfill_and_delete_commands(spark, location, tmp_path):
    data_dir = tmp_path / "data"
    exports_path = data_dir / "api_exports.parquet"
    add_parquet_file(
        data_dir,
        "raw_complaints",
        [make_complaint("old", "2023-01-01"), make_complaint("replaced")],
    )
    add_parquet_file(
        data_dir,
        "api_exports",
        [make_export_file(1, "2024-01-06", "2024-01-05", [make_complaint("new")])],
    )

    assert (
        run("init", location, "--raw-complaints", data_dir / "raw_complaints.parquet")
        == 0
    )
    assert run("follow", location, exports_path) == 0
    assert run("replay", location, "--exports", exports_path) == 0
    assert (
        run(
            "backfill",
            location,
            "--exports",
            exports_path,
            "--days",
            "2020-01-01",
            "2024-12-31",
        )
        == 0
    )
    assert run("delete", location, "--days", "2023-01-01", "2023-01-01") == 0
    assert values(RawTable(Warehouse(spark, str(location))).read(), "complaint_id") == [
        "new"
    ]


def test_dashboard_reads_from_rollup_without_mart(spark, location, tmp_path):
    add_parquet_file(
        tmp_path / "data",
        "raw_complaints",
        [make_complaint(1, **REQUIRED_FIELDS, company_response_to_consumer="Paid")] * 3,
    )
    assert (
        run(
            "init",
            location,
            "--raw-complaints",
            tmp_path / "data" / "raw_complaints.parquet",
        )
        == 0
    )
    assert run("rollup", location, "--as-of", "2024-01-06") == 0
    assert run("dashboard", location, "--rollup", "--output", tmp_path / "panels") == 0
    assert (
        values(spark.read.parquet(str(tmp_path / "panels")), "complaint_count")
        == [3] * 7
    )


def test_pages_digest_convert_and_search_commands(spark, location, tmp_path, capsys):
    statement = "A lender must answer within fifteen days of a complaint."
    add_parquet_file(
        tmp_path / "data",
        "scrape_results",
        [make_scrape_result(1, "2024-01-06", "https://a.example/", statement)],
    )
    assert run("pages", location, tmp_path / "data" / "scrape_results.parquet") == 0
    assert run("digest", location) == 0
    assert statement in capsys.readouterr().out

    add_parquet_file(
        tmp_path / "data",
        "pages",
        [{"page_id": 1, "url": "https://b.example/", "html": "<p>Escrow rules"}],
    )
    assert run("convert", location, tmp_path / "data" / "pages.parquet") == 0
    assert run("search", location, "escrow") == 0
    assert "https://b.example/" in capsys.readouterr().out


def test_named_queries_can_be_listed_and_run(spark, odd_dir, tmp_path, capsys):
    assert run("list") == 0
    assert set(get_named_queries()) <= set(capsys.readouterr().out.split())
    assert run("run", "monthly_volume", odd_dir, "--as-of", "2020-02-29") == 0
    stdout = capsys.readouterr().out
    assert "2020-02" in stdout and "2020-03" not in stdout
    assert run("run", "quality_report", odd_dir, "--output", tmp_path / "report") == 1
    assert spark.read.parquet(str(tmp_path / "report")).count() == 36

    with pytest.raises(SystemExit, match="no query"):
        run("run", "nonsense", odd_dir)
    with pytest.raises(SystemExit, match="takes no as_of"):
        run("run", "stg_complaints", odd_dir, "--as-of", "2020-02-29")
