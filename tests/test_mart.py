"""Tests for building, publishing, validating and refreshing the star schema."""

from datetime import date

import pytest

from plaintmart.dashboard.selection import Selection, filter_mart
from plaintmart.functions.calendar import DayRange, calendar_until
from plaintmart.loading.raw_table import RawTable
from plaintmart.models.mart import FACT, FACT_SCHEMA, build_mart, describe_mart
from plaintmart.models.publishing import LiveBuild, open_mart, run_sql, store_mart
from plaintmart.models.queries import star_join
from plaintmart.models.staging import stage
from plaintmart.models.updating import update_mart
from plaintmart.operators import lookups
from plaintmart.operators.frames import create_dataframe
from plaintmart.operators.lookups import Lookup
from plaintmart.plans.refresh import CHECK_RESULTS, refresh
from plaintmart.quality import checks, failures
from plaintmart.quality.checks import Check, ChecksFailedError, Kind
from plaintmart.storage.table import Table
from plaintmart.storage.warehouse import Warehouse
from plaintmart.verification import build_reference_sql
from tests.builders import (
    make_complaint,
    list_parquet_files,
    make_export_file,
    make_input_df,
    values,
)
from tests.comparison import assert_same_table, run_duckdb
from tests.faults import simulate_restart, stopping

AS_OF = date(2024, 1, 6)
REQUIRED_FIELDS = {
    "product": "Mortgage",
    "issue": "Fees",
    "company": "Acme",
    "state": "CA",
}


def make_mart(spark, *companies):
    rows = [
        make_complaint(complaint_id, company=company)
        for complaint_id, company in enumerate(companies)
    ]
    return build_mart(
        stage(make_input_df(spark, "raw_complaints", rows)), calendar_until(AS_OF)
    )


def collect_company_names(mart):
    return [
        company
        for _, company in values(
            mart.star(["dim_company"]), "complaint_id", "company_name"
        )
    ]


def test_star_join_matches_reference_when_dimensions_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    assert_same_table(
        star_join(spark, odd_dir).toArrow(),
        run_duckdb(odd_dir, build_reference_sql("star_join")),
    )


def test_publishing_is_atomic_for_readers(spark, warehouse):
    with pytest.raises(LookupError):
        open_mart(warehouse)
    initial_mart = store_mart(warehouse, make_mart(spark, "Maple"))

    # The new company sorts first, so it takes the existing company's surrogate key.
    rekeyed_mart = make_mart(spark, "Maple", "Alder")
    with stopping(Warehouse, "save", lambda _, namespace, table, df: table == FACT):
        store_mart(warehouse, rekeyed_mart)
    assert collect_company_names(initial_mart) == ["Maple"]

    warehouse = simulate_restart(warehouse)
    assert collect_company_names(open_mart(warehouse)) == ["Maple"]
    store_mart(warehouse, rekeyed_mart)
    assert collect_company_names(open_mart(warehouse)) == ["Maple", "Alder"]
    store_mart(warehouse, make_mart(spark, "Birch"))
    assert collect_company_names(open_mart(warehouse)) == ["Birch"]
    assert values(
        spark.table(f"{warehouse.name}_mart.dim_company"), "company_name"
    ) == ["Birch"]


def test_empty_build_replaces_previous_build_and_is_readable(spark, warehouse):
    for companies in (["Maple"], ["Alder"], []):
        store_mart(warehouse, make_mart(spark, *companies))
    assert spark.table(f"{warehouse.name}_mart.{FACT}").dtypes == list(
        FACT_SCHEMA.items()
    )

    mart = open_mart(simulate_restart(warehouse))
    assert mart.fact.dtypes == list(FACT_SCHEMA.items())
    assert collect_company_names(mart) == []


@pytest.mark.parametrize(
    "selection",
    [Selection(years=[2021]), Selection(days=DayRange(date(2021, 3, 1), AS_OF))],
)
def test_dashboard_filter_prunes_fact_partitions_by_year(
    spark, warehouse, location, selection
):
    raw_df = make_input_df(
        spark,
        "raw_complaints",
        [
            make_complaint(1, "2020-05-01"),
            make_complaint(2, "2021-05-01"),
            make_complaint(3, None),
        ],
    )
    store_mart(warehouse, build_mart(stage(raw_df), calendar_until(AS_OF)))
    filtered_df = filter_mart(open_mart(warehouse), selection)
    [other_year_file] = list_parquet_files(
        location / "mart_blue" / FACT / "received_year=2020"
    )
    other_year_file.write_text("Deliberately corrupted: reading this file would fail.")

    assert values(filtered_df, "complaint_id") == [2]


def test_date_key_resolves_for_far_future_as_of_date(spark):
    staged_df = stage(
        make_input_df(spark, "raw_complaints", [make_complaint(1, "2030-06-01")])
    )
    assert values(
        build_mart(staged_df, calendar_until(date(2030, 6, 1))).star(["dim_date"]),
        "year",
    ) == [2030]


@pytest.mark.parametrize("grain", ["month", "year"])
def test_update_preserves_surrogate_keys_and_historical_partitions_across_failures(
    spark, warehouse, location, raw, grain
):
    def make_raw_df(*complaints):
        return make_input_df(
            spark,
            "raw_complaints",
            [
                make_complaint(complaint_id, day, company=company)
                for complaint_id, day, company in complaints
            ],
        )

    raw.seed(
        make_raw_df(
            (1, "2021-05-01", "Maple"),
            (2, "2024-01-04", "Oak"),
            (3, "2024-02-01", "Pine"),
            (4, None, "Maple"),
        )
    )
    store_mart(warehouse, build_mart(stage(raw.read()), calendar_until(AS_OF)), grain)
    historical_files = {
        file: file.read_bytes()
        for file in list_parquet_files(location)
        if "=2021" in file.parent.name
    }
    for file in historical_files:
        file.write_text("Deliberately corrupted: reading this file would fail.")
    days = [date(2024, 1, 4), date(2024, 2, 2)]
    as_of = date(2024, 2, 2)
    raw.replace_days(
        days, make_raw_df((5, "2024-02-02", "Birch"), (6, "2024-02-02", "Alder"))
    )

    for target_class, method_name in ((LiveBuild, "add_members"), (Table, "_insert")):
        with stopping(target_class, method_name, after=True):
            update_mart(RawTable(simulate_restart(warehouse)), days, as_of)
    for _ in range(2):
        update_mart(RawTable(simulate_restart(warehouse)), days, as_of)

    assert len(historical_files) == 2 and historical_files.keys() < list_parquet_files(
        location
    )
    for file, content in historical_files.items():
        file.write_bytes(content)
    mart = open_mart(warehouse)
    companies = values(
        mart.dimensions["dim_company"].rows, "company_key", "company_name"
    )
    assert companies == list(enumerate(["Maple", "Oak", "Pine", "Alder", "Birch"], 1))
    assert mart.dimensions["dim_date"].rows.count() == calendar_until(as_of).length
    expected_facts = [
        (1, 20210501, 1),
        (3, 20240201, 3),
        (4, None, 1),
        (5, 20240202, 5),
        (6, 20240202, 4),
    ]
    assert (
        values(mart.fact, "complaint_id", "date_key", "company_key") == expected_facts
    )
    assert values(filter_mart(mart, Selection(years=[2024])), "complaint_id") == [
        3,
        5,
        6,
    ]


def test_next_update_completes_interrupted_update(spark, warehouse, raw):
    store_mart(warehouse, make_mart(spark), "month")
    raw.append(
        make_input_df(
            spark, "raw_complaints", [make_complaint(1, "2024-01-04", company="Maple")]
        )
    )
    with stopping(LiveBuild, "replace_facts"):
        update_mart(raw, [date(2024, 1, 4)], AS_OF)

    raw.append(
        make_input_df(
            spark, "raw_complaints", [make_complaint(2, "2024-01-05", company="Alder")]
        )
    )
    assert values(
        update_mart(raw, [date(2024, 1, 5)], AS_OF).fact, "complaint_id", "company_key"
    ) == [(1, 1), (2, 2)]


def test_facts_without_a_dimension_row_are_not_counted_as_linked(spark):
    inconsistent_mart = make_mart(spark, "Alder", "Birch", None)
    inconsistent_mart.dimensions.update(
        dim_company=make_mart(spark, "Alder").dimensions["dim_company"]
    )
    linked_counts = dict(
        values(describe_mart(inconsistent_mart), "table_name", "linked_facts")
    )
    assert (
        linked_counts["dim_date"],
        linked_counts["dim_company"],
        linked_counts[FACT],
    ) == (3, 1, 0)


def test_sql_parameter_binding_prevents_injection(spark):
    mart = make_mart(spark, "Acme", "x' OR '1'='1")
    query = "SELECT complaint_id FROM fct_complaints JOIN dim_company USING (company_key) WHERE company_name = :name"
    assert values(run_sql(mart, query, {"name": "x' OR '1'='1"}), "complaint_id") == [1]


@pytest.fixture
def faulty_models(spark):
    child_rows = [
        (1, "CA", 1),
        (1, "GU", 9),
        (1, "GU", 9),
        (2, "", None),
        (None, None, 1),
        (None, "CA", 8),
    ]
    return {
        "child": create_dataframe(
            spark, {"id": "bigint", "state": "string", "key": "int"}, child_rows
        ),
        "parent": create_dataframe(spark, {"key": "int"}, [(1,), (1,), (2,), (None,)]),
    }


FAULT_CHECKS = [
    Check("child", "id", Kind.NOT_NULL),
    Check("child", "state", Kind.NOT_NULL, "warn"),
    Check("child", "id", Kind.UNIQUE),
    Check("child", "state", Kind.ACCEPTED_VALUES, "warn", accepted=("CA",)),
    Check("child", "key", Kind.RELATIONSHIPS, parent="parent"),
    Check("parent", "key", Kind.NOT_NULL),
]


def test_each_check_kind_reports_failure_count(faulty_models):
    results = checks.run_checks(faulty_models, FAULT_CHECKS)
    assert values(
        results.rows, "model", "column_name", "check_name", "failures", "status"
    ) == [
        ("child", "id", "not_null", 2, "error"),
        ("child", "id", "unique", 1, "error"),
        ("child", "key", "relationships", 3, "error"),
        ("child", "state", "accepted_values", 2, "warn"),
        ("child", "state", "not_null", 1, "warn"),
        ("parent", "key", "not_null", 1, "error"),
    ]
    with pytest.raises(ChecksFailedError, match=r"unique\(child.id\)"):
        results.raise_on_error()


def test_checks_reuse_scan_of_wider_model_with_same_rows(faulty_models):
    child_df = faulty_models["child"]
    unreadable_df = child_df.filter("raise_error('scanned') IS NULL")
    models = {
        **faulty_models,
        "child": unreadable_df,
        "wider": child_df.selectExpr("*", "1"),
    }
    shared_scan_results = checks.run_checks(
        models, FAULT_CHECKS, same_rows=["wider", "child"]
    )
    assert (
        shared_scan_results.rows.collect()
        == checks.run_checks(faulty_models, FAULT_CHECKS).rows.collect()
    )
    assert shared_scan_results.row_counts == {"child": 6, "parent": 4, "wider": 6}


def test_warnings_do_not_fail_a_run(faulty_models):
    results = checks.run_checks(
        faulty_models, [check for check in FAULT_CHECKS if check.severity == "warn"]
    )
    assert results.ok
    results.raise_on_error()


def test_failure_reports_list_failing_rows_and_values(faulty_models):
    nulls_df = failures.find_null_rows(faulty_models, FAULT_CHECKS, "id")
    assert values(nulls_df, "model", "column_name") == [
        *[("child", "id")] * 2,
        ("child", "state"),
        ("parent", "key"),
    ]
    assert values(
        failures.find_duplicate_values(faulty_models, FAULT_CHECKS),
        "value",
        "n_records",
    ) == [(1, 3)]
    assert values(
        failures.find_unaccepted_values(faulty_models, FAULT_CHECKS),
        "value",
        "n_records",
    ) == [("", 1), ("GU", 2)]
    parents = {"key": Lookup(faulty_models["parent"].distinct(), 100)}
    orphans_df = failures.find_orphan_rows(faulty_models["child"], parents, "id")
    assert values(orphans_df, "key_value", "id") == [(8, None), (9, 1), (9, 1)]


def make_exports_df(spark, *complaints):
    return make_input_df(
        spark,
        "api_exports",
        [make_export_file(1, "2024-01-06", "2024-01-05", list(complaints))],
    )


def test_refresh_recovers_from_failure_at_each_stage(spark, warehouse, raw):
    exports = make_exports_df(
        spark,
        make_complaint(1, **REQUIRED_FIELDS),
        make_complaint(2, **REQUIRED_FIELDS),
    )
    with stopping(RawTable, "replace_days", after=True):
        refresh(raw, exports, AS_OF)
    with pytest.raises(LookupError):
        open_mart(warehouse)
    with stopping(Warehouse, "save", lambda _, namespace, table, df: table == FACT):
        refresh(RawTable(simulate_restart(warehouse)), exports, AS_OF)
    assert Table(warehouse, CHECK_RESULTS).read().isEmpty()
    with stopping(
        Table, "_insert", lambda table, _: table.spec == CHECK_RESULTS, after=True
    ):
        refresh(RawTable(simulate_restart(warehouse)), exports, AS_OF)

    summary = {
        row.relation: row
        for row in refresh(RawTable(simulate_restart(warehouse)), exports, AS_OF)
        .summary()
        .collect()
    }

    assert summary["raw_complaints"].row_count == summary[FACT].row_count == 2
    assert all(row.run_ok for row in summary.values())
    assert (
        values(Table(warehouse, CHECK_RESULTS).read(), "as_of", "status")
        == [(AS_OF, "pass")] * 36
    )


def test_failed_checks_are_reported_and_mart_stays_published(spark, warehouse, raw):
    run = refresh(
        raw,
        make_exports_df(
            spark,
            make_complaint(1, **REQUIRED_FIELDS),
            make_complaint("001", **REQUIRED_FIELDS),
        ),
        AS_OF,
    )
    assert not run.checks.ok
    assert warehouse.folder.read_note(f"verdicts/{AS_OF}")["run_ok"] is False
    assert open_mart(warehouse).fact.count() == 2
