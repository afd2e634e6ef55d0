"""Tests for the query plan properties needed to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf

from plaintmart.catalog import get_named_queries
from plaintmart.dashboard.selection import Selection, filter_star
from plaintmart.defaults import AS_OF
from plaintmart.functions.calendar import calendar_until
from plaintmart.loading.upsert import CurrentComplaints
from plaintmart.models.mart import build_mart, derive_star_from_staging
from plaintmart.models.staging import stage
from plaintmart.operators import lookups
from plaintmart.operators.numbering import number_rows
from plaintmart.quality.suite import (
    VIEWS_AND_UNMATERIALISED_FACT,
    run_suite,
    build_unmaterialised_models,
)
from plaintmart.sources.inputs import RAW_COLUMNS
from tests.builders import make_complaint, make_export_file, make_input_df

QUERIES = get_named_queries()

# The JVM does not JIT-compile methods above this size, so they always run interpreted.
JIT_METHOD_LIMIT_BYTES = 8000


def final_plan(rows) -> str:
    """Execute the DataFrame and return its final adaptive plan, omitting the initial plans."""
    rows.collect()
    lines, skip_depth = [], None
    for line in rows._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        if skip_depth is None or depth < skip_depth:
            skip_depth = depth if "== Initial Plan ==" in line else None
            lines.append(line)
    return "\n".join(lines)


@pytest.fixture
def plan_of(spark, sample_dir, configure, monkeypatch):
    """Return a function that gets a named query's plan, plus the plans of inputs that `number_rows` materialises."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )
    captured_dfs = []

    def spy_number_rows(rows, *args):
        captured_dfs.append(rows)
        return number_rows(rows, *args)

    for module in ("panels", "selection"):
        monkeypatch.setattr(
            f"plaintmart.dashboard.{module}.number_rows", spy_number_rows
        )
    return lambda name: "\n".join(
        map(final_plan, [QUERIES[name](spark, sample_dir), *captured_dfs])
    )


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "filter_options",
        "issue_shares",
        "company_monthly_trend",
        "company_trajectory",
        "company_scorecard",
        "top_companies_by_product",
        "above_average_markets",
        "campaign_signals",
        "tagged_group_mix",
        "frequent_company_issues",
    ],
)
def test_totals_and_ranks_use_single_scan_and_prune_unused_narrative_column(
    plan_of, name
):
    [scan] = find_file_scans(plan_of(name), "raw_complaints")
    assert ("consumer_complaint_narrative" in scan) == (name == "company_scorecard")


def test_report_prunes_columns_and_has_no_joins(plan_of):
    plan = plan_of("monthly_volume")
    assert "ReadSchema: struct<complaint_id:string,date_received:string>" in plan
    assert "Join" not in plan


def test_date_filter_is_pushed_down_and_dates_are_parsed_once(plan_of):
    plan = plan_of("company_trajectory")
    assert "GreaterThanOrEqual(date_received,2024-08-01)" in plan
    assert len(re.findall(r"RLIKE\(date_received", plan)) == 1


def test_filters_do_not_reparse_export_json(plan_of):
    for name in ("map_api_fields", "response_history", "reconcile_source"):
        assert not [
            line
            for line in plan_of(name).splitlines()
            if "Filter" in line and "from_json" in line
        ]


@pytest.mark.parametrize(
    ("name", "joins"), [("star_join", 4), ("check_not_null", 4), ("check_unique", 0)]
)
def test_only_referenced_dimensions_are_joined(plan_of, name, joins):
    plan = plan_of(name)
    assert (
        len(find_file_scans(plan, "raw_complaints")),
        len(re.findall(r"Join \[", plan)),
    ) == (1, joins)


@pytest.fixture
def watched(spark):
    """Return a DataFrame with one staged complaint and an accumulator that counts its scans."""
    scan_count = spark.sparkContext.accumulator(0)

    def record_scan() -> bool:
        scan_count.add(1)
        return True

    staged_df = stage(
        make_input_df(
            spark, "raw_complaints", [make_complaint(1, product="Mortgage", state="CA")]
        )
    )
    return (
        staged_df.filter(udf(record_scan, "boolean").asNondeterministic()()),
        scan_count,
    )


def test_quality_suite_uses_one_scan_for_dimensions_and_three_for_checks(watched):
    staged_df, scan_count = watched
    run_suite(
        build_unmaterialised_models(staged_df, calendar_until(AS_OF)),
        VIEWS_AND_UNMATERIALISED_FACT,
    )
    assert scan_count.value == 1 + 3


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), 0),
        (Selection(states=["TX"]), 1),
        (Selection(["Lending"], [2024], ["CA"]), 2),
    ],
)
def test_selecting_all_filter_values_costs_one_probe_and_one_aggregation(
    watched, selection, expected
):
    staged_df, scan_count = watched
    filter_star(derive_star_from_staging(staged_df, calendar_until(AS_OF)), selection)
    assert scan_count.value == expected


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of("top_companies_by_product")
    )


def test_panels_share_one_fact_scan_and_apply_top_n_limit_before_shuffle(plan_of):
    plan = plan_of("dashboard_refresh")
    assert len(re.findall(r"FileScan .*fct_complaints", plan)) == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_skewed_company_partition_is_split_when_join_is_not_broadcast(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100_000)
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    exprs = {
        "complaint_id": "cast(id AS string)",
        "company": "if(id % 3 = 0, 'Hot', cast(id % 9001 AS string))",
    }
    raw_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        *(f"{exprs.get(c, "''")} AS {c}" for c in RAW_COLUMNS)
    )

    plan = final_plan(build_mart(stage(raw_df), calendar_until(AS_OF)).fact)

    assert re.search(r"SortMergeJoin\(skew=true\) \[company_name", plan)


def make_upserted_table(spark, warehouse) -> CurrentComplaints:
    """Seed a table with 5,000 IDs, ten of them duplicated, then merge one update and one insert."""
    seed_df = make_input_df(
        spark, "raw_complaints", [make_complaint(i % 5000) for i in range(5010)]
    )
    export_file = make_export_file(
        1, "2024-02-06T06:00", "2024-01-05", [make_complaint(7), make_complaint(5000)]
    )
    complaints = CurrentComplaints(warehouse).seed(seed_df)
    complaints.merge(make_input_df(spark, "api_exports", [export_file]))
    return complaints


def test_writing_current_complaints_does_not_sort_history(
    spark, warehouse, monkeypatch
):
    plans = []
    original_insert = DataFrameWriter.insertInto
    original_conf = spark.conf.getAll

    def explain_and_insert(writer, table, overwrite):
        if table.endswith("current_complaints"):
            plans.append(
                spark.sql(
                    f"EXPLAIN INSERT INTO {table} SELECT * FROM {{rows}}",
                    rows=writer._df,
                )
                .first()
                .plan
            )
        original_insert(writer, table, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", explain_and_insert)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 200)
    make_upserted_table(spark, warehouse)

    seed_plan, merge_plan = plans
    assert "WriteFiles" in seed_plan and "WriteFiles" in merge_plan
    assert "Sort [layer" not in seed_plan + merge_plan
    assert "SortMergeJoin" not in seed_plan
    assert spark.conf.getAll == original_conf


def test_reading_current_complaints_shuffles_only_rows_with_conflicting_keys(
    spark, warehouse, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    current_df = make_upserted_table(spark, warehouse).read()

    actions = sorted((row.complaint_id, row.action) for row in current_df.collect())
    current_df.explain("formatted")

    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert actions == [
        (i, {7: "updated", 5000: "inserted"}.get(i, "kept")) for i in range(5001)
    ]
    assert 0 < max(map(float, shuffle_row_counts)) < 50


@pytest.mark.parametrize(
    ("room", "most_needless"), [(lookups.MAX_BROADCAST_BYTES, 200), (1000, 18_000)]
)
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, room, most_needless
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", room)
    df = spark.range(20_000).selectExpr("id", "nullif(id % 10000, 0) AS key")

    splits = lookups.split_by_bloom_filter(
        df, df.filter("id % 10 = 0 AND id < 10000"), "key"
    )

    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert all(row_id % 10 for row_id in unmatched_ids)
    assert len(candidate_ids) <= 2000 + most_needless


@pytest.mark.parametrize(
    "name",
    [
        "map_api_fields",
        "reconcile_source",
        "star_join",
        "live_star_rows",
        "check_not_null",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_dir, configure, capsys, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    QUERIES[name](spark, sample_dir).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert 0 < max(method_sizes) < JIT_METHOD_LIMIT_BYTES
