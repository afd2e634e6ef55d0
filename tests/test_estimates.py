"""Tests comparing sketch-based and sample-based estimates with exact results."""

import math

import pytest

from plaintmart.analytics import queries
from plaintmart.analytics.estimates import estimate_distinct_counts, estimate_kpis
from plaintmart.verification import build_reference_sql
from tests.builders import add_parquet_file, make_complaint, values
from tests.comparison import run_duckdb

EXACT_REACH_SQL = f"""
    SELECT
        product_category, year(date_received) AS year, count(*) AS row_count,
        count(DISTINCT complaint_id) AS complaint_ids,
        count(DISTINCT nullif(company, '')) AS companies,
        count(DISTINCT nullif(zip_code, '')) AS zip_codes
    FROM ({build_reference_sql("calendar_complaints")})
    GROUP BY product_category, ROLLUP (year)
"""
EXACT_KPIS_SQL = f"""
    SELECT
        product_category, count(*) AS n,
        100 * avg(consumer_disputed::INT) AS pct_disputed, 100 * avg(timely_response::INT) AS pct_timely
    FROM ({build_reference_sql("int_complaints_enriched")})
    GROUP BY product_category
"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sketches_approximate_distinct_counts_and_merge_without_double_counting(
    spark, warehouse, data_dir
):
    exact_counts = {
        (row["product_category"], row["year"]): row
        for row in run_duckdb(data_dir, EXACT_REACH_SQL).to_pylist()
    }
    estimates_df = queries.approx_company_reach(
        spark, data_dir, location=warehouse.path()
    )
    sketches_df = warehouse.load("summary", "reach_sketches")

    for num_copies, reach_df in [
        (1, estimates_df),
        (2, estimate_distinct_counts(sketches_df.union(sketches_df))),
    ]:
        estimated_counts = {
            (row.product_category, row.year): row for row in reach_df.collect()
        }
        assert estimated_counts.keys() == exact_counts.keys()
        for key, row in estimated_counts.items():
            assert row.row_count == num_copies * exact_counts[key]["row_count"]
            for column in ("complaint_ids", "companies", "zip_codes"):
                assert row[column] == pytest.approx(
                    exact_counts[key][column], rel=0.05, abs=2
                )


def test_kpi_preview_is_within_sampling_error(spark, warehouse, data_dir):
    exact_kpis = {
        row["product_category"]: row
        for row in run_duckdb(data_dir, EXACT_KPIS_SQL).to_pylist()
    }
    preview_rows = queries.sampled_kpi_preview(
        spark, data_dir, location=warehouse.path()
    ).collect()

    assert {row.product_category for row in preview_rows} >= {
        category for category, row in exact_kpis.items() if row["n"] >= 200
    }
    assert sorted(
        estimate_kpis(warehouse.load("summary", "complaint_sample")).collect()
    ) == sorted(preview_rows)
    for row in preview_rows:
        exact_row = exact_kpis[row.product_category]
        assert row.sample_rows == pytest.approx(
            exact_row["n"] / 10, abs=1.5 * math.sqrt(exact_row["n"]) + 5
        )
        assert row.estimated_count == 10 * row.sample_rows
        for column in ("pct_disputed", "pct_timely"):
            assert row[column] == pytest.approx(
                exact_row[column], abs=250 / math.sqrt(row.sample_rows)
            )


def test_duplicates_are_sampled_independently_and_partitioning_does_not_change_sample_size(
    spark, tmp_path, configure
):
    for _ in range(4):
        data_dir = add_parquet_file(
            tmp_path, "raw_complaints", [make_complaint(1)] * 2500
        )
    [sample_size] = values(queries.sampled_kpi_preview(spark, data_dir), "sample_rows")
    assert sample_size == pytest.approx(1000, abs=155)

    configure({"spark.sql.files.minPartitionNum": "1"})
    assert values(queries.sampled_kpi_preview(spark, data_dir), "sample_rows") == [
        sample_size
    ]
