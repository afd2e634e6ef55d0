"""Test each corpus query on edge-case rows and empty tables, and check its physical plan and any reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plaintmart.catalog import get_area_queries
from plaintmart.verification import build_reference_sql, statements
from tests.comparison import assert_same_table, run_duckdb
from tests.faults import simulate_executor_loss
from tests.llm.corpora import stored_rows

QUERIES = get_area_queries("llm")
QUERIES_WITHOUT_PYTHON = ("secret_spans", "source_mix", "url_verdicts")
QUERIES_WITHOUT_SHUFFLE = (
    "page_main_text",
    "benchmark_overlap",
    "secret_spans",
    "license_labels",
    "url_verdicts",
    "language_predictions",
)
NULLABLE_COLUMNS = {
    "doc_id",
    "component_id",
    "page_id",
    "url",
    "source",
    "peers",
    "first_word",
    "last_word",
    "rule",
}


@pytest.fixture(scope="module")
def results(spark, odd_corpus, empty_corpus):
    """Return futures holding each query's DataFrame for both corpora, built before a simulated executor loss."""
    with ThreadPoolExecutor(4) as pool:
        futures_by_query = {
            name: [
                pool.submit(query, spark, corpus)
                for corpus in (odd_corpus, empty_corpus)
            ]
            for name, query in QUERIES.items()
        }
    simulate_executor_loss(spark)
    return futures_by_query


@pytest.mark.parametrize("name", QUERIES)
def test_returns_one_result_per_row_without_unexpected_nulls(results, odd_corpus, name):
    result, empty_result = (future.result().toArrow() for future in results[name])
    key, table = (
        ("page_id", "pages")
        if "page_id" in result.column_names
        else ("doc_id", "documents")
    )

    assert sorted(map(str, result[key].to_pylist())) == sorted(
        str(row[key]) for row in stored_rows(odd_corpus, table)
    )
    assert {
        column for column in result.column_names if result[column].null_count
    } <= NULLABLE_COLUMNS
    assert (
        empty_result.num_rows,
        empty_result.schema.names,
        empty_result.schema.types,
    ) == (0, result.schema.names, result.schema.types)


@pytest.mark.parametrize("name", QUERIES)
def test_physical_plan_has_no_disallowed_operators(results, name):
    plan = results[name][0].result()._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]
    assert (
        plan.count("ArrowEvalPython") + plan.count("InArrow") == 0
        or name not in QUERIES_WITHOUT_PYTHON
    )
    assert (
        "Exchange" not in plan and plan.count("ArrowEvalPython") <= 1
    ) or name not in QUERIES_WITHOUT_SHUFFLE


@pytest.mark.parametrize("name", [name for name in QUERIES if name in statements()])
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_same_table(
        QUERIES[name](spark, sample_dir).toArrow(),
        run_duckdb(sample_dir, build_reference_sql(name)),
    )
