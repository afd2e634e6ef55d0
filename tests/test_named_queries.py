"""Tests for every named query against the sample, edge-case and empty datasets."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from plaintmart.catalog import get_named_queries, get_area_queries
from plaintmart.verification import build_reference_sql, statements
from tests.comparison import assert_same_table, run_duckdb
from tests.faults import simulate_executor_loss

QUERIES = get_named_queries()
STREAMS = get_area_queries("streaming")
QUERY_GUIDE = Path(__file__).parents[1] / "docs" / "queries.md"

# Cartesian and nested loop joins, and operators that send rows to Python workers.
DISALLOWED_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Yield futures for the rows and physical plan of each selected query, keyed by name.

    Queries spend most of their time waiting when tables are small, so they run concurrently.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    query_names = dict.fromkeys(params["name"] for params in selected_params)
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as streaming_pool:
        yield {
            name: (streaming_pool if name in STREAMS else batch_pool).submit(
                run_query, name
            )
            for name in query_names
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if name in statements()])
def test_query_matches_reference_sql(name, data_dir, outcomes):
    result_table, _ = outcomes[name].result()
    assert_same_table(result_table, run_duckdb(data_dir, build_reference_sql(name)))


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_cartesian_joins_or_python_udfs(name, outcomes):
    _, plan = outcomes[name].result()
    assert not [operator for operator in DISALLOWED_PLAN_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_documented_columns(name, outcomes):
    result_table, _ = outcomes[name].result()
    [documented_columns] = re.findall(
        rf"### {name}\n.*?- Returns:([^#]*)", QUERY_GUIDE.read_text("utf-8"), re.DOTALL
    )
    assert result_table.column_names == re.findall(r"\w+", documented_columns)


@pytest.mark.parametrize(
    "name",
    ["fct_complaints", "company_name_groups", "selection_kpis", "validate_exports"],
)
def test_checkpointed_result_survives_executor_loss(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    simulate_executor_loss(spark)
    assert_same_table(
        result_df.toArrow(), run_duckdb(odd_dir, build_reference_sql(name))
    )


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
