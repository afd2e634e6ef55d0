"""Tests for dashboard filters and panel aggregations."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plaintmart.catalog import get_named_queries
from plaintmart.dashboard import panels
from plaintmart.dashboard.selection import Selection, filter_mart, filter_star
from plaintmart.defaults import AS_OF
from plaintmart.functions.calendar import DayRange, calendar_until
from plaintmart.models.mart import build_mart, derive_star_from_staging
from plaintmart.models.queries import live_star_rows, publish_mart
from plaintmart.models.staging import stage
from plaintmart.verification import build_reference_sql
from tests.builders import make_complaint, make_input_df, values
from tests.comparison import assert_same_table, run_duckdb

CALENDAR = calendar_until(AS_OF)
COMPLAINTS = [
    make_complaint(1, "2021-01-01", product="Mortgage", state="CA"),
    make_complaint(2, "2022-12-31", product="Prepaid", state="O'K"),
    make_complaint(3, "2023-06-01", product="Prepaid", state=""),
    make_complaint(4, "2019-06-01"),
]


def make_star_df(spark, rows):
    return derive_star_from_staging(
        stage(make_input_df(spark, "raw_complaints", rows)), CALENDAR
    )


@pytest.fixture(scope="module")
def mart(spark):
    return build_mart(
        stage(make_input_df(spark, "raw_complaints", COMPLAINTS)), CALENDAR
    )


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        pytest.param(Selection(), [1, 2, 3, 4], id="nothing"),
        pytest.param(
            Selection(["Lending", "Cards"], [2023, 2022, 2021], ["", "CA", "O'K"]),
            [1, 2, 3, 4],
            id="all",
        ),
        pytest.param(
            Selection(["Cards", None, "Lending", "Cards"]),
            [1, 2, 3, 4],
            id="all with repeats",
        ),
        pytest.param(
            Selection(["Cards", "Lending", "Debt"]), [1, 2, 3], id="more than all"
        ),
        pytest.param(Selection(years=[2023, 2021]), [1, 3], id="years with a gap"),
        pytest.param(Selection(states=["O'K", "ca"]), [2], id="quotes and case"),
        pytest.param(Selection(["Cards"], [2021, 2022]), [2], id="two lists"),
        pytest.param(
            Selection(days=DayRange(date(2019, 1, 1), date(2022, 12, 31))),
            [1, 2],
            id="date range",
        ),
        pytest.param(
            Selection(days=DayRange(date(2023, 1, 1), date(2021, 1, 1))),
            [],
            id="empty date range",
        ),
    ],
)
def test_raw_and_mart_filters_return_same_complaints(spark, mart, selection, kept):
    assert (
        values(filter_star(make_star_df(spark, COMPLAINTS), selection), "complaint_id")
        == kept
    )
    assert values(filter_mart(mart, selection), "complaint_id") == kept


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(), max_size=30))
def test_filter_values_are_treated_as_literals(spark, texts):
    states = [
        *texts,
        "it's",
        "\\'",
        "\\u0041",
        "50\\%",
        "${system:user.name}",
        "'); --",
    ]
    star_df = make_star_df(
        spark, [make_complaint(1, state=state) for state in [*states, "".join(states)]]
    )
    assert values(
        filter_star(star_df, Selection(states=states)), "state_abbrev"
    ) == sorted(states)


def test_top_products_breaks_ties_by_label_with_nulls_last(spark):
    products = [None, *(f"Product {letter}" for letter in "KJIHGFEDCBA")]
    star_df = make_star_df(
        spark, [make_complaint(1, product=product) for product in products]
    )
    assert [row.product for row in panels.top_products(star_df).collect()] == sorted(
        products[1:]
    )[:10]


@pytest.mark.parametrize(
    ("products", "leader"),
    [
        ([None, "Prepaid", "Mortgage"], ("Cards", 1)),
        ([None, None, "Prepaid"], (None, 2)),
        ([], ("N/A", 0)),
    ],
)
def test_top_category_always_returns_one_row(spark, products, leader):
    star_df = make_star_df(
        spark, [make_complaint(1, product=product) for product in products]
    )
    assert values(panels.top_category(star_df), "product_category", "cnt") == [leader]
    assert values(
        panels.build_all_panels(star_df).filter("panel = 'top_category'"),
        "label",
        "complaint_count",
    ) == [leader]


def test_single_pass_aggregation_matches_individual_panels(spark, odd_dir):
    star_df = filter_star(
        live_star_rows(spark, odd_dir), Selection(states=["CA", "TX", ""])
    )
    all_panel_rows = panels.build_all_panels(star_df).orderBy("position").collect()
    label_columns = {
        "monthly_volume": "period",
        "top_products": "product",
        "complaints_by_state": "state_abbrev",
        "response_breakdown": "company_response",
        "economic_period_volume": "period",
    }
    for panel, label_column in label_columns.items():
        expected = [
            (row[label_column], row.complaint_count)
            for row in getattr(panels, panel)(star_df).collect()
        ]
        assert [
            (row.label, row.complaint_count)
            for row in all_panel_rows
            if row.panel == panel
        ] == expected


def test_published_mart_serves_options_and_reports_without_raw_table(
    spark, odd_dir, location, tmp_path
):
    publish_mart(spark, odd_dir, location=str(location))
    (tmp_path / "filter_selections.parquet").symlink_to(
        f"{odd_dir}/filter_selections.parquet"
    )
    query_names = """filter_options facet_filter kpi_summary top_category monthly_volume top_products complaints_by_state
        response_breakdown economic_period_volume dashboard_refresh serve_dashboard query_mart"""
    for name in query_names.split():
        result_df = get_named_queries()[name](
            spark, str(tmp_path), location=str(location)
        )
        assert_same_table(
            result_df.toArrow(), run_duckdb(odd_dir, build_reference_sql(name))
        )
