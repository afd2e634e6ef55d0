"""Tests for the analysis, audit and profiling queries, using small synthetic datasets and hand-computed results."""

from datetime import date, datetime
from math import log

import pytest
from pytest import approx

from plaintmart.catalog import get_named_queries
from tests.builders import (
    add_parquet_file,
    make_complaint,
    make_export_file,
    make_scrape_result,
    values,
)


@pytest.fixture
def answer(spark, tmp_path):
    """Run a named query on the given tables and return sorted rows filtered by ``where``, with dates as strings."""

    def run_query(
        name: str, where: str = "true", as_of: str | None = None, **tables: list[dict]
    ) -> list[tuple]:
        for table, rows in tables.items():
            add_parquet_file(tmp_path, table, rows)
        options = {"as_of": date.fromisoformat(as_of)} if as_of else {}
        result_df = get_named_queries()[name](spark, str(tmp_path), **options).filter(
            where
        )
        rows = values(result_df, *result_df.columns)
        return [
            tuple(
                str(value)[:10] if isinstance(value, date) else value for value in row
            )
            for row in rows
        ]

    return run_query


def make_complaints_on_days(*days: str | None, **columns: str | None) -> list[dict]:
    return [make_complaint(1, day, **columns) for day in days]


def times(count: int, day: str = "2024-01-05", **columns: str | None) -> list[dict]:
    return make_complaints_on_days(*[day] * count, **columns)


def residents(**population: int | None) -> list[dict]:
    return [
        {"state": state, "population": count} for state, count in population.items()
    ]


def make_search_demand_row(
    line_id: int, day: str, state: str, searches: int | None
) -> dict:
    row = {
        "line_id": line_id,
        "search_day": date.fromisoformat(day),
        "searches": searches,
    }
    return {**row, "state": state, "product_category": "Debt"}


def test_category_trends(answer):
    raw = make_complaints_on_days(
        "2019-12-31",
        "2020-01-01",
        "2020-01-31",
        "2020-04-15",
        "2020-04-16",
        None,
        product="Debt",
    )
    assert answer(
        "category_trends", "product_category = 'Debt'", "2020-04-15", raw_complaints=raw
    ) == [
        ("Debt", "2020-01-01", 2, None, None, None),
        ("Debt", "2020-02-01", 0, -2, "down", None),
        ("Debt", "2020-03-01", 0, 0, "flat", 2 / 3),
        ("Debt", "2020-04-01", 1, 1, "up", 1 / 3),
    ]


def test_product_yearly_growth(answer):
    raw = times(3, "2020-12-31", product="A") + make_complaints_on_days(
        "2020-01-01", "2022-01-01", product=None
    )
    assert answer("product_yearly_growth", as_of="2022-06-30", raw_complaints=raw) == [
        (None, 2020, 1, None, None, 25),
        (None, 2021, 0, 1, -100, None),
        (None, 2022, 1, 0, None, 100),
        ("A", 2020, 3, None, None, 75),
        ("A", 2021, 0, 3, -100, None),
        ("A", 2022, 0, 0, None, 0),
    ]


def test_period_daily_rates(answer):
    raw = make_complaints_on_days(
        "2020-02-29", "2020-03-01", product="Debt"
    ) + make_complaints_on_days("2020-03-04")
    assert answer(
        "period_daily_rates", "product_category = 'Debt'", raw_complaints=raw
    ) == [
        ("Debt", "covid", 4, 1, 0.25, 15),
        ("Debt", "other", 60, 1, 1 / 60, 1),
        ("Debt", "rate_hike", 0, 0, None, None),
    ]


def test_seasonal_index(answer):
    raw = make_complaints_on_days(
        "2020-03-31",
        "2020-04-01",
        "2020-06-30",
        "2020-10-01",
        "2025-12-31",
        "2026-01-01",
        product="A",
    )
    assert answer(
        "seasonal_index",
        raw_complaints=raw + make_complaints_on_days("2021-01-01", product=""),
    ) == [
        ("A", 1, 1, 2, 0.5, False),
        ("A", 2, 2, 2, 1.0, True),
        ("A", 3, 0, 2, 0.0, False),
        ("A", 4, 2, 2, 2.5, False),
    ]


def test_issue_shares(answer):
    issues = [
        ("x", None),
        ("x", "Unknown"),
        ("y", ""),
        ("y", "late"),
        ("", "late"),
        (None, "late"),
    ]
    raw = [
        make_complaint(1, product="A", issue=issue, sub_issue=sub_issue)
        for issue, sub_issue in issues
    ]
    assert answer("issue_shares", raw_complaints=raw) == [
        ("A", "", "late", 1, 1.0, 0.2, 3),
        ("A", "x", "Unknown", 2, 1.0, 0.4, 1),
        ("A", "y", "", 1, 0.5, 0.4, 1),
        ("A", "y", "late", 1, 0.5, 0.4, 1),
    ]


def test_company_monthly_trend(answer):
    raw = make_complaints_on_days(
        "2020-01-31", "2020-12-01", "2021-01-01", company="A"
    ) + make_complaints_on_days("2020-01-01", company="")
    raw += make_complaints_on_days(
        "2020-01-01", "2021-01-01", "2021-01-02", company="B"
    )
    assert answer("company_monthly_trend", raw_complaints=raw) == [
        ("A", "2020-01-01", 1, 1, 1),
        ("A", "2020-12-01", 1, 2, 1),
        ("A", "2021-01-01", 1, 2, 2),
        ("B", "2020-01-01", 1, 1, 1),
        ("B", "2021-01-01", 2, 2, 1),
    ]


def test_company_trajectory(answer):
    earlier, recent = "2025-07-31", "2025-08-01"
    raw = make_complaints_on_days(
        "2024-07-31", "2024-08-01", earlier, "2026-07-31", "2026-08-01", company="A"
    ) + make_complaints_on_days(recent, company="D")
    raw += make_complaints_on_days(
        earlier, recent, recent, company="B"
    ) + make_complaints_on_days(earlier, *[recent] * 4, company="C")
    assert answer("company_trajectory", raw_complaints=raw) == [
        ("A", 2, 1, 0.5, 0.125, "improving"),
        ("B", 1, 2, 0.25, 0.25, "steady"),
        ("C", 1, 4, 0.25, 0.5, "declining"),
        ("D", 0, 1, 0.0, 0.125, "new"),
    ]


def test_company_scorecard(answer):
    raw = [
        make_complaint(
            1, "2019-12-31", company="A", product="b", state="CA", timely_response="YES"
        ),
        make_complaint(
            2,
            "2020-01-01",
            company="A",
            product="B",
            state="",
            timely_response="yes",
            consumer_disputed=" Yes",
        ),
        make_complaint(
            3,
            "2026-08-31",
            company="A",
            product="",
            state="ca",
            consumer_complaint_narrative=" ",
        ),
        make_complaint(4, None, company=""),
        make_complaint(5),
    ]
    assert answer("company_scorecard", raw_complaints=raw) == [
        ("", 1, 0.0, 0.0, 0.0, 0, None, None, None),
        ("A", 3, 66.7, 0.0, 33.3, 2, "2020-01-01", "2026-08-31", "B"),
    ]


def test_top_companies_by_product(answer):
    raw = [
        make_complaint(1, product="P", company=company)
        for company in [*"FFFEDCBA", "", None]
    ]
    assert answer("top_companies_by_product", raw_complaints=raw) == [
        ("P", 1, "F", 3, 0.375, 0.375),
        ("P", 2, "A", 1, 0.125, 0.5),
        ("P", 3, "B", 1, 0.125, 0.625),
        ("P", 4, "C", 1, 0.125, 0.75),
        ("P", 5, "D", 1, 0.125, 0.875),
    ]


def test_complaints_per_loan_volume(answer):
    rows = [
        ("A", "x", 10**9),
        ("A", "x", 10**9),
        ("A", "y", 10**9),
        ("B", "x", 10**9),
        ("B", "y", None),
    ]
    rows += [("C", "x", 0), ("D", "x", None), ("E", "x", 5)]
    volumes = [
        {"company": c, "report_year": 2024, "business_line": line, "loan_volume_usd": v}
        for c, line, v in rows
    ]
    raw = (
        make_complaints_on_days("2023-12-31", "2024-01-01", "2024-12-31", company="A")
        + times(1, company="B")
        + times(1, company="C")
    )
    assert answer(
        "complaints_per_loan_volume", raw_complaints=raw, company_volumes=volumes
    ) == [
        ("A", 2024, 2 * 10**9, 2, 1.0, 1),
        ("B", 2024, 10**9, 1, 1.0, 1),
        ("C", 2024, 0, 1, None, None),
        ("D", 2024, None, 0, None, None),
        ("E", 2024, 5, 0, 0.0, 3),
    ]


def test_company_name_groups(answer):
    names = [
        "Alder Loans",
        "ALDER-LOANS.",
        "Alder Loanz",
        "Alder Loanzs",
        "Alder Loanzs",
        "Oak",
        "Oaks",
        "?",
        "!",
    ]
    assert answer(
        "company_name_groups",
        raw_complaints=[make_complaint(1, company=name) for name in names],
    ) == [
        ("!", 1, "!", 1, 1),
        ("?", 1, "?", 1, 1),
        ("ALDER-LOANS.", 1, "Alder Loanzs", 4, 5),
        ("Alder Loans", 1, "Alder Loanzs", 4, 5),
        ("Alder Loanz", 1, "Alder Loanzs", 4, 5),
        ("Alder Loanzs", 2, "Alder Loanzs", 4, 5),
        ("Oak", 1, "Oak", 1, 1),
        ("Oaks", 1, "Oaks", 1, 1),
    ]


def test_state_rates_per_capita(answer):
    raw = [
        make_complaint(1, state=state)
        for state in ["CA", "CA", "TX", "NY", "WY", "", None]
    ]
    population = residents(CA=200_000, TX=100_000, NY=400_000, WY=0)
    assert answer(
        "state_rates_per_capita", raw_complaints=raw, state_population=population
    ) == [
        ("", 2024, 1, None, None, None),
        ("CA", 2024, 2, 200_000, 1.0, 1),
        ("NY", 2024, 1, 400_000, 0.25, 3),
        ("TX", 2024, 1, 100_000, 1.0, 1),
        ("WY", 2024, 1, 0, None, None),
    ]


def test_state_category_heatmap(answer):
    raw = make_complaints_on_days(
        "2019-12-31",
        "2020-01-01",
        "2020-01-05",
        "2020-01-06",
        product="Prepaid",
        state="CA",
    ) + make_complaints_on_days("2020-01-06")
    assert answer("state_category_heatmap", raw_complaints=raw) == [
        ("2019-12-30", "CA", 0, 2, 0, 0, 0, 2),
        ("2020-01-06", None, 0, 0, 0, 0, 1, 1),
        ("2020-01-06", "CA", 0, 1, 0, 0, 0, 1),
    ]


def test_above_average_markets(answer):
    raw = times(4, state="CA", product="A") + times(9, state="WY", product="A")
    at_threshold = times(3, state="CA", product="B") + times(1, state="TX", product="B")
    population = residents(CA=100_000, TX=300_000, WY=None)
    assert answer(
        "above_average_markets",
        raw_complaints=raw + at_threshold,
        state_population=population,
    ) == [("CA", "A", 4, 4.0, 1.0, 1.0, 3.0)]


def test_campaign_signals(answer):
    raw = make_complaints_on_days(
        "2020-03-31",
        "2020-04-01",
        "2020-06-30",
        "2020-07-01",
        state="CA",
        product="Debt",
    )
    demand = [make_search_demand_row(1, "2020-04-01", "CA", 5)] * 2 + [
        make_search_demand_row(2, "2020-06-30", "TX", 4)
    ]
    tables = {
        "raw_complaints": raw,
        "search_demand": demand,
        "state_population": residents(CA=10**5, TX=10**5, WY=0),
    }
    assert answer(
        "campaign_signals",
        "product_category IN ('Debt', 'Cards')",
        "2020-07-01",
        **tables,
    ) == [
        ("CA", "Cards", "2020-04-01", 0, 0.0, 0.0, 0, False, False, False, False),
        ("CA", "Debt", "2020-04-01", 2, 2.0, 1.0, 5, True, True, True, True),
        ("TX", "Cards", "2020-04-01", 0, 0.0, 0.0, 0, False, False, False, False),
        ("TX", "Debt", "2020-04-01", 0, 0.0, 1.0, 4, False, False, False, False),
    ]


def test_complaint_demand_lead(answer):
    # Weekly complaint counts are 1, 3, 0, 0, 1; weekly search counts are 0, 10, 30, 0, 0.
    raw = make_complaints_on_days(
        "2020-01-05",
        "2020-01-06",
        *["2020-01-19"] * 3,
        "2020-02-09",
        "2020-02-10",
        state="CA",
        product="Debt",
    )
    demand = [make_search_demand_row(1, "2020-01-13", "CA", 10)] * 2 + [
        make_search_demand_row(2, "2020-01-26", "CA", 30)
    ]
    demand += [
        make_search_demand_row(3, "2020-01-06", "CA", None),
        make_search_demand_row(4, "2020-01-06", "TX", 7),
    ]
    assert answer(
        "complaint_demand_lead",
        "lag_weeks BETWEEN 1 AND 4",
        raw_complaints=raw,
        search_demand=demand,
    ) == [
        ("CA", "Debt", 1, 3, 1.0),
        ("CA", "Debt", 2, 2, -1.0),
        ("CA", "Debt", 3, 1, None),
        ("CA", "Debt", 4, 0, None),
    ]


def test_rate_decision_impact(answer):
    days = [
        "2024-01-01",
        "2024-01-31",
        "2024-02-01",
        "2024-03-01",
        "2024-03-02",
        "2024-03-02",
        "2024-04-01",
    ]
    raw = make_complaints_on_days(
        *days, state="CA", product="Home MORTGAGE"
    ) + make_complaints_on_days("2024-03-02", state="TX", product="Mortgage")
    decisions = [{"decided_on": date(2024, 2, day), "change_bp": 25} for day in (1, 2)]
    assert answer(
        "rate_decision_impact", raw_complaints=raw, rate_decisions=decisions
    ) == [
        ("2024-02-01", "CA", 25, 2, 3, 1.5, True),
        ("2024-02-01", "TX", 25, 0, 1, None, True),
        ("2024-02-02", "CA", 25, 2, 1, 0.5, False),
        ("2024-02-02", "TX", 25, 0, 0, None, False),
    ]


def test_state_spike_episodes(answer):
    weekly = {
        "2020-02-24": 8,
        "2020-03-02": 3,
        "2020-03-15": 5,
        "2020-03-16": 4,
        "2021-01-04": 2,
        "2021-01-11": 3,
    }
    raw = [
        row
        for day, count in weekly.items()
        for row in times(count, day, state="CA", product="Debt")
    ]
    assert answer("state_spike_episodes", raw_complaints=raw) == [
        ("CA", "Debt", "2020-03-02", "2020-03-09", 8, 5, 1.0),
        ("CA", "Debt", "2021-01-11", "2021-01-11", 3, 3, 0.25),
    ]


def test_narrative_keyword_trends(answer):
    narratives = [
        "REWARDS, rewards",
        "érewards_",
        "rewards2 at  work",
        "that work, at work",
        "",
        None,
    ]
    raw = [make_complaint(1, consumer_complaint_narrative=text) for text in narratives]
    assert answer(
        "narrative_keyword_trends",
        "keyword < 'g' OR keyword = 'rewards'",
        raw_complaints=raw,
    ) == [
        ("Other", "2024-01-01", "at work", 4, 1, 0.25),
        ("Other", "2024-01-01", "foreclosure", 4, 0, 0.0),
        ("Other", "2024-01-01", "rewards", 4, 2, 0.5),
    ]


def test_tagged_group_mix(answer):
    product_tags = [
        ("A", " old ,, vet,old"),
        ("B", "vet"),
        ("B", None),
        ("B", " , "),
        ("", "old"),
    ]
    assert answer(
        "tagged_group_mix",
        raw_complaints=[
            make_complaint(1, product=p, tags=tags) for p, tags in product_tags
        ],
    ) == [
        ("old", "A", 1, 1.0, 0.25, 4.0),
        ("vet", "A", 1, 0.5, 0.25, 2.0),
        ("vet", "B", 1, 0.5, 0.75, approx(2 / 3)),
    ]


def test_forwarding_delay(answer):
    sent_counts = {
        "2024-01-04": 9,
        "junk": 9,
        "2024-01-05": 300,
        "2024-01-06": 500,
        "2024-01-08": 150,
        "2024-02-04": 49,
    }
    raw = [
        row
        for day, count in {**sent_counts, "2025-01-05": 1}.items()
        for row in times(count, date_sent_to_company=day)
    ]
    assert answer("approx_forwarding_delay", raw_complaints=raw) == [
        (None, 2024, 1000, 1, 3, 30, 366)
    ]


def test_frequent_company_issues(answer):
    counts = {"A": 992, "B": 5, "C": 3, "": 50}
    raw = [
        row
        for company, count in counts.items()
        for row in times(count, company=company, issue="x")
    ]
    assert answer("frequent_company_issues", raw_complaints=raw) == [
        ("A", "x", 992, 1000),
        ("B", "x", 5, 1000),
    ]


def test_load_plan(answer):
    exports = [
        make_export_file(
            1,
            "2024-01-09",
            "2024-01-01",
            [make_complaint(1, "2024-01-01"), make_complaint(2, "2024-01-02")],
        ),
        make_export_file(2, "2024-01-10", "2024-01-01", "["),
        make_export_file(3, "2024-01-10", "2024-01-02", []),
    ]
    raw = make_complaints_on_days(
        "2023-12-31", "2024-01-02", "2024-01-02", "2024-01-08", "2024-13-01"
    )
    assert answer(
        "load_plan", as_of="2024-01-03", raw_complaints=raw, api_exports=exports
    ) == [
        ("2024-01-01", 0, "2024-01-09", 1, 1, "replace"),
        ("2024-01-02", 2, "2024-01-10", 0, 0, "clear"),
        ("2024-01-03", 0, None, None, 0, "keep"),
    ]


def test_load_gaps(answer):
    exports = [
        make_export_file(
            day, "2024-01-09", f"2020-01-0{day}", [make_complaint(1, "2020-01-04")]
        )
        for day in (4, 5)
    ]
    raw = make_complaints_on_days(
        "2019-12-01", "2020-01-02", "2020-01-03", "2020-01-07", "2020-02-01"
    )
    assert answer(
        "load_gaps", as_of="2020-01-09", raw_complaints=raw, api_exports=exports
    ) == [
        ("2020-01-01", "2020-01-01", 1, 0),
        ("2020-01-04", "2020-01-06", 3, 1),
        ("2020-01-08", "2020-01-09", 2, 0),
    ]


def test_reconcile_source(answer):
    raw = [
        make_complaint("001"),
        make_complaint(2, product="A"),
        make_complaint(2),
        make_complaint(3),
        make_complaint(3),
        make_complaint("junk"),
    ]
    source = [
        make_complaint(1, "2024-01-05T12:00:00", product=""),
        make_complaint(2),
        make_complaint(4),
        make_complaint(5),
    ]
    exports = [
        make_export_file(1, "2024-01-09", "2024-01-05", source),
        make_export_file(2, "2024-01-09", "2023-12-28", []),
    ]
    assert answer("reconcile_source", raw_complaints=raw, api_exports=exports) == [
        ("2023-12-28", 0, 0, 0, 0, False),
        ("2024-01-05", 2, 1, 1, 1, True),
    ]


def test_response_history(answer):
    responses_by_run = {1: ["", "Open"], 2: [], 3: ["Open"], 4: [None], 5: ["Open"]}
    exports = [
        make_export_file(
            run,
            f"2024-02-0{run}",
            "2024-01-05",
            [make_complaint(7, company_response=text) for text in responses],
        )
        for run, responses in responses_by_run.items()
    ]
    assert answer("response_history", api_exports=exports) == [
        (7, 1, "Open", "2024-02-01", "2024-02-04", 2),
        (7, 2, "", "2024-02-04", "2024-02-05", 1),
        (7, 3, "Open", "2024-02-05", None, 1),
    ]


def test_surrogate_key_drift(answer):
    raw = [make_complaint(1, "2023-01-01", company=name) for name in "AC"] + [
        make_complaint(2, company="D")
    ]
    exports = [
        make_export_file(
            1, "2024-01-09", "2024-01-05", [make_complaint(3, company="B")]
        )
    ]
    assert answer(
        "surrogate_key_drift",
        "dimension = 'dim_company'",
        raw_complaints=raw,
        api_exports=exports,
    ) == [
        ("dim_company", "A", "", 1, 1, "same"),
        ("dim_company", "B", "", None, 2, "added"),
        ("dim_company", "C", "", 2, 3, "renumbered"),
        ("dim_company", "D", "", 3, None, "removed"),
    ]


DASHBOARD_TABLES = {
    "raw_complaints": [
        make_complaint(
            1,
            product="Debt",
            state="CA",
            timely_response="Yes",
            company_response_to_consumer="Paid",
        ),
        make_complaint(
            2, "2020-03-01", product="Prepaid", state="", consumer_disputed="Yes"
        ),
        make_complaint(3, None),
    ],
    "filter_selections": [
        {
            "selection_id": 1,
            "categories": ["Debt", "Cards", None],
            "years": [2024, 2020],
            "states": ["CA", "", ""],
        },
        {"selection_id": 2, "states": ["CA", "", "TX"]},
        {"selection_id": 3, "categories": ["Debt"], "years": [2024]},
        {"selection_id": 4, "states": ["ca"]},
    ],
}


def test_selection_kpis(answer):
    assert answer("selection_kpis", **DASHBOARD_TABLES) == [
        (1, 0, 3, 33.3, 33.3, "Cards"),
        (2, 1, 2, 50.0, 50.0, "Cards"),
        (3, 2, 1, 0.0, 100.0, "Debt"),
        (4, 1, 0, None, None, "N/A"),
    ]


def test_serve_dashboard(answer):
    assert answer(
        "serve_dashboard",
        "selection_id > 2 OR panel = 'state_options'",
        **DASHBOARD_TABLES,
    ) == [
        (None, "state_options", 1, "", None, None, None),
        (None, "state_options", 2, "CA", None, None, None),
        (3, "complaints_by_state", 1, "CA", 1, None, None),
        (3, "economic_period_volume", 1, "Other Period", 1, None, None),
        (3, "kpi_summary", 1, None, 1, 100.0, 0.0),
        (3, "monthly_volume", 1, "2024-01", 1, None, None),
        (3, "response_breakdown", 1, "Paid", 1, 100.0, None),
        (3, "top_category", 1, "Debt", 1, None, None),
        (3, "top_products", 1, "Debt", 1, None, None),
        (4, "kpi_summary", 1, None, 0, None, None),
        (4, "top_category", 1, "N/A", 0, None, None),
    ]


def test_dashboard_cube(answer):
    assert answer(
        "dashboard_cube", "all_categories AND all_years", **DASHBOARD_TABLES
    ) == [
        (True, True, False, None, None, None, 1, 0, 0),
        (True, True, False, None, None, "", 1, 1, 0),
        (True, True, False, None, None, "CA", 1, 0, 1),
        (True, True, True, None, None, None, 3, 1, 1),
    ]


def test_page_changes(answer):
    stored_pages = [
        {
            "url": url,
            "title": "T",
            "markdown": "é😀",
            "scraped_at": datetime(2026, 1, 1),
        }
        for url in "abcde"
    ]
    latest_pages = {
        "a": (None, "T"),
        "b": ("É😀", "U"),
        "c": ("é😀", None),
        "d": ("é😀", "T"),
        "f": ("", "T"),
    }
    scrape_results = [
        make_scrape_result(index, "2026-08-31", url, *page)
        for index, (url, page) in enumerate(latest_pages.items())
    ]
    scrape_results.append(make_scrape_result(9, "2026-08-30", "d", ""))
    assert answer(
        "page_changes", scraped_content=stored_pages, scrape_results=scrape_results
    ) == [
        ("a", "emptied", 2, 0),
        ("b", "edited", 2, 2),
        ("c", "retitled", 2, 2),
        ("d", "same", 2, 2),
        ("e", "removed", 2, None),
        ("f", "added", None, 0),
    ]


def test_page_search(answer):
    pages = {
        "c": "Mortgage, MORTGAGE",
        "b": "émortgage",
        "a": "mortgage",
        "d": "mortgages",
        "e": None,
        "f": "",
    }
    scrape_results = [
        make_scrape_result(index, "2026-08-31", url, text)
        for index, (url, text) in enumerate(pages.items())
    ]
    assert answer("page_search", scrape_results=scrape_results) == [
        ("mortgage refinance", 1, "c", "", approx((1 + log(2)) * log(3))),
        ("mortgage refinance", 2, "a", "", approx(log(3))),
        ("mortgage refinance", 3, "b", "", approx(log(3))),
    ]


def test_raw_column_profile(answer):
    raw = [
        make_complaint("junk", state=state)
        for state in [None, "", " ", "TX ", "TX ", "😀" * 70, "😀" * 69 + "x"]
    ]
    assert answer(
        "raw_column_profile", "column_name IN ('state', 'tags')", raw_complaints=raw
    ) == [
        ("state", 7, 1, 1, 3, 5, 70),
        ("tags", 7, 7, 0, 0, 0, None),
    ]


def test_raw_format_profile(answer):
    raw = [
        make_complaint("12", "2024-02-29"),
        make_complaint("07", "2023-02-29"),
        make_complaint("1.5", None),
    ]
    assert answer(
        "raw_format_profile",
        "column_name IN ('complaint_id', 'date_received')",
        raw_complaints=raw,
    ) == [
        ("complaint_id", "9.9", 1, 0),
        ("complaint_id", "99", 2, 2),
        ("date_received", None, 1, 0),
        ("date_received", "9999-99-99", 2, 1),
    ]


def test_export_member_profile(answer):
    exports = [
        make_export_file(
            1,
            "2024-02-01",
            "2024-01-05",
            [{"timely": "Yes", "new": 1.5}, {"timely": None}],
        ),
        make_export_file(2, "2024-02-02", "2024-01-05", [{"timely": "No"}]),
        make_export_file(
            3, "2024-02-03", "2024-01-05", '[{"_source": {"timely": "No"}}, 5]'
        ),
    ]
    assert answer("export_member_profile", api_exports=exports) == [
        ("new", "number", 1, "2024-02-01", "2024-02-01", None),
        ("timely", "null", 1, "2024-02-01", "2024-02-01", "timely_response"),
        ("timely", "string", 2, "2024-02-01", "2024-02-02", "timely_response"),
    ]


def test_category_rule_profile(answer):
    raw = [
        make_complaint(1, product=product)
        for product in ["Bank loan DEBT", "Bank loan DEBT", "Prepaid", None]
    ]
    assert answer("category_rule_profile", raw_complaints=raw) == [
        (None, 1, "Other", ""),
        ("Bank loan DEBT", 2, "Lending", "Banking, Debt"),
        ("Prepaid", 1, "Cards", ""),
    ]


def test_dim_geography_maps_state_codes_to_name_and_region(answer):
    regions = {
        "Northeast": """CT Connecticut, DE Delaware, ME Maine, MD Maryland, MA Massachusetts, NH New Hampshire,
            NJ New Jersey, NY New York, PA Pennsylvania, RI Rhode Island, VT Vermont""",
        "South": """AL Alabama, AR Arkansas, DC District of Columbia, FL Florida, GA Georgia, KY Kentucky, LA Louisiana,
            MS Mississippi, NC North Carolina, OK Oklahoma, PR Puerto Rico, SC South Carolina, TN Tennessee, TX Texas,
            VA Virginia, WV West Virginia""",
        "Midwest": """IL Illinois, IN Indiana, IA Iowa, KS Kansas, MI Michigan, MN Minnesota, MO Missouri, NE Nebraska,
            ND North Dakota, OH Ohio, SD South Dakota, WI Wisconsin""",
        "West": """AK Alaska, AZ Arizona, CA California, CO Colorado, HI Hawaii, ID Idaho, MT Montana, NV Nevada,
            NM New Mexico, OR Oregon, UT Utah, WA Washington, WY Wyoming""",
        "Other": "AA Armed Forces Americas, AE Armed Forces Europe, AP Armed Forces Pacific",
    }
    states = sorted(
        (*state.split(maxsplit=1), region)
        for region in regions
        for state in regions[region].split(",")
    )
    assert len(states) == 55
    raw = [make_complaint(1, state=code) for code, *_ in states]
    assert answer("dim_geography", raw_complaints=raw) == [
        (key, *state) for key, state in enumerate(states, 1)
    ]
