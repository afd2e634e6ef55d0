"""Tests for the dashboard rollup: which partitions are recomputed, and consistency with a full recompute."""

from datetime import date

import pytest

from plaintmart.dashboard.panels import build_all_panels
from plaintmart.dashboard.rollup import ROLLUP, query_rollup_panels, update_rollup
from plaintmart.dashboard.selection import Selection
from plaintmart.functions.calendar import DayRange, calendar_until
from plaintmart.loading.raw_table import RawTable
from plaintmart.models.mart import derive_star_from_staging
from plaintmart.models.staging import stage
from plaintmart.storage.table import Table
from tests.builders import make_complaint, list_parquet_files, make_input_df
from tests.comparison import assert_same_table
from tests.faults import simulate_restart, stopping

AS_OF = date(2024, 2, 6)
STORED_COMPLAINTS = [
    make_complaint(1, "2019-12-31", product="Mortgage"),
    *[
        make_complaint(
            2, "2023-06-01", product="Mortgage", state="CA", timely_response="Yes"
        )
    ]
    * 3,
    make_complaint(
        3, "2024-01-05", product="Prepaid", state="", consumer_disputed="yes"
    ),
    make_complaint(4, "2024-02-05", company_response_to_consumer="Paid"),
    make_complaint(5, "2024-02-20"),
    make_complaint(6, "junk"),
    make_complaint("n/a", "2022-01-01"),
]


@pytest.fixture
def raw(spark, raw):
    return raw.seed(make_input_df(spark, "raw_complaints", STORED_COMPLAINTS))


def assert_rollup_matches_recompute(raw, as_of):
    expected_df = build_all_panels(
        derive_star_from_staging(stage(raw.read()), calendar_until(as_of))
    )
    assert_same_table(
        query_rollup_panels(raw.warehouse, Selection()).toArrow(), expected_df.toArrow()
    )


def test_only_changed_partitions_are_recomputed(spark, raw):
    assert update_rollup(raw, AS_OF) == {
        "2019-12",
        "2022-01",
        "2023-06",
        "2024-01",
        "2024-02",
        "undated",
    }
    assert update_rollup(raw, AS_OF) == set()

    raw.append(
        make_input_df(
            spark,
            "raw_complaints",
            [make_complaint(7, "2023-06-02"), make_complaint(8, "2021-03-03")],
        )
    )
    raw.delete(DayRange(date(2024, 1, 1), date(2024, 1, 31)))
    assert update_rollup(raw, AS_OF) == {"2021-03", "2023-06", "2024-01"}
    assert_rollup_matches_recompute(raw, AS_OF)


def test_future_dated_complaint_is_assigned_a_month_once_calendar_covers_it(raw):
    update_rollup(raw, AS_OF)
    assert update_rollup(raw, date(2024, 3, 1)) == {"2024-02"}
    assert update_rollup(raw, date(2024, 3, 2)) == set()
    assert_rollup_matches_recompute(raw, date(2024, 3, 2))


def test_retrying_interrupted_update_does_not_double_count(warehouse, raw):
    with stopping(Table, "replace", lambda table, _: table.spec == ROLLUP, after=True):
        update_rollup(raw, AS_OF)

    raw = RawTable(simulate_restart(warehouse))
    update_rollup(raw, AS_OF)
    assert_rollup_matches_recompute(raw, AS_OF)


def test_read_during_update_returns_complete_counts_and_writes_nothing(raw, location):
    with stopping(Table, "_insert"):
        update_rollup(raw, AS_OF)
    files_before = list_parquet_files(location)

    assert_rollup_matches_recompute(raw, AS_OF)
    assert list_parquet_files(location) == files_before


def test_rejects_date_range_filter(warehouse):
    with pytest.raises(ValueError, match="not days"):
        query_rollup_panels(warehouse, Selection(days=DayRange(AS_OF, AS_OF)))
