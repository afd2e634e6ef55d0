"""Unit tests for scalar column expressions and calendar helpers."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col

from plaintmart.functions.calendar import (
    DayRange,
    calendar_until,
    day_literal,
    completed_periods,
    is_in_days,
    time_literal,
    twelve_months_before,
)
from plaintmart.functions.categories import category_of
from plaintmart.functions.parsing import all_non_empty, is_yes, parse_day, parse_id
from plaintmart.functions.ratios import percent, ratio_exceeds
from plaintmart.functions.states import STATES_BY_REGION, state_name, state_region
from plaintmart.functions.words import mentions, find_word_occurrences, split_words
from plaintmart.models.dimensions import GEOGRAPHY, PRODUCT, build_date_dimension
from tests.builders import values


def assert_maps(spark, expression: Column, expected: dict) -> None:
    input_df = spark.createDataFrame(
        pa.table({"text": pa.array(expected, pa.string())})
    )
    assert dict(input_df.select("text", expression).collect()) == expected


def test_parse_id_accepts_only_ascii_signed_64_bit_integers(spark):
    valid = {
        "007": 7,
        " +7\t": 7,
        "-3": -3,
        "3000000000": 3_000_000_000,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        None,
        "",
        "abc",
        "1.5",
        "1.",
        "1e3",
        "0x1F",
        "１２",
        "7\x00",
        "- 7",
        "7 7",
        str(2**63),
    ]
    assert_maps(spark, parse_id("text"), {**valid, **dict.fromkeys(invalid)})


def test_parse_day_uses_first_ten_characters(spark):
    valid = {
        "2024-01-05T23:30:00-05:00": date(2024, 1, 5),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        None,
        "",
        "2024",
        "2024-02-30",
        "2024-1-05",
        "2024-01-5 ",
        " 2024-01-05",
        "0000-01-01",
        "01/05/2024",
    ]
    assert_maps(spark, parse_day("text"), {**valid, **dict.fromkeys(invalid)})


def test_is_yes_ignores_case_and_does_not_trim(spark):
    assert_maps(
        spark,
        is_yes("text"),
        {"Yes": True, "YES": True, " yes": False, "Y": False, "": False, None: False},
    )


def test_whitespace_counts_as_non_empty(spark):
    assert_maps(
        spark, all_non_empty("text"), {"text": True, " ": True, "": False, None: False}
    )


def test_product_maps_to_first_matching_category(spark):
    expected = {
        "Student loan debt": "Lending",
        "Bank credit card": "Cards",
        "Bankruptcy debt": "Banking",
        "CREDIT REPAIR": "Debt",
        "credit-card": "Other",
        "": "Other",
        None: "Other",
    }
    assert_maps(spark, category_of("text"), expected)


def test_unknown_states_use_code_as_name_and_other_as_region(spark):
    assert [len(states) for states in STATES_BY_REGION.values()] == [11, 16, 12, 13, 3]
    assert_maps(
        spark,
        state_name("text"),
        {"MD": "Maryland", "GU": "GU", "ca": "ca", "": "", None: None},
    )
    assert_maps(
        spark,
        state_region("text"),
        {"MD": "Northeast", "PR": "South", "GU": "Other", "": "Other"},
    )


def test_null_dimension_keys_produce_null_attributes(spark):
    null_keys_df = spark.sql(
        "SELECT string(NULL) AS product, string(NULL) AS state_abbrev"
    )
    enriched_df = GEOGRAPHY.describe(PRODUCT.describe(null_keys_df))
    assert values(enriched_df, "product_category", "state_name", "region") == [
        (None, None, None)
    ]


def test_percent_rounds_exact_fraction_half_up(spark):
    fractions_df = spark.range(1, 260).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    for denominator, numerator, actual in fractions_df.select(
        "*", percent(col("part"), col("whole"))
    ).collect():
        assert actual == float(
            (Decimal(100 * numerator) / denominator).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
        )
    assert spark.range(1).select(percent(col("id"), col("id"))).first()[0] is None


def test_ratio_comparison_is_exact_beyond_double_precision(spark):
    numbers_df = spark.sql("SELECT :huge AS huge, :huge + 1 AS next", {"huge": 2**62})
    larger = ("next", "huge")
    smaller = ("huge", "huge")
    comparisons = [
        ratio_exceeds(larger, smaller),
        ratio_exceeds(smaller, larger),
        ratio_exceeds(larger, larger),
    ]
    assert tuple(numbers_df.select(comparisons).first()) == (True, False, False)


def test_phrases_match_only_at_word_boundaries(spark):
    expected = {
        "AT Work.": True,
        "éat work_": True,
        "that work": False,
        "at  work": False,
        "at work2": False,
    }
    assert_maps(
        spark,
        mentions("text", "at work"),
        {**expected, "x " * 50_000 + "at work": True},
    )


def test_word_extraction_returns_every_occurrence_in_lowercase(spark):
    assert_maps(
        spark,
        find_word_occurrences("text", ["card", "cards"]),
        {"Card, CARDS; discard card": ["card", "cards", "card"]},
    )
    expected_tokens = {
        'Él pagó (twice!),\n"THE  e-mail".': ["él", "pagó", "twice", "the", "e-mail"],
        " ": [],
        None: None,
    }
    assert_maps(spark, split_words("text"), expected_tokens)


@settings(max_examples=10, deadline=None, database=None)
@given(st.datetimes())
def test_date_and_timestamp_literals_round_trip(spark, timestamp):
    day = timestamp.date()
    literals_df = spark.range(1).select(
        day_literal(day).alias("day"), time_literal(timestamp).cast("string")
    )
    actual_day, actual_timestamp, *membership_flags = literals_df.select(
        "*", is_in_days("day", [date.min, day]), is_in_days("day", [])
    ).first()
    assert (actual_day, datetime.fromisoformat(actual_timestamp), membership_flags) == (
        day,
        timestamp,
        [True, False],
    )


def test_calendar_spans_start_date_through_as_of_date():
    assert calendar_until(date(2019, 12, 31)).length == 0
    assert calendar_until(date(2026, 8, 31)).length == 2435
    assert calendar_until(date(2035, 1, 1)) == DayRange(
        date(2020, 1, 1), date(2035, 1, 1)
    )


def test_reporting_periods_are_relative_to_as_of_date():
    assert completed_periods(date(2026, 1, 1), "quarter").last == date(2025, 12, 31)
    assert completed_periods(date(2026, 8, 31), "quarter").last == date(2026, 6, 30)
    assert completed_periods(date(2026, 8, 31), "year").last == date(2025, 12, 31)
    assert twelve_months_before(date(2024, 3, 15)) == DayRange(
        date(2023, 3, 1), date(2024, 2, 29)
    )


def test_day_range_matches_date_strings_through_end_of_last_day(spark):
    in_range = ["2023-12-01", "2023-12-31T23:59:59-05:00", "2023-12-31😀"]
    out_of_range = ["2023-11-30T23:59:59", "2024-01-01"]
    december = DayRange(date(2023, 12, 1), date(2023, 12, 31))
    assert_maps(
        spark,
        december.covers_text("text"),
        {**dict.fromkeys(in_range, True), **dict.fromkeys(out_of_range, False)},
    )


def test_date_dimension_has_iso_weeks_and_inclusive_period_bounds(spark):
    dim_date_df = build_date_dimension(spark, calendar_until(date(2026, 8, 31))).rows
    year_boundary_df = dim_date_df.filter("date_key IN (20210101, 20241230)")
    assert values(year_boundary_df, "year", "week_of_year", "month_name") == [
        (2021, 53, "January"),
        (2024, 1, "December"),
    ]
    for flag, bounds in {
        "is_covid_period": (20200301, 20210630),
        "is_rate_hike_period": (20220301, 20230731),
    }.items():
        assert (
            tuple(
                dim_date_df.filter(flag)
                .selectExpr("min(date_key)", "max(date_key)")
                .first()
            )
            == bounds
        )
