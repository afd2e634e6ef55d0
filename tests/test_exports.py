"""Tests for validating and flattening JSON responses, using Python's JSON parser as the reference."""

import json
import random
from datetime import date, datetime

import pytest

from plaintmart.sources.bodies import member_of, parse_bodies
from plaintmart.sources.exports import (
    BAD_ID,
    MISDATED,
    validate_files,
    get_latest_valid_runs,
    read_hits,
    source_rows,
)
from plaintmart.sources.inputs import RAW_COLUMNS
from plaintmart.sources.responses import read_responses
from tests.builders import make_complaint, make_export_file, make_input_df, values
from tests.odd_tables import BODIES_WITHOUT_HITS

VALID_BODY = (
    '[{"_id": "1", "_source": {"complaint_id": 1, "product": "a\\"b\\u00e9]", '
    '"tags": ["x", {"y": -1.5}], "new": null}},\n'
    ' {"_source": {"timely": true, "zip_code": "0", "state": 0}}]'
)


def make_exports_df(spark, bodies):
    files = (
        make_export_file(file_id, "2024-01-06", "2024-01-05", body)
        for file_id, body in enumerate(bodies)
    )
    return make_input_df(spark, "api_exports", files)


def expected_verdict(body: str | None) -> tuple[str, int | None]:
    def reject_constant(constant):
        raise ValueError(constant)

    if not (body or "").strip(" \t\n\r"):
        return "no_body", None
    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "bad_json", None
    if document is None or document == []:
        return "empty", 0
    if not isinstance(document, list):
        return "not_array", None
    if all(
        isinstance(hit, dict) and isinstance(hit.get("_source"), dict)
        for hit in document
    ):
        return "ok", len(document)
    return "bad_hit", None


def generate_corrupted_bodies() -> list[str | None]:
    """Generate synthetic fuzz inputs, including every prefix and suffix of a valid body and random mutations of it."""
    rng = random.Random(0)
    mutations = []
    for _ in range(3000):
        offset = rng.randrange(len(VALID_BODY) + 1)
        token = rng.choice(['"', "", *"[]{},:'\\\t0e-", "NaN", "null"])
        mutations.append(
            VALID_BODY[:offset] + token + VALID_BODY[offset + rng.randrange(3) :]
        )
    truncations = [
        fragment
        for offset in range(len(VALID_BODY) + 1)
        for fragment in (VALID_BODY[:offset], VALID_BODY[offset:])
    ]
    adversarial_bodies = [
        "[],[]",
        "[],null]}",
        '[]],"x":[1',
        "﻿[]",
        "[{'_source': {}}]",
        "/**/[]",
        "\x0c[]",
        VALID_BODY + VALID_BODY,
    ]
    adversarial_bodies += [
        '[],null],"complete":true} <html>junk',
        '[{"_source":{"product":"x"}}]],"parts":[[]',
        '[],[]],"x":[[]',
    ]
    injection_tokens = [
        "[]",
        "null",
        '[{"_source":{}}]',
        *',[]}"',
        "]}",
        '"parts":[',
        '"unreadable":null',
        '"x":',
    ]
    adversarial_bodies += [
        "".join(rng.choices(injection_tokens, k=rng.randint(1, 7))) for _ in range(3000)
    ]
    return [*BODIES_WITHOUT_HITS, *adversarial_bodies, *truncations, *mutations]


def test_validation_matches_strict_json_parser(spark):
    bodies = generate_corrupted_bodies()
    for file in validate_files(make_exports_df(spark, bodies)).collect():
        body = bodies[file.file_id]
        assert (file.status, file.hit_count) == expected_verdict(body), body
        assert file.body == (None if file.status in ("ok", "empty") else body)


def test_validation_is_unchanged_when_all_fields_are_parsed(spark):
    bodies = generate_corrupted_bodies()
    parsed_df = parse_bodies(make_exports_df(spark, bodies), RAW_COLUMNS)
    for body, *actual in parsed_df.selectExpr(
        "body", "status", "array_size(hits)"
    ).collect():
        assert tuple(actual) == expected_verdict(body), body


@pytest.mark.parametrize(
    ("fault", "faulty_hits"), [(MISDATED, [0, 2, 0, None]), (BAD_ID, [0, 0, 3, None])]
)
def test_valid_file_retains_body_only_when_it_has_invalid_hits(
    spark, fault, faulty_hits
):
    misdated_rows = [
        make_complaint(1, "2024-01-04"),
        make_complaint(2, None),
        make_complaint(3),
    ]
    bad_id_rows = [
        make_complaint("n/a"),
        make_complaint(None),
        {**make_complaint(4), "complaint_id": 0},
        make_complaint("0"),
    ]
    files = (
        validate_files(
            make_exports_df(
                spark, [[make_complaint(1)], misdated_rows, bad_id_rows, "[{"]
            ),
            fault,
        )
        .orderBy("file_id")
        .collect()
    )
    assert [file.faulty_hits for file in files] == faulty_hits
    assert [file.body is None for file in files] == [
        count == 0 for count in faulty_hits
    ]


def test_hits_are_read_only_from_ok_files(spark):
    bodies = generate_corrupted_bodies()
    expected = [
        (file_id, hit_index)
        for file_id, body in enumerate(bodies)
        for hit_index in range(expected_verdict(body)[1] or 0)
    ]
    assert (
        values(read_hits(make_exports_df(spark, bodies)), "file_id", "hit_index")
        == expected
    )


def test_known_fields_map_to_columns_and_unknown_fields_are_dropped(spark):
    source = {member_of(column): column for column in reversed(RAW_COLUMNS)}
    source |= {
        "PRODUCT": "other case",
        "timely_response": "the column's name",
        "extra": {"state": "nested"},
    }
    assert values(read_hits(make_exports_df(spark, [[source]])), *RAW_COLUMNS) == [
        RAW_COLUMNS
    ]


def test_missing_and_null_fields_become_empty_strings(spark):
    hits_df = read_hits(
        make_exports_df(
            spark, [[{"complaint_id": "456"}, {"complaint_id": "789", "product": None}]]
        )
    )
    assert values(hits_df, *RAW_COLUMNS) == [
        (complaint_id, *[""] * 17) for complaint_id in ("456", "789")
    ]


def test_falsy_values_become_empty_strings_but_quoted_equivalents_are_preserved(spark):
    expected_by_json = {
        **dict.fromkeys(
            ["0", "-0", "0.0", "-0.00", "0e5", "false", "[ ]", "{ }", '""'], ""
        ),
        **{
            f'"{text}"': text
            for text in ("0", "0.0", "false", "true", "[]", "{}", "null", " a ")
        },
        '"\\u0030"': "0",
        '"\\ud83d\\ude00\\n"': "😀\n",
        "true": "True",
        "-12": "-12",
        **{
            number: number
            for number in ("12.0", "0.0001", "12345678.5", "-0.10", "1e-400", "1E+400")
        },
        '{"a": [0.0001, 0.0, "1.50, \\" 2.50"]}': '{"a":[0.0001,0.0,"1.50, \\" 2.50"]}',
        '"fee: 0.00"': "fee: 0.00",
        "9" * 45: "9" * 45,
        '[ "a b" , 0 ]': '["a b",0]',
        '{"z": 1, "a": {}}': '{"z":1,"a":{}}',
    }
    bodies = ['[{"_source": {"tags": ' + value + "}}]" for value in expected_by_json]
    assert values(read_hits(make_exports_df(spark, bodies)), "file_id", "tags") == list(
        enumerate(expected_by_json.values())
    )


def test_large_file_is_read_without_truncation(spark):
    narrative = "word " * 1_000_000
    sources = [
        make_complaint(complaint_id, zip_code=0) for complaint_id in range(20_000)
    ] + [{"complaint_what_happened": narrative}]
    hits_df = read_hits(make_exports_df(spark, [sources]))
    summary = hits_df.selectExpr(
        "count(*)", "max(zip_code)", "max(length(consumer_complaint_narrative))"
    ).first()
    assert tuple(summary) == (20_001, "", len(narrative))


def test_uses_latest_valid_export_per_day_and_drops_misdated_hits(spark):
    exports_df = make_input_df(
        spark,
        "api_exports",
        [
            make_export_file(9, "2024-01-06", "2024-01-05", [make_complaint(1)]),
            make_export_file(
                2, "2024-01-07", "2024-01-05", [make_complaint(2), make_complaint(2)]
            ),
            make_export_file(
                3,
                "2024-01-07",
                "2024-01-05",
                [make_complaint("junk"), make_complaint(4, "2024-01-04")],
            ),
            make_export_file(4, "2024-01-08", "2024-01-05", [make_complaint(5)]),
            make_export_file(5, "2024-01-08", "2024-01-05", "[{"),
            make_export_file(6, "2024-01-08", "2024-01-06", None),
        ],
    )
    latest_runs = get_latest_valid_runs(validate_files(exports_df))
    assert latest_runs == {date(2024, 1, 5): datetime(2024, 1, 7)}
    assert values(source_rows(exports_df, latest_runs), "complaint_id") == [
        "2",
        "2",
        "junk",
    ]


def test_saved_responses_include_path_metadata_even_when_empty(spark, tmp_path):
    day_dir = tmp_path / "saved responses" / "20240106T060000" / "2024-01-05"
    day_dir.mkdir(parents=True)
    for filename, body in {
        "1.json": VALID_BODY,
        "2.json": "",
        "notes.txt": "not a response",
    }.items():
        (day_dir / filename).write_text(body)
    path_metadata = (datetime(2024, 1, 6, 6), date(2024, 1, 5))
    responses_df = read_responses(spark, str(tmp_path))
    assert values(responses_df, *responses_df.columns) == [
        (1, *path_metadata, VALID_BODY),
        (2, *path_metadata, ""),
    ]

    (day_dir / "stray.json").write_text("[]")
    with pytest.raises(Exception, match="stray.json is not laid out"):
        read_responses(spark, str(tmp_path)).collect()
