"""Generate small synthetic input tables dominated by edge-case values."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from plaintmart.sources.bodies import RENAMED_FIELDS
from plaintmart.sources.inputs import SCHEMAS
from tests.builders import add_parquet_file, make_export_file, make_scrape_result

EDGE_CASE_IDS = [
    *(
        None,
        "",
        "n/a",
        "1.5",
        "1e3",
        "0x1F",
        "１２",
        "1_0",
        "7\x00",
        " 7",
        "+",
        "9223372036854775808",
    ),
    *(
        "007",
        " 7 ",
        "\t8\n",
        "+9",
        "-3",
        "-0",
        "9223372036854775807",
        "-9223372036854775808",
        "0" * 30 + "5",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "n/a",
        "2024",
        "2024-1-5",
        " 2024-01-05",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "２０２４-01-05",
    ),
    *(
        "2019-12-31",
        "2020-01-01",
        "2020-02-29",
        "2020-03-01",
        "2021-06-30",
        "2021-07-01",
        "2022-03-01",
        "2023-07-31",
    ),
    *(
        "2023-01-14",
        "2023-01-15",
        "2023-02-10",
        "2023-04-10T23:59:59-05:00",
        "2023-04-11",
        "2024-01-05junk",
    ),
    *(
        "2024-07-31",
        "2024-08-01",
        "2025-07-31",
        "2025-08-01",
        "2025-12-31",
        "2026-03-31",
        "2026-06-30",
        "2026-07-31",
    ),
]
TEXT_VALUES_BY_COLUMN = {
    "product": [
        *(
            None,
            "",
            " ",
            "Mortgage",
            "Mortgage",
            "HOME MORTGAGE",
            "Mortgage ",
            "Student loan debt",
            "Bank credit card",
        ),
        *(
            "Bankruptcy debt",
            "credit-card",
            "CREDIT REPAIR",
            "Crédito",
            "Crédito",
            "Ｚ plan",
            "😀 plan",
            "Prepaid",
        ),
    ],
    "sub_product": [None, "", "Unknown", "Fixed"],
    "issue": [None, "", "Fees", "Fees", "fees", "Delay"],
    "sub_issue": [None, "", "Unknown", "Again"],
    "consumer_complaint_narrative": [
        *(
            None,
            "",
            " ",
            "REWARDS, rewards!",
            "no rewardsx or xrewards",
            "the interest  rate",
            "Interest Rate\nrose",
        ),
        *(
            "érefinanceé",
            "refinance2",
            "called me at work_",
            "at worK",
            "Kforeclosure",
            "😀" * 70,
            "a" * 64,
        ),
    ],
    "company_public_response": [None, "", "No comment"],
    "company": [
        *(
            None,
            "",
            "...",
            "---",
            "😀",
            "Ｚ",
            "Acme",
            "ACME.",
            "Acne",
            "O'Hare \\ Sons",
            "${env:HOME}",
        ),
        *(
            "Northwind Bank",
            "Northwind Bank",
            "Northwind Bank",
            "Northwind Banks",
            "Northwynd Banks",
            "Nrthwynd Banks",
        ),
        *("abcdefghi", "abcdefghij", "abcdefghix", "bacdefghij"),
    ],
    "state": [
        None,
        "",
        "CA",
        "CA",
        "CA",
        "ca",
        "TX",
        "TX ",
        "NY",
        "MD",
        "PR",
        "GU",
        "AE",
        "WY",
        "O'K",
    ],
    "zip_code": [
        None,
        "",
        "12",
        "123XX",
        "XXXXX",
        "00501",
        "94105",
        "１２３45",
        "10001",
        "73301",
        "60601",
    ],
    "tags": [
        None,
        "",
        ",",
        "Senior",
        " Senior ,,Senior",
        "Senior, Military",
        "military\t",
    ],
    "consumer_consent_provided": [None, "", "Given"],
    "submitted_via": [None, "", "Web", "Phone"],
    "company_response_to_consumer": [
        None,
        "",
        *(f"Outcome {number}" for number in range(11)),
    ],
    "timely_response": [None, "", "Yes", "Yes", "YES", " Yes", "Y", "No"],
    "consumer_disputed": [None, "yEs", "No", "N/A"],
}
JSON_VALUES = [
    None,
    True,
    False,
    0,
    0.0,
    12,
    -7,
    12.0,
    0.5,
    [],
    {},
    ["a", 1],
    {"z": 1, "a": [0]},
    "0",
    "true",
    "[]",
]

# Deliberately corrupted or empty responses.
BODIES_WITHOUT_HITS = [
    *(
        None,
        "",
        " \n",
        "null",
        " [ ] ",
        "[] []",
        "[]x",
        '[{"_source": {}}',
        "<html>Busy</html>",
        '{"error": 1}',
        '""',
    ),
    *(
        "7",
        "[null]",
        "[[]]",
        '[{"_id": 1}]',
        '[{"_source": []}]',
        '[{"_SOURCE": {}}]',
        '[{"_source": {}}, 3]',
    ),
]

_LAST_STORED_DAY = date(2026, 8, 3)
_CATEGORIES = ["Lending", "Cards", "Banking", "Debt", "Other"]


def _generate_complaint(rng: random.Random, day: date) -> dict:
    sent_date = day + timedelta(rng.choice([-1, 0, 0, 1, 2, 40]))
    return {
        "complaint_id": (
            rng.choice(EDGE_CASE_IDS)
            if rng.random() < 0.15
            else str(day.day * 100 + rng.randrange(6))
        ),
        "date_received": (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.2
            else f"{day}T12:00:00-05:00"
        ),
        "date_sent_to_company": (
            rng.choice(EDGE_CASE_DATES) if rng.random() < 0.1 else str(sent_date)
        ),
        **{
            column: rng.choice(choices)
            for column, choices in TEXT_VALUES_BY_COLUMN.items()
        },
    }


def _generate_raw_complaints(rng: random.Random) -> list[dict]:
    day_offsets = [rng.randrange(rng.choice([10, 40, 2400])) for _ in range(900)]
    rows = [
        _generate_complaint(rng, _LAST_STORED_DAY - timedelta(offset))
        for offset in day_offsets
    ]
    hot_key_row = {
        **rows[0],
        "complaint_id": "42",
        "date_received": "2024-05-06",
        "product": "Mortgage",
        "state": "CA",
    }
    return [*rows, *rows[:30], *[hot_key_row] * 450]


def _source(rng: random.Random, row: dict) -> dict:
    source = {
        RENAMED_FIELDS.get(column, column): value for column, value in row.items()
    }
    if rng.random() < 0.4:
        source[rng.choice(list(source))] = rng.choice(JSON_VALUES)
        del source[rng.choice(list(source))]
        source["Product"] = {"unknown": "member"}
    return source


def _generate_api_exports(rng: random.Random, raw_complaints: list[dict]) -> list[dict]:
    run_times = ["2026-08-02T06:00", "2026-08-06T06:00", "2026-08-06T06:00:00.000001"]
    run_times += ["2026-08-20T06:00", "2026-09-01T06:00"]
    days = [date(2019, 12, 31), date(2021, 5, 5), date(2026, 8, 31), date(2026, 9, 1)]
    days += [_LAST_STORED_DAY + timedelta(offset) for offset in range(-9, 4)]
    bodies_without_hits = iter(BODIES_WITHOUT_HITS * 10)
    files = []
    for run_at in run_times:
        for day in rng.sample(days, 12):
            existing_rows = [
                row
                for row in raw_complaints
                if (row["date_received"] or "").startswith(str(day))
            ]
            for _ in range(rng.randint(1, 2)):
                rows = [
                    *rng.sample(existing_rows, min(len(existing_rows), 3)),
                    *(_generate_complaint(rng, day) for _ in range(3)),
                ]
                hits_json = json.dumps(
                    [{"_source": _source(rng, row)} for row in rows],
                    indent=rng.choice([None, 2]),
                )
                files.append(
                    (
                        run_at,
                        str(day),
                        next(bodies_without_hits) if rng.random() < 0.3 else hits_json,
                    )
                )
    rng.shuffle(files)
    return [make_export_file(file_id, *file) for file_id, file in enumerate(files)]


def _generate_page_tables(rng: random.Random) -> dict[str, list[dict]]:
    bodies = [
        None,
        "",
        " ",
        "Mortgage, mortgage; REFINANCE",
        "card_rewards é interest",
        "calls at worK",
        "work 😀",
    ]
    titles = [None, "", "Guide", " 💡" * 40]
    timestamps = ["2026-08-01T06:00", "2026-08-24T06:00", "2026-08-31T06:00"]
    urls = [f"https://site{i % 3}.example/{i}" for i in range(40)] + ["not a url", ""]
    return {
        "scrape_results": [
            make_scrape_result(
                result_id,
                rng.choice(timestamps),
                rng.choice(urls[5:]),
                rng.choice(bodies),
                rng.choice(titles),
            )
            for result_id in range(90)
        ],
        "scraped_content": [
            {
                "url": url,
                "title": rng.choice(titles[1:]),
                "markdown": rng.choice(bodies[1:]),
                "scraped_at": datetime.fromisoformat(timestamps[1]),
            }
            for url in urls[:35]
        ],
        "pages": [
            {"page_id": page_id, "url": None, "html": html}
            for page_id, html in enumerate(
                [None, "", "<", "<title>T</title><p>a<b>b", "<!-- open"]
            )
        ],
    }


def _generate_filter_selections(rng: random.Random) -> list[dict]:
    def generate_selection(options: list, unknown_value: object) -> list | None:
        subset = rng.sample(options, 2)
        return rng.choice(
            [
                None,
                [],
                [None],
                options[::-1] + [None] + subset,
                [*options, unknown_value],
                [unknown_value],
                subset,
                subset,
            ]
        )

    states = sorted(set(TEXT_VALUES_BY_COLUMN["state"]) - {None})
    return [
        {
            "selection_id": selection_id,
            "chosen_at": datetime(2026, 8, 5),
            "categories": generate_selection(_CATEGORIES, "cards"),
            "years": generate_selection(list(range(2020, 2027)), 0),
            "states": rng.choice(
                [generate_selection(states, "ZZ"), [*states[1:], "ZZ"], [""]]
            ),
        }
        for selection_id in range(150)
    ]


def _generate_lookup_tables(rng: random.Random) -> dict[str, list[dict]]:
    populations = {
        "CA": 39_000_000,
        "TX": 30_000_000,
        "NY": 30_000_000,
        "MD": 0,
        "PR": None,
    }
    populations |= {"WY": 500_000, "VT": 600_000}
    search_demand = [
        {
            "line_id": line_id,
            "search_day": date(2026, 7, 15) - timedelta(rng.randrange(300)),
            "state": rng.choice(TEXT_VALUES_BY_COLUMN["state"]),
            "product_category": rng.choice([None, *_CATEGORIES]),
            "searches": rng.choice([None, 0, 5, 5, 10**15]),
        }
        for line_id in range(300)
    ]
    return {
        "state_population": [
            {"state": state, "population": population}
            for state, population in populations.items()
        ],
        "search_demand": search_demand + search_demand[:100],
        "company_volumes": [
            {
                "company": rng.choice(
                    ["Acme", "Acne", "", "Northwind Bank", "Unheard Of"]
                ),
                "report_year": rng.choice([2019, 2024, 2025, 2026]),
                "business_line": rng.choice([None, "Homes", "Cars"]),
                "loan_volume_usd": rng.choice([None, 0, -5, 10**9]),
            }
            for _ in range(45)
        ],
        "rate_decisions": [
            {
                "decided_on": date.fromisoformat(day),
                "change_bp": rng.choice([-25, 0, 50]),
            }
            for day in (
                "2019-01-01",
                "2024-03-07",
                "2024-04-06",
                "2024-05-07",
                "2024-06-06",
                "2026-06-20",
            )
        ],
        "alert_rules": [
            {
                "rule_id": rule_id,
                "product_category": rng.choice([*_CATEGORIES, "lending"]),
                "state": rng.choice([None, *populations, "GU"]),
                "max_per_100k": rng.choice([-1.0, 0.0, 0.005, 0.2]),
            }
            for rule_id in range(40)
        ],
    }


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write each input table as two Parquet files and return the data directory."""
    rng = random.Random(seed)
    raw_complaints = _generate_raw_complaints(rng)
    tables = {
        "raw_complaints": raw_complaints,
        "api_exports": _generate_api_exports(rng, raw_complaints),
        "filter_selections": _generate_filter_selections(rng),
        **_generate_page_tables(rng),
        **_generate_lookup_tables(rng),
    }
    for table, rows in tables.items():
        add_parquet_file(data_dir, table, rows[0::2])
        add_parquet_file(data_dir, table, rows[1::2])
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write each input table with no rows and return the data directory."""
    for table in SCHEMAS:
        add_parquet_file(data_dir, table, [])
    return str(data_dir)
