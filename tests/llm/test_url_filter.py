"""Test Bloom filter cascades against set membership, and verdicts against brute-force matching. All URLs are fake."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from plaintmart.llm.cascade import BloomFilterCascade
from plaintmart.llm.recipe import url_rules
from plaintmart.llm.url_filter import apply_url_rules
from plaintmart.operators.frames import create_dataframe
from tests.builders import values

VERDICT_CASES = {
    None: ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://A.Example.COM/en/x?y#z": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/", "block"),
    "http://net/es/": ("net", "/es/", "net/es/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "x://a.org?u=http://a.net/es/": ("a.org", "", None, "allow"),
}


def pages(spark, urls):
    return create_dataframe(spark, {"url": "string"}, ([url] for url in urls))


def rules(spark, rows):
    return create_dataframe(
        spark, {"host": "string", "path": "string", "verdict": "string"}, rows
    )


def test_cascade_corrects_first_level_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr(
        "string(id) AS key", "id % 7 = 0 AS listed"
    )
    cascade = BloomFilterCascade.of(keys_df.filter("listed"), keys_df, 60_000)

    assert len(cascade.levels) > 2
    assert sum(len(level.bits) for level in cascade.levels) < 2 * 60_000 / 7
    assert not keys_df.filter(
        cascade.levels[0].may_hold(col("key")) != col("listed")
    ).isEmpty()
    assert keys_df.filter(cascade.holds(col("key")) != col("listed")).isEmpty()


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    verdicts_df = apply_url_rules(pages(spark, VERDICT_CASES), url_rules(spark))
    assert {
        url: tuple(verdict) for url, *verdict in verdicts_df.collect()
    } == VERDICT_CASES


@pytest.mark.parametrize("rules_per_pass", [1000, 150])
def test_verdicts_match_brute_force_rule_evaluation(spark, rules_per_pass):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3, 4)
        for labels in product(["a", "b", "ab"], repeat=count)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for count in range(4)
            for chars in product("x/", repeat=count)
        ),
    ]
    rule_rows = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(250)
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]

    for row in apply_url_rules(
        pages(spark, urls), rules(spark, rule_rows), "block", rules_per_pass
    ).collect():
        matching_rules = [
            (len(host + path), verdict, host + path)
            for host, path, verdict in rule_rows
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, "block", None)
        )[1:]


def test_handles_incomplete_rules_and_empty_rule_set(spark):
    pages_df = pages(
        spark, ["http://a.org/x", "http://b.org/x", "http://c.org/x", None]
    )
    incomplete_rules_df = rules(
        spark,
        [
            ("A.org", None, "deny"),
            ("b.org", "x", "block"),
            ("c.org", "/", None),
            (None, "", "block"),
        ],
    )
    assert values(
        apply_url_rules(pages_df, incomplete_rules_df).filter("verdict = 'block'"),
        "rule",
    ) == ["a.org", "b.org/x"]
    assert (
        values(
            apply_url_rules(pages_df, incomplete_rules_df.limit(0)), "rule", "verdict"
        )
        == [(None, "allow")] * 4
    )
