"""Test source mixing: hand-computed targets, sampling rates against iterative scaling, and rounding error."""

import random
from collections import Counter

import numpy as np
import pytest

from plaintmart.llm import queries
from plaintmart.llm.mixing import (
    SLACK,
    mix_sources,
    explode_copies,
    assign_round_robin_weights,
)
from plaintmart.operators.frames import create_dataframe
from tests.builders import values
from tests.llm.corpora import spaced_words, stored_rows


def make_document_sizes_df(spark, rows):
    schema = {"doc_id": "bigint", "source": "string", "size": "bigint"}
    return create_dataframe(
        spark, schema, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )


def weights(spark, rows):
    return create_dataframe(spark, {"source": "string", "weight": "double"}, rows)


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs_df = make_document_sizes_df(
        spark, [(source, 1) for source in ["😀", None, "b", "", "Ｚ", "B", "b", "1"]]
    )
    assert dict(assign_round_robin_weights(docs_df, [3, 1, 2]).collect()) == {
        "": 3,
        "1": 1,
        "B": 2,
        "b": 3,
        "Ｚ": 1,
        "😀": 2,
        None: 3,
    }


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    rows = (
        [("a", 10)] * 10
        + [("b", 10)] * 60
        + [(None, 10)] * 30
        + [("d", 0), ("d", None), ("a", -5)]
    )
    weights_df = weights(
        spark,
        [("a", 3.0), ("b", 0.5), ("b", 0.5), (None, 2.0), ("d", 1.0), ("absent", 9.0)],
    )

    mixed_df = mix_sources(
        make_document_sizes_df(spark, rows), weights_df, budget_ratio=1.5
    )

    sampled_sizes_df = mixed_df.selectExpr(
        "source", "source_size", "target", "copies * size AS taken"
    )
    totals_df = sampled_sizes_df.groupBy("source", "source_size", "target").sum("taken")
    expected = [
        (None, 300, 600, 600),
        ("a", 100, 200, 200),
        ("b", 600, 700, 700),
        ("d", 0, 0, 0),
    ]
    assert values(totals_df, *totals_df.columns) == expected
    assert explode_copies(mixed_df).select("doc_id", "copy").distinct().count() == 150


def test_unweighted_source_gets_no_copies_and_oversized_budget_is_capped(spark):
    mixed_df = mix_sources(
        make_document_sizes_df(spark, [("a", 5), ("a", 500), ("b", 7)]),
        weights(spark, [("a", 1.0)]),
        9.0,
        max_copies=3,
    )
    assert values(mixed_df, "doc_id", "target", "copies") == [
        (0, 1515, 3),
        (1, 1515, 3),
        (2, 0, 0),
    ]


def test_sampling_rates_match_iterative_scaling(spark):
    sizes = np.array([10, 100, 1000])
    doc_counts = np.array([[900, 60, 1], [100, 50, 20], [300, 100, 5]])
    rows = [
        (str(source), int(sizes[bucket]))
        for (source, bucket), n in np.ndenumerate(doc_counts)
        for _ in range(n)
    ]
    tokens = doc_counts * sizes
    source_weights = [4.0, 2.0, 3.0]
    targets = tokens.sum() * np.array(source_weights) / sum(source_weights)

    source_factors = np.ones((3, 1))
    length_factors = np.ones(3)
    for _ in range(20_000):
        source_factors *= (
            targets
            / (np.minimum(2, source_factors * length_factors) * tokens).sum(axis=1)
        )[:, None]
        sampled_tokens = (np.minimum(2, source_factors * length_factors) * tokens).sum(
            axis=0
        )
        length_factors *= (
            tokens.sum(axis=0) * length_factors**-SLACK / sampled_tokens
        ) ** 0.5
    expected = np.minimum(2, source_factors * length_factors)

    mixed_df = mix_sources(
        make_document_sizes_df(spark, rows),
        weights(spark, zip("012", source_weights, strict=True)),
    )

    strata = sorted(set(values(mixed_df, "source", "size", "rate")))
    rates = np.reshape([rate for *_, rate in strata], (3, 3))
    assert rates == pytest.approx(expected, rel=2e-3)
    assert rates.max() == 2 and (rates * tokens).sum(axis=1) == pytest.approx(targets)
    uniform_rates = targets / tokens.sum(axis=1)
    assert (
        abs((rates * tokens - tokens).sum(axis=0)).sum()
        < abs(uniform_rates @ tokens - tokens.sum(axis=0)).sum()
    )


def test_rounding_with_skewed_sources_is_accurate_and_independent_of_partitioning(
    spark,
):
    rng = random.Random(0)
    docs_df = make_document_sizes_df(
        spark,
        [(rng.choice("hhhabc"), int(rng.lognormvariate(5, 1))) for _ in range(30_000)],
    )
    weights_df = weights(spark, [("h", 2.0), ("a", 1.0), ("b", 0.1), ("c", 1.2)])

    columns = ["doc_id", "source", "target", "size", "rate", "copies"]
    rows, repartitioned_rows = (
        values(mix_sources(df, weights_df), *columns)
        for df in (docs_df, docs_df.repartition(5))
    )

    assert rows == repartitioned_rows
    assert all(abs(copies - rate) < 1 for *_, rate, copies in rows)
    sampled_words = Counter()
    for _, source, target, size, _, copies in rows:
        sampled_words[source, target] += size * copies
    assert all(
        word_count == pytest.approx(target, rel=1e-3)
        for (_, target), word_count in sampled_words.items()
    )


def test_sample_mix_meets_targets(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    sizes = {
        row["doc_id"]: len(spaced_words(row["text"]))
        for row in stored_rows(sample_dir, "documents")
    }
    targets = {row.source: row.target for row in rows}

    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.01
        )
