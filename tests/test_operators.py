"""Tests for the generic operators, checked against brute-force reference implementations."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import desc

from plaintmart.operators.components import connected_components
from plaintmart.operators.effects import fit_regularised_effects
from plaintmart.operators.frames import (
    fill_grid,
    create_dataframe,
    repartition_small_scan,
)
from plaintmart.operators.numbering import assign_surrogate_keys, number_rows
from plaintmart.operators.ranking import rank_by_count, rank_non_null
from plaintmart.operators.spelling import find_single_edit_pairs
from tests.builders import values


def expected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}


def test_surrogate_keys_are_sequential_in_code_point_order_across_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )
    rng = random.Random(0)
    names = [
        None,
        "",
        " ",
        "a",
        "B",
        "é",
        "Ｚ",
        "😀",
        *(f"{rng.random():.4f}" for _ in range(2000)),
    ]
    rows = [(name, rng.choice(["", "x", "y"])) for name in names * 2] + [
        ("a", "x")
    ] * 2000
    input_df = create_dataframe(
        spark, {"name": "string", "kind": "string"}, rows
    ).repartition(5)

    key_tables = assign_surrogate_keys(
        input_df, {"pair_key": ["name", "kind"], "name_key": ["name"]}
    )

    pairs = sorted({row for row in rows if row[0] is not None})
    assert values(key_tables["pair_key"].rows, "pair_key", "name", "kind") == [
        (k, *p) for k, p in enumerate(pairs, 1)
    ]
    assert values(key_tables["name_key"].rows, "name_key", "name") == list(
        enumerate(sorted(set(names) - {None}), 1)
    )
    assert key_tables["name_key"].rows.rdd.getNumPartitions() == 23
    assert 0 < key_tables["name_key"].size_bytes < key_tables["pair_key"].size_bytes


def test_histogram_ranks_match_window_ranks(spark):
    counts_df = spark.range(3000).selectExpr(
        "id", "id % 3 AS month", "1 + pmod(hash(id), 1 + id % 40) AS n"
    )
    expected_df = counts_df.selectExpr(
        "id", "rank() OVER (PARTITION BY month ORDER BY n DESC) AS place"
    )
    assert values(
        rank_by_count(counts_df, ["month"], "n", "place"), "id", "place"
    ) == values(expected_df, "id", "place")


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(400)]
    hub_edges = [(1000, node) for node in range(1001, 1400)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges = [
        *chain_edges,
        *hub_edges,
        *random_edges,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
        (-9, -9),
    ]

    labels = connected_components(
        create_dataframe(spark, {"a": "bigint", "b": "bigint"}, edges)
    ).collect()

    assert len(labels) == len({row.node for row in labels})
    assert expected_components(labels) == expected_components(edges)


def test_single_edit_pairs_have_edit_distance_one_and_preserve_connectivity(spark):
    def is_one_edit_apart(left: str, right: str) -> bool:
        shorter, longer = sorted([left, right], key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(left, right, strict=True)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    texts = [
        "".join(letters)
        for length in (5, 6, 7)
        for letters in product("abc", repeat=length)
    ]
    forms = random.Random(0).sample(texts, 200)
    pairs = find_single_edit_pairs(
        create_dataframe(spark, {"node": "bigint", "form": "string"}, enumerate(forms))
    ).collect()

    assert all(is_one_edit_apart(forms[a], forms[b]) for a, b in pairs)
    reference_pairs = [
        (a, b)
        for a, b in combinations(range(len(forms)), 2)
        if is_one_edit_apart(forms[a], forms[b])
    ]
    assert expected_components(pairs) == expected_components(reference_pairs)
    assert len(expected_components(pairs)) > 5


def test_regularised_effects_match_dense_ridge_regression(spark):
    rng = np.random.default_rng(0)
    num_units, num_levels, penalty = 12, 4, 20.0
    unit = np.minimum(rng.integers(0, 18, 900), num_units - 1)
    level = (unit + rng.integers(0, 2, len(unit))) % num_levels
    outcome = rng.random(len(unit)) < 0.3 + 0.1 * level + 0.02 * unit
    cells = [
        (int(u), f"level {v}", int(mask.sum()), int(outcome[mask].sum()))
        for u, v in set(zip(unit, level, strict=True))
        for mask in [(unit == u) & (level == v)]
    ]
    design = np.hstack([np.eye(num_units)[unit], np.eye(num_levels)[level]])
    expected = np.linalg.solve(
        design.T @ design + np.diag([penalty] * num_units + [0] * num_levels),
        design.T @ outcome,
    )

    input_df = create_dataframe(
        spark,
        {"unit": "int", "level": "string", "n": "bigint", "total": "bigint"},
        cells,
    )
    effects = values(fit_regularised_effects(input_df, penalty), "unit", "effect")

    assert [effect for _, effect in effects] == pytest.approx(
        expected[:num_units], abs=1e-9
    )


def test_fill_grid_zero_fills_counts_and_preserves_grid_nulls(spark):
    grid_df = create_dataframe(
        spark, {"key": "int", "size": "int"}, [(1, None), (2, 5)]
    )
    counts_df = create_dataframe(spark, {"key": "int", "n": "bigint"}, [(2, 7), (3, 9)])
    assert values(fill_grid(counts_df, grid_df, ["key"]), "key", "size", "n") == [
        (1, None, 0),
        (2, 5, 7),
    ]


def test_only_input_with_few_partitions_is_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=cores + 1)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        repartition_small_scan(
            spark.range(0, 100, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )
    sizes = {"a": 1, "hot": 3000, "small": 40, "z": 200}
    rows = [(group, value) for group, size in sizes.items() for value in range(size)]
    input_df = create_dataframe(
        spark,
        {"list": "string", "value": "bigint"},
        random.Random(0).sample(rows, len(rows)),
    )

    numbered_df = number_rows(input_df, ["list"], [desc("value")])

    assert values(numbered_df, "list", "value", "position") == [
        (group, n, sizes[group] - n) for group, n in rows
    ]
    assert number_rows(input_df.limit(0), ["list"], ["value"]).isEmpty()


def test_null_values_are_unranked_and_do_not_affect_other_ranks(spark):
    rows = [
        (1, "a", 5.0),
        (1, "b", None),
        (1, "c", 5.0),
        (1, "d", 2.0),
        (1, None, None),
        (2, "a", 1.0),
    ]
    rates_df = create_dataframe(
        spark, {"year": "bigint", "state": "string", "rate": "double"}, rows
    )
    ranked_df = rates_df.withColumn("rank", rank_non_null("rate", "year", "state"))
    assert {row[:3]: row.rank for row in ranked_df.collect()} == dict(
        zip(rows, [1, None, 1, 3, None, 1], strict=True)
    )
