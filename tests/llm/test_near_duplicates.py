"""Test near-duplicate groups against all-pairs comparison on duplicates, chains, dense clusters and shared passages."""

import random
from itertools import combinations

import pytest

from plaintmart.llm.components import label_components
from plaintmart.llm.crowds import PostingIndex
from plaintmart.llm.forest import LSHForest
from plaintmart.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from plaintmart.operators.frames import create_dataframe
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    spaced_words,
)

EDGE_SCHEMA = {"a": "bigint", "b": "bigint"}


def expected_component_ids(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def find_similar_pairs(sets: list[set]) -> list[tuple[int, int]]:
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
    ]


def shingles(text: str | None, size: int) -> set[tuple]:
    words = spaced_words(text, fold_case=True)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def make_adversarial_corpus() -> list[str | None]:
    rng = random.Random(0)

    def apply_random_edits(words: list[str], num_edits: int) -> str:
        words = list(words)
        for _ in range(num_edits):
            offset = rng.randrange(len(words))
            words[offset : offset + rng.randrange(2)] = rng.choice([[], ["x"], ["y"]])
        return " ".join(words)

    included_base, omitted_base, passage, chain = (
        generate_words(rng, count) for count in (100, 100, 80, 400)
    )
    numbered_words = [f"w{i}" for i in range(104)]
    texts = [" ".join(included_base)] * 30 + [
        apply_random_edits(included_base, rng.randint(1, 7)) for _ in range(300)
    ]
    texts += [apply_random_edits(omitted_base, rng.randint(2, 4)) for _ in range(200)]
    texts += [
        f"{' '.join(passage)} {generate_text(rng, rng.randint(3, 60))}"
        for _ in range(200)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    threshold_boundary_cases = [
        (pair_id, count) for pair_id in range(20) for count in (83, 103 + pair_id % 2)
    ]
    texts += [
        " ".join(f"{pair_id}{word}" for word in numbered_words[:count])
        for pair_id, count in threshold_boundary_cases
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\nb",
        "a b c",
        "É",
        "é",
        "so so so so",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("shingle_words", "split_finely"), [(4, False), (5, True)])
def test_groups_match_all_pairs_comparison(
    spark, configure, shingle_words, split_finely
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": str(not split_finely)})
    texts = make_adversarial_corpus()
    shingle_sets = [shingles(text, shingle_words) for text in texts]
    component_ids = expected_component_ids(
        range(len(texts)), find_similar_pairs(shingle_sets)
    )

    groups_df = group_near_duplicates(documents(spark, texts), shingle_words)

    expected = [
        (doc_id, len(shingle_sets[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in component_ids.items()
    ]
    assert values(groups_df, "doc_id", "n_shingles", "component_id", "kept") == expected


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (5, "a b", "x"),
        (5, "a b", "x"),
        (5, "other", "y"),
        (6, "A B", "z"),
        (None, "a b", "z"),
        (None, "c", None),
    ]
    rows += [(7, None, "x"), (8, None, "x"), (8, None, "x")]
    deduplicated_df = drop_near_duplicates(
        create_dataframe(
            spark, {"doc_id": "bigint", "text": "string", "kept": "string"}, rows
        )
    )
    assert values(deduplicated_df, *deduplicated_df.columns) == [
        rows[5],
        rows[0],
        rows[2],
        rows[6],
        rows[7],
    ]


def test_lsh_forest_splits_only_oversized_buckets(spark):
    def make_label(*digits: int) -> list[int]:
        return [int.from_bytes(bytes(digits).ljust(8, b"\0"), signed=True)]

    sparse = {10 + last: make_label(2, 2, last) for last in range(3)}
    dense = {
        20 + 3 * third + last: make_label(3, 3, third, last)
        for third in range(2)
        for last in range(3)
    }
    labels = {
        0: make_label(1),
        1: make_label(2, 9),
        **sparse,
        **dense,
        99: make_label(9),
    }
    labels_df = create_dataframe(
        spark, {"node": "bigint", "labels": "array<bigint>"}, labels.items()
    )

    pairs_df = (
        LSHForest(trees=1, min_depth=2, leaf_size=3)
        .candidates(labels_df)
        .filter("a != b")
    )

    assert values(pairs_df.filter("is_complete"), "a", "b") == list(
        combinations(sparse, 2)
    )
    same_leaf_pairs = [*combinations([20, 21, 22], 2), *combinations([23, 24, 25], 2)]
    assert values(pairs_df.filter("is_crowded"), "a", "b") == sorted(
        [*same_leaf_pairs, (22, 23)]
    )


def test_candidate_pair_count_is_linear_in_dense_cluster_size(spark):
    def make_unique_shingles(node: int, count: int) -> list[int]:
        return [1000 * (node + 1) + i for i in range(count)]

    near_duplicates = [
        [*range(node % 20, 100), *make_unique_shingles(node, node % 20)]
        for node in range(1000)
    ]
    partial_overlaps = [
        [*range(200, 270), *make_unique_shingles(node, 30)]
        for node in range(1000, 2000)
    ]
    schema = {"node": "bigint", "size": "bigint", "shingles": "array<bigint>"}
    index = PostingIndex.of(
        create_dataframe(
            spark,
            schema,
            [(n, 100, s) for n, s in enumerate(near_duplicates + partial_overlaps)],
        ),
        80,
    )

    pairs_df = index.pairs_with_pivots().distinct()
    assert {row.a for row in pairs_df.collect()} == {
        node for node in range(1000) if node % 20 <= 11
    }
    assert pairs_df.count() < 5000
    assert index.unsettled_pairs(label_components(pairs_df)).isEmpty()


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_connected_components_span_chains_hubs_and_cycles(spark, links_per_task):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, node) for node in range(1001, 1300)
    ]
    edges += [
        (rng.randrange(-200, -1), rng.randrange(-200, -1)) for _ in range(120)
    ] + [(5000, 5000)]

    labels = label_components(
        create_dataframe(spark, EDGE_SCHEMA, edges), links_per_task
    ).collect()

    nodes = sorted({node for edge in edges for node in edge})
    assert sorted(row.node for row in labels) == nodes
    assert expected_component_ids(nodes, labels) == expected_component_ids(nodes, edges)
    assert len({row.component for row in labels}) == len(
        set(expected_component_ids(nodes, edges).values())
    )
