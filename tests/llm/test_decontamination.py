"""Test the prefix-filtered join against a brute-force comparison of every window with every passage."""

import random

import pytest

from plaintmart.llm.decontamination import EDITED_ITEMS, find_contamination
from plaintmart.llm.passages import MatchConfig
from plaintmart.operators.frames import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_words,
    plain_words,
    generate_text,
)


def benchmark(spark, items):
    return create_dataframe(spark, {"item_id": "string", "text": "string"}, items)


def word_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_matched_word_indices(text: str, item: str, matching: MatchConfig) -> set[int]:
    words = plain_words(text)
    item_words = plain_words(item)
    matched_indices = set()
    for passage in word_ngrams(
        item_words, min(matching.window_words or 10**6, len(item_words)) or 1
    ):
        shingle_size = min(matching.shingle_words, len(passage))
        passage_shingles = set(word_ngrams(passage, shingle_size))
        for start, window in enumerate(
            word_ngrams(words, min(len(passage), len(words)))
        ):
            overlap = len(passage_shingles & set(word_ngrams(window, shingle_size)))
            if (
                window == passage
                if matching.verbatim
                else overlap / len(passage_shingles) >= matching.min_containment
            ):
                matched_indices.update(range(start, start + len(window)))
    return matched_indices


@pytest.mark.parametrize(
    ("matching", "block_bytes"),
    [
        (MatchConfig(), 10**6),
        (MatchConfig(window_words=6), 200),
        (MatchConfig(window_words=5, shingle_words=1, verbatim=False), 10**6),
        (
            MatchConfig(
                window_words=None, shingle_words=4, min_containment=0.5, verbatim=False
            ),
            10**6,
        ),
        (
            MatchConfig(
                window_words=9, shingle_words=2, min_containment=0.75, verbatim=False
            ),
            10**6,
        ),
    ],
    ids=["ten words", "in blocks", "bags of words", "whole items", "edited windows"],
)
def test_spans_match_brute_force(spark, matching, block_bytes):
    rng = random.Random(0)

    def make_random_text(length: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "É", "é"]) + rng.choice(" ,\n")
            for _ in range(length)
        )

    items = [
        (str(i), make_random_text(length))
        for i, length in enumerate([0, 2, 3, 4, 5, 7, *range(9, 20)])
    ]
    texts = [
        make_random_text(rng.randrange(30))
        + rng.choice(items)[1][rng.randrange(8) :]
        + make_random_text(3)
        for _ in range(120)
    ]
    texts += [item[:end] for _, item in items for end in (-4, None)]

    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), matching, block_bytes
    )

    for row in result_df.collect():
        expected = {
            (item_id, index)
            for item_id, item in items
            for index in find_matched_word_indices(row.text, item, matching)
        }
        actual = [
            (span.item_id, index)
            for span in row.spans
            for index in range(span.first_word, span.end_word)
        ]
        assert sorted(actual) == sorted(expected)
        assert (row.n_words, row.n_hit) == (
            len(plain_words(row.text)),
            len({index for _, index in expected}),
        )


def test_fuzzy_match_detects_edited_item_but_not_scattered_fragments(spark):
    rng = random.Random(0)
    item_words = generate_words(rng, 54)
    edited = [*item_words[:25], "changed", *item_words[26:]]
    scattered = [*item_words[:30], *generate_words(rng, 100), *item_words[24:]]
    texts = [
        f"{generate_text(rng, 200)} {' '.join(words)} {generate_text(rng, 200)}"
        for words in (edited, scattered)
    ]

    items_df = benchmark(spark, [("q", " ".join(item_words))])
    rows = collect_sorted(
        find_contamination(documents(spark, texts), items_df, EDITED_ITEMS)
    )

    assert [[span.containment for span in row.spans] for row in rows] == [[0.9], []]


def test_verbatim_match_rejects_reordered_shingles(spark):
    docs_df = documents(
        spark, ["a b a b a b a b a b", "b a b a b a b a b a", "a b a b a", "b a b a b"]
    ).coalesce(1)
    result_df = find_contamination(docs_df, benchmark(spark, [("q", "a b " * 5)]))
    assert [row.n_hit for row in collect_sorted(result_df)] == [10, 0, 0, 0]


def test_handles_edge_case_texts_and_items(spark):
    items_df = benchmark(
        spark, [(None, "SO " * 25), ("empty", ""), ("null", None), ("marks", "?!")]
    )
    items_df = items_df.union(
        benchmark(spark, [("one", "a"), ("one", "a"), ("one", "A."), ("one", "34")])
    )
    rows = collect_sorted(
        find_contamination(documents(spark, EDGE_CASE_TEXTS), items_df)
    )
    spans = {row.text: [tuple(span) for span in row.spans] for row in rows if row.n_hit}
    assert spans == {
        "a": [(0, 1, "one", 1.0)],
        "12 34 !?": [(1, 2, "one", 1.0)],
        "so " * 30_000: [(0, 30_000, "", 1.0)],
    }
    assert not any(
        row.n_hit
        for row in find_contamination(
            documents(spark, EDGE_CASE_TEXTS), items_df.limit(0)
        ).collect()
    )


@pytest.mark.parametrize(
    "settings", [{"min_containment": 0.8}, {"shingle_words": 0}, {"window_words": 0}]
)
def test_match_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MatchConfig(**settings)
