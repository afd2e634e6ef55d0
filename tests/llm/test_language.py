"""Test phrase counts against substring search, and language predictions on held-out text."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plaintmart.llm import queries
from plaintmart.llm.language import LanguageModel, identify_language, is_identified
from plaintmart.llm.recipe import fit_language_model
from plaintmart.llm.suffix_automaton import build_automaton, count_phrases
from tests.builders import values
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    collect_sorted,
    generate_text,
    stored_rows,
)


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    phrase_count = 0
    while text:
        match_length = max(
            length for length in range(len(text) + 1) if text[:length] in reference
        )
        text, phrase_count = text[max(match_length, 1) :], phrase_count + 1
    return phrase_count


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    langs = ["aa"] * 300 + ["bb"] * 10 + ["cc"] * 10
    texts = [generate_text(rng, 100, lang) for lang in langs]
    training_df = documents(
        spark, [*texts, "a", "123", "unlabelled"], lang=[*langs, "tiny", "digits", None]
    )
    return LanguageModel.fit(training_df)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.text("abé ").map(str.encode),
    st.lists(st.text("abcé ", max_size=20).map(str.encode), min_size=1),
)
def test_automaton_phrase_counts_match_substring_search(reference, texts):
    segments = np.array([list(text.ljust(40, b"\0")) for text in texts], np.uint8).T
    expected = [count_greedy_phrases(text, reference) for text in texts]
    assert count_phrases(build_automaton(reference), segments).tolist() == expected


def test_identifies_unseen_texts_with_imbalanced_training_data(spark, model):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 30
    predictions_df = identify_language(
        documents(spark, [generate_text(rng, 8, lang).upper() for lang in langs]), model
    )

    assert model.languages == ("aa", "bb", "cc", "tiny")
    assert [
        row.lang_pred for row in collect_sorted(predictions_df.filter(is_identified()))
    ] == langs


def test_prediction_uses_full_text_and_is_independent_of_partitioning(spark, model):
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 5000, 'aa')} {generate_text(rng, 30_000, 'bb')}",
        " ka sch ",
        " ein to",
    ]
    single_partition_rows = collect_sorted(
        identify_language(documents(spark, texts).coalesce(1), model)
    )
    assert single_partition_rows[0].lang_pred == "bb"
    assert single_partition_rows == collect_sorted(
        identify_language(documents(spark, texts).repartition(3), model)
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_rejected(
    spark, model
):
    predictions_df = identify_language(
        documents(spark, [None, "", " \n", "12 ?! 😀 ½ ×", "完全に別の文字"]), model
    )
    *undetermined_rows, unknown_script_row = collect_sorted(predictions_df)
    assert {(row.lang_pred, row.score) for row in undetermined_rows} == {("und", 0)}
    assert (
        unknown_script_row.lang_pred in model.languages
        and 0 <= unknown_script_row.score <= 1
    )
    assert predictions_df.filter(is_identified()).isEmpty()


def test_training_excludes_held_out_labels_and_ties_break_alphabetically(spark):
    langs = [
        "unseen" if is_held_out(doc_id) else "yx"[doc_id % 2] for doc_id in range(40)
    ]
    docs_df = documents(spark, ["the same text"] * 40, lang=langs)
    assert set(
        values(
            identify_language(docs_df, fit_language_model(docs_df)),
            "lang_pred",
            "score",
        )
    ) == {("x", 0.5)}
    assert set(
        values(
            identify_language(
                docs_df, fit_language_model(docs_df.filter("lang = 'unseen'"))
            ),
            "lang_pred",
        )
    ) == {"und"}


def test_held_out_sample_documents_are_identified(spark, sample_dir):
    langs = {
        document["doc_id"]: document["lang"]
        for document in stored_rows(sample_dir, "documents")
    }
    rows = queries.language_predictions(spark, sample_dir).collect()

    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in langs
    }
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
