"""Test the pipeline stages in order on a corpus with injected test cases, edge-case rows and column name collisions."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.builders import values
from tests.llm.corpora import documents, spaced_words, stored_rows


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def words(rows: list[dict]) -> int:
    return sum(len(spaced_words(row["text"])) for row in rows)


def test_applies_each_stage_and_leaves_clean_documents_unchanged(
    spark, odd_corpus, tmp_path
):
    index = corpus_pipeline.run(spark, odd_corpus, str(tmp_path)).toArrow().to_pylist()

    input_rows = stored_rows(odd_corpus, "documents")
    outputs = (
        pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    identified, deduplicated, clean, mixed = outputs
    assert all(row in input_rows for row in identified + deduplicated + clean + mixed)
    assert ids(input_rows) - ids(identified) >= Counter([None, 100, 101, 102, 104, 105])
    assert all(
        row in identified
        for row in input_rows
        if row["text"] and row["source"] != "odd"
    )
    assert ids(identified) - ids(deduplicated) == Counter([0, 0, 200])
    assert ids(deduplicated) - ids(clean) == Counter([201])
    assert words(mixed) > words(clean) and max(mixed.count(row) for row in clean) == 2
    assert ids(index) == ids(mixed)


def test_language_stage_on_unlabeled_corpus_drops_only_texts_without_letters(
    spark, odd_corpus
):
    docs_df = documents(spark, ["words", "123", "", None], lang=[None] * 4)
    assert values(
        corpus_pipeline.keep_identified_languages(spark, docs_df, odd_corpus), "text"
    ) == ["words"]


def test_empty_corpus_produces_empty_token_store(spark, empty_corpus):
    index_df = corpus_pipeline.run(spark, empty_corpus)
    assert index_df.isEmpty() and index_df.columns == [
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ]
