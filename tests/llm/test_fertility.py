"""Test counts against brute force, token metrics against the tokenizers, and filtering on corrupted text."""

import math
import random
from collections import Counter

import pytest
import sentencepiece

from plaintmart.llm import queries
from plaintmart.llm.fertility import (
    COUNT_COLUMNS,
    evaluate_fertility,
    measure_fertility,
)
from plaintmart.llm.recipe import QUALITY_TOKENIZERS, tokenizer_file
from plaintmart.llm.vocabularies import load_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_words,
    generate_text,
    spaced_words,
    stored_rows,
)


def expected_counts(text: str | None) -> tuple[int, ...]:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_counts_and_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices("ab|é𠜎  \n\r", k=rng.randrange(80)))
            for _ in range(300)
        ),
    ]
    model_path = tokenizer_file("piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(model_path))

    for row in measure_fertility(documents(spark, texts), [model_path]).collect():
        assert tuple(row[column] for column in COUNT_COLUMNS) == expected_counts(
            row.text
        )
        tokens = [
            token for word in spaced_words(row.text) for token in tokenizer.encode(word)
        ]
        total = max(len(tokens), 1)
        entropy = sum(
            count / total * math.log2(total / count)
            for count in Counter(tokens).values()
        )
        assert row.chars_per_token == pytest.approx(row.word_chars / total)
        assert row.fallback_share == pytest.approx(
            sum(map(tokenizer.is_byte, tokens)) / total
        )
        assert row.token_entropy == pytest.approx(
            entropy / math.log2(min(max(total, 2), 256))
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"])
def test_partial_character_tokens_count_as_fallback_in_byte_level_vocabularies(
    spark, name
):
    rows = collect_sorted(
        measure_fertility(
            documents(spark, ["plain words", "𠜎𠜱𠝹", "слово"]), [tokenizer_file(name)]
        )
    )
    assert rows[0].fallback_share == 0 and rows[1].fallback_share > 0.8
    assert [row.script for row in rows] == ["latin", "other", "cyrillic"]


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="tokenizer file"):
        load_vocabulary("words.txt")


def test_thresholds_are_per_language_with_script_fallback(spark):
    rng = random.Random(0)
    clean_docs = [(generate_text(rng, 300, lang), lang) for lang in ["aa", "cc"] * 40]
    # Synthetic corrupted documents, mapped to their expected peer group and out-of-range metric.
    corrupted_docs = {
        (" ".join(f"{word}|~^" for word in generate_words(rng, 300)), "aa"): (
            "lang:aa",
            "chars_per_token",
        ),
        (" ".join(f"{word}𠜎" for word in generate_words(rng, 300)), "aa"): (
            "lang:aa",
            "fallback_share",
        ),
        (" ".join(f"{word}{'na' * 20}" for word in generate_words(rng, 300)), "aa"): (
            "lang:aa",
            "token_entropy",
        ),
        (" ".join(f"{word}𠜎" for word in generate_words(rng, 300, "cc")), None): (
            "script:cyrillic",
            "fallback_share",
        ),
    }
    rare_lang_docs = [
        (generate_text(rng, 300, "cc"), "rare"),
        (" ".join(f"λ{i}" for i in range(50)), None),
    ]
    base_failed_docs = [
        (generate_text(rng, 49), "aa"),
        ("one two three " * 40, "aa"),
        (None, None),
    ]
    texts, langs = zip(
        *clean_docs, *corrupted_docs, *rare_lang_docs, *base_failed_docs, strict=True
    )

    result_df = evaluate_fertility(
        documents(spark, texts, lang=langs), [*map(tokenizer_file, QUALITY_TOKENIZERS)]
    )

    rows = dict(
        zip(zip(texts, langs, strict=True), collect_sorted(result_df), strict=True)
    )
    assert all(rows[document].kept for document in clean_docs + rare_lang_docs)
    assert [rows[document].peers for document in rare_lang_docs] == [
        "script:cyrillic",
        None,
    ]
    assert all(
        rows[document].base_failed and not rows[document].kept
        for document in base_failed_docs
    )
    for document, (peer_group, metric) in corrupted_docs.items():
        assert (
            rows[document].peers,
            rows[document].base_failed,
            rows[document].kept,
        ) == (peer_group, False, False)
        assert metric in rows[document].outside


def test_sample_filter_results_agree_with_held_out_quality_labels(spark, sample_dir):
    rows = {
        row.doc_id: row for row in queries.token_fertility(spark, sample_dir).collect()
    }
    for document in stored_rows(sample_dir, "documents"):
        assert tuple(
            rows[document["doc_id"]][column] for column in COUNT_COLUMNS
        ) == expected_counts(document["text"])

    labelled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in stored_rows(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]
