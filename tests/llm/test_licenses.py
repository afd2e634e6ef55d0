"""Test template automata against regular expressions, and license detection on synthetic files."""

import random
import re

import pyarrow as pa
import pytest

from plaintmart.llm import queries
from plaintmart.llm.license_templates import LICENSE_TEMPLATES
from plaintmart.llm.licenses import CONFIDENCE_BY_KIND, find_licenses
from plaintmart.llm.templates import Automaton
from plaintmart.llm.words import ALPHANUMERIC
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    plain_words,
    stored_rows,
)

FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

LICENSE_ENDINGS = {
    "apache-2.0": "accepting any such warranty or additional liability",
    "cc0-1.0": "with respect to this cc0 or use of the work",
    "gfdl-1.2": "not as a draft by the free software foundation",
    "gfdl-1.3": "provided the mmc is eligible for relicensing",
    "gpl-2.0": "advised of the possibility of such damages",
    "gpl-3.0": "a copy of the program in return for a fee",
    "lgpl-2.0": "advised of the possibility of such damages",
    "lgpl-2.1": "advised of the possibility of such damages",
    "lgpl-3.0": "to choose that version for the library",
}

ISC_LICENSE_TEXT = """// Copyright (c) 2031 Nobody
// Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
// granted, provided that the above copyright notice and this permission notice appear in all copies.
// The software is provided "as is" and Made-Up Works Ltd disclaims all warranties with regard to this software"""


@pytest.mark.parametrize(
    ("template", "pattern"),
    [
        ("a a", "aa"),
        ("a [b c] a", "a(bc)?a"),
        ("[a [b]] c [] [a]", "(ab?)?ca?"),
        ("A {x:2} b, c", "a.{0,2}bc"),
        ("{x:1} a [{y:3} b] c {z:2}", ".?a(.{0,3}b)?c.{0,2}"),
        ("a d", "ad"),
    ],
)
def test_automaton_matches_equivalent_regex(template, pattern):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(300)]
    words = ALPHANUMERIC.split(pa.array(map(" ".join, texts)))

    word_to_id = {
        word: word_id for word_id, word in enumerate(words.vocabulary.to_pylist())
    }
    starts, stops, _ = Automaton.compile(template).run(words, word_to_id)

    suffixes = [
        (text_start + offset, text[offset:])
        for text_start, text in zip(words.bounds, texts)
        for offset in range(len(text))
    ]
    assert starts.tolist() == [
        start for start, suffix in suffixes if re.match(pattern, suffix)
    ]
    assert all(
        re.fullmatch(pattern, "".join(texts)[start:stop])
        for start, stop in zip(starts, stops, strict=True)
    )


@pytest.mark.parametrize("template", ["a [b", "a b]", "[a]", "{name}", "a {name", ""])
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        Automaton.compile(template)


def test_every_template_matches_with_and_without_optional_text(spark):
    def strip_optional_text(wording: str) -> str:
        stripped = re.sub(r"\[[^][]*]", " ", wording)
        return wording if stripped == wording else strip_optional_text(stripped)

    cases = [
        (template, re.sub(r"\{.*?}", "somebody", wording))
        for template in LICENSE_TEMPLATES
        for wording in (template.wording, strip_optional_text(template.wording))
    ]
    rows = collect_sorted(find_licenses(documents(spark, [text for _, text in cases])))
    for (template, _), row in zip(cases, rows, strict=True):
        assert (0, row.n_words, template.label, template.kind) in [
            match[:4] for match in row.licenses
        ]


def test_placeholders_can_vary_but_required_text_must_match(spark):
    edits = {"any purpose": "any lawful purpose", "modify, ": "", "Ltd": "x " * 20}
    modified_texts = [ISC_LICENSE_TEXT.replace(old, new) for old, new in edits.items()]
    rows = collect_sorted(
        find_licenses(
            documents(
                spark,
                [
                    "word " * 50_000 + ISC_LICENSE_TEXT,
                    *modified_texts,
                    *EDGE_CASE_TEXTS,
                ],
            )
        )
    )

    [match] = rows[0].licenses
    assert tuple(match) == (
        50_004,
        rows[0].n_words,
        "isc",
        "terms",
        pytest.approx(1 - 4 / (match.end_word - 50_004)),
    )
    assert not any(row.licenses for row in rows[1:])


def test_license_file_without_notice_is_detected_by_its_opening(spark):
    opening = """GNU LESSER GENERAL PUBLIC LICENSE
        Version 3, 29 June 2007
        Copyright © 2007 Free Software Foundation, Inc. <https://fsf.org/>
        Everyone is permitted to copy and distribute verbatim copies
        of this license document, but changing it is not allowed."""
    rows = collect_sorted(
        find_licenses(
            documents(spark, [opening, opening.replace("is not allowed", "is allowed")])
        )
    )
    assert [[match[2:4] for match in row.licenses] for row in rows] == [
        [("lgpl-3.0", "opening")],
        [],
    ]


def test_opening_with_different_terms_has_low_confidence(spark):
    # The CC0 opening followed by fictitious terms written for this test.
    text = """Statement of Purpose. The laws of most jurisdictions throughout the world automatically confer exclusive
        Copyright and Related Rights (defined below) upon the creator and subsequent owner(s). Nobody may copy this."""
    [row] = collect_sorted(find_licenses(documents(spark, [text])))
    [match] = row.licenses
    assert (
        match[2:4] == ("cc0-1.0", "opening")
        and match.score < CONFIDENCE_BY_KIND["notice"]
    )


@pytest.mark.parametrize(("label", "last_words"), LICENSE_ENDINGS.items())
def test_long_license_terms_must_match_in_full(spark, label, last_words):
    [wording] = [
        template.wording
        for template in LICENSE_TEMPLATES
        if template[:2] == (label, "terms")
    ]
    words = plain_words(re.sub(r"\{.*?}", "somebody", wording))
    # Synthetic variants: truncated, or with one word inserted, replaced or deleted in the middle.
    head = words[: len(words) // 2]
    tail = words[len(words) // 2 :]
    variants = [
        words[:-1],
        [*head, "never", *tail],
        [*head, "never", *tail[1:]],
        head + tail[1:],
    ]
    rows = collect_sorted(
        find_licenses(documents(spark, [" ".join(text) for text in [words, *variants]]))
    )

    assert " ".join(words).endswith(last_words)
    assert [
        [match.label for match in row.licenses if match.kind == "terms"] for row in rows
    ] == [[label]] + [[]] * 4
    assert all(
        (label, "opening") in [match[2:4] for match in row.licenses] for row in rows
    )


def test_reports_license_mentions_and_labels_for_sample_documents(spark, sample_dir):
    rows = {
        row.doc_id: row for row in queries.license_labels(spark, sample_dir).collect()
    }
    for document in stored_rows(sample_dir, "documents"):
        row, words = rows[document["doc_id"]], plain_words(document["text"])
        mentions = [
            (offset, label)
            for phrase, label in FAMILIES.items()
            for offset in range(len(words))
            if words[offset : offset + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [offset for offset, _ in mentions]
        labels = sorted({label for _, label in mentions})
        expected = (
            len(words),
            len(mentions),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert row[1:6] == expected
        assert set(labels) <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)
        assert ("cc-by-nc-4.0" in row.labels) == (
            "under cc by nc 4 0" in " ".join(words)
        )
