"""Finding words and phrases in free text. Texts are always read whole."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

# What separates words, besides the space.
_SEPARATOR = r'[\n\r\t.,;:!?"()]'


def _whole_word_pattern(phrases: Iterable[str]) -> str:
    """A pattern for the phrases in any ASCII letter case, with no ASCII letter or digit on either side."""
    return f"(?i)(?<![a-z0-9])(?:{'|'.join(map(re.escape, phrases))})(?![a-z0-9])"


def mentions(text: str, phrase: str) -> Column:
    """True when ``phrase`` stands alone in ``text``. A plain search first spares most texts the pattern."""
    return lower(text).contains(phrase.lower()) & col(text).rlike(
        _whole_word_pattern([phrase])
    )


def find_word_occurrences(text: str, words: Iterable[str]) -> Column:
    """An array with one lower-case element for each time that one of the ``words`` stands alone in ``text``."""
    return transform(
        regexp_extract_all(text, lit(_whole_word_pattern(words)), 0), lower
    )


def split_words(text: str) -> Column:
    """The pieces of ``text`` between white space and punctuation, in lower case and in order.

    Splitting on a single character takes no pattern, which makes this much cheaper than matching each word.
    """
    return array_remove(split(regexp_replace(lower(text), _SEPARATOR, " "), " "), "")


def stop_words() -> Column:
    """An array of the English words that say nothing about a subject."""
    return split(lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " ")
