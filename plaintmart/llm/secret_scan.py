"""Detect credentials in text, using regexes for known formats and a randomness score for all others.

The scan uses only built-in, row-level Spark functions and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    greatest,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    rtrim,
    sha2,
    sort_array,
    stack,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from plaintmart.functions.arrays import let
from plaintmart.llm.frames import bounded_sample, running_totals
from plaintmart.llm.markov import ALPHABET, RandomnessModel
from plaintmart.operators.frames import named
from plaintmart.session import checkpoint


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` holds a secret of at least ``min_length`` characters and must end the match."""

    pattern: str
    group: int
    min_length: int


KNOWN_SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]+", 0, 18),
    "hex": SecretPattern("[0-9a-f]{16,}", 0, 16),
}
RANDOM_KIND = "random"
CANDIDATE_PATTERN = SecretPattern(
    "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}", 0, 16
)

_CANDIDATE_PART_PATTERN = f"[A-Za-z0-9]{{{CANDIDATE_PATTERN.min_length},}}"
_SECRET_KINDS = [*KNOWN_SECRET_PATTERNS, RANDOM_KIND]


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = 20.0,
    min_bits_per_char: float = 0.75,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``bits`` of each secret in ``text``.

    Spans are zero-based, end-exclusive code point offsets that cover the secret but not the name it is
    assigned to. They are sorted by start, then by kind. ``bits`` is the model's log-likelihood ratio.
    With ``whole_matches``, an assignment's span starts at its name, but ``bits`` still scores only the value.

    Each of ``KNOWN_SECRET_PATTERNS`` is matched independently, and its leftmost, non-overlapping matches are
    reported regardless of score. Any other sequence of key characters is reported as ``random`` if no earlier
    span covers it and it meets both ``min_bits`` and ``min_bits_per_char``. So is a path or identifier with
    such a segment, as in a webhook URL. Null and empty texts have no secrets.
    """

    def looks_random(value: Column) -> Column:
        return model.log_likelihood_ratio(value) >= greatest(
            lit(min_bits), min_bits_per_char * length(value)
        )

    def contains_random_string(value: Column) -> Column:
        parts = array_remove(
            regexp_extract_all(value, lit(_CANDIDATE_PART_PATTERN), 0), value
        )
        return looks_random(value) | exists(parts, looks_random)

    def drop_covered_random_spans(spans: Column) -> Column:
        def filter_spans(prev_max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span.kind < len(KNOWN_SECRET_PATTERNS))
                | (span.end > prev_max_ends[i]),
            )

        return let(running_totals(array_prepend(spans.end, 0), greatest), filter_spans)

    def score_span(span: Column) -> Column:
        bits = model.log_likelihood_ratio(span.value)
        return struct(
            *named(
                kind=lit(_SECRET_KINDS)[span.kind],
                start=span.start,
                end=span.end,
                bits=bits,
            )
        )

    text = coalesce(col("text").cast("string"), lit(""))
    known_spans = [
        _find_match_spans(text, kind, rule, whole=whole_matches)
        for kind, rule in KNOWN_SECRET_PATTERNS.items()
    ]
    spans = sort_array(
        concat(
            *known_spans,
            _find_match_spans(
                text, RANDOM_KIND, CANDIDATE_PATTERN, contains_random_string
            ),
        )
    )
    return docs.withColumn(
        "secrets", transform(let(spans, drop_covered_random_spans), score_span)
    )


def build_training_samples(
    docs: DataFrame, max_documents: int = 1000, max_phrases: int = 30_000
) -> DataFrame:
    """Generate ``text`` and ``is_random`` training samples for a ``RandomnessModel`` from an unlabelled corpus.

    Samples up to ``max_phrases`` distinct phrases from up to ``max_documents`` documents. For the negative sample,
    each phrase is either formatted as an identifier, so the corpus's own words score as non-random, or masked
    with a repeated character. The positive sample is the phrase's digest, encoded in a common key alphabet.
    """
    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"), col("doc_id"), max_documents
    )
    matches = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z]{1,40}(?: [A-Za-z]{1,40}){0,2}(?![^\s.,])"), 0
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    phrases = checkpoint(
        sampled_docs.repartition(num_partitions)
        .select(explode(matches).alias("phrase"))
        .distinct()
    )

    phrase = col("phrase")
    bucket = pmod(F.hash("phrase"), lit(10**6))
    identifiers = [
        replace(phrase, lit(" ")),
        replace(upper(phrase), lit(" ")),
        replace(initcap(phrase), lit(" ")),
        concat(replace(initcap(phrase), lit(" ")), (bucket % 97).cast("string")),
        translate(lower(phrase), " ", "_"),
        translate(upper(phrase), " ", "_"),
        translate(concat_ws(" ", phrase, bucket % 9973, bucket % 13), " ", "-"),
        translate(concat_ws(" ", bucket, phrase), " ", "/"),
        repeat(
            substr(lit(ALPHABET), pmod(F.hash(bucket), len(ALPHABET)) + 1, lit(1)), 8
        ),
    ]
    digest = sha2(phrase, 256)
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    alnum = translate(base64, "+/", "")
    keys = [
        base64,
        translate(base64, "+/", "-_"),
        alnum,
        upper(alnum),
        lower(alnum),
        digest,
        upper(digest),
    ]
    negative, positive = (
        array(*variants)[bucket % len(variants)] for variants in (identifiers, keys)
    )
    samples = stack(lit(2), negative, lit(False), positive, lit(True))
    return checkpoint(
        bounded_sample(phrases, phrase, max_phrases).select(
            samples.alias("text", "is_random")
        )
    )


def _find_match_spans(
    text: Column,
    kind: str,
    rule: SecretPattern,
    predicate: Callable[[Column], Column] | None = None,
    whole: bool = False,
) -> Column:
    """Return ``start``, ``kind`` (as an index), ``end`` and ``value`` for each valid match of ``rule``.

    A match is valid if its value meets the minimum length and the optional ``predicate``.
    ``start`` is the offset of the value, or of the full match if ``whole`` is set.
    """

    def extract_value(match: Column) -> Column:
        return regexp_extract(match, rule.pattern, rule.group) if rule.group else match

    def null_if_invalid(match: Column) -> Column:
        value = extract_value(match)
        return when(
            (length(value) >= rule.min_length)
            & (predicate(value) if predicate else lit(True)),
            match,
        )

    def build_span(match: Column, end: Column) -> Column:
        value = extract_value(match)
        start = end - length(match if whole else value)
        return struct(
            *named(
                start=start, kind=lit(_SECRET_KINDS.index(kind)), end=end, value=value
            )
        )

    def locate_matches(matches: Column) -> Column:
        # Each segment runs from the end of one match to the end of the next, so cumulative lengths give the end offsets.
        segments = regexp_extract_all(text, lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0)
        end_offsets = let(
            transform(segments, lambda segment: length(segment)), running_totals
        )
        spans = F.filter(
            zip_with(matches, end_offsets, build_span),
            lambda span: span.value.isNotNull(),
        )
        return when(exists(matches, lambda match: match.isNotNull()), spans).otherwise(
            array()
        )

    return let(
        transform(regexp_extract_all(text, lit(rule.pattern), 0), null_if_invalid),
        locate_matches,
    )
