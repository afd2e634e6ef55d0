"""An extractive digest of the scraped pages: overview, key entities and themes.

Subjects are counted once per page. Every statement is quoted from a page and cites it as its source.
Statements are full sentences, unless no full sentence contains the subject.

- An *entity* is a sequence of capitalised words inside a sentence, or two or more at the start of a list
  item, including any legal suffix.
- A *theme* is a bigram that appears in both a heading and the body of a page. This filters out
  boilerplate phrases, which do not appear in headings.
- The *overview* covers all pages together, and the largest sites.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    arrays_overlap,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    try_parse_url,
    when,
)

from plaintmart.functions.parsing import all_non_empty
from plaintmart.functions.words import stop_words
from plaintmart.operators.frames import count_by
from plaintmart.operators.ranking import top_n_per_group
from plaintmart.session import checkpoint

ALL_PAGES = "All pages"
SECTION_TITLES = {"overview": "Overview", "entity": "Key entities", "theme": "Themes"}

_SUBJECT_KEY = ["section", "subject"]

_HEADING_PATTERN = r"(?m)^#{1,6} .*+"
_INLINE_MARKUP_PATTERN = r"\[([^\[\]]*+)]\([^()]*+\)|\*\*|`"
_SENTENCE_BREAK_PATTERN = r"(?:\n|^|(?<=[.!?])\s)\s*+(?:[-*+>] |[0-9]++[.)] )?"
_STATEMENT_PATTERN = r"^[^\s#]++(?: \S++){5}.*(?<=[.!])\z"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{L}++"
_ENTITY_START_PATTERN = rf"(?<=[\p{{Ll}},] )|(?<=^ {{0,8}}(?:[-*+]|[0-9]{{1,9}}[.)]) )(?={_CAPITALISED_WORD_PATTERN} (?:& )?\p{{Lu}})"
_ENTITY_PATTERN = rf"(?m)(?=\p{{Lu}})(?:{_ENTITY_START_PATTERN}){_CAPITALISED_WORD_PATTERN}(?: (?:& )?{_CAPITALISED_WORD_PATTERN})*+(?:, (?:Inc|LLC|Ltd)\b)?"
_BIGRAM_PATTERN = r"(?<![\p{L}-])(?=(\p{L}[\p{L}-]{2,}+ \p{L}[\p{L}-]{2,}+))"


def digest_pages(
    pages: DataFrame, subjects_per_section: int = 15, statements_per_subject: int = 3
) -> DataFrame:
    """Summarise ``pages(url, markdown)`` in one row per subject and cited statement.

    Subjects are ranked by ``page_count``. Their statements are ranked by ``supporting_pages``, the
    number of the subject's pages that contain the statement.
    """
    parsed_pages = checkpoint(
        _extract_statements_and_subjects(pages.filter(all_non_empty("markdown")))
    )
    mentions = parsed_pages.select("url", "statements", inline("subjects"))
    subject_order = [desc("page_count"), col("subject") != ALL_PAGES, "subject"]
    page_counts = count_by(mentions, *_SUBJECT_KEY, name="page_count")
    top_subjects = top_n_per_group(
        page_counts, ["section"], subject_order, subjects_per_section
    )

    section = col("section")
    statement = col("statement")
    contains_subject = (
        when(section == "theme", lower(statement))
        .otherwise(statement)
        .contains(col("subject"))
    )
    statements = (
        mentions.join(broadcast(top_subjects), _SUBJECT_KEY)
        .withColumn("statement", explode("statements"))
        .filter((section == "overview") | contains_subject)
        .groupBy(
            *_SUBJECT_KEY,
            "page_count",
            col("position").alias("subject_rank"),
            statement,
        )
        .agg(count("*").alias("supporting_pages"), F.min("url").alias("source_url"))
    )
    is_sentence = statement.rlike(_STATEMENT_PATTERN)
    statement_order = [is_sentence.desc(), desc("supporting_pages"), statement]
    top_statements = top_n_per_group(
        statements, _SUBJECT_KEY, statement_order, statements_per_subject
    )
    return top_statements.filter(is_sentence | (col("position") == 1)).select(
        section,
        "subject_rank",
        "subject",
        "page_count",
        col("position").alias("statement_rank"),
        statement,
        "supporting_pages",
        "source_url",
    )


def _extract_statements_and_subjects(pages: DataFrame) -> DataFrame:
    """Extract the distinct ``statements`` and ``subjects`` of each page."""
    sentences = array_except(split("text", _SENTENCE_BREAK_PATTERN), lit([""]))
    headings = array_join(_extract_matches("text", _HEADING_PATTERN), ".")
    body = regexp_replace("text", _HEADING_PATTERN, "")
    bigrams = array_intersect(
        *(
            _extract_matches(lower(text), _BIGRAM_PATTERN, group=1)
            for text in (headings, body)
        )
    )
    host = lower(try_parse_url("url", lit("HOST")))
    subjects = concat(
        _tag_with_section("overview", array_compact(array(lit(ALL_PAGES), host))),
        _tag_with_section(
            "entity", array_distinct(_extract_matches("text", _ENTITY_PATTERN))
        ),
        _tag_with_section(
            "theme",
            F.filter(
                bigrams,
                lambda bigram: ~arrays_overlap(split(bigram, " "), stop_words()),
            ),
        ),
    )
    cleaned_pages = pages.withColumn(
        "text", regexp_replace("markdown", _INLINE_MARKUP_PATTERN, "$1")
    )
    return cleaned_pages.select(
        "url", sentences.alias("statements"), subjects.alias("subjects")
    )


def _extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def _tag_with_section(section: str, subjects: Column) -> Column:
    return transform(
        subjects,
        lambda subject: struct(lit(section).alias("section"), subject.alias("subject")),
    )


def render_digest(digest: DataFrame) -> str:
    """Render the digest as a Markdown document. Its size is bounded by the two limits of ``digest_pages``."""
    sections = list(SECTION_TITLES)
    rows = sorted(
        digest.collect(),
        key=lambda row: (
            sections.index(row.section),
            row.subject_rank,
            row.statement_rank,
        ),
    )
    blocks = []
    for section, section_rows in groupby(rows, lambda row: row.section):
        blocks.append(f"# {SECTION_TITLES[section]}")
        for (subject, page_count), subject_rows in groupby(
            section_rows, lambda row: (row.subject, row.page_count)
        ):
            blocks.append(f"## {subject} (pages: {page_count})")
            blocks.append(
                "\n".join(
                    f"- {row.statement} ([source](<{row.source_url}>))"
                    for row in subject_rows
                )
            )
    return "\n\n".join(blocks) + "\n"
