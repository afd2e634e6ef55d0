"""TF-IDF ranking of scraped pages against research questions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, log

from plaintmart.functions.words import find_word_occurrences
from plaintmart.operators.frames import count_by, create_dataframe
from plaintmart.operators.ranking import top_n_per_group
from plaintmart.pages.snapshot import get_latest_fetches
from plaintmart.session import checkpoint


def search_pages(
    source: DataFrame, questions: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the top-scoring pages for each question. Terms are case-insensitive runs of ASCII letters and digits.

    A page scores (1 + ln t) * ln(1 + N / d) for each query term it contains, where t is the term frequency,
    d the document frequency and N the page count. Scores are compared to six decimals, with ties broken by URL.
    Only query terms are extracted during the scan. ``source`` is a page snapshot or the fetches of a scrape.
    """
    query_terms = sorted(
        {
            (question, term)
            for question in questions
            for term in re.findall("[a-z0-9]+", question.lower())
        }
    )
    if not query_terms:
        raise ValueError("At least one question must hold a word.")
    matched_terms = find_word_occurrences(
        "markdown", sorted({term for _, term in query_terms})
    )
    columns = ["title", matched_terms.alias("found")]
    is_scrape = "fetch_id" in source.columns
    pages = checkpoint(
        get_latest_fetches(source, *columns)
        if is_scrape
        else source.select("url", *columns)
    )

    term_frequencies = count_by(
        pages.withColumn("word", explode("found")), "url", "title", "word", name="times"
    )
    idf = log(1 + pages.select(count("*")).scalar() / col("pages_with_word"))
    weights = (
        count_by(term_frequencies, "word", name="pages_with_word")
        .select("word", idf.alias("rarity"))
        .join(
            create_dataframe(
                source.sparkSession,
                {"question": "string", "word": "string"},
                query_terms,
            ),
            "word",
        )
    )
    # Safe to broadcast: the weights have one row per question and term, regardless of the page count.
    scores = (
        term_frequencies.join(broadcast(weights), "word")
        .groupBy("question", "url", "title")
        .agg(F.sum((1 + log("times")) * col("rarity")).alias("score"))
    )
    top_pages = top_n_per_group(
        scores, ["question"], [F.round("score", 6).desc(), "url"], limit
    )
    return top_pages.select("question", "position", "url", "title", "score")
