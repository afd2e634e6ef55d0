"""Match company names from the complaint data against scraped pages."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    size,
    split,
    translate,
)

from plaintmart.operators.frames import count_by
from plaintmart.operators.lookups import Lookup

# Number of hash buckets for the first word of a name. Bounds the broadcast size regardless of the company count.
FIRST_WORD_BUCKETS = 1 << 18


def find_company_mentions(staged: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per company and page in ``pages(url, title, markdown)`` that contains its name as a phrase.

    Tokens are runs of letters and digits, with A-Z lowercased. Names with identical tokens are treated as one
    company. Mentions may overlap. Candidate n-grams are only generated where a name of that length has its
    first word in the same hash bucket, and are aggregated before the join to the companies.
    """
    name_counts = count_by(staged, "company").withColumn(
        "company_words", array_join(_words("company"), " ")
    )
    by_normalised_name = name_counts.filter("company_words != ''").groupBy(
        "company_words"
    )
    companies = Lookup.measured(
        by_normalised_name.agg(F.sum("complaint_count").alias("complaint_count")),
        "company_words",
    )

    name_tokens = split("company_words", " ")
    lengths_by_bucket = companies.rows.groupBy(
        _hash_bucket(name_tokens[0]).alias("slot")
    ).agg(collect_set(size(name_tokens)).alias("lengths"))
    ngrams = (
        pages.select("url", "title", _words("markdown").alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .join(broadcast(lengths_by_bucket), _hash_bucket(col("word")) == col("slot"))
        .withColumn("length", explode("lengths"))
        .filter("place + length <= size(words)")
        .withColumn(
            "company_words",
            array_join(F.slice("words", col("place") + 1, col("length")), " "),
        )
    )
    ngram_counts = count_by(ngrams, "company_words", "url", "title", name="mentions")
    return ngram_counts.join(companies.for_join(), "company_words")


def _words(text_col: str) -> Column:
    lowercased = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{Nd}]++"), 0)


def _hash_bucket(word: Column) -> Column:
    return pmod(F.hash(word), FIRST_WORD_BUCKETS)
