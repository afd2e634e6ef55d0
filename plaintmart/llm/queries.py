"""Named queries on a training corpus. Each takes a Spark session and a data directory, and reports on every row.

The directory contains ``documents(doc_id, text, lang, source)``, ``pages(page_id, url, html)`` and
``benchmark(item_id, text)`` as ``NAME.parquet``. Tokenizer files are loaded from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from plaintmart.llm import recipe
from plaintmart.llm.decontamination import find_contamination
from plaintmart.llm.fertility import COUNT_COLUMNS, MIN_SPREADS, evaluate_fertility
from plaintmart.llm.language import identify_language
from plaintmart.llm.license_templates import MENTION
from plaintmart.llm.licenses import find_licenses
from plaintmart.llm.main_text import extract_main_text
from plaintmart.llm.markov import RandomnessModel
from plaintmart.llm.near_duplicates import group_near_duplicates
from plaintmart.llm.recipe import read_table
from plaintmart.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    RANDOM_KIND,
    find_secrets,
    build_training_samples,
)
from plaintmart.llm.url_filter import apply_url_rules
from plaintmart.llm.words import WHITESPACE_DELIMITED
from plaintmart.operators.frames import named
from plaintmart.session import checkpoint


def token_fertility(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's counts and token metrics, and whether they are within the bounds for its language."""
    tokenizer_files = [
        recipe.tokenizer_file(name, tokenizer_dir) for name in recipe.QUALITY_TOKENIZERS
    ]
    evaluated = evaluate_fertility(
        read_table(spark, data_dir, "documents"), tokenizer_files
    )
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        *MIN_SPREADS,
        "script",
        "peers",
        _join_with_commas("outside"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, with boilerplate removed."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in ten-word benchmark passages, and summarise the matched items."""
    annotated = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = _sorted_distinct(col("spans.item_id"))
    summary_cols = named(
        n_items=size(item_ids).cast("long"),
        items_sha256=sha2(array_join(item_ids, ","), 256),
        contaminated=col("n_hit") > 0,
    )
    return annotated.select("doc_id", "n_words", "n_hit", *summary_cols)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credential assignments, access keys, hex strings and other random strings in each document."""
    docs = read_table(spark, data_dir, "documents")
    annotated = find_secrets(
        docs, RandomnessModel.fit(build_training_samples(docs)), whole_matches=True
    )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    known_spans = F.filter("secrets", lambda span: span.kind != RANDOM_KIND)
    summary_cols = named(
        base_sha256=sha2(format_spans(known_spans), 256),
        spans=format_spans(col("secrets")),
    )
    return annotated.select(
        "doc_id", *map(count_spans, KNOWN_SECRET_PATTERNS), *summary_cols
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix to meet its source's target."""
    docs = read_table(spark, data_dir, "documents")
    mixed_docs = recipe.build_training_mix(
        checkpoint(
            docs.select(
                "doc_id", "source", WHITESPACE_DELIMITED.count("text").alias("size")
            )
        )
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed_docs.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def token_store_index(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and return their offsets and checksums."""
    return recipe.store_tokens(
        read_table(spark, data_dir, "documents"), location, tokenizer_dir
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a license family, and which licenses its text declares."""
    annotated = find_licenses(read_table(spark, data_dir, "documents"))
    mentions = F.filter("licenses", lambda match: match.kind == MENTION)
    summary_cols = named(
        n_base=size(mentions).cast("long"),
        first_word=array_min(mentions.first_word),
        last_word=array_max(mentions.first_word),
        base_labels=array_join(_sorted_distinct(mentions.label), ","),
        labels=array_join(_sorted_distinct(col("licenses.label")), ","),
        score=coalesce(array_max("licenses.score"), lit(0.0)),
    )
    return annotated.select("doc_id", "n_words", *summary_cols)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and by which rule."""
    evaluated = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        recipe.url_rules(spark),
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with one fifth of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (recipe.assign_fold() == 0).eqNullSafe(True).alias("held_out")
    predictions = identify_language(docs, recipe.fit_language_model(docs))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "match_length")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% Jaccard similarity of four-word shingles, and flag the one to keep in each group."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    ).drop("text_hash")


def _sorted_distinct(values: Column) -> Column:
    return sort_array(array_distinct(values))


def _join_with_commas(column: str) -> Column:
    return array_join(column, ",").alias(column)
