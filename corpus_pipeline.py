"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns and their values, regardless of column names.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaintmart.llm import recipe
from plaintmart.llm.decontamination import find_contamination
from plaintmart.llm.frames import choose_rows
from plaintmart.llm.language import has_letter, identify_language, is_identified
from plaintmart.llm.mixing import explode_copies
from plaintmart.llm.near_duplicates import drop_near_duplicates
from plaintmart.llm.words import WHITESPACE_DELIMITED


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages labelled in ``docs``.

    Null texts and texts without letters are dropped. A null or incorrect label alone does not exclude
    a document. If there are no labels to train on, all texts containing a letter are kept.
    """
    model = recipe.fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter(docs["text"]))
    return choose_rows(
        docs, ["text"], lambda df: identify_language(df, model).filter(is_identified())
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    benchmark = recipe.read_table(spark, sf_dir, "benchmark")
    return choose_rows(
        docs, ["text"], lambda df: find_contamination(df, benchmark).filter("n_hit = 0")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source weights, using each at most twice. Copies keep their id.

    Documents with no words are excluded.
    """
    input_cols = ["doc_id", "source", WHITESPACE_DELIMITED.count("text").alias("size")]
    return choose_rows(
        docs, input_cols, lambda df: explode_copies(recipe.build_training_mix(df))
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, location: str | None = None
) -> DataFrame:
    """Write all rows to a token store at ``location`` and return each row's position and checksum as read back."""
    return recipe.store_tokens(docs, location)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the token store index.

    Each stage's output is written to a subdirectory of ``location`` named after the stage, then read by the
    next stage. ``location`` must be a new path and defaults to one in the cluster's shared directory.
    """
    location = location or recipe.make_unique_path(spark, "corpus")
    docs = recipe.read_table(spark, sf_dir, "documents")
    *selection_stages, (write_stage_name, write_stage) = STAGES
    for name, stage in selection_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{location}/{name}")
        docs = spark.read.parquet(f"{location}/{name}")
    return write_stage(spark, docs, sf_dir, f"{location}/{write_stage_name}")
