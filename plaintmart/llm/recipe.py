"""Operator settings and helpers shared by the named queries and the corpus pipeline."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, stack

from plaintmart.llm.language import LanguageModel
from plaintmart.llm.mixing import mix_sources, assign_round_robin_weights
from plaintmart.llm.token_shards import read_documents, write_token_store
from plaintmart.llm.url_filter import ALLOW, BLOCK
from plaintmart.session import get_shared_folder

QUALITY_TOKENIZERS = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
TRAINING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_COPIES = 2

NUM_FOLDS = 5

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``name`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def url_rules(spark: SparkSession) -> DataFrame:
    """Return ``URL_RULES`` as a DataFrame."""
    literals = [lit(value) for rule in URL_RULES for value in rule]
    rules = stack(lit(len(URL_RULES)), *literals).alias("host", "path", "verdict")
    return spark.range(1, numPartitions=1).select(rules)


def assign_fold() -> Column:
    """Assign a fold by hashing ``doc_id``. Fold 0 is held out from training, and a null id gets a null fold."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model on the training folds."""
    return LanguageModel.fit(docs.filter(assign_fold() != 0))


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Run ``mix_sources`` with the weights, budget and copy limit configured for the training mix."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), BUDGET_RATIO, MAX_COPIES
    )


def store_tokens(
    docs: DataFrame, location: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read it back and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    location = location or make_unique_path(docs.sparkSession, "tokens")
    write_token_store(
        docs, location, tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    stored_docs = read_documents(docs.sparkSession, location)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
