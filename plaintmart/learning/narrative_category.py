"""The product category, predicted from nothing but the consumer's narrative.

The model is multinomial naive Bayes. Training is one word count, and predicting is a join of words
to their weights and a sum, all in generated code. That is several times faster than building a
feature vector for each narrative.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    col,
    count,
    explode_outer,
    lit,
    log,
    md5,
    struct,
    unhex,
    when,
    xxhash64,
)

from plaintmart.functions.categories import CATEGORIES
from plaintmart.functions.words import split_words
from plaintmart.operators.frames import count_by, repartition_small_scan
from plaintmart.operators.lookups import ROW_OVERHEAD_BYTES, Lookup
from plaintmart.session import checkpoint

_NARRATIVE = "consumer_complaint_narrative"
SMOOTHING = 0.1

# Weights are whole numbers, so that their sum does not depend on the order of adding.
_WEIGHT_SCALE = 10_000


@dataclass(frozen=True)
class NarrativeClassifier:
    """The ``categories`` seen in training, and for every word, by its hash, a log likelihood in each.

    Every narrative also holds the null word once, whose weights are the categories' log priors.
    """

    categories: tuple[str, ...]
    weights: Lookup

    @classmethod
    def fit(cls, labelled: DataFrame) -> NarrativeClassifier:
        """Learn ``product_category`` from enriched complaints that have a narrative."""
        counts = checkpoint(_count_words_by_category(labelled))
        is_prior = _is_null_word()
        [(size, narratives, words)] = counts.select(
            count("*"),
            struct(
                *(F.sum(when(is_prior, col(name))).alias(name) for name in CATEGORIES)
            ),
            struct(
                *(
                    F.sum(when(~is_prior, col(name) + SMOOTHING)).alias(name)
                    for name in CATEGORIES
                )
            ),
        ).collect()

        def weight(category: str) -> Column:
            uses = col(category)
            chance = when(is_prior, uses / sum(narratives)).otherwise(
                (uses + SMOOTHING) / words[category]
            )
            return (log(chance) * _WEIGHT_SCALE).cast("bigint").alias(category)

        categories = tuple(category for category in CATEGORIES if narratives[category])
        return cls(
            categories,
            Lookup(
                counts.select("word", *map(weight, categories)),
                size * ROW_OVERHEAD_BYTES,
            ),
        )

    def predict(self, complaints: DataFrame) -> DataFrame:
        """Add ``predicted_category``: one seen in training, or null if there was nothing to train on.

        Copies of a narrative are scored together under its digest, so no text is shuffled.
        """
        if not self.categories:
            return complaints.withColumn("predicted_category", lit(None).cast("string"))
        digest = unhex(md5(_NARRATIVE)).alias("digest")
        scores = array(
            *(
                struct(F.sum(name).alias("score"), lit(name).alias("name"))
                for name in self.categories
            )
        )
        predictions = checkpoint(
            _words(complaints, digest)
            .join(self.weights.for_join(), "word")
            .groupBy("digest")
            .agg(array_max(scores)["name"].alias("predicted_category"))
        )
        predicted = complaints.select("*", digest).join(predictions, "digest", "left")
        return predicted.select(*complaints.columns, "predicted_category")


def _count_words_by_category(labelled: DataFrame) -> DataFrame:
    """The null word and all others, with a column of their uses for each category."""
    uses = col("uses")
    in_category = (
        F.sum(when(col("product_category") == name, uses)).alias(name)
        for name in CATEGORIES
    )
    return (
        count_by(
            _words(labelled, col("product_category")),
            "word",
            "product_category",
            name="uses",
        )
        .groupBy("word")
        .agg(*in_category)
        .fillna(0)
    )


def _is_null_word() -> Column:
    return col("word") == xxhash64(lit(None))


def _words(complaints: DataFrame, owner: Column) -> DataFrame:
    """One row with the hashed ``word`` for each word of each narrative, and one for its null word."""
    narratives = repartition_small_scan(complaints.select(owner, _NARRATIVE))
    words = narratives.withColumn(
        "word", explode_outer(array_append(split_words(_NARRATIVE), None))
    )
    return words.withColumn("word", xxhash64("word")).drop(_NARRATIVE)
