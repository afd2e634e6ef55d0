"""Model of the probability that a complaint ends in a dispute."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    log,
    zeroifnull,
)

from plaintmart.operators.lookups import Lookup
from plaintmart.session import checkpoint

FEATURES = (
    "company_response",
    "product_category",
    "submitted_via",
    "timely_response",
    "has_narrative",
)

# Pseudo-count that smooths each feature value's dispute rate towards the overall rate.
_PRIOR_COMPLAINTS = 20.0

_FEATURE_PENALTY = 1.0
_COMPANY_PENALTY = 5.0

# Small weight added to both classes for every feature combination, so that neither class is ever absent.
_TRACE_WEIGHT = 1e-3


@dataclass(frozen=True)
class LogOddsModel:
    """Logistic regression on weight-of-evidence (WoE) encoded features, as used in credit scoring.

    ``evidence`` is a lookup table of the univariate log-odds shift for each ``feature`` and ``value``.
    The regression needs only one coefficient per feature, regardless of cardinality.
    """

    evidence: Lookup
    intercept: float
    coefficients: tuple[float, ...] = (0.0,) * len(FEATURES)

    @classmethod
    def fit(cls, counts: DataFrame) -> LogOddsModel:
        """Fit on the ``complaints`` and ``disputes`` counts for each feature combination."""
        agg_exprs = [
            zeroifnull(F.sum(name)).alias(name) for name in ("complaints", "disputes")
        ]
        string_features = [
            col(feature).cast("string").alias(feature) for feature in FEATURES
        ]
        counts = checkpoint(
            counts.groupBy(*string_features)
            .agg(*agg_exprs)
            .sortWithinPartitions(*FEATURES)
        )
        [(total_complaints, total_disputes)] = counts.select(*agg_exprs).collect()

        base_rate = (total_disputes + 1) / (total_complaints + 2)
        smoothed_rate = (col("disputes") + _PRIOR_COMPLAINTS * base_rate) / (
            col("complaints") + _PRIOR_COMPLAINTS
        )
        feature_values = counts.unpivot(
            ["complaints", "disputes"], list(FEATURES), "feature", "value"
        ).dropna()
        woe = feature_values.groupBy("feature", "value").agg(*agg_exprs)
        woe = woe.select(
            "feature",
            "value",
            (_logit(smoothed_rate) - _logit(lit(base_rate))).alias("shift"),
        )
        woe_lookup = Lookup.measured(woe, "value")

        # Exclude constant features, which would make the regression singular.
        training = checkpoint(_add_weights_of_evidence(counts, woe_lookup))
        woe_cols = [col("shifts")[i] for i in range(len(FEATURES))]
        [has_variance] = training.select(
            *(F.min(column) < F.max(column) for column in woe_cols)
        ).collect()
        if not any(has_variance):
            return cls(woe_lookup, math.log(base_rate / (1 - base_rate)))

        dispute_rate = (col("disputes") + _TRACE_WEIGHT) / (
            col("complaints") + 2 * _TRACE_WEIGHT
        )
        features = array_to_vector(array(*compress(woe_cols, has_variance)))
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="complaints",
            regParam=_FEATURE_PENALTY / total_complaints,
        )
        model = regression.fit(
            training.withColumns({"features": features, "label": dispute_rate})
        )
        coefs = iter(model.coefficients.tolist())
        return cls(
            woe_lookup,
            model.intercept,
            tuple(next(coefs) if is_used else 0.0 for is_used in has_variance),
        )

    def apply(self, complaints: DataFrame) -> DataFrame:
        """Add the ``log_odds`` of a dispute. Null and unseen feature values contribute zero."""
        terms = (
            coefficient * col("shifts")[i]
            for i, coefficient in enumerate(self.coefficients)
        )
        return _add_weights_of_evidence(complaints, self.evidence).withColumn(
            "log_odds", sum(terms, lit(self.intercept))
        )


@dataclass(frozen=True)
class DisputeModel:
    """Dispute model that combines feature-based log odds with a per-company offset.

    Company cardinality is too high for a coefficient vector, so the offsets are stored in a lookup table. Each
    is one penalised Newton step from the regression, which keeps it near zero for companies with few complaints.
    """

    log_odds: LogOddsModel
    company_offsets: Lookup

    @classmethod
    def fit(cls, enriched: DataFrame) -> DisputeModel:
        """Fit on the ``consumer_disputed`` label. The input is scanned once; training iterates on aggregated counts."""
        agg_exprs = [
            count("*").alias("complaints"),
            count_if("consumer_disputed").alias("disputes"),
        ]
        counts = checkpoint(enriched.groupBy("company", *FEATURES).agg(*agg_exprs))
        base_model = LogOddsModel.fit(counts)

        probability = col("chance")
        expected = col("complaints") * probability
        offset = F.sum(col("disputes") - expected) / (
            F.sum(expected * (1 - probability)) + _COMPANY_PENALTY
        )
        offsets = (
            base_model.apply(counts.filter(isnotnull("company")))
            .withColumn("chance", _logistic(col("log_odds")))
            .groupBy("company")
            .agg(offset.alias("company_offset"))
        )
        return cls(base_model, Lookup.measured(offsets, "company"))

    def score(self, enriched: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted dispute probability between 0 and 1."""
        risk = F.round(_logistic(col("log_odds") + zeroifnull("company_offset")), 9)
        scored = self.log_odds.apply(enriched).join(
            self.company_offsets.for_join(), "company", "left"
        )
        return scored.select(*enriched.columns, risk.alias("risk"))


def _add_weights_of_evidence(df: DataFrame, woe_lookup: Lookup) -> DataFrame:
    """Add ``shifts``, an array of the row's weight of evidence for each of the ``FEATURES``."""
    joined = df
    for feature in FEATURES:
        woe = (
            woe_lookup.for_join()
            .filter(col("feature") == feature)
            .selectExpr("value", f"shift AS {feature}_shift")
        )
        joined = joined.join(
            woe, col(feature).cast("string") == col("value"), "left"
        ).drop("value")
    return joined.select(
        *df.columns,
        array(*(zeroifnull(f"{name}_shift") for name in FEATURES)).alias("shifts"),
    )


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
