"""Tests for the ML models, using exact solutions where they exist and holdout accuracy otherwise."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from plaintmart.defaults import AS_OF
from plaintmart.functions.calendar import calendar_until
from plaintmart.learning import queries
from plaintmart.learning.dispute_risk import DisputeModel
from plaintmart.learning.forecast import (
    forecast_mortgage_volume,
    forecast_national_volume,
)
from plaintmart.learning.narrative_category import SMOOTHING, NarrativeClassifier
from plaintmart.learning.segments import segment_markets
from plaintmart.learning.themes import discover_themes
from plaintmart.models.queries import stg_complaints
from plaintmart.models.staging import enrich, stage
from plaintmart.operators.frames import create_dataframe
from plaintmart.sources.inputs import read_input
from plaintmart.verification import build_reference_sql
from tests.builders import add_parquet_file, make_complaint, make_input_df, values
from tests.comparison import run_duckdb

SPLIT_DATE = pd.Timestamp(queries.TRAINED_BEFORE)
SHARE_COLUMNS = ["lending", "cards", "banking", "debt", "other"]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_enriched_complaints(data_dir: str) -> pd.DataFrame:
    return run_duckdb(
        data_dir, build_reference_sql("int_complaints_enriched")
    ).to_pandas(date_as_object=False)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def make_enriched_df(spark, rows):
    return enrich(stage(make_input_df(spark, "raw_complaints", rows)))


def test_adjusted_timeliness_matches_closed_form_ridge_solution(spark, data_dir):
    complaints = load_enriched_complaints(data_dir)
    complaints = complaints[
        (complaints.company.fillna("") != "") & (complaints["product"].fillna("") != "")
    ]
    companies = pd.get_dummies(complaints.company)
    products = pd.get_dummies(complaints["product"])
    design = np.hstack([companies, products]).astype(float)
    penalty = np.diag([20.0] * companies.shape[1] + [0.0] * products.shape[1])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ complaints.timely_response
    )[: companies.shape[1]]

    result = (
        to_pandas(queries.adjusted_company_timeliness(spark, data_dir))
        .set_index("company")
        .sort_index()
    )

    assert list(result.index) == list(companies.columns)
    assert list(result.complaint_count) == list(companies.sum())
    assert list(result.timely_rate) == pytest.approx(
        list(complaints.groupby("company").timely_response.mean())
    )
    assert list(result.adjusted_rate) == pytest.approx(
        complaints.timely_response.mean() + effects, abs=1e-9
    )


def test_markets_are_assigned_to_nearest_centroid(spark, data_dir):
    complaints = load_enriched_complaints(data_dir)
    counts = pd.crosstab(
        complaints.zip_code.str.extract("^([0-9]{3})")[0],
        complaints.product_category.str.lower(),
    )[SHARE_COLUMNS]
    counts = counts[counts.sum(axis=1) >= 10]

    result = (
        to_pandas(queries.market_segments(spark, data_dir))
        .set_index("zip3")
        .sort_index()
    )

    assert result.complaint_count.to_dict() == counts.sum(axis=1).to_dict()
    assert np.allclose(result[SHARE_COLUMNS], counts.div(counts.sum(axis=1), axis=0))
    centroids = result.groupby("segment")[SHARE_COLUMNS].mean()
    distances = np.linalg.norm(
        result[SHARE_COLUMNS].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.segment - 1]
    )
    assert np.allclose(result.distance, distances.min(axis=1))


@pytest.mark.parametrize("seed", range(20))
def test_clusters_are_non_empty_and_identical_points_share_a_label(spark, seed):
    def get_segment_labels(markets: list[tuple]) -> list[int]:
        profiles_df = create_dataframe(
            spark, {"zip3": "string", **dict.fromkeys(SHARE_COLUMNS, "double")}, markets
        )
        return [
            segment
            for _, segment in values(
                segment_markets(profiles_df, 4, seed), "zip3", "segment"
            )
        ]

    rng = np.random.default_rng(seed)
    points = rng.integers(0, 3, (rng.integers(1, 15), 2)) ** 3.0
    markets = [(f"{i:03}", *point, 0.0, 0.0, 0.0) for i, point in enumerate(points)]
    labels = get_segment_labels(markets)
    distinct_points = {tuple(point) for point in points}
    assert set(labels) == set(range(1, min(4, len(distinct_points)) + 1))
    assert len(
        {(*point, label) for point, label in zip(points, labels, strict=True)}
    ) == len(distinct_points)
    assert get_segment_labels(markets[::-1]) == labels


def test_backtest_counts_match_source_data(spark, data_dir):
    complaints = load_enriched_complaints(data_dir)
    mortgages = complaints[
        complaints["product"].fillna("").str.lower().str.contains("mortgage")
    ]
    result = to_pandas(queries.mortgage_volume_forecast(spark, data_dir))

    assert sorted(set(result.origin)) == list(
        pd.date_range("2024-08-31", "2026-07-31", freq="ME")
    )
    assert len(result) == 24 * read_input(spark, data_dir, "state_population").count()
    assert (
        np.isfinite(result.predicted_count).all()
        and (result.predicted_count >= 0).all()
    )
    for row in result.itertuples():
        day_offsets = (
            mortgages.date_received[mortgages.state == row.state] - row.origin
        ).dt.days
        assert row.recent_count == day_offsets.between(-30, 0).sum()
        if (complaints.date_received.max() - row.origin).days >= 60:
            assert row.actual_count == day_offsets.between(30, 60).sum()
        else:
            assert pd.isna(row.actual_count)


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir):
    result = to_pandas(queries.mortgage_volume_forecast(spark, sample_dir))
    errors = (
        result[["predicted_count", "recent_count"]]
        .sub(result.actual_count, axis=0)
        .abs()
        .sum()
    )
    assert errors.predicted_count < errors.recent_count

    origin = date(2025, 4, 30)
    point_in_time_df = forecast_mortgage_volume(
        stg_complaints(spark, sample_dir).where(f"date_received <= '{origin}'"),
        read_input(spark, sample_dir, "rate_decisions").where(
            f"decided_on <= '{origin}'"
        ),
        read_input(spark, sample_dir, "state_population"),
        [origin],
    )
    full_data_predictions = (
        result[result.origin == pd.Timestamp(origin)]
        .set_index("state")
        .predicted_count.to_dict()
    )
    assert (
        dict(values(point_in_time_df, "state", "predicted_count"))
        == full_data_predictions
    )


def compute_national_forecast(
    spark, daily_counts: dict, rate_changes: dict, origin: date
) -> float:
    counts_df = create_dataframe(
        spark,
        {"date_received": "date", "complaint_count": "bigint"},
        daily_counts.items(),
    )
    decisions_df = create_dataframe(
        spark, {"decided_on": "date", "change_bp": "int"}, rate_changes.items()
    )
    return sum(
        values(forecast_national_volume(counts_df, decisions_df, [origin]), "national")
    )


def test_forecast_learns_from_old_rate_hikes(spark):
    origin = date(2025, 1, 31)
    hikes = {origin - timedelta(days_ago): 50 for days_ago in (0, 1600, 1800)}
    days = [origin - timedelta(days_ago) for days_ago in range(2000)]
    daily_counts = {
        day: 1500 if any(30 <= (day - hike).days <= 60 for hike in hikes) else 1000
        for day in days
    }
    assert compute_national_forecast(
        spark, {**daily_counts, date(1900, 1, 1): 1}, hikes, origin
    ) == pytest.approx(31 * 1500, rel=0.02)


def test_national_forecast_learns_rate_hike_effect_and_ignores_outlier(spark):
    origin = date(2025, 1, 31)
    hikes = {origin - timedelta(days_ago): 50 for days_ago in range(0, 1400, 120)}
    days = [origin - timedelta(days_ago) for days_ago in range(1400)]
    daily_counts = {
        day: 150 if any(30 <= (day - hike).days <= 60 for hike in hikes) else 100
        for day in days
    }
    daily_counts[origin - timedelta(3)] = 50_000
    assert compute_national_forecast(
        spark, daily_counts, hikes, origin
    ) == pytest.approx(31 * 150, rel=0.02)
    assert compute_national_forecast(spark, {}, hikes, origin) == 0
    assert 0 < compute_national_forecast(spark, {origin: 1}, {}, origin) < 100


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_dispute_risk_beats_response_only_baseline_on_holdout_auc(spark, sample_dir):
    complaints = load_enriched_complaints(sample_dir)
    training = complaints[complaints.date_received < SPLIT_DATE]
    scored = to_pandas(queries.dispute_risk_model(spark, sample_dir))
    rate_by_response = scored.company_response.map(
        training.groupby("company_response").consumer_disputed.mean()
    )
    baseline = rate_by_response.fillna(training.consumer_disputed.mean())

    assert sorted(scored.complaint_id) == sorted(
        complaints[complaints.date_received >= SPLIT_DATE].complaint_id
    )
    disputed = scored.consumer_disputed
    assert compute_roc_auc(scored.risk, disputed) > compute_roc_auc(baseline, disputed)
    assert scored.risk.mean() == pytest.approx(
        scored.consumer_disputed.mean(), abs=0.02
    )


@pytest.mark.parametrize("labels", [[], ["No"] * 5, ["Yes"] * 5, ["Yes", "No", "No"]])
def test_dispute_risk_is_a_probability_independent_of_id_and_label(spark, labels):
    training = [
        make_complaint(1, company="Acme", submitted_via="Web", consumer_disputed=label)
        for label in labels
    ]
    model = DisputeModel.fit(make_enriched_df(spark, training))
    holdout = [
        make_complaint(
            complaint_id,
            company=company,
            submitted_via=channel,
            consumer_disputed=label,
        )
        for company, channel in [("Acme", "Web"), ("Unseen", "Pigeon"), (None, None)]
        for complaint_id, label in enumerate(["Yes", "No"])
    ]
    risks = values(model.score(make_enriched_df(spark, holdout)), "company", "risk")
    assert len(risks) == 6 and len(set(risks)) == 3
    assert all(0 <= risk <= 1 for _, risk in risks)


def test_dispute_risk_recovers_known_rates_by_response_and_company(spark):
    disputes_per_1000 = {
        ("Paid", "Kind"): 50,
        ("Paid", "Harsh"): 136,
        ("Denied", "Kind"): 250,
        ("Denied", "Harsh"): 500,
    }
    complaints_df = make_enriched_df(
        spark,
        [
            make_complaint(
                1,
                company_response_to_consumer=response,
                company=company,
                consumer_disputed=label,
            )
            for (response, company), disputes in disputes_per_1000.items()
            for label in ["Yes"] * disputes + ["No"] * (1000 - disputes)
        ],
    )
    risks = values(
        DisputeModel.fit(complaints_df).score(complaints_df),
        "company_response",
        "company",
        "risk",
    )
    assert {
        (response, company): 1000 * risk for response, company, risk in risks
    } == pytest.approx(disputes_per_1000, abs=20)


def test_dispute_risk_learns_rarest_value_of_high_cardinality_feature(spark):
    common_outcomes = [
        (f"channel {i}", label)
        for i in range(299)
        for label in ["Yes"] * 4 + ["No"] * 36
    ]
    outcomes = common_outcomes + [("rarest", "Yes")] * 27 + [("rarest", "No")] * 3
    complaints_df = make_enriched_df(
        spark,
        [
            make_complaint(1, submitted_via=channel, consumer_disputed=label)
            for channel, label in outcomes
        ],
    )
    risks = dict(
        values(
            DisputeModel.fit(complaints_df).score(complaints_df),
            "submitted_via",
            "risk",
        )
    )
    assert (risks["channel 0"], risks["rarest"]) == pytest.approx((0.1, 0.9), abs=0.05)


def test_narrative_classifier_beats_majority_class_baseline(spark, sample_dir):
    complaints = load_enriched_complaints(sample_dir).query("has_narrative")
    is_training = (complaints.date_received < SPLIT_DATE) & (
        complaints["product"].fillna("") != ""
    )
    result = to_pandas(queries.narrative_category_model(spark, sample_dir))
    labelled = result.dropna(subset="product_category")

    assert sorted(result.complaint_id) == sorted(complaints[~is_training].complaint_id)
    majority_error = (
        labelled.product_category != complaints[is_training].product_category.mode()[0]
    ).mean()
    assert (
        labelled.product_category != labelled.predicted_category
    ).mean() <= 0.5 * majority_error


def test_narrative_classifier_uses_full_text_ignores_case_and_predicts_known_categories(
    spark, tmp_path
):
    def make_narrative_complaint(complaint_id, date_received, product, text):
        return make_complaint(
            complaint_id,
            date_received,
            product=product,
            consumer_complaint_narrative=text,
        )

    holdout = [
        make_narrative_complaint(3, "2025-01-01", "Mortgage", "COLLECTOR"),
        make_narrative_complaint(4, None, "Debt", "1 " * 20_000 + "rewards"),
        make_narrative_complaint(5, "2020-01-01", "", "collector"),
        make_narrative_complaint(6, "2025-01-01", "Debt", ""),
    ]
    untrained_df = queries.narrative_category_model(
        spark, add_parquet_file(tmp_path, "raw_complaints", holdout)
    )
    assert values(untrained_df, "predicted_category") == [None] * 3

    training = [
        make_narrative_complaint(1, "2024-12-31", "Prepaid", "my rewards"),
        make_narrative_complaint(2, "2019-01-01", "Debt", "my collector"),
    ]
    result_df = queries.narrative_category_model(
        spark, add_parquet_file(tmp_path, "raw_complaints", training)
    )
    assert values(
        result_df, "complaint_id", "product_category", "predicted_category"
    ) == [
        (3, "Lending", "Debt"),
        (4, "Debt", "Cards"),
        (5, None, "Debt"),
    ]


def test_narrative_classifier_matches_reference_naive_bayes(spark):
    # Synthetic narratives of single-letter tokens, with a different token distribution per category.
    rng = random.Random(0)
    tokens_by_category = {
        "Banking": "aaabbcdef",
        "Cards": "abcccddef",
        "Debt": "abcdeefff",
    }
    training = [
        (label, rng.choices(tokens_by_category[label], k=4))
        for label in ["Banking"] * 60 + ["Cards"] * 25 + ["Debt"] * 9
    ]
    test_texts = sorted(
        {" ".join(rng.choices("abcdefz", k=rng.randint(1, 5))) for _ in range(200)}
        | {"z", " "}
    )

    def log_posterior(category: str, text: str) -> float:
        category_docs = [words for label, words in training if label == category]
        word_counts = Counter(word for words in category_docs for word in words)
        known_words = [word for word in text.split() if word != "z"]
        likelihoods = [
            (word_counts[word] + SMOOTHING) / (word_counts.total() + 6 * SMOOTHING)
            for word in known_words
        ]
        return math.log(len(category_docs) / len(training) * math.prod(likelihoods))

    schema = {"product_category": "string", "consumer_complaint_narrative": "string"}
    classifier = NarrativeClassifier.fit(
        create_dataframe(
            spark, schema, [(label, " ".join(words)) for label, words in training]
        )
    )
    predictions_df = classifier.predict(
        create_dataframe(
            spark, schema, [(None, text) for text in test_texts + test_texts[:50]]
        )
    )

    assert set(
        values(predictions_df, "consumer_complaint_narrative", "predicted_category")
    ) == {
        (
            text,
            max(tokens_by_category, key=lambda category: log_posterior(category, text)),
        )
        for text in test_texts
    }


def test_discovers_synthetic_themes_and_tracks_them_by_quarter(spark):
    # Synthetic narratives: four words from one topic, plus filler words shared by all topics.
    rng = random.Random(0)
    topic_names = ("escrow", "reward", "collect", "wire")
    topics = [
        [f"{name}{letter}" for letter in "abcdefghijklmnop"] for name in topic_names
    ]
    filler = [f"any{first}{second}" for first in "abcdef" for second in "abcdefgh"]
    rows = [
        make_complaint(
            1,
            day,
            consumer_complaint_narrative=" the ".join(
                rng.sample(topic, 4) + rng.sample(filler, 3)
            ),
        )
        for day, day_topics in {
            "2024-01-05": topics[:3],
            "2024-05-05": topics,
            "junk": topics,
        }.items()
        for topic in day_topics * 250
    ]
    rows += [
        make_complaint(2, consumer_complaint_narrative=text)
        for text in (None, "", " ", "😀")
    ]

    themes = to_pandas(
        discover_themes(make_enriched_df(spark, rows), calendar_until(AS_OF))
    )

    stems = themes.terms.map(
        lambda terms: frozenset(term[:-1] for term in terms.split(", "))
    )
    assert set(stems) == {frozenset([topic[0][:-1]]) for topic in topics}
    wire_weights = themes[stems == {"wire"}].set_index("quarter_start").weight
    assert pd.Timestamp("2024-01-01") not in wire_weights.index
    assert wire_weights[pd.Timestamp("2024-04-01")] == pytest.approx(0.25, abs=0.05)


def test_discovers_rare_theme(spark, sample_dir):
    # The synthetic narratives make up less than 0.2% of the corpus.
    theme_words = ["crypto", "ledger", "token", "drained", "hacker"]
    texts = [
        " and ".join(random.Random(seed).sample(theme_words, 4)) for seed in range(8)
    ]
    sample_df = enrich(stg_complaints(spark, sample_dir))
    assert len(texts) < 0.002 * sample_df.where("has_narrative").count()

    synthetic_df = make_enriched_df(
        spark, [make_complaint(1, consumer_complaint_narrative=text) for text in texts]
    )
    themes_df = discover_themes(sample_df.union(synthetic_df), calendar_until(AS_OF))

    assert set(theme_words) in [
        set(terms.split(", ")) for terms in values(themes_df, "terms")
    ]


def extract_theme_terms(spark, texts: list[str]) -> set[frozenset[str]]:
    rows = [make_complaint(1, consumer_complaint_narrative=text) for text in texts]
    themes_df = discover_themes(make_enriched_df(spark, rows), calendar_until(AS_OF))
    return {frozenset(terms.split(", ")) for terms in values(themes_df, "terms")}


@pytest.mark.parametrize("gap", [8, 20])
def test_discovers_rare_theme_with_widely_spaced_terms(spark, gap):
    # Synthetic narratives. In eight of them, each theme word is followed by ``gap`` filler words.
    rng = random.Random(0)
    theme_words = ["crypto", "ledger", "token", "drained", "hacker"]
    filler = ["any" + "".join(letters) for letters in product("abcdefgh", repeat=3)]
    texts = [" ".join(rng.sample(filler, 25)) for _ in range(5000)]
    for seed in range(8):
        sampled_words = random.Random(seed).sample(theme_words, 4)
        texts.append(
            ". ".join(
                " ".join([word, *rng.sample(filler, gap)]) for word in sampled_words
            )
        )

    assert extract_theme_terms(spark, texts) == {frozenset(theme_words)}


def test_cooccurrence_spans_long_narratives_without_spurious_themes(spark):
    # Short and long synthetic narratives of filler words. Twenty long ones share their first and last words.
    rng = random.Random(0)
    filler = ["any" + "".join(letters) for letters in product("abcdefghij", repeat=3)]
    texts = [
        " ".join(rng.sample(filler, length)) for length in [10] * 5000 + [400] * 100
    ]
    texts += [
        " ".join(["crypto", *rng.sample(filler, 400), "hacker"]) for _ in range(20)
    ]

    assert extract_theme_terms(spark, texts) == {frozenset(["crypto", "hacker"])}


def test_theme_weights_sum_to_one_and_themes_are_independent_of_row_order(
    spark, sample_dir
):
    themes_df = queries.narrative_themes(spark, sample_dir)
    totals_df = themes_df.groupBy("product_category", "quarter_start").agg(
        expr("sum(weight) AS total")
    )
    assert values(totals_df, "total") == pytest.approx([1] * totals_df.count())
    theme_terms = values(
        themes_df.select("theme", "terms").distinct(), "theme", "terms"
    )
    assert len(theme_terms) >= 10 and all(
        terms.startswith(f"{theme}, ") for theme, terms in theme_terms
    )

    shuffled_df = enrich(stg_complaints(spark, sample_dir)).repartition(3, "zip_code")
    shuffled_themes_df = discover_themes(shuffled_df, calendar_until(AS_OF))
    compared_columns = [
        "theme",
        "terms",
        "product_category",
        "quarter_start",
        "narratives",
        "mentions",
    ]
    assert values(shuffled_themes_df, *compared_columns) == values(
        themes_df, *compared_columns
    )
