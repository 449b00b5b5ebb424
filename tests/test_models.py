"""Tests that the models beat simple baselines on holdout data without label leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from hirestream.models.acceptance import estimate_acceptance, predict_acceptance
from hirestream.models.recommendations import recommend_positions, suggest_positions
from hirestream.models.scores import estimate_scores, fit_rule_weights, predict_scores
from hirestream.models.segments import applicant_segments
from hirestream.models.training import DEFAULT_CUTOFF, submitted_before
from hirestream.plans.scratch import materialize_with_count
from hirestream.sources.dataset import read_table, read_tables
from tests.compare import assert_same_rows, run_sql


def load_applications(data_dir) -> pd.DataFrame:
    pdf = run_sql("FROM applications", data_dir).to_pandas().set_index("id")
    return pdf.assign(is_past=pdf.submitted_at < DEFAULT_CUTOFF)


def test_predicted_scores_beat_linear_regression_on_experience(spark, sample_dir):
    applications = load_applications(sample_dir)
    is_training = applications.is_past & applications.score.notna()
    predicted = (
        predict_scores(spark, sample_dir)
        .toPandas()
        .set_index("application_id")
        .predicted_score
    )
    assert sorted(predicted.index) == sorted(applications.index[~is_training])

    complete = applications.dropna(subset=["score", "experience_years"])
    training = complete[complete.is_past]
    holdout = complete[~complete.is_past]
    baseline = np.polyval(
        np.polyfit(training.experience_years, training.score, 1),
        holdout.experience_years,
    )
    assert (predicted[holdout.index] - holdout.score).abs().mean() <= 0.5 * (
        baseline - holdout.score
    ).abs().mean()


def test_predicted_scores_ignore_holdout_labels_and_stay_in_range(spark, awkward_dir):
    applications, candidates = read_tables(
        spark, awkward_dir, "applications", "candidates"
    )
    masked_df = applications.withColumn(
        "score", when(submitted_before(DEFAULT_CUTOFF), col("score"))
    )
    predicted, predicted_masked = (
        estimate_scores(df, candidates) for df in (applications, masked_df)
    )
    assert_same_rows(
        predicted.drop("actual_score"), predicted_masked.drop("actual_score")
    )
    assert predicted.toPandas().predicted_score.between(30, 100).all()


def test_acceptance_probabilities_beat_base_rate(spark, sample_dir):
    applications = load_applications(sample_dir)
    is_training = applications.is_past & applications.status.isin(
        ["accepted", "rejected"]
    )
    predicted = predict_acceptance(spark, sample_dir).toPandas()
    assert sorted(predicted.application_id) == sorted(applications.index[~is_training])

    holdout = predicted.dropna(subset="accepted")

    def log_loss(probability):
        return -np.log(
            np.where(holdout.accepted.astype(bool), probability, 1 - probability)
        ).mean()

    assert log_loss(holdout.probability) <= 0.85 * log_loss(
        (applications.status[is_training] == "accepted").mean()
    )


@pytest.mark.parametrize(
    "kept", ["true", "status != 'accepted'"], ids=["both outcomes", "one outcome"]
)
def test_acceptance_probabilities_ignore_holdout_labels_and_are_never_zero_or_one(
    spark, awkward_dir, kept
):
    applications = read_table(spark, awkward_dir, "applications").where(kept)
    masked_df = applications.withColumn(
        "status", when(submitted_before(DEFAULT_CUTOFF), col("status"))
    )
    predicted, predicted_masked = (
        estimate_acceptance(df).drop("accepted") for df in (applications, masked_df)
    )
    assert_same_rows(predicted, predicted_masked)
    assert predicted.toPandas().probability.between(0, 1, inclusive="neither").all()


@pytest.mark.parametrize("predict", [predict_acceptance, predict_scores])
def test_predictions_match_in_reused_and_fresh_sessions(spark, awkward_dir, predict):
    reused_session = spark.newSession()
    materialize_with_count(reused_session.range(1))
    assert_same_rows(
        predict(reused_session, awkward_dir), predict(spark.newSession(), awkward_dir)
    )


def test_segments_converge_to_compact_clusters(spark, sample_dir):
    applicants = applicant_segments(spark, sample_dir).toPandas()
    features = applicants[["age", "avg_score", "avg_experience_years"]]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(applicants.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == applicants.segment).mean() >= 0.99
    assert (
        squared_distances[applicants.index, applicants.segment].sum()
        <= 0.3 * (standardized**2).to_numpy().sum()
    )


def test_every_applicant_with_valid_features_gets_a_segment(spark, awkward_dir):
    expected_sql = """
        SELECT candidate_id, age, avg(score) AS avg_score, avg(experience_years) AS avg_experience_years
        FROM applications JOIN candidates c ON c.id = candidate_id WHERE age BETWEEN 16 AND 80
        GROUP BY 1, 2 HAVING avg_score IS NOT NULL AND avg_experience_years IS NOT NULL"""
    segmented = applicant_segments(spark, awkward_dir).where("segment BETWEEN 0 AND 4")
    assert_same_rows(segmented.drop("segment"), run_sql(expected_sql, awkward_dir))


def load_application_histories(data_dir, past=True) -> pd.Series:
    applications = load_applications(data_dir).dropna(
        subset=["candidate_id", "position_id", "submitted_at"]
    )
    return (
        applications[applications.is_past == past]
        .groupby("candidate_id")
        .position_id.agg(set)
    )


def collect_recommendations(df) -> pd.Series:
    pdf = df.toPandas().sort_values("place")
    assert (pdf.groupby("candidate_id").cumcount() + 1 == pdf.place).all()
    return pdf.groupby("candidate_id").position_id.agg(list)


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    history = load_application_histories(sample_dir)
    holdout = load_application_histories(sample_dir, past=False)
    recommendations = collect_recommendations(recommend_positions(spark, sample_dir))
    applicant_counts = history.explode().value_counts().sort_index()
    popular_positions = applicant_counts.sort_values(
        ascending=False, kind="stable"
    ).index
    model_hits = baseline_hits = 0
    for candidate, applied_positions in history.items():
        targets = holdout.get(candidate, set()) - applied_positions
        model_hits += len(targets.intersection(recommendations.get(candidate, [])))
        new_positions = [
            position
            for position in popular_positions
            if position not in applied_positions
        ]
        baseline_hits += len(targets.intersection(new_positions[:5]))
    assert model_hits >= 1.5 * baseline_hits > 0


def test_recommends_up_to_five_new_positions_per_candidate(spark, awkward_dir):
    history = load_application_histories(awkward_dir)
    known_positions = set().union(*history)
    recommendations = collect_recommendations(
        suggest_positions(read_table(spark, awkward_dir, "applications"))
    )
    assert set(recommendations.index) <= set(history.index)
    for candidate, applied_positions in history.items():
        recommended = recommendations.get(candidate, [])
        assert (
            len(recommended)
            == len(set(recommended) & (known_positions - applied_positions))
            == min(5, len(known_positions - applied_positions))
        )


@pytest.mark.parametrize(
    ("applications", "weights"),
    [
        ([("old", 5, 41), ("old", 6, 49), ("young", 5, 51)], (1, 8, 10, 0)),
        ([("old", 5, 41), ("old", 6, 49)], (None,) * 4),
        ([("old", 5, 41), ("old", 5, 43), ("young", 7, 60)], (None,) * 4),
    ],
    ids=["exact", "one age band", "years follow the band"],
)
def test_rule_weights_are_null_unless_fit_is_unique(spark, applications, weights):
    candidates_df = spark.createDataFrame(
        [("old", 50), ("young", 30)], "id string, age int"
    )
    applications_df = spark.createDataFrame(
        applications, "candidate_id string, experience_years int, score int"
    )
    assert tuple(
        fit_rule_weights(applications_df, candidates_df).first()
    ) == pytest.approx((len(applications), *weights))
