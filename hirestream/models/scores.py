"""Regression models that recover the scoring rule's weights and predict application scores."""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from hirestream.functions.scoring import SCORE_LIMITS, clamp, earns_bonus
from hirestream.models.training import DEFAULT_CUTOFF, submitted_before
from hirestream.operators.joins import lookup_join
from hirestream.plans.scratch import materialize
from hirestream.sources.dataset import read_tables
from hirestream.sources.dimensions import candidate_keys, with_known_age

_FEATURES = ["experience_years", "age"]
# Lower than any real value, so the tree can split missing values into their own branch.
_MISSING_SENTINEL = -(2**31)
_TREE_PARAMS = {"maxDepth": 7, "maxBins": 128, "seed": 0}
_MIN_LEAF_ROWS = 10


def fit_rule_weights(applications: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fit score = intercept + per_year * years + age_bonus * [bonus age] by least squares.

    Scores at the limits are excluded because they were clipped. The model is two parallel lines, one
    per age band: the slope uses pooled within-band moments, and the bonus is the intercept difference.
    The weights are null when the fit is underdetermined.
    """
    min_score, max_score = SCORE_LIMITS
    years = col("experience_years")
    score = col("score")
    training_df = applications.where(
        (score > min_score) & (score < max_score) & years.isNotNull()
    )
    band_stats = (
        with_known_age(training_df, candidates)
        .groupBy(earns_bonus(col("age")).alias("bonus"))
        .agg(
            count("*").alias("rows"),
            avg(years).alias("mean_years"),
            avg(score).alias("mean_score"),
            regr_sxx(score, years).alias("sxx"),
            regr_sxy(score, years).alias("sxy"),
            regr_syy(score, years).alias("syy"),
        )
    )
    slope = when(count("*") == 2, try_divide(F.sum("sxy"), F.sum("sxx")))

    def compute_intercept(in_band: Column) -> Column:
        mean_score, mean_years = (
            F.max(when(in_band, col(n))) for n in ("mean_score", "mean_years")
        )
        return mean_score - slope * mean_years

    base_intercept = compute_intercept(~col("bonus"))
    residual_sum_squares = F.abs(F.sum("syy") - slope * F.sum("sxy"))
    return band_stats.agg(
        coalesce(F.sum("rows"), lit(0)).alias("training_rows"),
        base_intercept.alias("intercept"),
        slope.alias("per_year"),
        (compute_intercept(col("bonus")) - base_intercept).alias("age_bonus"),
        sqrt(residual_sum_squares / F.sum("rows")).alias("rmse"),
    )


def estimate_scores(
    applications: DataFrame, candidates: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on scored applications submitted before ``cutoff`` and predict scores for the rest.

    A regression tree learns the age thresholds and the score floor from the data. It trains on one
    weighted row per distinct feature vector, so training cost barely grows with input size.
    """

    def with_features(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, candidate_keys(candidates, "age"), "candidate_id"
        ).fillna(_MISSING_SENTINEL, _FEATURES)

    is_training = submitted_before(cutoff) & col("score").isNotNull()
    history_df = with_features(applications.where(is_training))
    inference_df = with_features(applications.where(~is_training))
    label = avg("score").alias("label")
    weight = count("*").alias("rows")
    training_df = materialize(history_df.groupBy(_FEATURES).agg(label, weight))
    if training_count := training_df.agg(F.sum("rows")).first()[0]:
        assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
        min_leaf_fraction = min(0.25, _MIN_LEAF_ROWS / training_count)
        tree = DecisionTreeRegressor(
            weightCol="rows", minWeightFractionPerNode=min_leaf_fraction, **_TREE_PARAMS
        )
        inference_df = tree.fit(assembler.transform(training_df)).transform(
            assembler.transform(inference_df)
        )
    else:
        inference_df = inference_df.withColumn("prediction", lit(sum(SCORE_LIMITS) / 2))
    return inference_df.select(
        col("id").alias("application_id"),
        col("score").alias("actual_score"),
        clamp(col("prediction"), *SCORE_LIMITS).alias("predicted_score"),
    )


def fit_score_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the scoring weights from stored scores, to check that they follow the rule."""
    return fit_rule_weights(*read_tables(spark, data_dir, "applications", "candidates"))


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scores for new, undated and unscored applications."""
    return estimate_scores(*read_tables(spark, data_dir, "applications", "candidates"))
