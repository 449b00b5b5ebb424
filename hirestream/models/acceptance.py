"""Acceptance probability model, trained on historical application decisions."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from hirestream.functions.scoring import clamp
from hirestream.models.training import DEFAULT_CUTOFF, submitted_before
from hirestream.plans.scratch import materialize, create_scratch_folder
from hirestream.sources.dataset import read_table

_FEATURE_COLUMNS = ["score", "experience_years", "position_id"]
_HASHED_FEATURES = 2**14
_MIN_PROBABILITY = 0.001


def _scale_feature(name: str, middle: int, step: int) -> Column:
    """Centre a column on ``middle``, divide by ``step``, clip outliers and impute nulls as zero."""
    return coalesce(clamp((col(name).cast("double") - middle) / step, -5, 5), lit(0.0))


def _with_features(df: DataFrame) -> DataFrame:
    features = {
        "score_steps": _scale_feature("score", middle=50, step=10),
        "experience_steps": _scale_feature("experience_years", middle=5, step=2),
        "score_missing": col("score").isNull().cast("double"),
        "experience_missing": col("experience_years").isNull().cast("double"),
        "position": col("position_id").cast("string"),
    }
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    return hasher.transform(df.withColumns(features))


def _fit_logistic_regression(
    training_df: DataFrame, decided_count: int
) -> LogisticRegressionModel:
    """Fit with L2 regularisation (a standard normal prior), which shrinks rare positions towards the mean.

    The model is saved and reloaded to drop its training summary. The summary would pull the SparkSession
    into every scoring task, and a session that has ever observed a write cannot be serialised.
    """
    spark = training_df.sparkSession
    estimator = LogisticRegression(
        weightCol="rows", regParam=1 / decided_count, standardization=False, tol=1e-4
    )
    model_path = (create_scratch_folder(spark) / "model").location
    estimator.fit(_with_features(training_df)).write().session(spark).save(model_path)
    return LogisticRegressionModel.read().session(spark).load(model_path)


def estimate_acceptance(
    applications: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on decided applications submitted before ``cutoff`` and predict acceptance for the rest.

    The model is a logistic regression on score and experience with a per-position intercept.
    Training data is aggregated to one weighted row per distinct combination of features and label.
    """
    is_decided = col("status").isin("accepted", "rejected")
    df = applications.withColumn(
        "accepted", when(is_decided, col("status") == "accepted")
    )
    is_training = submitted_before(cutoff) & col("accepted").isNotNull()
    label = col("accepted").cast("double").alias("label")
    training_df = materialize(
        df.where(is_training)
        .groupBy(*_FEATURE_COLUMNS, label)
        .agg(count("*").alias("rows"))
    )
    totals = training_df.agg(F.sum("rows"), F.sum(col("rows") * col("label"))).first()
    decided_count, accepted_count = (total or 0 for total in totals)

    inference_df = df.where(~is_training)
    if 0 < accepted_count < decided_count:
        inference_df = _fit_logistic_regression(training_df, decided_count).transform(
            _with_features(inference_df)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((accepted_count + 1) / (decided_count + 2))
    return inference_df.select(
        col("id").alias("application_id"),
        "accepted",
        clamp(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY).alias("probability"),
    )


def predict_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the acceptance probability of each open or new application."""
    return estimate_acceptance(read_table(spark, data_dir, "applications"))
