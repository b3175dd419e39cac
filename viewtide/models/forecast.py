"""Forecast a video's first-day views from its first few hours.

Views roughly follow a power law in age, so the model is linear in log space. It predicts the growth
factor applied to the early views, based on the time remaining and the growth rate so far.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import defaults
from viewtide.functions.columns import all_present
from viewtide.functions.times import Instant, as_instant
from viewtide.plans.snapshots import get_views_with_age
from viewtide.session import resolve_output_folder, checkpoint_rows
from viewtide.sources.datasets import read_dataset
from viewtide.sources.models import load_model, save_model

EARLY_AGES = (0, 6)
FIRST_DAY_AGES = (18, 24)

RIDGE_PENALTY = 0.01
# Clamp ages below one minute and extreme log growth factors; neither is meaningful for a first day.
MIN_AGE = 1 / 60
MAX_LOG_FACTOR = 12.0


def build_first_day_features(snapshots: DataFrame) -> DataFrame:
    """Return ``early_views``, ``actual_views`` and ``inputs`` per video with early snapshots.

    The ``inputs`` features are computed from the early snapshots only.
    """

    def when_age_between(age_range: tuple[int, int], value: Column) -> Column:
        return F.when(F.col("age").between(*age_range), value)

    views = F.col("views")
    log_age = F.log(F.greatest("age", F.lit(MIN_AGE)))
    early_views = when_age_between(EARLY_AGES, views)
    early_log_age = when_age_between(EARLY_AGES, log_age)
    horizon = F.log(F.lit(FIRST_DAY_AGES[1])) - F.max(early_log_age)
    observed_span = F.max(early_log_age) - F.min(early_log_age)
    log_growth = F.log(F.max(early_views) / F.min(early_views))
    # Extrapolate the slope (log_growth / observed_span) to the end of the day, damping short spans.
    scale = horizon * observed_span / (observed_span * observed_span + 0.05)
    features = (
        get_views_with_age(snapshots)
        .groupBy("video_id", "published")
        .agg(
            F.max(early_views).alias("early_views"),
            F.max(when_age_between(FIRST_DAY_AGES, views)).alias("actual_views"),
            F.array(horizon, scale * log_growth, scale * observed_span).alias("inputs"),
        )
    )
    return features.filter(all_present("early_views"))


def train_forecaster(features: DataFrame) -> LinearRegressionModel | None:
    """Fit the model on videos with known first-day views; return None if there are none."""
    train_df = features.filter(all_present("actual_views")).select(
        array_to_vector("inputs").alias("features"),
        F.log(F.col("actual_views") / F.col("early_views")).alias("label"),
    )
    if train_df.isEmpty():
        return None
    return LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(train_df)


def predict_views(
    features: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add ``predicted_views``: at least ``early_views``, and equal to it if there is no model."""
    log_factor = F.lit(0.0)
    if model:
        terms = (
            F.col("inputs")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        log_factor = sum(terms, F.lit(model.intercept))
    clamped = F.least(F.greatest(log_factor, F.lit(0.0)), F.lit(MAX_LOG_FACTOR))
    return features.withColumn("predicted_views", F.col("early_views") * F.exp(clamped))


def forecast_first_day_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: Instant = defaults.FORECAST_TRAIN_BEFORE,
    train: bool = True,
) -> DataFrame:
    """Forecast each video's views at 24 hours from its first six hours.

    The model is trained on videos published before ``train_before``, saved, and used to score later
    videos. ``actual_views`` is included for evaluation. If ``train`` is False, the saved model is
    loaded instead.
    """
    model_path = f"{resolve_output_folder(spark, out_dir)}/models/first_day_views"
    features = checkpoint_rows(
        build_first_day_features(read_dataset(spark, data_dir, "snapshots"))
    )
    is_training_row = F.col("published") < as_instant(train_before)
    if not train:
        model = load_model(spark, LinearRegressionModel, model_path)
    elif model := train_forecaster(features.filter(is_training_row)):
        save_model(spark, model, model_path)
    predictions = predict_views(features.filter(~is_training_row), model)
    return predictions.select(
        "video_id", "early_views", "actual_views", "predicted_views"
    )
