"""Naive Bayes classification of video categories from titles, descriptions and tags."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import defaults
from viewtide.functions.columns import all_present
from viewtide.functions.text import video_words
from viewtide.functions.times import Instant, as_instant
from viewtide.models.features import bucket_of, bucket_vectorizer
from viewtide.session import cached, resolve_output_folder
from viewtide.sources.datasets import read_dataset
from viewtide.sources.models import load_model, save_model

# Minimum document frequency: a word must appear in this many videos to be used as a feature.
MIN_VIDEOS = 2
SMOOTHING = 0.3

# Appended to every video so the vocabulary is never empty. No real token is an empty string.
_SENTINEL_TOKEN = ""


def extract_word_features(videos: DataFrame) -> DataFrame:
    """Return ``video_id``, ``actual_category`` and the word ``buckets`` used as model input."""
    buckets = F.transform(F.array_append(video_words(), _SENTINEL_TOKEN), bucket_of)
    return videos.select("video_id", "actual_category", buckets.alias("buckets"))


def train_classifier(train_df: DataFrame) -> PipelineModel | None:
    """Fit the classifier on the output of ``extract_word_features``; return None if it is empty.

    Each word counts once per video, so a long, repetitive description cannot outweigh the title.
    """
    with cached(train_df):
        if not (row_count := train_df.count()):
            return None
        indexer = StringIndexer(inputCol="actual_category", outputCol="label").fit(
            train_df
        )
        stages = [
            bucket_vectorizer(minDF=min(MIN_VIDEOS, row_count)),
            NaiveBayes(smoothing=SMOOTHING),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=indexer.labels,
            ),
        ]
        return Pipeline(stages=stages).fit(indexer.transform(train_df))


def predict_categories(videos: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_category`` to ``extract_word_features`` output; null if there is no model."""
    if model is None:
        return videos.withColumn("predicted_category", F.lit(None).cast("string"))
    return model.transform(videos)


def classify_video_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: Instant = defaults.CATEGORY_TRAIN_BEFORE,
    train: bool = True,
) -> DataFrame:
    """Predict the category of every video outside the training set.

    The model is trained on labeled videos last updated before ``train_before``, then saved. If
    ``train`` is False, the saved model is loaded instead.
    """
    model_path = f"{resolve_output_folder(spark, out_dir)}/models/video_category"
    videos = read_dataset(spark, data_dir, "videos")
    videos = videos.withColumn("actual_category", F.nullif("category_id", F.lit("")))
    is_training_row = all_present("actual_category", "last_updated") & (
        F.col("last_updated") < as_instant(train_before)
    )
    if not train:
        model = load_model(spark, PipelineModel, model_path)
    elif model := train_classifier(
        extract_word_features(videos.filter(is_training_row))
    ):
        save_model(spark, model, model_path)
    predictions = predict_categories(
        extract_word_features(videos.filter(~is_training_row)), model
    )
    return predictions.select("video_id", "actual_category", "predicted_category")
