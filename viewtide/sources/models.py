"""MLlib model storage. Each save adds a version, so a failure never corrupts the previous one."""

import time

from pyspark.ml import Model
from pyspark.sql import SparkSession

from viewtide.sources import folders


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save a model as the latest version in ``folder``."""
    version_dir = f"{folder}/{time.time_ns():020d}"
    model.save(version_dir)
    folders.mark_complete(spark, version_dir)


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    """Load the latest version that was saved successfully."""
    return model_class.load(folders.find_latest_complete(spark, folder))
