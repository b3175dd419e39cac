"""Maintenance commands for job output tables."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.sources.datasets import read_result
from viewtide.sources.layouts import open_table


def show_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current rows of an output table for inspection or export."""
    return read_result(spark, data_dir, name)


def compact_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Compact a maintained table into a single commit and return the superseded folders.

    Stop the job that writes the table first. The superseded folders are not deleted.
    """
    table = open_table(spark, data_dir, name)
    table.compact()
    return spark.createDataFrame(
        [(path,) for path in table.superseded_folders()], "folder string"
    )
