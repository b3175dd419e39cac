"""Batch jobs.

Each module defines plain DataFrame transformations, followed by the jobs that apply them to stored
data. A job takes ``(spark, data_dir)`` plus options and returns a DataFrame. The matching ``*_sql``
module provides equivalent DuckDB queries that the tests use as a reference.
"""
