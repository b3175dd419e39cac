"""Exactly-once appends to a plain Parquet dataset that streams may be reading.

Each batch is staged in an outbox and marked complete before its files are moved into the dataset.
After a crash, a retry with the same label finds the staged batch and moves the remaining files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewtide.sources import folders


def create_dataset(spark: SparkSession, folder: str, name: str) -> None:
    """Create the dataset folder so that readers can open it before the first append."""
    folders.ensure_exists(spark, f"{folder}/{name}.parquet")


def append_once(
    spark: SparkSession,
    folder: str,
    name: str,
    build_df: Callable[[int], DataFrame],
    label: str = "",
    write: Callable[[DataFrame, str], None] = lambda df, path: df.write.parquet(path),
) -> None:
    """Append ``build_df(delivery_no)`` to the dataset. Delivery numbers are unique and start at 1.

    The append is idempotent per ``label``. ``write`` must write the rows to a new staging folder
    using the dataset's directory layout.
    """
    outbox = f"{folder}/outbox/{name}"
    entries = folders.list_names(spark, outbox)
    attempts = (
        f"{outbox}/{entry}"
        for entry in entries
        if label and entry.split("-", 1)[1] == label
    )
    staging_dir = next(
        (path for path in attempts if folders.is_complete(spark, path)), None
    )
    if staging_dir is None:
        delivery_no = int(entries[-1].split("-")[0]) + 1 if entries else 1
        staging_dir = f"{outbox}/{delivery_no:010d}-{label}"
        write(build_df(delivery_no), staging_dir)
        folders.mark_complete(spark, staging_dir)
    folders.move_data_files(spark, staging_dir, f"{folder}/{name}.parquet")
