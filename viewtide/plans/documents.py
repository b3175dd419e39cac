"""Validate incoming documents against collection rules and prepare them for indexing."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtide import schemas
from viewtide.functions.columns import all_present, evaluate_once
from viewtide.functions.metrics import document_id
from viewtide.functions.numbers import read_decimal, read_integer
from viewtide.functions.times import normalize_time_text, read_time, time_text
from viewtide.operators.sequences import number_rows
from viewtide.plans.snapshots import flatten
from viewtide.plans.windows import CHANNEL_GROUP, channel_hours
from viewtide.session import resolve_output_folder, run_together
from viewtide.sources.datasets import read_dataset, read_raw_dataset, write_result
from viewtide.sources.layouts import open_table

DOCUMENT_TIMES = ("publish_date", *schemas.WINDOW_TIMES)


@dataclass(frozen=True)
class ValidationRules:
    """Not-null and non-negative constraints on a collection's columns."""

    required: tuple[str, ...]
    not_negative: tuple[str, ...]

    def violations(self) -> Column:
        """Return the invalid column names, sorted and comma-separated; empty if there are none."""
        conditions = {name: F.isnull(name) for name in self.required}
        conditions |= {
            name: (F.col(name) < 0) | F.isnan(name) for name in self.not_negative
        }
        return F.concat_ws(
            ",", *(F.when(conditions[name], name) for name in sorted(conditions))
        )


COLLECTION_RULES = {
    "video_stats": ValidationRules(
        required=(*schemas.VIDEO_LABELS.names, "polled_at"),
        not_negative=("view_count", "like_count"),
    ),
    "channel_stats": ValidationRules(
        required=("channel_id", "channel_title", *schemas.WINDOW_TIMES),
        not_negative=("avg_engagement", "avg_likes", "avg_views", "video_count"),
    ),
}


def load_collection(documents: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite the collection ``name`` and return each document's validation result.

    Invalid documents are written to ``refused_<name>``, with their ``violations``.
    """
    spark = documents.sparkSession
    validated = documents.withColumn("violations", COLLECTION_RULES[name].violations())
    is_valid = F.col("violations") == ""
    accepted, rejected = run_together(
        spark,
        lambda: open_table(spark, out_dir, name).replace(validated.filter(is_valid)),
        lambda: write_result(validated.filter(~is_valid), out_dir, f"refused_{name}"),
    )
    results = accepted.withColumn("violations", F.lit("")).unionByName(rejected)
    return results.select("doc_no", is_valid.alias("accepted"), "violations")


def convert_video_documents(documents: DataFrame) -> DataFrame:
    """Parse the exported hourly video metrics as numbers, then apply ``convert_documents``."""
    parsers = {schemas.LONG: read_integer, schemas.DOUBLE: read_decimal}
    metrics = {
        field.name: parsers[field.dataType](field.name)
        for field in schemas.VIDEO_METRICS
    }
    metrics_struct = F.struct(*(metric.alias(name) for name, metric in metrics.items()))
    typed = documents.withColumn("figures", evaluate_once(metrics_struct)).select(
        *(f"figures.{name}" if name in metrics else name for name in documents.columns)
    )
    return convert_documents(typed, "video_id")


def convert_channel_documents(documents: DataFrame) -> DataFrame:
    """Apply ``convert_documents`` to hourly channel stats."""
    return convert_documents(documents, "channel_id")


def convert_documents(documents: DataFrame, entity_id_col: str) -> DataFrame:
    """Normalize timestamps, and add ``doc_id`` and ``complete`` (true if no field is null)."""
    return (
        documents.withColumn("complete", all_present(*documents.columns))
        .withColumns({name: normalize_time_text(name) for name in DOCUMENT_TIMES})
        .withColumn("doc_id", document_id(entity_id_col, "window_start"))
    )


def to_documents(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in a collection's ``schema``, formatting timestamps as strings."""
    formatted_cols = {
        name: time_text(name) for name, dtype in df.dtypes if dtype == "timestamp"
    }
    return df.withColumns(formatted_cols).select(*schema.names)


def documents_from_snapshots(snapshots: DataFrame) -> dict[str, DataFrame]:
    """Build one document per reading and per hourly channel window, timestamped at window end."""
    readings = flatten(snapshots, "snapshot_id")
    video_stats = readings.withColumnsRenamed(
        {"snapshot_id": "doc_no", "event_timestamp": "polled_at"}
    )
    hourly = number_rows(channel_hours(readings), [], ["window_start", *CHANNEL_GROUP])
    channel_stats = hourly.withColumns(
        {"doc_no": F.col("position"), "written_at": F.col("window_end")}
    )
    return {
        "video_stats": to_documents(video_stats, schemas.VIDEO_STATS),
        "channel_stats": to_documents(channel_stats, schemas.CHANNEL_STATS),
    }


def load_video_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``video_stats`` collection from the input readings that pass validation.

    Returns a validation result per document. The rules are in ``COLLECTION_RULES``, and rejected
    documents are written to ``refused_video_stats``.
    """
    documents = read_raw_dataset(spark, data_dir, "video_stats")
    return load_collection(
        documents, resolve_output_folder(spark, out_dir), "video_stats"
    )


def load_channel_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``channel_stats`` collection from the hourly input rows that pass validation.

    Returns a validation result per document. The rules are in ``COLLECTION_RULES``, and rejected
    documents are written to ``refused_channel_stats``.
    """
    documents = read_raw_dataset(spark, data_dir, "channel_stats")
    return load_collection(
        documents, resolve_output_folder(spark, out_dir), "channel_stats"
    )


def load_snapshot_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both collections directly from snapshots, so the dashboard can run on the live feed.

    Returns counts of accepted and rejected documents, grouped by collection and violations.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    documents = documents_from_snapshots(read_dataset(spark, data_dir, "snapshots"))

    def load(name: str) -> DataFrame:
        return load_collection(documents[name], out_dir, name).withColumn(
            "collection", F.lit(name)
        )

    videos, channels = run_together(spark, *(partial(load, name) for name in documents))
    grouped_results = videos.union(channels).groupBy(
        "collection", "accepted", "violations"
    )
    return grouped_results.agg(F.count("*").alias("documents"))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize both timestamps of each video reading to ``yyyy-MM-ddTHH:mm:ssZ``.

    Timestamps in the same second then compare equal as strings. Unparseable values are left
    unchanged and counted in ``unreadable_fields``.
    """
    time_cols = ("publish_date", "polled_at")
    parse_errors = (
        (all_present(name) & read_time(name).isNull()).cast("int") for name in time_cols
    )
    return read_dataset(spark, data_dir, "video_stats").select(
        "doc_no",
        *(normalize_time_text(name).alias(name) for name in time_cols),
        sum(parse_errors).alias("unreadable_fields"),
    )


def prepare_video_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the text export of hourly video metrics into typed documents for indexing.

    Documents with a null field or a non-numeric metric are dropped. Timestamps are normalized if
    they can be parsed. Duplicates are kept.
    """
    documents = convert_video_documents(read_dataset(spark, data_dir, "video_windows"))
    return documents.filter("complete").drop("doc_no", "doc_id", "complete")


def prepare_channel_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete hourly channel documents with normalized timestamps and a ``doc_id``.

    Documents with a null field are dropped. Versions of the same channel and hour share an id and
    are not deduplicated.
    """
    documents = convert_channel_documents(
        read_dataset(spark, data_dir, "channel_stats")
    )
    return documents.filter("complete").select(*schemas.CHANNEL_ANALYTICS.names)
