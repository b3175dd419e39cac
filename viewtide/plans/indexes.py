"""Sync, backfill and repair the video and channel search indexes of hourly metrics."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.functions.columns import all_present, evaluate_once
from viewtide.functions.metrics import document_id, engagement_ratio, total
from viewtide.functions.numbers import read_integer
from viewtide.functions.times import read_time, time_text
from viewtide.operators.joins import with_membership_flag
from viewtide.operators.ranking import latest_per_group
from viewtide.plans import windows
from viewtide.plans.documents import (
    DOCUMENT_TIMES,
    convert_channel_documents,
    convert_video_documents,
)
from viewtide.plans.snapshots import (
    COUNTERS,
    channel_id,
    channel_title,
    filter_identified,
)
from viewtide.session import resolve_output_folder, checkpoint_rows, run_together
from viewtide.sources.datasets import find_dataset, read_dataset, working_copy
from viewtide.sources.layouts import open_table
from viewtide.sources.tables import KeyedTable


@dataclass(frozen=True)
class IndexFeed:
    """Sync configuration: the target index, its source dataset, and the document converter."""

    index: str
    source: str
    convert: Callable[[DataFrame], DataFrame]


INDEX_FEEDS = (
    IndexFeed("video_analytics", "video_windows", convert_video_documents),
    IndexFeed("channel_analytics", "channel_stats", convert_channel_documents),
)


def insert_missing(documents: DataFrame, index: KeyedTable) -> DataFrame:
    """Insert converted documents whose ID is not in the index and return counts by outcome.

    Incomplete documents are *rejected*. Of the rest, those with an indexed ID are *already
    present*, those with an unparseable timestamp count as *failed*, and all but the latest per ID
    are *superseded*. Documents are aggregated by ID before the index join to avoid skew.
    """
    is_valid = F.col("complete") & _has_valid_timestamps()
    document = F.struct(*(name for name in index.schema.names if name != "doc_id"))
    existing_entries = index.read()
    stats_by_id = (
        documents.withColumn("usable_no", F.when(is_valid, F.col("doc_no")))
        .groupBy(F.when(F.col("complete"), F.col("doc_id")).alias("doc_id"))
        .agg(
            F.count("*").alias("offered"),
            F.count("usable_no").alias("usable"),
            F.max_by(document, "usable_no").alias("latest"),
        )
    )
    flagged_ids = checkpoint_rows(
        with_membership_flag(stats_by_id, existing_entries, "doc_id", "stored")
    )

    source_count = F.col("offered")
    valid_count = F.col("usable")
    is_indexed = F.col("stored")
    is_missing = all_present("doc_id") & ~is_indexed
    should_insert = is_missing & (valid_count > 0)
    new_entries = flagged_ids.filter(should_insert).select("doc_id", "latest.*")
    if not new_entries.isEmpty():
        index.upsert(_parse_window_timestamps(new_entries))

    return flagged_ids.agg(
        total(source_count).alias("source_docs"),
        total(F.when(F.isnull("doc_id"), source_count)).alias("rejected"),
        total(F.when(is_indexed, source_count)).alias("already_present"),
        total(F.when(is_missing, source_count - valid_count)).alias("failed"),
        total(F.when(should_insert, valid_count - 1)).alias("superseded"),
        F.count_if(should_insert).alias("inserted"),
    ).withColumns(
        {
            "index_before": existing_entries.agg(F.count("*")).scalar(),
            "index_after": index.read().agg(F.count("*")).scalar(),
        }
    )


def upsert_entries(
    entries: DataFrame, data_dir: str, out_dir: str, index_name: str
) -> DataFrame:
    """Upsert hourly entries; return the index and superseded entries, each with its ``outcome``.

    Entries may share a ``doc_id``, e.g. a channel's aggregates for different publish dates. The
    latest by ``last_arrival`` is indexed, and the rest are written to ``superseded_<index_name>``.
    """
    spark = entries.sparkSession
    entries = checkpoint_rows(entries)
    index, superseded_table = (
        open_table(spark, out_dir, table)
        for table in (index_name, f"superseded_{index_name}")
    )
    latest_entries = latest_per_group(
        entries, ["doc_id"], [windows.LAST_ARRIVAL_COLUMN]
    )
    # The last arrival is unique per entry, so using it as the join key avoids skew on a hot doc_id.
    older_entries = entries.join(
        latest_entries, windows.LAST_ARRIVAL_COLUMN, "left_anti"
    )
    merged, superseded = run_together(
        spark,
        lambda: index.merge(latest_entries, find_dataset(spark, data_dir, index_name)),
        lambda: superseded_table.upsert(older_entries),
    )
    merged = merged.replace("updated", "replaced", "outcome")
    return merged.union(superseded.withColumn("outcome", F.lit("superseded")))


def entries_from_history(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Build complete video index entries from the history, enriched with current video metadata."""
    readings = filter_identified(history).select(
        "video_id",
        *COUNTERS,
        F.col("polled_at").alias("event_timestamp"),
        engagement_ratio().alias("engagement_ratio"),
    )
    video_metadata = videos.select(
        "video_id", "title", channel_id(), channel_title(), "published_at"
    ).toDF(*windows.VIDEO_GROUP)
    hourly_metrics = windows.video_hours(readings, ["video_id"])
    return windows.to_video_entries(
        hourly_metrics.join(video_metadata, "video_id")
    ).dropna()


def find_missing(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Return the IDs of complete video documents not in the index, with their latest version."""
    version = F.struct(F.col("doc_no").alias("latest_doc_no"), "title", "total_views")
    versions_by_id = (
        documents.filter("complete")
        .groupBy("doc_id")
        .agg(F.count("*").alias("versions"), F.max(version).alias("last"))
    )
    return versions_by_id.join(index, "doc_id", "left_anti").select(
        "doc_id", "versions", "last.*"
    )


def find_drift(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Compare the title and views of each ID's latest exported document with the index."""

    def select_compared_fields(df: DataFrame, alias: str) -> DataFrame:
        return df.select("doc_id", F.struct("title", "total_views").alias(alias))

    doc_id = document_id("video_id", time_text(read_time("window_start")))
    keyed_docs = (
        documents.withColumn("doc_id", evaluate_once(doc_id))
        .filter(all_present("doc_id"))
        .withColumn("total_views", read_integer("total_views"))
    )
    source, entry = F.col("source"), F.col("entry")
    drift_status = (
        F.when(entry.isNull(), "source_only")
        .when(source.isNull(), "index_only")
        .when(source == entry, "same")
        .otherwise("differs")
    )
    return (
        select_compared_fields(
            latest_per_group(keyed_docs, ["doc_id"], ["doc_no"]), "source"
        )
        .join(select_compared_fields(index, "entry"), "doc_id", "full")
        .select(
            "doc_id",
            drift_status.alias("finding"),
            source["total_views"].alias("source_views"),
            entry["total_views"].alias("index_views"),
        )
    )


def find_repairs(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Return each ID's latest valid video document if its index entry differs and is not newer."""
    valid_docs = _parse_window_timestamps(
        documents.filter(F.col("complete") & _has_valid_timestamps())
    )
    latest_docs = latest_per_group(valid_docs, ["doc_id"], ["written_at", "doc_no"])
    compared_fields = F.struct("title", "total_views", "total_likes", "total_comments")
    existing_entries = index.select("doc_id", "written_at", compared_fields).toDF(
        "stored_id", "stored_at", "stored"
    )
    is_outdated = [
        F.col("doc_id") == F.col("stored_id"),
        compared_fields != F.col("stored"),
        F.isnull("stored_at") | (F.col("stored_at") <= F.col("written_at")),
    ]
    return latest_docs.join(existing_entries, is_outdated, "left_semi")


def _has_valid_timestamps() -> Column:
    return all_present(*map(read_time, DOCUMENT_TIMES))


def _parse_window_timestamps(documents: DataFrame) -> DataFrame:
    return documents.withColumns(
        {name: read_time(name) for name in schemas.WINDOW_TIMES}
    )


def sync_search_indexes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert missing source documents into the video and channel indexes.

    Returns one row per index with document counts by outcome (see ``insert_missing``). Existing
    entries are never modified, so the job is idempotent and a rerun completes a failed sync.
    """
    out_dir = resolve_output_folder(spark, out_dir)

    def sync_index(feed: IndexFeed) -> DataFrame:
        documents = feed.convert(read_dataset(spark, data_dir, feed.source))
        report = insert_missing(
            documents, working_copy(spark, data_dir, out_dir, feed.index)
        )
        return report.select(F.lit(feed.index).alias("index_name"), "*")

    reports = run_together(spark, *(partial(sync_index, feed) for feed in INDEX_FEEDS))
    return reduce(DataFrame.unionByName, reports)


def missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a sync of the video index without writing anything.

    Returns the version count and latest values for each unindexed ID that has complete documents.
    """
    documents = convert_video_documents(read_dataset(spark, data_dir, "video_windows"))
    return find_missing(documents, read_dataset(spark, data_dir, "video_analytics"))


def index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the video index with its source export by document ID.

    ``finding`` is same, differs, source_only or index_only, based on title and total views. Syncs
    are insert-only, so use ``repair_video_index`` to update entries that differ.
    """
    documents = read_dataset(spark, data_dir, "video_windows")
    return find_drift(documents, read_dataset(spark, data_dir, "video_analytics"))


def repair_video_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update video index entries whose title or totals differ from their latest source document.

    A document must pass the same validation as in a sync, and never replaces an entry with a later
    ``written_at``. Returns the updated entries.
    """
    index = working_copy(
        spark, data_dir, resolve_output_folder(spark, out_dir), "video_analytics"
    )
    documents = convert_video_documents(read_dataset(spark, data_dir, "video_windows"))
    return index.upsert(find_repairs(documents, index.read()))


def backfill_video_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill hours missing from the video index using historical readings.

    Titles and channels come from current video metadata. Hours with any null field are skipped,
    and existing entries are never modified. Returns the inserted entries.
    """
    index = working_copy(
        spark, data_dir, resolve_output_folder(spark, out_dir), "video_analytics"
    )
    entries = entries_from_history(
        read_dataset(spark, data_dir, "video_history"),
        read_dataset(spark, data_dir, "videos"),
    )
    return index.upsert(entries.join(index.read(), "doc_id", "left_anti")).select(
        "doc_id",
        *windows.VIDEO_GROUP,
        "window_start",
        "total_views",
        "total_likes",
        "total_comments",
        "views_per_hour",
        "engagement_rate",
    )


def upsert_video_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert final metrics into the video index for the hours covered by the snapshots.

    Keeps one entry per ID. Returns the index and the superseded entries; ``outcome`` is inserted,
    replaced, kept or superseded. Pass all snapshots for an hour in one batch, since its metrics
    are overwritten rather than accumulated.
    """
    readings = windows.with_arrival(read_dataset(spark, data_dir, "snapshots"))
    hourly_metrics = windows.video_hours(readings.filter(all_present("video_id")))
    entries = windows.to_video_entries(hourly_metrics, windows.LAST_ARRIVAL_COLUMN)
    out_dir = resolve_output_folder(spark, out_dir)
    return upsert_entries(entries, data_dir, out_dir, "video_analytics").select(
        "doc_id",
        *windows.VIDEO_GROUP,
        "window_start",
        "total_views",
        "views_growth_rate",
        "engagement_rate",
        "outcome",
    )


def upsert_channel_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert final metrics into the channel index for the hours covered by the snapshots.

    See ``upsert_video_windows`` for the merge semantics and outcomes.
    """
    readings = windows.with_arrival(read_dataset(spark, data_dir, "snapshots"))
    hourly_metrics = windows.channel_hours(readings.filter(all_present("channel_id")))
    entries = windows.to_channel_entries(hourly_metrics, windows.LAST_ARRIVAL_COLUMN)
    out_dir = resolve_output_folder(spark, out_dir)
    return upsert_entries(entries, data_dir, out_dir, "channel_analytics").select(
        "doc_id",
        *windows.CHANNEL_GROUP,
        "window_start",
        *schemas.CHANNEL_METRICS.names,
        "outcome",
    )
