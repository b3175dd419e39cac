"""Parse raw video API responses into snapshots.

A *poll* requests a video and then its channel. It yields a snapshot only if both responses are
valid; otherwise it is recorded with the first failure reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from viewtide import schemas
from viewtide.functions.columns import all_present, evaluate_once
from viewtide.functions.numbers import read_count, read_duration
from viewtide.functions.payloads import parse_json_object
from viewtide.operators.ranking import top_per_group
from viewtide.sources.datasets import read_dataset

WATCH_URL = "https://video.example/watch?v="
COLLECTED = "collected"

# Counter column names mapped to their API field names.
VIDEO_COUNTS = {
    "view_count": "viewCount",
    "like_count": "likeCount",
    "comment_count": "commentCount",
    "favorite_count": "favoriteCount",
}
CHANNEL_COUNTS = {
    "subscriber_count": "subscriberCount",
    "video_count": "videoCount",
    "view_count": "viewCount",
}

# Required video fields mapped to their path in the response item.
REQUIRED_DETAILS = {
    "title": "snippet.title",
    "channel_id": "snippet.channelId",
    "channel_title": "snippet.channelTitle",
    "published_at": "snippet.publishedAt",
}

# Optional video fields mapped to their path in the response item and their default value.
OPTIONAL_DETAILS = {
    "description": ("snippet.description", ""),
    "category_id": ("snippet.categoryId", ""),
    "tags": ("snippet.tags", []),
    "duration_text": ("contentDetails.duration", "PT0S"),
    "dimension": ("contentDetails.dimension", ""),
    "definition": ("contentDetails.definition", ""),
    "caption": ("contentDetails.caption", ""),
    "licensed_content": ("contentDetails.licensedContent", False),
    "projection": ("contentDetails.projection", ""),
    "privacy_status": ("status.privacyStatus", ""),
    "license": ("status.license", ""),
    "embeddable": ("status.embeddable", True),
    "topic_categories": ("topicDetails.topicCategories", []),
}


def parse_response_items(item_schema: StructType) -> Column:
    """Parse the ``items`` array from a response's ``body``; null if the call failed.

    A non-object item makes the whole typed array null, so fall back to parsing each item separately.
    """

    def parse_items(dtype: DataType) -> Column:
        return parse_json_object("body", schemas.build_struct(items=ArrayType(dtype)))[
            "items"
        ]

    fallback = F.transform(
        parse_items(schemas.STRING), lambda text: parse_json_object(text, item_schema)
    )
    return F.coalesce(parse_items(item_schema), fallback)


def parse_video_responses(responses: DataFrame) -> DataFrame:
    """Return one row per video response, with the details of its first item and defaults applied.

    ``answered`` is true if the call succeeded, and ``found`` if it returned a video. Unparseable
    counters and durations are null.
    """
    video_responses = responses.filter(F.col("endpoint") == "videos").select(
        "poll_id",
        F.col("resource_id").alias("video_id"),
        F.col("fetched_at").alias("polled_at"),
        evaluate_once(parse_response_items(schemas.VIDEO_ITEM)).alias("items"),
    )
    details = video_responses.withColumn("item", F.get("items", 0)).select(
        "poll_id",
        "video_id",
        "polled_at",
        F.col("items").isNotNull().alias("answered"),
        (F.array_size("items") > 0).alias("found"),
        *(F.col(f"item.{path}").alias(name) for name, path in REQUIRED_DETAILS.items()),
        *(
            F.coalesce(f"item.{path}", F.lit(default)).alias(name)
            for name, (path, default) in OPTIONAL_DETAILS.items()
        ),
        F.coalesce("item.snippet.thumbnails", F.create_map()).alias("thumbnails"),
        F.struct(*_parse_counters(F.col("item"), VIDEO_COUNTS)).alias("statistics"),
    )
    return details.withColumn("duration_seconds", read_duration("duration_text"))


def parse_channel_responses(responses: DataFrame) -> DataFrame:
    """Return the channel counters, one row per poll that has a non-video response.

    Counters are zero if the channel was not found, and null if they cannot be parsed.
    """
    items = F.when(
        F.col("endpoint") == "channels", parse_response_items(schemas.CHANNEL_ITEM)
    )
    non_video_responses = responses.filter(F.col("endpoint") != "videos").select(
        "poll_id", evaluate_once(items).alias("items")
    )
    succeeded = F.col("items").isNotNull()
    return (
        non_video_responses.select(
            "*", *_parse_counters(F.get("items", 0), CHANNEL_COUNTS)
        )
        .groupBy("poll_id")
        .agg(
            F.bool_or(succeeded).alias("channel_answered"),
            *(
                F.max(F.when(succeeded, F.col(name))).alias(name)
                for name in CHANNEL_COUNTS
            ),
        )
    )


def classify_polls(responses: DataFrame) -> DataFrame:
    """Return one row per poll with its ``outcome`` and the 21 snapshot fields, where available.

    A poll is ``closed`` if no outstanding response could change its outcome.
    """
    channel_info = F.struct(
        F.col("channel_id").alias("id"),
        F.col("channel_title").alias("title"),
        *CHANNEL_COUNTS,
    )
    counter_cols = [*(f"statistics.{name}" for name in VIDEO_COUNTS), *CHANNEL_COUNTS]
    outcome = (
        F.when(~F.col("answered").eqNullSafe(True), "video_call_failed")
        .when(~F.col("found"), "video_not_found")
        .when(~all_present(*REQUIRED_DETAILS), "missing_field")
        .when(~F.col("channel_answered").eqNullSafe(True), "channel_call_failed")
        .when(F.col("duration_seconds").isNull(), "bad_duration")
        .when(~all_present(*counter_cols), "bad_count")
        .otherwise(COLLECTED)
    )
    is_invalid_video = F.col("answered").isNotNull() & ~all_present(*REQUIRED_DETAILS)
    derived_cols = {
        "url": F.concat(F.lit(WATCH_URL), "video_id"),
        "channel_info": channel_info,
        "thumbnails": F.transform_values(
            "thumbnails", lambda _, text: _parse_thumbnail(text)
        ),
        "outcome": outcome,
        "closed": is_invalid_video | all_present("answered", "channel_answered"),
    }
    return (
        top_per_group(parse_video_responses(responses), ["poll_id"], ["polled_at"], 1)
        .join(parse_channel_responses(responses), "poll_id", "full")
        .withColumns(derived_cols)
        .select(
            "poll_id", *schemas.VIDEO_DETAILS.names, "polled_at", "outcome", "closed"
        )
    )


def _parse_thumbnail(text: Column) -> Column:
    return F.when(text.startswith("{"), F.from_json(text, schemas.THUMBNAIL))


def _parse_counters(item: Column, field_mapping: dict[str, str]) -> list[Column]:
    return [
        read_count(F.coalesce(item["statistics"][api_field], F.lit("0"))).alias(name)
        for name, api_field in field_mapping.items()
    ]


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "api_responses", spread_by="poll_id")


def failed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed poll with its failure reason, to inform retry decisions.

    ``reason`` is the first failed check in ``classify_polls``. ``video_id`` is null for a poll
    with no video response.
    """
    polls = classify_polls(_read_responses(spark, data_dir))
    return polls.filter(F.col("outcome") != COLLECTED).select(
        "poll_id",
        "video_id",
        F.col("polled_at").alias("fetched_at"),
        F.col("outcome").alias("reason"),
    )


def normalize_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the metadata of each polled video for text export.

    Returns one row per response with all required fields, even if its counters are invalid.
    Defaults from ``OPTIONAL_DETAILS`` replace all nulls, and arrays are joined with ``|``.
    """
    video_responses = parse_video_responses(_read_responses(spark, data_dir))
    return video_responses.filter(all_present(*REQUIRED_DETAILS)).select(
        "poll_id",
        "video_id",
        "description",
        "category_id",
        F.array_join("tags", "|").alias("tags"),
        F.array_join(F.sort_array(F.map_keys("thumbnails")), "|").alias(
            "thumbnail_names"
        ),
        "dimension",
        "definition",
        "caption",
        "licensed_content",
        "projection",
        "privacy_status",
        "license",
        "embeddable",
        F.array_join("topic_categories", "|").alias("topic_categories"),
    )


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polled video's duration, both as the raw API string and in seconds.

    A missing duration defaults to ``PT0S``. Seconds are null if the string cannot be parsed.
    """
    video_responses = parse_video_responses(_read_responses(spark, data_dir))
    return video_responses.filter("found").select(
        "poll_id", "duration_text", "duration_seconds"
    )
