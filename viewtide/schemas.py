"""Schemas for messages, API responses and datasets. All counters are 64-bit integers."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()
STRING_ARRAY = ArrayType(STRING)


def build_struct(*structs: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``structs`` followed by ``fields``, all nullable."""
    base_fields = [field for struct in structs for field in struct]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def uniform_struct(dtype: DataType, *names: str) -> StructType:
    """Build a struct whose fields all have the same data type."""
    return build_struct(**dict.fromkeys(names, dtype))


# A snapshot is one poll of one video, with its channel data embedded.

STATISTICS = uniform_struct(
    LONG, "view_count", "like_count", "comment_count", "favorite_count"
)
CHANNEL_COUNTERS = uniform_struct(LONG, "subscriber_count", "video_count", "view_count")
CHANNEL_INFO = build_struct(uniform_struct(STRING, "id", "title"), CHANNEL_COUNTERS)
THUMBNAIL = build_struct(url=STRING, width=IntegerType(), height=IntegerType())

VIDEO_DETAILS = build_struct(
    video_id=STRING,
    title=STRING,
    description=STRING,
    url=STRING,
    channel_info=CHANNEL_INFO,
    published_at=STRING,
    thumbnails=MapType(STRING, THUMBNAIL),
    category_id=STRING,
    tags=STRING_ARRAY,
    duration_seconds=LONG,
    dimension=STRING,
    definition=STRING,
    caption=STRING,
    licensed_content=BOOLEAN,
    projection=STRING,
    privacy_status=STRING,
    license=STRING,
    embeddable=BOOLEAN,
    topic_categories=STRING_ARRAY,
    statistics=STATISTICS,
)
MESSAGE = build_struct(VIDEO_DETAILS, timestamp=STRING)

# Video API response items. The API returns counts as JSON strings. Thumbnails are read as strings
# first, so that a type mismatch in one does not null out the others.

VIDEO_ITEM = build_struct(
    snippet=build_struct(
        uniform_struct(
            STRING, "title", "description", "channelId", "channelTitle", "publishedAt"
        ),
        thumbnails=MapType(STRING, STRING),
        categoryId=STRING,
        tags=STRING_ARRAY,
    ),
    contentDetails=build_struct(
        uniform_struct(
            STRING, "duration", "dimension", "definition", "caption", "projection"
        ),
        licensedContent=BOOLEAN,
    ),
    status=build_struct(privacyStatus=STRING, license=STRING, embeddable=BOOLEAN),
    topicDetails=build_struct(topicCategories=STRING_ARRAY),
    statistics=uniform_struct(
        STRING, "viewCount", "likeCount", "commentCount", "favoriteCount"
    ),
)
CHANNEL_ITEM = build_struct(
    statistics=uniform_struct(STRING, "subscriberCount", "videoCount", "viewCount")
)

# Incoming feeds.

SNAPSHOTS = build_struct(
    build_struct(snapshot_id=LONG, received_at=TIMESTAMP),
    VIDEO_DETAILS,
    polled_at=TIMESTAMP,
)
RECORD_METADATA = build_struct(
    topic=STRING, shard_no=LONG, record_offset=LONG, appended_at=TIMESTAMP
)
TOPIC_RECORDS = build_struct(
    RECORD_METADATA, uniform_struct(BinaryType(), "record_key", "payload")
)
API_RESPONSES = build_struct(
    poll_id=LONG, endpoint=STRING, resource_id=STRING, fetched_at=TIMESTAMP, body=STRING
)
OFFSET_COMMITS = build_struct(
    build_struct(commit_id=LONG, group_id=STRING, topic=STRING, shard_no=LONG),
    build_struct(committed_offset=LONG, committed_at=TIMESTAMP),
    uniform_struct(STRING, "member_id", "client_id", "client_host"),
)
SEARCH_TERMS = build_struct(term_id=LONG, phrase=STRING)

# Stored state.

VIDEOS = build_struct(VIDEO_DETAILS, last_updated=TIMESTAMP)
CHANNELS = build_struct(
    uniform_struct(STRING, "channel_id", "title"),
    CHANNEL_COUNTERS,
    last_updated=TIMESTAMP,
)
VIDEO_HISTORY = build_struct(
    video_id=STRING, polled_at=TIMESTAMP, statistics=STATISTICS
)

# Documents with unparsed string timestamps, and the search indexes built from them.

VIDEO_LABELS = uniform_struct(
    STRING, "video_id", "title", "channel_id", "channel_title", "publish_date"
)
CHANNEL_LABELS = uniform_struct(STRING, "channel_id", "channel_title", "publish_date")
VIDEO_METRICS = build_struct(
    uniform_struct(
        DOUBLE, "views_growth_rate", "likes_growth_rate", "comments_growth_rate"
    ),
    uniform_struct(LONG, "total_views", "total_likes", "total_comments"),
    uniform_struct(
        DOUBLE,
        "engagement_rate",
        "views_per_hour",
        "likes_per_hour",
        "comments_per_hour",
    ),
)
CHANNEL_METRICS = build_struct(
    uniform_struct(DOUBLE, "avg_engagement", "avg_likes", "avg_views", "avg_comments"),
    video_count=LONG,
)
WINDOW_TIMES = ("window_start", "window_end", "written_at")

_DOC_NO = build_struct(doc_no=LONG)
_DOC_ID = build_struct(doc_id=STRING)

VIDEO_STATS = build_struct(
    _DOC_NO, VIDEO_LABELS, view_count=LONG, like_count=LONG, polled_at=STRING
)
CHANNEL_STATS = build_struct(
    _DOC_NO, CHANNEL_LABELS, CHANNEL_METRICS, uniform_struct(STRING, *WINDOW_TIMES)
)
VIDEO_WINDOWS = build_struct(
    _DOC_NO, VIDEO_LABELS, uniform_struct(STRING, *VIDEO_METRICS.names, *WINDOW_TIMES)
)
VIDEO_ANALYTICS = build_struct(
    _DOC_ID, VIDEO_LABELS, VIDEO_METRICS, uniform_struct(TIMESTAMP, *WINDOW_TIMES)
)
CHANNEL_ANALYTICS = build_struct(
    _DOC_ID, CHANNEL_LABELS, CHANNEL_METRICS, uniform_struct(TIMESTAMP, *WINDOW_TIMES)
)
