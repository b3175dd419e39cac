"""Infer the JSON fields and types present in topic messages without a declared schema.

Each message is first normalized to its *shape*: the same JSON with string values emptied and
numbers set to 0. Messages are aggregated by shape, so only distinct shapes need to be flattened.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.functions.columns import evaluate_once
from viewtide.functions.payloads import is_json, utf8_text
from viewtide.operators.joins import lookup_join
from viewtide.operators.ranking import latest_per_group
from viewtide.session import checkpoint_rows
from viewtide.sources.topics import open_topics

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NAME_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'
_UP_TO_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)[\d.eE+-]++'

# Maps the first character of a normalized value to its JSON type. Normalized strings are empty.
_TYPES = {
    "{": "object",
    "[": "array",
    "": "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
}

_OCCURRENCE_COLUMNS = ("messages", "first_seen", "last_seen")


def message_shapes(records: DataFrame) -> DataFrame:
    """Count JSON object messages by topic and ``shape``, with their first and last append times."""
    text = F.col("text")
    masked_text = F.regexp_replace(text, _NAME_OR_STRING, "$1$2$3")
    shape = F.regexp_replace(masked_text, _UP_TO_NUMBER, "$1 0")
    return (
        records.withColumn("text", evaluate_once(utf8_text("payload")))
        .filter(text.rlike(r"\A\s*\{") & is_json(text))
        .groupBy("topic", shape.alias("shape"))
        .agg(*_alias_occurrence_stats(F.lit(1), "appended_at", "appended_at"))
    )


def profile_field_types(records: DataFrame) -> DataFrame:
    """Count messages by topic, JSON Pointer path and type, and the messages missing each path."""
    shapes = checkpoint_rows(
        message_shapes(records).withColumn("member_no", F.monotonically_increasing_id())
    )
    levels = []
    objects = shapes.withColumn("member_path", F.lit(""))
    while not levels or not objects.isEmpty():
        levels.append(checkpoint_rows(_explode_fields(objects)))
        objects = levels[-1].filter(F.col("json_type") == "object")

    path_cols = ["topic", "member_path"]
    field_stats = (
        reduce(DataFrame.union, levels)
        .groupBy(*path_cols, "json_type")
        .agg(*_alias_occurrence_stats(*_OCCURRENCE_COLUMNS))
    )
    field_stats = field_stats.withColumn(
        "present", F.sum("messages").over(Window.partitionBy(*path_cols))
    )
    topic_totals = shapes.groupBy("topic").agg(F.sum("messages").alias("used"))
    missing_count = (F.col("used") - F.col("present")).alias("absent_from")
    return lookup_join(
        field_stats, topic_totals, "topic", spread_by="member_path"
    ).select(
        *path_cols, "json_type", "messages", missing_count, "first_seen", "last_seen"
    )


def _alias_occurrence_stats(
    count_col: Column | str, first_seen_col: str, last_seen_col: str
) -> list[Column]:
    aggregates = F.sum(count_col), F.min(first_seen_col), F.max(last_seen_col)
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, _OCCURRENCE_COLUMNS)
    ]


def _explode_fields(objects: DataFrame) -> DataFrame:
    """Explode each object into its immediate fields, keeping the last value of duplicate keys."""
    fields = objects.select(
        *objects.drop("shape").columns,
        F.posexplode(F.from_json("shape", "map<string, string>")).alias(
            "place", "name", "shape"
        ),
    )
    escaped_name = F.replace(
        F.replace("name", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    type_map = F.map_from_arrays(F.lit(list(_TYPES)), F.lit(list(_TYPES.values())))
    return latest_per_group(fields, ["member_no", "name"], ["place"]).select(
        "topic",
        F.concat("member_path", F.lit("/"), escaped_name).alias("member_path"),
        F.coalesce(type_map[F.left("shape", F.lit(1))], F.lit("null")).alias(
            "json_type"
        ),
        "shape",
        *_OCCURRENCE_COLUMNS,
        F.monotonically_increasing_id().alias("member_no"),
    )


def message_schema_drift(
    spark: SparkSession, data_dir: str, brokers: str | None = None
) -> DataFrame:
    """Report every field and JSON type observed in each topic's messages to detect schema drift.

    Nested objects are traversed to any depth; arrays are not. ``first_seen`` and ``last_seen`` show
    when producers changed, and ``absent_from`` counts the topic's messages that lack the field.
    """
    return profile_field_types(open_topics(spark, data_dir, brokers).read())
