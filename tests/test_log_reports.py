"""Test consumer lag against hand-computed values and schema drift against a JSON parser."""

import json
from collections import Counter, defaultdict

import pytest

from tests.support import append_rows, make_timestamp, collect_sorted_rows
from viewtide.plans.consumers import consumer_lag
from viewtide.plans.members import message_schema_drift
from viewtide.sources.datasets import read_dataset

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}

# Synthetic payloads that cover JSON parsing edge cases.
EDGE_CASE_PAYLOADS = [
    r'{"a": 1, "a": {"b": null, "b": "12"}, "A": false}',
    r'{"a": {"gone": 1}, "a": -0.5E+999, "": {"": {}}}',
    r'{"x/y~z": "{\"not\": \"an object\"}", "q\":7": "\\", "17": [{"inside": 1}, "k", 2]}',
    ' \n{"é😀" \t: true , "n":123456789012345678901234567890123456789012345,"s":":"} ',
    '{"d":' * 6 + "0" + "}" * 6,
    json.dumps({"long": 'a "quoted" \\ line\n' * 20_000, "many": list(range(20_000))}),
    "{}",
    '{"video_id":"a"}],"x":[1',
]


def reference_field_stats(records: list[tuple]) -> list[tuple]:
    def walk_fields(fields: dict, path: str):
        for name, value in fields.items():
            pointer = f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
            yield pointer, JSON_TYPES.get(type(value), "number")
            yield from walk_fields(value, pointer) if isinstance(value, dict) else ()

    field_timestamps = defaultdict(list)
    message_counts = Counter()
    field_counts = Counter()
    for topic, appended_at, payload in records:
        try:
            message = json.loads((payload or b"").decode())
        except ValueError:
            continue
        if isinstance(message, dict):
            message_counts[topic] += 1
            for pointer, json_type in walk_fields(message, ""):
                field_timestamps[topic, pointer, json_type].append(appended_at)
                field_counts[topic, pointer] += 1
    return sorted(
        (
            *key,
            len(times),
            message_counts[key[0]] - field_counts[key[:2]],
            min(times),
            max(times),
        )
        for key, times in field_timestamps.items()
    )


@pytest.mark.parametrize("data", ["sample", "rough", "tricky"])
def test_schema_drift_matches_json_parser(spark, sample_dir, rough_dir, tmp_path, data):
    edge_case_records = [
        {
            "topic": "t",
            "record_offset": n,
            "appended_at": make_timestamp(f"10:{n:02d}"),
            "payload": p.encode(),
        }
        for n, p in enumerate(EDGE_CASE_PAYLOADS * 2)
    ]
    data_dirs = {"sample": sample_dir, "rough": rough_dir}
    data_dir = data_dirs.get(data) or append_rows(
        tmp_path, "topic_records", edge_case_records
    )
    records_df = read_dataset(spark, data_dir, "topic_records")
    expected = reference_field_stats(
        collect_sorted_rows(records_df, "topic", "appended_at", "payload")
    )
    assert collect_sorted_rows(message_schema_drift(spark, data_dir)) == expected


def test_consumer_lag_counts_records_from_latest_commit(spark, tmp_path):
    record_values = [(0, 1, "10:00"), (0, 5, "10:02"), (0, 9, "10:01"), (1, 3, "09:00")]
    records = [
        {
            "topic": "t",
            "shard_no": shard,
            "record_offset": offset,
            "appended_at": make_timestamp(time),
        }
        for shard, offset, time in record_values
    ]
    commit_values = [
        ("back", 0, 10),
        ("back", 0, 5),
        ("done", 0, 99),
        ("done", 1, 4),
        ("done", 7, 0),
    ]
    columns = ("group_id", "shard_no", "committed_offset")
    commits = [
        {
            "commit_id": i,
            "topic": "t",
            "committed_at": make_timestamp("11:00"),
            **dict(zip(columns, values)),
        }
        for i, values in enumerate(commit_values)
    ]
    append_rows(tmp_path, "topic_records", records)
    lag_df = consumer_lag(spark, append_rows(tmp_path, "offset_commits", commits))
    assert collect_sorted_rows(
        lag_df, *columns, "last_offset", "lag_records", "oldest_pending_at", "lag_us"
    ) == [
        ("back", 0, 5, 9, 2, make_timestamp("10:01"), 60_000_000),
        ("back", 1, None, 3, 1, make_timestamp("09:00"), 0),
        ("done", 0, 99, 9, 0, None, 0),
        ("done", 1, 4, 3, 0, None, 0),
        ("done", 7, 0, None, 0, None, 0),
    ]
