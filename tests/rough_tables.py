"""Generate small dirty datasets with nulls, ties, duplicates, boundary values and malformed text.

All data is synthetic, and payloads and metrics are corrupted on purpose. Values are drawn from
short lists to force collisions, and keys are skewed: one video and one channel account for a third
of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import append_rows, make_timestamp
from viewtide import defaults, schemas
from viewtide.sources.datasets import SCHEMAS
from viewtide.sources.topics import BROKER_TOPICS, SNAPSHOT_TOPICS

VIDEOS = [
    "hot",
    "HOT",
    "",
    "a_b",
    "a-b",
    "é",
    "\U0001f3ac",
    "￮",
    *(f"v{n}" for n in range(32)),
]
CHANNELS = [defaults.DASHBOARD_CHANNEL, "", "c", "C", *(f"ch{n}" for n in range(16))]
TITLES = [
    *(
        "Live now",
        "live NOW",
        "Live now ",
        "",
        "???",
        "Đềlum v2.1",
        "Vélorin",
        "Vélorin mix",
    ),
    *(
        "it's a_b Straße",
        "ЖОЛВИРА 岚栖砚 🎧",
        "tour tour tour live",
        "🎧" * 256,
        "tour " * 52,
    ),
]
PHRASES = [*TITLES, "delum", "Live now", "strasse B", "xyxxqz"]
TAGS = [
    "news",
    " News ",
    "NEWS",
    "",
    " ",
    None,
    "é",
    "e",
    " news",
    *(f"t{n}" for n in range(30)),
]
COUNTS = [0, 0, -1, 1, 7, 999, 1_000, 1_001, 10_000, 250_000, 3_000_000_000, 2**53]
UNPARSEABLE_TIMESTAMPS = [
    *(
        "",
        "pending",
        "2025-03-07 10:00:00",
        "2025-02-30T10:00:00",
        "2025-03-07T10:00:00+00:00",
    ),
    *(" 2025-03-07T10:00:00", "2025-03-07T10:00:00Z\n", "2025-03-07T10:00:00.1234567"),
    *(
        "2025-03-06T24:00:00",
        "2025-03-07T10:00:60",
        "2025-03-07T10:00:00ZZ",
        "2025-03-07T10:00",
    ),
]
EDGE_CASE_NUMBERS = [
    " 12 ",
    "+5",
    "-3",
    "1.2e+03",
    ".5",
    "5.",
    "",
    "NaN",
    "1d",
    "\t1",
    "1 2",
    "9" * 19,
]
EDGE_CASE_COUNTS = [
    "",
    "1.2K",
    "-1",
    "+1",
    " 1",
    "12.5",
    "007",
    "9" * 19,
    "١٢",
    12,
    None,
]
DURATIONS = [
    *("PT4M10S", "PT1H2M3S", "P1DT1S", "P1W", "P1W2DT3H", "PT59.9S", "P0D", "PT90M"),
    *(
        "",
        "P",
        "PT",
        "P1DT",
        "P1M",
        "pt1s",
        "-PT1S",
        "PT1.5M",
        "PT1S1M",
        f"P{'9' * 17}W",
    ),
]
MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"ping 7",
        b"12 monkeys",
        b"\xff\xfe{}",
        b'{"video_id": "\xff"}',
    ),
    *(
        b"{'video_id': 'hot'}",
        b'{"video_id": "hot"} tail',
        b'{"a": 1},{"a": 2}',
        b'{"a": 1}]',
    ),
    *(b"null", b"12", b'"ping"', b"[]", b'[{"video_id": "hot"}]', b"{}", b" {} \n"),
    *(
        b'{"video_id":"a"}],"x":[1',
        b'1,"the payload ends here"',
        b'1],"values":[{"video_id":"a"}',
    ),
]


class DirtyRowGenerator:
    """Seeded generator of dirty rows for every dataset."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, alternative, default, probability: float = 0.1):
        return alternative if self.random.random() < probability else default

    def with_nulls(self, row: dict, null_rate: float = 0.05) -> dict:
        return {
            name: self.sometimes(None, value, null_rate) for name, value in row.items()
        }

    def with_gaps(self, fields: dict, probability: float) -> dict:
        """Return a copy of a JSON object with random fields set to null or dropped."""
        items = self.with_nulls(fields, probability).items()
        return {
            name: value for name, value in items if self.random.random() >= probability
        }

    def skewed(self, values: list):
        return self.sometimes(values[0], self.pick(values), 1 / 3)

    def instant(self, *days: int) -> datetime:
        """Return a timestamp on or near a half-hour boundary, around midnight or noon."""
        hours = self.pick(
            [-2, -1, -0.5, 0, 0, 0.5, 1, 2, 3, 4, 10, 11, 11.5, 12, 12, 12.5, 13]
        )
        jitter_us = self.pick([0, 0, 0, 1, -1, 500_000, 60_000_000])
        return make_timestamp("00:00", self.pick(days)) + timedelta(
            hours=hours, microseconds=jitter_us
        )

    def spelled(self, timestamp: datetime, invalid_rate: float = 0.1) -> str:
        text = timestamp.replace(tzinfo=None).isoformat()
        text += "" if timestamp.microsecond else self.pick(["", ".0", ".000"])
        return self.sometimes(
            self.pick(UNPARSEABLE_TIMESTAMPS), text + self.pick(["", "Z"]), invalid_rate
        )

    def counters(self, names: list[str], null_rate: float = 0.08) -> dict:
        return self.with_nulls({name: self.pick(COUNTS) for name in names}, null_rate)

    def details(self, null_rate: float) -> dict:
        names = schemas.CHANNEL_COUNTERS.names
        counters = self.sometimes(
            dict.fromkeys(names, 0), self.counters(names, null_rate)
        )
        channel = {
            "id": self.skewed(CHANNELS),
            "title": self.pick(TITLES[:4]),
            **counters,
        }
        thumbnail = {"url": "https://img.example/a.jpg", "width": 120, "height": 90}
        text_fields = (
            "url",
            "dimension",
            "definition",
            "caption",
            "projection",
            "privacy_status",
        )
        details = {
            **dict.fromkeys((*text_fields, "license"), "text"),
            "video_id": self.skewed(VIDEOS),
            "title": self.skewed(TITLES),
            "description": self.pick(["", 'two\nlines "quoted" \\', *TITLES]),
            "channel_info": self.with_nulls(channel, null_rate),
            "published_at": self.spelled(self.instant(9, 10, 12, 14, 15)),
            "thumbnails": self.pick(
                [{}, {"wide": thumbnail, "Default": None, "high": thumbnail}]
            ),
            "category_id": self.pick(["", "1", "10", "2", "unknown"]),
            "tags": self.random.choices(TAGS, k=self.pick([0, 1, 1, 2, 3, 5])),
            "duration_seconds": self.pick([-5, 0, 1, 60, 61, 1200, 1201]),
            "licensed_content": self.pick([True, False]),
            "embeddable": self.pick([True, False]),
            "topic_categories": self.pick([[], ["b", "a", "b"]]),
            "statistics": self.counters(schemas.STATISTICS.names),
        }
        return self.with_nulls(details, null_rate)

    def labels(self) -> dict:
        return {
            "video_id": self.skewed(VIDEOS[:6]),
            "title": self.pick(TITLES[:3]),
            "channel_id": self.skewed(CHANNELS[:6]),
            "channel_title": self.skewed(TITLES),
            "publish_date": self.spelled(make_timestamp("00:00", 1), 0.05),
        }

    def window_texts(self) -> dict:
        return {
            name: self.spelled(self.instant(4, 6, 7), 0.05)
            for name in schemas.WINDOW_TIMES
        }

    def snapshots(self):
        for snapshot_id in self.random.sample(range(-50, 5_000), 600):
            polled_at = self.instant(10, 10, 12, 15)
            lag = timedelta(minutes=self.pick([0, 0, 1, -1, 30, 60, 61, 150, 3_000]))
            metadata = {"snapshot_id": snapshot_id, "received_at": polled_at + lag}
            yield {
                **self.details(0.05),
                **metadata,
                "polled_at": self.sometimes(None, polled_at, 0.05),
            }

    def message(self) -> bytes:
        message = {**self.details(0.005), "timestamp": self.spelled(self.instant(11))}
        message["extra"] = [{}]
        for section, field in (
            ("statistics", "view_count"),
            ("channel_info", "video_count"),
        ):
            if message[section]:
                invalid_value = self.pick(
                    ["1.2K", "12", 1.0, 1.5, True, 2**63, [1], {"n": 1}]
                )
                message[section][field] = self.sometimes(
                    invalid_value, message[section][field]
                )
        mistyped_field = self.pick(
            ["video_id", "tags", "embeddable", "statistics", "channel_info"]
        )
        message[mistyped_field] = self.sometimes(7, message[mistyped_field])
        message = self.with_gaps(message, 0.008)
        return json.dumps(message, ensure_ascii=self.pick([True, False])).encode()

    def topic_records(self):
        offsets = iter(self.random.sample(range(5_000), 5_000))
        for _ in range(250):
            message = self.message()
            extra_topics = (*SNAPSHOT_TOPICS, *BROKER_TOPICS, "health", "RAW_STATS")
            for topic in (*SNAPSHOT_TOPICS, self.pick(extra_topics)):
                malformed_payload = self.pick(
                    [*MALFORMED_PAYLOADS, message[:-1], message[:200]]
                )
                yield {
                    "topic": topic,
                    "shard_no": self.pick(range(3)),
                    "record_offset": next(offsets),
                    "appended_at": self.instant(11),
                    "payload": self.sometimes(malformed_payload, message, 0.2),
                }

    def offset_commits(self):
        for commit_id in self.random.sample(range(5_000), 60):
            consumer = dict.fromkeys(
                ("member_id", "client_id", "client_host"), str(commit_id)
            )
            yield {
                "commit_id": commit_id,
                "group_id": self.skewed(["store", "Store", "", "audit"]),
                "topic": self.pick([*SNAPSHOT_TOPICS, "RAW_STATS", "gone"]),
                "shard_no": self.pick(range(4)),
                "committed_offset": self.pick(
                    [-1, 0, 9_000, *range(1_000, 5_000, 250)]
                ),
                "committed_at": self.pick(
                    [make_timestamp("10:00"), make_timestamp("11:00")]
                ),
                **self.with_nulls(consumer, 0.2),
            }

    def body(self, sections: dict, *count_fields: str) -> str | None:
        counts = {name: str(abs(self.pick(COUNTS))) for name in count_fields}
        sections["statistics"] = {
            name: self.sometimes(self.pick(EDGE_CASE_COUNTS), text, 0.04)
            for name, text in counts.items()
        }
        item = self.with_gaps(
            {k: self.with_gaps(v, 0.02) for k, v in sections.items()}, 0.03
        )
        extra_item = self.pick([{"snippet": {"title": "second"}}, 5])
        valid_body = json.dumps({"items": self.sometimes([item, extra_item], [item])})
        invalid_bodies = [
            '{"error": {}}',
            '{"items": []}',
            '{"items": {}}',
            '{"items": [null]}',
            "[]",
        ]
        invalid_bodies += [
            '{"items": [5]}',
            '{"items": "[]"}',
            valid_body[:-1],
            f"{valid_body} tail",
            "",
            None,
        ]
        return self.sometimes(self.pick(invalid_bodies), valid_body, 0.15)

    def api_responses(self):
        for poll_id in range(250):
            video, polled_at = self.details(0), self.instant(11)
            snippet = {
                **{
                    name: video[name]
                    for name in ("title", "description", "thumbnails", "tags")
                },
                "channelId": video["channel_info"]["id"],
                "channelTitle": self.pick(TITLES),
                "publishedAt": self.pick(["", "2025-03-10T00:00:00Z"]),
                "categoryId": video["category_id"],
            }
            mixed_type_thumbnails = {"a": "u", "b": {"url": "u"}}
            snippet["thumbnails"] = self.sometimes(
                mixed_type_thumbnails, video["thumbnails"]
            )
            duration = self.sometimes(self.pick(DURATIONS), "PT1S", 0.3)
            content = {"duration": duration, "caption": "true", "licensedContent": True}
            sections = {
                "snippet": snippet,
                "contentDetails": content,
                "status": {"privacyStatus": "public", "embeddable": False},
                "topicDetails": {"topicCategories": video["topic_categories"]},
            }
            delay = timedelta(
                microseconds=self.pick([-1, 0, 1_500_000, 60_000_000, 60_000_001])
            )
            responses = {
                "videos": (
                    video["video_id"],
                    polled_at,
                    self.body(sections, "viewCount", "likeCount"),
                ),
                "channels": (
                    "c",
                    polled_at + delay,
                    self.body({}, "subscriberCount", "viewCount"),
                ),
                "search": ("s", polled_at, '{"items": []}'),
            }
            for endpoint, (resource_id, fetched_at, body) in responses.items():
                if self.random.random() < (0.3 if endpoint == "search" else 0.9):
                    response = {
                        "resource_id": resource_id,
                        "fetched_at": fetched_at,
                        "body": body,
                    }
                    yield {"poll_id": poll_id, "endpoint": endpoint, **response}

    def search_terms(self):
        return (
            {"term_id": term_id, "phrase": phrase}
            for term_id, phrase in enumerate(PHRASES)
        )

    def videos(self):
        for video_id in (*VIDEOS[:30], *(f"old{n}" for n in range(20))):
            last_updated = self.sometimes(None, self.instant(5, 6, 7, 15))
            yield {
                **self.details(0.08),
                "video_id": video_id,
                "last_updated": last_updated,
            }

    def channels(self):
        for channel_id in (*CHANNELS[:14], "old"):
            row = {"title": self.pick(TITLES), "last_updated": self.instant(7, 15)}
            counters = self.counters(schemas.CHANNEL_COUNTERS.names)
            yield {"channel_id": channel_id, **self.with_nulls(row), **counters}

    def video_history(self):
        for _ in range(400):
            row = {
                "video_id": self.skewed(VIDEOS[::3]),
                "polled_at": self.instant(4, 6, 7),
                "statistics": self.counters(schemas.STATISTICS.names),
            }
            yield from [self.with_nulls(row)] * self.sometimes(3, 1)

    def video_stats(self):
        for doc_no in self.random.sample(range(5_000), 300):
            row = {**self.labels(), "polled_at": self.spelled(self.instant(6, 7))}
            counters = self.counters(["view_count", "like_count"])
            yield {"doc_no": doc_no, **self.with_nulls(row), **counters}

    def channel_stats(self):
        for doc_no in self.random.sample(range(5_000), 400):
            metrics = {
                name: self.sometimes(
                    float("nan"), self.random.randrange(-400, 4_000) / 8, 0.05
                )
                for name in schemas.CHANNEL_METRICS.names
            }
            row = {**self.labels(), **self.window_texts(), **metrics}
            row["video_count"] = self.pick([-1, 0, 1, 5])
            yield {"doc_no": doc_no, **self.with_nulls(row, 0.03)}

    def video_windows(self):
        for doc_no in self.random.sample(range(5_000), 500):
            metrics = {
                name: self.sometimes(
                    self.pick(EDGE_CASE_NUMBERS), self.pick(["12", "5"]), 0.05
                )
                for name in schemas.VIDEO_METRICS.names
            }
            row = {**self.labels(), **self.window_texts(), **metrics}
            yield {"doc_no": doc_no, **self.with_nulls(row, 0.015)}

    def entries(self, id_column: str, metric_names: list[str]):
        rows_by_doc_id = {}
        for _ in range(60):
            row, timestamp = self.labels(), self.instant(4, 6, 7)
            formatted_hour = self.sometimes(
                "pending", f"{timestamp:%Y-%m-%dT%H}:00:00Z"
            )
            row |= dict.fromkeys(metric_names, 12) | dict.fromkeys(
                schemas.WINDOW_TIMES, timestamp
            )
            rows_by_doc_id[f"{row[id_column]}_{formatted_hour}"] = self.with_nulls(row)
            rows_by_doc_id[f"{row[id_column]}_2025-03-10T{timestamp:%H}:00:00Z"] = (
                self.with_nulls(row)
            )
        return ({"doc_id": doc_id, **row} for doc_id, row in rows_by_doc_id.items())

    def video_analytics(self):
        return self.entries("video_id", schemas.VIDEO_METRICS.names)

    def channel_analytics(self):
        return self.entries("channel_id", schemas.CHANNEL_METRICS.names)


def write_dirty_tables(data_dir: Path, seed: int = 1, num_files: int = 3) -> str:
    """Write dirty rows for every dataset in random order, split across ``num_files`` files."""
    generator = DirtyRowGenerator(seed)
    for name in SCHEMAS:
        rows = list(getattr(generator, name)())
        generator.random.shuffle(rows)
        for file_index in range(num_files):
            append_rows(data_dir, name, rows[file_index::num_files])
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write an empty Parquet file for every dataset."""
    for name in SCHEMAS:
        append_rows(data_dir, name, [])
    return str(data_dir)
