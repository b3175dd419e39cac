"""Test column functions against hand-computed values and plain Python equivalents."""

import json
import random
import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.rough_tables import UNPARSEABLE_TIMESTAMPS
from tests.support import make_timestamp, collect_sorted_rows, settings
from viewtide import schemas
from viewtide.functions import metrics, numbers, payloads, times


@pytest.fixture
def apply(spark):
    """Apply a column function to a list of values."""

    def run(function, values, data_type="string"):
        df = spark.createDataFrame(
            list(enumerate(values)), f"place int, value {data_type}"
        )
        return [
            result
            for _, result in collect_sorted_rows(
                df.select("place", function("value").alias("r"))
            )
        ]

    return run


@pytest.fixture
def check(apply):
    """Check a column function against a mapping of inputs to expected results."""

    def run(function, cases, data_type="string"):
        assert dict(zip(cases, apply(function, list(cases), data_type))) == cases

    return run


def test_read_time_accepts_only_supported_formats(check):
    valid = {
        "2025-03-10T10:00:00": make_timestamp("10:00"),
        "2025-03-10T10:00:00Z": make_timestamp("10:00"),
        "2025-03-10T10:00:00.5": make_timestamp("10:00:00.5"),
        "2025-03-09T02:30:00.000001Z": make_timestamp("02:30:00.000001", day=9),
    }
    invalid = dict.fromkeys(
        [*UNPARSEABLE_TIMESTAMPS, "0000-01-01T00:00:00", "2025-03-10t10:00:00", None]
    )
    check(times.read_time, valid | invalid)


def test_normalization_drops_fractional_seconds_and_preserves_unparseable_text(check):
    cases = {
        "2025-03-05T10:00:59.9": "2025-03-05T10:00:59Z",
        "junk": "junk",
        "": "",
        None: None,
    }
    check(times.normalize_time_text, cases)
    check(
        lambda value: times.normalize_time_text(times.normalize_time_text(value)), cases
    )


def test_time_functions_use_utc_before_epoch_and_during_dst_transition(check):
    pre_epoch = times.as_instant("1969-12-31T23:59:59.5")
    dst_gap = make_timestamp("02:30", day=9)
    formatted = {pre_epoch: "1969-12-31T23:59:59Z", dst_gap: "2025-03-09T02:30:00Z"}
    check(times.time_text, formatted, "timestamp")
    check(
        times.utc_date,
        {pre_epoch: date(1969, 12, 31), dst_gap: date(2025, 3, 9)},
        "timestamp",
    )
    week_starts = {
        pre_epoch: times.as_instant("1969-12-29"),
        dst_gap: make_timestamp("00:00", 3),
        make_timestamp("00:00"): make_timestamp("00:00"),
    }
    check(
        lambda value: times.truncate_timestamp(value, "week"), week_starts, "timestamp"
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_number_parsing(spark, check, ansi):
    max_long = 2**63 - 1
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(
            numbers.read_count,
            {"007": 7, str(max_long): max_long, str(max_long + 1): None},
        )
        check(
            numbers.read_count, dict.fromkeys(["", "+1", " 1", "1\n", "1.0", "١", None])
        )
        check(
            numbers.read_integer, {" -12 ": -12, "+5": 5, "1.2e+03": None, "\t1": None}
        )
        check(
            numbers.read_decimal, {" 1.2e+03": 1200.0, ".5": 0.5, "5.": 5.0, "-3": -3.0}
        )
        check(
            numbers.read_decimal,
            dict.fromkeys(["", ".", "NaN", "Infinity", "1d", "0x1p3"]),
        )


def test_duration_parsing(check):
    valid = {
        "PT1H2M3S": 3723,
        "P1DT1S": 86401,
        "P1W": 604800,
        "PT59.9S": 59,
        "PT90M": 5400,
    }
    invalid = [
        "",
        "P",
        "PT",
        "P1DT",
        "P1Y",
        "P1M",
        "pt1s",
        "PT1S ",
        "PT1.5M",
        f"P{'9' * 17}W",
    ]
    check(numbers.read_duration, valid | {"P0D": 0} | dict.fromkeys(invalid))


def test_engagement_ratio(check):
    cases = {
        (200, 30, 10, 0): 0.2,
        (10, -1, 0, 0): -0.1,
        (0, 5, 5, 0): 0.0,
        (None, 5, None, 0): 0.0,
        (10, None, 5, 0): None,
        (2**62, 2**62, 2**62, 0): 2.0,
        None: 0.0,
    }
    check(metrics.engagement_ratio, cases, schemas.STATISTICS.simpleString())


def test_json_validation_matches_python_on_malformed_messages(apply):
    # A synthetic message, fuzzed below by truncating it and deleting or inserting characters.
    valid_json = json.dumps(
        {
            "video_id": "a",
            "channel_info": {"id": "c\n", "view_count": 12, "other": [1, {"x": None}]},
            "thumbnails": {"wide": {"url": "u", "width": 3}},
            "tags": ["x", None],
            "statistics": {"view_count": -1.5e3, "like_count": True},
            "timestamp": "t",
        }
    )
    rng = random.Random(3)
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)] + [
        valid_json[n:] for n in range(len(valid_json))
    ]
    texts += [
        '{"video_id":"a"}],"x":[1',
        '1,"the payload ends here"',
        "{},{}]}",
        '1],"values":[{}',
    ]
    for _ in range(6_000):
        position = rng.randrange(len(valid_json) + 1)
        insertion = rng.choice(["", *"{}[],:\"'\\ x0\t", "null", "NaN", "//"])
        texts.append(
            valid_json[:position]
            + insertion
            + valid_json[position + rng.choice([0, 1, 1, 5]) :]
        )

    def get_json_type(candidate: str) -> type | None:
        try:
            return type(json.loads(candidate, parse_constant=int))
        except ValueError:
            return None

    is_object_flags = apply(
        lambda value: payloads.parse_json_object(value, schemas.MESSAGE).isNotNull(),
        texts,
    )
    is_json_flags = apply(payloads.is_json, texts)
    assert [
        t
        for t, actual in zip(texts, is_object_flags)
        if actual != (get_json_type(t) is dict)
    ] == []
    assert [
        t
        for t, actual in zip(texts, is_json_flags)
        if actual != (get_json_type(t) is not None)
    ] == []


def test_type_mismatch_nulls_only_the_affected_field(apply):
    invalid_values = ['"12"', "1.0", "true", "[1]", '{"n": 1}', str(2**63)]
    messages = [
        f'{{"view_count": {value}, "like_count": 3000000000}}'
        for value in invalid_values
    ]
    decoded = apply(
        lambda value: payloads.parse_json_object(value, schemas.STATISTICS), messages
    )
    assert {(row["view_count"], row["like_count"]) for row in decoded} == {
        (None, 3_000_000_000)
    }


def test_invalid_utf8_decodes_to_null(check):
    # Synthetic payloads; the second and third are not valid UTF-8.
    check(
        payloads.utf8_text,
        {"é".encode(): "é", b'"\xff"': None, b"\xc3": None},
        "binary",
    )


def test_mean_skips_nan(spark):
    df = spark.createDataFrame(
        [(1.0,), (float("nan"),), (None,), (2.0,)], "figure double"
    )
    null_col = F.lit(None).cast("long")
    assert collect_sorted_rows(
        df.agg(metrics.mean("figure"), metrics.total(null_col))
    ) == [(1.5, 0)]
