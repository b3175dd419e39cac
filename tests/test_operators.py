"""Test skew-safe operators against standard windows, standard joins and brute-force results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    append_rows,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    settings,
)
from viewtide.operators import components, joins, sequences
from viewtide.plans import networks
from viewtide.plans.networks_sql import TAG_INFLUENCE

TASKS = 12


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": TASKS}):
        yield


@pytest.fixture(params=[0, 1, 5, 900])
def events(request) -> list[tuple]:
    """Return skewed ``(key, time, id, value)`` rows: half share a key and most share a time."""
    rng = random.Random(request.param)
    rows = []
    for event_id in range(request.param):
        key = rng.choice(["hot"] * 4 + [None, "", "a", f"rare{event_id}"])
        time = rng.choice([7, 7, rng.randrange(20)])
        value = "steady" if 200 < event_id < 700 else rng.choice(["x", "x", "y", None])
        rows.append((key, time, event_id, value))
    rng.shuffle(rows)
    return rows


def make_events_df(spark, events):
    return spark.createDataFrame(events, "key string, time int, id int, value string")


@pytest.mark.parametrize("keys", [["key"], []])
def test_number_rows(spark, events, keys):
    events_df = make_events_df(spark, events)
    window = Window.partitionBy(*keys)
    expected_df = events_df.select(
        "*",
        F.row_number()
        .over(window.orderBy("time", "id"))
        .cast("long")
        .alias("position"),
        F.count("*").over(window).alias("group_size"),
    )
    assert_same_rows(
        sequences.number_rows(events_df, keys, ["time", "id"]), expected_df
    )


def test_with_previous(spark, events):
    events_df = make_events_df(spark, events)
    previous = F.lag(F.struct("id", "value")).over(
        Window.partitionBy("key").orderBy("time", "id")
    )
    result_df = sequences.with_previous(
        events_df, ["key"], ["time", "id"], ["id", "value"]
    )
    assert_same_rows(result_df, events_df.withColumn("previous", previous))


def test_collapse_runs(spark, events):
    sorted_events = sorted(events, key=lambda row: (repr(row[0]), row[1], row[2]))
    runs = [
        list(run) for _, run in groupby(sorted_events, key=lambda row: (row[0], row[3]))
    ]
    result_df = sequences.collapse_runs(
        make_events_df(spark, events), ["key"], ["time", "id"], "value"
    )
    rows = collect_sorted_rows(result_df, "key", "time", "id", "value", "run_size")
    assert sorted(rows, key=repr) == sorted(
        ((*run[0], len(run)) for run in runs), key=repr
    )


@pytest.mark.parametrize(
    "size, median, p99", [(1, 1, 1), (4, 2, 4), (100, 50, 99), (101, 51, 100)]
)
def test_nearest_rank(spark, size, median, p99):
    ranked_df = sequences.number_rows(spark.range(1, size + 1), [], ["id"])
    quantiles = (
        sequences.nearest_rank("id", percentile).alias(f"p{percentile}")
        for percentile in (50, 99)
    )
    assert collect_sorted_rows(ranked_df.agg(*quantiles)) == [(median, p99)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_splits_hot_keys(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 500
    )
    skewed_df = spark.range(6_000).withColumn("key", join_key)
    lookup_df = spark.range(600).select(
        (F.col("id") % 400).alias("key"), F.col("id").alias("found")
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, "key", spread_by="id", how=how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        size
        for (size,) in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / TASKS


def test_broadcast_depends_on_measured_bytes(spark):
    with settings(spark, {"spark.viewtide.broadcastBytes": 10_000}):
        assert joins.fits_broadcast(spark.range(10).select(F.lit("x").alias("text")))
        assert not joins.fits_broadcast(
            spark.range(10).select(F.lit("x" * 2_000).alias("text"))
        )
        assert not joins.fits_broadcast(spark.range(10_000))


@pytest.fixture
def steps(monkeypatch) -> list[int]:
    """Record Spark's size estimate, in bytes, for the input edges of each graph contraction."""
    size_estimates = []
    original_contract = components._contract

    def contract_spy(edges_df, labels):
        size_estimates.append(
            edges_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        return original_contract(edges_df, labels)

    monkeypatch.setattr(components, "_contract", contract_spy)
    return size_estimates


def collect_component_members(edges_df) -> list[list]:
    assignments = collect_sorted_rows(
        components.connected_components(edges_df), "component", "node"
    )
    return sorted(
        [node for _, node in rows]
        for _, rows in groupby(assignments, key=lambda row: row[0])
    )


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark, steps):
    rng = random.Random(5)
    chain = [f"chain{i:03d}" for i in range(300)]
    star = [f"star{i}" for i in range(200)]
    pairs = [[f"left{i}", f"right{i}"] for i in range(30)]
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        *map(tuple, pairs * 2),
    ]
    rng.shuffle(edges)
    with settings(spark, {"spark.sql.shuffle.partitions": 4}):
        actual = collect_component_members(
            spark.createDataFrame(edges, "a string, b string")
        )
    assert actual == sorted(map(sorted, [chain, star, *pairs]))
    assert len(steps) > 2 and max(steps[1:]) < 1_000_000


def test_star_graphs_spanning_partitions_need_one_contraction(spark, steps):
    edges_df = spark.range(20, 4_000).select(
        F.col("id").alias("a"), (F.col("id") % 20).alias("b")
    )
    with settings(spark, {"spark.viewtide.broadcastBytes": 10_000}):
        assert collect_component_members(edges_df) == [
            list(range(hub, 4_000, 20)) for hub in range(20)
        ]
    assert len(steps) == 1


@pytest.mark.parametrize("tags_per_part", [40, 500])
def test_tag_ranks_with_long_overlapping_tag_lists(
    spark, tmp_path, monkeypatch, tags_per_part
):
    monkeypatch.setattr(networks, "TAGS_PER_PART", tags_per_part)
    rng = random.Random(9)
    tag_lists = [range(300), range(250, 420), range(250, 420), [999], []]
    tag_lists += [rng.sample(range(600), 3) for _ in range(150)]
    videos = [
        {"video_id": str(n), "tags": list(map(str, tags))}
        for n, tags in enumerate(tag_lists)
    ]
    data_dir = append_rows(tmp_path, "videos", videos)
    assert_same_rows(
        networks.tag_influence(spark, data_dir), run_sql(TAG_INFLUENCE, data_dir)
    )


def test_large_tag_lists_are_evenly_partitioned(spark, tmp_path, monkeypatch):
    partition_sizes = []
    count_neighbors = networks._neighbors_elsewhere

    def count_neighbors_spy(members_df):
        partition_sizes.extend(
            size
            for _, size in members_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return count_neighbors(members_df)

    monkeypatch.setattr(networks, "_neighbors_elsewhere", count_neighbors_spy)
    tag_lists = [range(start, start + 10_000) for start in (0, 4_000, 8_000)]
    videos = [
        {"video_id": str(n), "tags": list(map(str, tags))}
        for n, tags in enumerate(tag_lists)
    ]
    ranked_df = networks.tag_influence(
        spark, append_rows(tmp_path, "videos", videos), iterations=1
    )
    counts = collect_sorted_rows(ranked_df.groupBy("neighbors").count())
    assert counts == [(9_999, 8_000), (13_999, 8_000), (17_999, 2_000)]
    assert len(partition_sizes) == TASKS and max(partition_sizes) <= 2 * 30_000 / TASKS


@pytest.mark.parametrize("room", [-1, 256, 1 << 20])
def test_bloom_filter_has_no_false_negatives_at_any_broadcast_limit(spark, room):
    rows = [
        (None if n % 3 else f"k{n}", None if n % 7 else n, n, "x") for n in range(900)
    ]
    events_df = make_events_df(spark, rows)
    keys_df = events_df.filter("id % 5 = 0").drop("value")
    with settings(spark, {"spark.viewtide.broadcastBytes": room}):
        filtered = collect_sorted_rows(joins.bloom_filter_rows(events_df, keys_df))
    assert set(rows[::5]) <= set(filtered) <= set(rows) and len(set(filtered)) == len(
        filtered
    )
    assert room < 1 << 20 or len(filtered) < 190
