"""Graph analysis of shared tags: channel communities and tag centrality.

Neither job enumerates the pairs within a tag or a video, as their number grows quadratically.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.functions.columns import all_present
from viewtide.functions.text import clean_tags
from viewtide.operators.components import connected_components
from viewtide.operators.joins import fits_broadcast, lookup_join
from viewtide.operators.ranking import top_per_group
from viewtide.operators.sequences import number_rows
from viewtide.plans.snapshots import channel_id
from viewtide.session import cached, limit, checkpoint_rows, get_shuffle_partitions
from viewtide.sources.datasets import read_dataset

DAMPING = 0.85
ITERATIONS_PER_PIN = 4
TAGS_PER_PART = 500

_MASK_BITS = 64
_PART = ["set_no", "part"]


def link_channels(videos: DataFrame, max_channels: int) -> DataFrame:
    """Build edges ``(a, b)`` connecting the channels of each tag used by at most ``max_channels``.

    Only ``max_channels + 1`` channels are kept per tag, which is enough to detect a common tag.
    """
    channel_tags = videos.filter(all_present("channel_info.id")).select(
        F.explode(clean_tags("tags")).alias("tag"), channel_id()
    )
    capped = top_per_group(
        channel_tags.distinct(), ["tag"], ["channel_id"], max_channels + 1
    )
    tag_window = Window.partitionBy("tag")
    edges = capped.select(
        F.min("channel_id").over(tag_window).alias("a"),
        F.col("channel_id").alias("b"),
        F.count("*").over(tag_window).alias("channels"),
    )
    return edges.filter((edges.channels <= max_channels) & (edges.a != edges.b)).select(
        "a", "b"
    )


def find_communities(videos: DataFrame, max_channels: int) -> DataFrame:
    """Return each channel with its community's id (the smallest channel id) and size."""
    channels = (
        videos.filter(all_present("channel_info.id")).select(channel_id()).distinct()
    )
    components = connected_components(link_channels(videos, max_channels))
    members = checkpoint_rows(
        channels.join(
            components, channels.channel_id == components.node, "left"
        ).select("channel_id", F.coalesce("component", "channel_id").alias("component"))
    )
    communities = members.groupBy("component").agg(
        F.min("channel_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return lookup_join(members, communities, "component", spread_by="channel_id").drop(
        "component"
    )


def rank_tags(videos: DataFrame, iterations: int) -> DataFrame:
    """Compute each tag's degree (``neighbors``) and PageRank ``score`` in the co-occurrence graph.

    Videos with identical tags are grouped into one tag set. A tag's ``home`` is the largest set
    containing it, and its ``strength`` is its weighted degree. Large sets are split into several
    ``parts``, so that no single task has to join all of a set's members with its bitmasks.
    """
    tag_lists = videos.select(F.sort_array(clean_tags("tags")).alias("tags"))
    tag_sets = tag_lists.groupBy("tags").agg(F.count("*").alias("videos"))
    tag_sets = checkpoint_rows(
        tag_sets.withColumn("set_no", F.monotonically_increasing_id())
    )
    set_tags = tag_sets.withColumn("others", F.size("tags") - 1).select(
        "set_no", "videos", "others", F.explode("tags").alias("tag")
    )
    largest_set = F.max(F.struct("others", "set_no"))
    tag_stats = set_tags.groupBy("tag").agg(
        F.count("*").alias("sets"),
        largest_set["set_no"].alias("home"),
        largest_set["others"].alias("neighbors_at_home"),
        F.sum(F.col("videos") * F.col("others")).alias("strength"),
    )
    # Number common tags consecutively, and likewise rare tags that share a ``home`` set, so that
    # both fit in few bitmasks.
    numbered = number_rows(tag_stats, [], [F.desc("sets"), "home", "tag"])
    tags = checkpoint_rows(
        numbered.select(*tag_stats.columns, F.col("position").alias("tag_no"))
    )
    members = lookup_join(
        set_tags.filter(F.col("others") > 0), tags, "tag", spread_by="set_no"
    )
    members = members.drop("tag").withColumn(
        "parts", F.ceil(F.col("others") / TAGS_PER_PART)
    )
    members = members.withColumn("part", F.col("tag_no") % F.col("parts"))
    has_split_sets = not tags.filter(
        F.col("neighbors_at_home") > TAGS_PER_PART
    ).isEmpty()
    num_partitions = (
        get_shuffle_partitions(videos.sparkSession)
        if has_split_sets
        else tag_sets.rdd.getNumPartitions()
    )
    members = members.repartition(num_partitions or 1, *_PART)

    with cached(members):
        scores, isolated_score = _page_rank(tags, members, iterations, has_split_sets)
        neighbors = F.col("neighbors_at_home") + F.coalesce(
            "neighbors_elsewhere", F.lit(0)
        )
        score = F.coalesce("score", F.lit(isolated_score))
        return checkpoint_rows(
            tags.join(_neighbors_elsewhere(members), "tag_no", "left")
            .join(scores, "tag_no", "left")
            .select("tag", neighbors.alias("neighbors"), score.alias("score"))
        )


def _explode_parts(per_set: DataFrame) -> DataFrame:
    return per_set.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )


def _with_set_contributions(contribs: DataFrame, has_split_sets: bool) -> DataFrame:
    """Add ``set_gift``, each set's total contribution. Needs no shuffle if no set is split."""
    if not has_split_sets:
        return contribs.withColumn(
            "set_gift", F.sum("gift").over(Window.partitionBy(*_PART))
        )
    set_totals = contribs.groupBy("set_no", "parts").agg(
        F.sum("gift").alias("set_gift")
    )
    return contribs.join(_explode_parts(set_totals), _PART)


def _neighbors_elsewhere(members: DataFrame) -> DataFrame:
    """Return the exact count of each tag's neighbors that are not in its ``home`` set.

    Each set is encoded as bitmasks of tag numbers. For each tag, OR the masks of its other sets and
    count the bits absent from ``home``. This avoids expanding a huge tag list once per tag.
    """
    word = F.call_function("div", F.col("tag_no"), F.lit(_MASK_BITS))
    bit_index = (F.col("tag_no") % _MASK_BITS).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    masks = members.groupBy("set_no", "parts", word.alias("word")).agg(
        F.bit_or(bit).alias("mask")
    )
    external_mask = F.col("met").bitwiseAND(
        F.bitwise_not(F.coalesce("at_home", F.lit(0)))
    )
    return (
        members.filter(F.col("set_no") != F.col("home"))
        .join(_explode_parts(masks), _PART)
        .groupBy("tag_no", "home", "word")
        .agg(F.bit_or("mask").alias("met"))
        .join(
            masks.drop("parts").toDF("home", "word", "at_home"),
            ["home", "word"],
            "left",
        )
        .groupBy("tag_no")
        .agg(F.sum(F.bit_count(external_mask)).alias("neighbors_elsewhere"))
    )


def _page_rank(
    tags: DataFrame, members: DataFrame, iterations: int, has_split_sets: bool
) -> tuple[DataFrame, float]:
    """Return the PageRank scores of connected tags, and the score shared by all isolated tags.

    From each of its sets, a tag receives the total contribution minus its own, so an iteration is
    linear in ``members``. Isolated tags are dangling nodes whose score follows a scalar recurrence.
    """
    num_tags, num_isolated = tags.agg(
        F.count("*"), F.count_if(F.col("strength") == 0)
    ).first()
    num_tags = max(num_tags, 1)

    def update_isolated_score(isolated_score: float | Column) -> float | Column:
        return (1 - DAMPING + DAMPING * num_isolated * isolated_score) / num_tags

    isolated_score = 1 / num_tags
    tag_cols = ["tag_no", "sets", "strength"]
    scores = tags.filter(F.col("strength") > 0).select(*tag_cols)
    # Keep ``lone`` as a column rather than a literal so all iterations reuse the generated code.
    scores = scores.withColumns(dict.fromkeys(("score", "lone"), F.lit(isolated_score)))
    can_broadcast = fits_broadcast(scores)
    rows_per_salt = limit(tags.sparkSession, "rowsPerSalt")
    num_salts = F.lit(1) if can_broadcast else F.ceil(F.col("sets") / rows_per_salt)
    members = members.withColumn("salt", F.pmod(F.hash("set_no"), num_salts))
    received = F.col("videos") * (F.col("set_gift") - F.col("gift"))
    base_score = update_isolated_score(F.max("lone"))

    for iteration in range(1, iterations + 1):
        contribs = scores.select(
            "tag_no",
            "lone",
            (F.col("score") / F.col("strength")).alias("gift"),
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
        )
        member_contribs = members.join(
            F.broadcast(contribs) if can_broadcast else contribs, ["tag_no", "salt"]
        )
        scores = (
            _with_set_contributions(member_contribs, has_split_sets)
            .withColumn("received", received)
            .groupBy(*tag_cols)
            .agg(
                (base_score + DAMPING * F.sum("received")).alias("score"),
                base_score.alias("lone"),
            )
        )
        isolated_score = update_isolated_score(isolated_score)
        # With split sets, each iteration reads the scores twice, so the query plan would double
        # every iteration without a checkpoint.
        if has_split_sets or iteration % ITERATIONS_PER_PIN == 0:
            scores = checkpoint_rows(scores)
    return scores.select("tag_no", "score"), isolated_score


def channel_communities(
    spark: SparkSession, data_dir: str, max_channels: int = 3
) -> DataFrame:
    """Group channels that are likely related because they share rare tags.

    A tag connects its channels if there are at most ``max_channels``. A community is a connected
    component, identified by its smallest channel id. An isolated channel forms its own community.
    """
    return find_communities(read_dataset(spark, data_dir, "videos"), max_channels)


def tag_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score tags by PageRank centrality to suggest search phrases.

    The edge between two tags is weighted by the number of videos that have both. Scores sum to 1.
    """
    return rank_tags(read_dataset(spark, data_dir, "videos"), iterations)
