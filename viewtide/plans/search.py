"""Title search: token matching, exact lookup, BM25 ranking, and selecting videos to poll."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide import defaults, schemas
from viewtide.functions.columns import all_present
from viewtide.functions.metrics import counter_range, total, nan_to_null
from viewtide.functions.text import is_keyword, tokens
from viewtide.functions.times import Instant
from viewtide.operators.joins import lookup_join
from viewtide.operators.periods import filter_last_hours
from viewtide.operators.ranking import top_per_group
from viewtide.plans.snapshots import ARRIVAL_ORDER, get_latest_arrivals
from viewtide.session import resolve_output_folder, checkpoint_rows
from viewtide.sources.datasets import read_dataset, write_result

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75
# Scores are rounded to this precision for ranking, so float summation order cannot affect ranks.
SCORE_DECIMALS = 6


def tokenize_phrases(terms: DataFrame) -> DataFrame:
    """Return one row per search term and distinct token; ``phrase_size`` counts those tokens."""
    tokenized = terms.select(
        "term_id", F.array_distinct(tokens("phrase")).alias("tokens")
    )
    return tokenized.select(
        "term_id",
        F.size("tokens").alias("phrase_size"),
        F.explode("tokens").alias("token"),
    )


def match_titles(
    entities: DataFrame, terms: DataFrame, id_col: str, *extra_cols: str
) -> DataFrame:
    """Join distinct ``entities`` to the terms that share a token with their ``title``.

    Returns ``term_id``, ``extra_cols``, ``id_col``, ``matched_tokens`` and ``all_matched``.
    """
    tokenized = entities.withColumn("tokens", F.array_distinct(tokens("title")))
    postings = tokenized.select(*extra_cols, id_col, F.explode("tokens").alias("token"))
    matches = lookup_join(
        postings, tokenize_phrases(terms), "token", id_col, costly=True
    )
    return matches.groupBy("term_id", *extra_cols, id_col).agg(
        F.count("*").cast("int").alias("matched_tokens"),
        (F.count("*") == F.max("phrase_size")).alias("all_matched"),
    )


def union_entity_titles(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Union videos and channels into one ``(entity_kind, entity_id, title)`` DataFrame."""
    entities = videos.select(F.lit("video"), "video_id", "title").union(
        channels.select(F.lit("channel"), "channel_id", "title")
    )
    return entities.toDF("entity_kind", "entity_id", "title")


def score_titles(videos: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute each video's BM25 ``score`` for every term that shares a token with its title."""
    tokenized = videos.select("video_id", tokens("title").alias("tokens"))
    corpus = checkpoint_rows(
        tokenized.withColumn("length", F.size("tokens")).filter(F.col("length") > 0)
    )
    corpus_size, mean_length = corpus.agg(F.count("*"), F.avg("length")).first()

    query_tokens = tokenize_phrases(terms).select("token", "term_id")
    occurrences = corpus.select(
        "video_id", "length", F.explode("tokens").alias("token")
    )
    postings = checkpoint_rows(
        lookup_join(
            occurrences,
            query_tokens.select("token").distinct(),
            "token",
            spread_by="video_id",
        )
        .groupBy("token", "video_id", "length")
        .agg(F.count("*").alias("repeats"))
    )
    doc_freq = F.count("*")
    idf = F.log1p((corpus_size - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = checkpoint_rows(
        postings.groupBy("token").agg(idf.alias("rarity")).join(query_tokens, "token")
    )

    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / F.lit(mean_length))
    tf_weight = (BM25_K1 + 1) * F.col("repeats") / (F.col("repeats") + length_norm)
    return (
        lookup_join(postings, weights, "token", spread_by="video_id")
        .groupBy("term_id", "video_id")
        .agg(F.sum(F.col("rarity") * tf_weight).alias("score"))
    )


def find_latest_matches(
    snapshots: DataFrame, terms: DataFrame, now: Instant, hours: int, limit: int
) -> DataFrame:
    """Return each term's ``limit`` newest matches published in the ``hours`` up to ``now``."""
    videos = get_latest_arrivals(snapshots).select("video_id", "title", "published_at")
    recent_videos = filter_last_hours(videos, "published_at", now, hours)
    matches = match_titles(recent_videos, terms, "video_id", "title", "published_at")
    ranked = top_per_group(
        matches, ["term_id"], [F.desc("published_at"), "video_id"], limit
    )
    return ranked.select("term_id", "video_id", "rank_no", "title", "published_at")


def summarize_term_performance(snapshots: DataFrame, terms: DataFrame) -> DataFrame:
    """Aggregate matched videos, exclusively matched videos, polls and views gained per term."""
    views = F.col("statistics.view_count")
    videos = (
        snapshots.filter(all_present("video_id"))
        .groupBy("video_id")
        .agg(
            F.max_by("title", F.struct(*ARRIVAL_ORDER)).alias("title"),
            F.count("*").alias("polls"),
            counter_range(F.when(views > 0, views)).alias("gain"),
        )
    )
    is_exclusive = F.count("*").over(Window.partitionBy("video_id")) == 1
    term_metrics = (
        match_titles(videos, terms, "video_id", "polls", "gain")
        .withColumn("exclusive", is_exclusive)
        .groupBy("term_id")
        .agg(
            F.count("*").alias("matched_videos"),
            F.count_if("exclusive").alias("exclusive_videos"),
            total("polls").alias("data_points"),
            total("gain").alias("views_gained"),
        )
    )
    return terms.select("term_id").join(term_metrics, "term_id", "left").fillna(0)


def aggregate_terms_by_hour(
    index: DataFrame, terms: DataFrame, field: str
) -> DataFrame:
    """Aggregate hourly metrics per term over the video index entries whose ``field`` matches it.

    Entries are pre-aggregated by text and hour, and each distinct text is tokenized only once.
    """
    entries = index.filter(all_present(field, "window_start")).withColumn(
        "title", F.col(field)
    )
    matches = match_titles(entries.select("title").distinct(), terms, "title")
    hourly = entries.groupBy("title", "window_start").agg(
        F.count("*").alias("entries"),
        F.sum(nan_to_null("views_per_hour")).alias("views"),
        F.sum(nan_to_null("engagement_rate")).alias("rate_sum"),
        F.count(nan_to_null("engagement_rate")).alias("rate_count"),
    )
    joined = lookup_join(
        hourly,
        checkpoint_rows(matches.select("title", "term_id")),
        "title",
        "window_start",
    )
    return joined.groupBy("term_id", "window_start").agg(
        total("entries").alias("entries"),
        F.sum("views").alias("views_per_hour"),
        F.try_divide(F.sum("rate_sum"), F.sum("rate_count")).alias("engagement_rate"),
    )


def analyze_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize video titles as search does, returning one row per token, numbered from 1.

    Tokens are normalized for case and accents. There is no stemming or stop word removal.
    """
    videos = read_dataset(spark, data_dir, "videos").withColumn(
        "tokens", tokens("title")
    )
    exploded = videos.select("video_id", F.posexplode("tokens").alias("place", "token"))
    return exploded.select("video_id", (F.col("place") + 1).alias("token_no"), "token")


def search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all search phrases against video and channel titles.

    A match requires at least one shared token. ``all_matched`` flags titles that contain every
    token of the phrase, in any order.
    """
    entities = union_entity_titles(
        read_dataset(spark, data_dir, "videos"),
        read_dataset(spark, data_dir, "channels"),
    )
    terms = read_dataset(spark, data_dir, "search_terms")
    return match_titles(entities, terms, "entity_id", "entity_kind")


def search_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all search phrases against titles exactly, including case, accents and whitespace.

    Titles longer than 256 characters never match.
    """
    entities = union_entity_titles(
        read_dataset(spark, data_dir, "videos"),
        read_dataset(spark, data_dir, "channels"),
    )
    terms = read_dataset(spark, data_dir, "search_terms").filter(is_keyword("phrase"))
    matches = lookup_join(
        entities, terms.withColumnRenamed("phrase", "title"), "title", "entity_id"
    )
    return matches.select("term_id", *entities.columns)


def search_ranked(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` videos for each search phrase, ranked by BM25 title score.

    Rare tokens and short titles score higher. Ties are broken by ascending video id.
    """
    scores = score_titles(
        read_dataset(spark, data_dir, "videos"),
        read_dataset(spark, data_dir, "search_terms"),
    )
    order_by = [F.round("score", SCORE_DECIMALS).desc(), "video_id"]
    ranked = top_per_group(scores, ["term_id"], order_by, limit)
    return ranked.select("term_id", "video_id", "rank_no", "score")


def discover_videos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    phrases: Sequence[str] = (),
    always: Sequence[str] = (),
    now: Instant = defaults.FEED_NOW,
    hours: int = 24,
    limit: int = 50,
) -> DataFrame:
    """Select recent uploads that match the search phrases for the collectors to poll next.

    Matching uses each video's latest snapshot by arrival order. For each phrase, the ``limit``
    newest videos published in the ``hours`` up to ``now`` are written to ``videos_to_poll``. If
    given, ``phrases`` override the stored search terms and are numbered from 1. Video ids in
    ``always`` are included unconditionally, with a null ``term_id``.
    """
    if phrases:
        terms = spark.createDataFrame(list(enumerate(phrases, 1)), schemas.SEARCH_TERMS)
    else:
        terms = read_dataset(spark, data_dir, "search_terms")
    selected = find_latest_matches(
        read_dataset(spark, data_dir, "snapshots"), terms, now, hours, limit
    )
    if always:
        watchlist = spark.createDataFrame(
            [(video_id,) for video_id in always], "video_id string"
        )
        selected = selected.unionByName(watchlist, allowMissingColumns=True)
    return write_result(
        selected, resolve_output_folder(spark, out_dir), "videos_to_poll"
    )


def search_term_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search phrase's polling cost alongside its matched videos and views gained.

    Every phrase has a row. One without ``exclusive_videos`` can be removed without losing coverage.
    """
    return summarize_term_performance(
        read_dataset(spark, data_dir, "snapshots"),
        read_dataset(spark, data_dir, "search_terms"),
    )


def search_term_trends(
    spark: SparkSession, data_dir: str, field: str = "title"
) -> DataFrame:
    """Build an hourly time series of the video index entries that match each search phrase.

    ``field`` is the column to search: ``title`` or ``channel_title``.
    """
    index = read_dataset(spark, data_dir, "video_analytics")
    return aggregate_terms_by_hour(
        index, read_dataset(spark, data_dir, "search_terms"), field
    )
