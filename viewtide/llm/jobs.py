"""Jobs that run the corpus operators on the datasets in a directory.

A job reads ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) or ``embeddings`` (vec_id, embedding), each as Parquet at ``<name>.parquet``,
and returns the operator's result for every row, with hashes in place of full documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm import (
    classifier,
    mixing,
    neighbors,
    packing,
    sharding,
    simhash,
    substrings,
)
from viewtide.llm.credentials import HIGH_CONFIDENCE_KINDS, scan_secrets
from viewtide.llm.extraction import extract_main_text
from viewtide.llm.frames import build_doc_keys, project
from viewtide.llm.repetition import apply_repetition_rules
from viewtide.llm.tokens import Tokenizer
from viewtide.llm.topics import with_topics, word_sketch
from viewtide.llm.words import WHITE_SPACE
from viewtide.session import checkpoint_rows

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3
# Documents are hashed into this many folds, one of which is held out from classifier training.
FOLDS = 5
# Vectors whose id is a multiple of this value are used as nearest-neighbor queries.
QUERY_STEP = 20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named corpus dataset from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def group_near_duplicates(
    spark: SparkSession, data_dir: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_corpus(spark, data_dir), max_distance=max_distance
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = sharding.SHARDS, seed: int = 0
) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and return the shard assignments.

    ``size`` is the text length in bytes plus one for a separator. The sharding strategy (``law``)
    is ``rows``: adding a shard would redistribute all documents, so ``grown_shard`` is null.
    """
    sharded_df = sharding.shuffle_into_shards(
        read_corpus(spark, data_dir), shards, seed
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return project(
        sharded_df,
        doc_id="doc_id",
        size=F.length(text_bytes).cast("bigint") + 1,
        text_crc32=F.crc32(text_bytes),
        law=F.lit("rows"),
        shard="shard",
        slot="slot",
        grown_shard=F.lit(None).cast("int"),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles_df.select("page_id", "url", "text", text_length().alias("n_chars"))


def measure_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag those that pass the filter rules."""
    metrics_df = apply_repetition_rules(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    count_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    share_columns = [name for name in metrics_df.columns if name.endswith("_share")]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return metrics_df.select(
        *count_columns, "base_failed", "kept", *share_columns, failed_rules
    )


def classify_quality(
    spark: SparkSession, data_dir: str, max_examples: int = classifier.MAX_EXAMPLES
) -> DataFrame:
    """Score each document's quality from the labels of its nearest training examples."""
    model = train_quality_model(spark, data_dir, max_examples)
    return project(
        classifier.score_quality(read_corpus(spark, data_dir), model),
        doc_id="doc_id",
        held_out=_is_held_out(),
        score="score",
        predicted=(F.col("score") >= QUALITY_THRESHOLD).cast("int"),
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document as ``kind:start:end`` and count them.

    Each document is treated as a repository, with its source as the owner. ``base_sha256`` hashes
    the spans of the high-confidence kinds, which do not depend on the rest of the corpus.
    """

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return project(
        scan_secrets(read_corpus(spark, data_dir).select("doc_id", "text", "source")),
        doc_id="doc_id",
        **{
            f"n_{kind}": F.size(filter_secrets("kind", kind)).cast("bigint")
            for kind in HIGH_CONFIDENCE_KINDS
        },
        base_sha256=F.sha2(
            format_spans(filter_secrets("kind", *HIGH_CONFIDENCE_KINDS)), 256
        ),
        spans=format_spans(F.col("secrets")),
        n_live=F.size(filter_secrets("verdict", "live")).cast("bigint"),
        n_examples=F.size(filter_secrets("verdict", "example")).cast("bigint"),
    )


def mix_sources(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample the corpus, upweighting underrepresented sources, languages and topics."""
    mixture_df = build_mixture(
        read_corpus(spark, data_dir), Tokenizer(spark, vocabulary), seed=seed
    )
    return mixture_df.select(
        "doc_id", *mixing.MARGINS, "n_tokens", "probability", "selected"
    )


def cut_repeated_passages(
    spark: SparkSession, data_dir: str, window: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Remove passages that duplicate earlier text and hash each document's remaining words."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    deduplicated_df = substrings.remove_repeated_passages(
        docs, window, min(window, substrings.PERIOD)
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), f"{WHITE_SPACE}+", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def find_neighbors(
    spark: SparkSession,
    data_dir: str,
    k: int = neighbors.NUM_NEIGHBORS,
    recall: float = neighbors.TARGET_RECALL,
) -> DataFrame:
    """Find the nearest neighbors of every 20th vector, pruning as much as ``recall`` allows."""
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % QUERY_STEP == 0)
    index = neighbors.VectorIndex(vectors_df)
    return index.search(queries_df, k, index.tune(queries_df, k, recall))


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    capacity: int = packing.CAPACITY,
    per_source: int = packing.MAX_PER_SOURCE,
) -> DataFrame:
    """Pack document tokens into sequences, with no duplicate texts within a sequence."""
    docs = read_corpus(spark, data_dir)
    tokenizer = Tokenizer(spark, vocabulary)
    return build_packing_plan(docs, tokenizer, capacity, per_source).drop(
        *build_doc_keys()
    )


def train_quality_model(
    spark: SparkSession, data_dir: str, max_examples: int = classifier.MAX_EXAMPLES
) -> classifier.NeighborModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels_df = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    labels_df = project(labels_df, doc_id="doc_id", label="quality")
    return classifier.fit_neighbor_model(
        read_corpus(spark, data_dir), labels_df, max_examples
    )


def build_mixture(
    docs: DataFrame,
    tokenizer: Tokenizer,
    targets: mixing.Targets | None = None,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Count tokens, assign topics and sample. Return one row per document with keys but no text."""
    features_df = project(
        docs,
        doc_id="doc_id",
        source="source",
        lang="lang",
        n_tokens=tokenizer.count("text"),
        sketch=word_sketch("text"),
        **build_doc_keys(),
    )
    features_df = checkpoint_rows(
        with_topics(checkpoint_rows(features_df), seed=seed).drop("sketch")
    )
    return mixing.mix_to_targets(
        features_df, targets, budget, key=list(build_doc_keys()), seed=seed
    )


def build_packing_plan(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = packing.CAPACITY,
    per_source: int = packing.MAX_PER_SOURCE,
) -> DataFrame:
    """Count tokens and pack, clustering identical texts. Return one row per chunk, without text."""
    token_counts_df = project(
        docs,
        doc_id="doc_id",
        source="source",
        cluster=F.xxhash64("text"),
        n_tokens=tokenizer.count("text"),
        **build_doc_keys(),
    )
    return packing.pack_documents(token_counts_df, capacity, per_source)


def text_length() -> Column:
    """Return the length of ``text`` in code points, as stored in the ``n_chars`` column."""
    return F.length("text").cast("bigint")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


JOBS = {
    job.__name__: job
    for job in (
        group_near_duplicates,
        shard_documents,
        extract_articles,
        measure_repetition,
        classify_quality,
        find_secrets,
        mix_sources,
        cut_repeated_passages,
        find_neighbors,
        pack_sequences,
    )
}
