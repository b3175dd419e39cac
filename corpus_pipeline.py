"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns, regardless of their names. Texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm import classifier, credentials, jobs, simhash
from viewtide.llm.frames import wrap_rows, unwrap_rows, exclude_documents
from viewtide.llm.tokens import Tokenizer
from viewtide.session import resolve_output_folder
from viewtide.sources.datasets import write_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null and empty texts are always dropped. The score depends only on the text, so duplicate rows
    are kept or dropped together. The threshold is inclusive.
    """
    scored = classifier.score_quality(
        wrap_rows(docs, text="text"), jobs.train_quality_model(spark, sf_dir)
    )
    return unwrap_rows(scored.filter(F.col("score") >= jobs.QUALITY_THRESHOLD))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Null ids sort last, and ties are broken by hash. Null and empty texts form a single group.
    """
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Documents without secrets are unchanged.

    All rows are preserved, including duplicates. Null texts stay null, and a null id or source is
    never counted as the owner of a secret.
    """
    scanned = credentials.scan_secrets(
        wrap_rows(docs, text="text", doc_id="doc_id", source="source")
    )
    masked = scanned.withColumn("text", F.col("redacted"))
    n_chars = F.when(F.size("secrets") > 0, jobs.text_length()).otherwise(
        F.col("row.n_chars")
    )
    return unwrap_rows(masked, "text", n_chars.alias("n_chars"))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match smoothed token shares by source, language and topic.

    A null source or language is its own category, and a null or empty text counts as one token.
    Rows with the same id and text share a random draw and are kept only if all are selected.
    """
    return exclude_documents(
        docs, jobs.build_mixture(docs, Tokenizer(spark)).filter(~F.col("selected"))
    )


def pack_into_bins(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all tokens to bins and return the packing plan, with one row per document piece.

    Use ``packing.build_packed_sequences`` to materialize the sequences. A null or empty text counts
    as one token, and a null source never causes a conflict. Duplicate rows are all packed, each in
    a different bin. Best-fit ties go to the bin that was opened first.
    """
    return jobs.build_packing_plan(docs, Tokenizer(spark))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", draw_mixture),
    ("best_fit_packing", pack_into_bins),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing plan.

    Each stage's output is written as Parquet to ``out_dir`` under the stage name and read back by
    the next stage to avoid recomputation. Use ``read_result`` to load these outputs later.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    docs = jobs.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_result(stage(spark, docs, sf_dir), output_folder, name)
    return docs
