"""Secret scanning based on corpus-wide ownership counts, using only built-in Spark functions.

Regex patterns find candidates. Each candidate is hashed, and the distinct repositories and owners
of each hash are counted across the corpus. A value shared by many owners is classified as a copied
example; a random-looking value with few owners is classified as a live credential.

Texts without a match are never shuffled, and duplicate texts are classified only once.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.llm.frames import wrap_rows, project, unwrap_rows
from viewtide.llm.words import sanitize_text
from viewtide.operators.joins import lookup_join
from viewtide.session import checkpoint_rows

# A value is classified as an example when its owner and repository counts reach both thresholds.
EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 5
# Minimum distinct characters for a value to look random. It must also contain a digit and a letter.
RANDOM_CHARACTERS = 8

MASKS = {"live": "[SECRET]", "weak": "[SECRET]", "example": "[EXAMPLE]"}


@dataclass(frozen=True)
class SecretDetector:
    """A regex detector for one kind of secret.

    The value is the pattern's last ``group`` and must have at least ``min_length`` characters.
    Every match contains one of the ``cues``, which serve as a cheap substring prefilter. A ``sure``
    (high-confidence) kind is always reported; the others are prone to false positives and are
    reported only when classified as live. For a ``named`` kind, the span covers the whole match,
    including the name that precedes the value.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    cues: tuple[str, ...] = ("",)
    sure: bool = False
    named: bool = False

    def matches(self, text: Column) -> Column:
        """Return whether the pattern occurs in the text."""
        return reduce(operator.or_, map(text.contains, self.cues)) & text.rlike(
            self.pattern
        )


# Detector order breaks ties when sorting spans with the same start offset.
DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        cues=(":", "="),
        sure=True,
        named=True,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{16,}", cues=("AKIA",), sure=True),
    SecretDetector("hex", r"[0-9a-f]{24,}", sure=True),
    SecretDetector(
        "url", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1, min_length=6, cues=("://",)
    ),
    SecretDetector(
        "key",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        group=1,
        min_length=32,
        cues=("KEY-----",),
    ),
    SecretDetector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*?[0-9])(?=[\w+-]*?[A-Z])(?=[\w+-]*?[a-z])[\w+-]+",
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.sure)

_FINDING_FIELDS = ("start", "end", "kind", "verdict", "repositories", "owners")


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = EXAMPLE_OWNER_THRESHOLD,
    example_repositories: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Scan ``text`` and add the columns ``secrets`` (findings) and ``redacted`` (masked text).

    Each finding has a ``start`` and exclusive ``end`` in code points, a ``kind``, counts of the
    ``repositories`` and ``owners`` that share its value, and a ``verdict``: ``example`` if widely
    copied, else ``live`` if it looks random, else ``weak``. Matches of one kind are leftmost and
    non-overlapping; overlapping values of different kinds share one mask. For an assignment such as
    ``token = value``, the span starts at the name, but only the value is classified and masked.

    All rows are returned, including duplicates. Null text has no findings and stays null. Null
    repositories and owners are not counted, so they cannot get a secret classified as an example.
    """
    wrapped_df = wrap_rows(
        docs, text=sanitize_text("text"), repository=repository, owner=owner
    )
    has_match = reduce(
        operator.or_, (detector.matches(F.col("text")) for detector in DETECTORS)
    )
    key_columns = {
        "text_hash": _digest(F.col("text")),
        "serial": F.monotonically_increasing_id(),
    }
    matched_df = checkpoint_rows(
        wrapped_df.filter(has_match).withColumns(key_columns).drop("text")
    )
    matched_df = matched_df.withColumn("text", sanitize_text("row.text"))

    candidates_df = checkpoint_rows(_extract_candidates(matched_df))
    counts_df = checkpoint_rows(
        _count_repositories_and_owners(candidates_df, matched_df)
    )
    is_example = (F.col("owners") >= example_owners) & (
        F.col("repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("weak")
    )
    findings_df = (
        lookup_join(candidates_df, counts_df, "value_hash", spread_by="text_hash")
        .withColumn("verdict", verdict)
        .filter(
            F.col("kind").isin(*HIGH_CONFIDENCE_KINDS) | (F.col("verdict") == "live")
        )
    )
    joined_df = lookup_join(
        matched_df,
        checkpoint_rows(_aggregate_findings_by_text(findings_df)),
        "text_hash",
        "serial",
        "left",
    )

    empty_secrets = F.array().cast(joined_df.schema["secrets"].dataType)
    secrets = F.coalesce("secrets", empty_secrets).alias("secrets")
    redacted_df = unwrap_rows(
        joined_df, secrets, F.coalesce(_apply_masks(), "row.text").alias("redacted")
    )
    original_text = F.col("row.text").alias("redacted")
    return redacted_df.union(
        unwrap_rows(
            wrapped_df.filter(~has_match), empty_secrets.alias("secrets"), original_text
        )
    )


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def _extract_candidates(matched_df: DataFrame) -> DataFrame:
    """Return one row per candidate secret in each distinct text.

    Spark returns regex matches without their offsets, so offsets are computed as the cumulative
    length of the matches and the gaps between them, obtained by splitting on the same pattern.
    """

    def build_match_struct(rank: int, detector: SecretDetector) -> Column:
        pattern = F.lit(detector.pattern)
        matches = F.arrays_zip(
            F.split("text", pattern).alias("gap"),
            F.regexp_extract_all("text", pattern, 0).alias("match"),
            F.regexp_extract_all("text", pattern, detector.group).alias("value"),
        )
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.min_length).alias("min_length"),
            F.lit(detector.named).alias("named"),
            F.when(detector.matches(F.col("text")), matches).alias("found"),
        )

    value = F.col("value")
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= RANDOM_CHARACTERS
    )
    exploded_df = (
        matched_df.select(
            "text_hash",
            F.inline(F.array(*(build_match_struct(*d) for d in enumerate(DETECTORS)))),
        )
        .select(
            "text_hash", "rank", "kind", "min_length", "named", F.posexplode("found")
        )
        .select("*", "col.*")
        .filter(value.isNotNull())
    )
    lengths_df = project(
        exploded_df,
        **{name: name for name in ("text_hash", "rank", "kind", "min_length", "pos")},
        value_hash=_digest(value),
        looks_random=has_enough_distinct_chars
        & value.rlike("[0-9]")
        & value.rlike("[A-Za-z]"),
        chars=F.length(value),
        span=F.length(F.when(F.col("named"), F.col("match")).otherwise(value)),
        bytes=F.octet_length(value),
        step=F.length("gap") + F.length("match"),
        byte_step=F.octet_length("gap") + F.octet_length("match"),
    ).distinct()
    cumulative_window = Window.partitionBy("text_hash", "rank").orderBy("pos")
    return (
        lengths_df.withColumn("end", F.sum("step").over(cumulative_window).cast("int"))
        .withColumn("byte_end", F.sum("byte_step").over(cumulative_window).cast("int"))
        .filter(F.col("chars") >= F.col("min_length"))
        .withColumn("start", F.col("end") - F.col("span"))
        .withColumn("byte_start", F.col("byte_end") - F.col("bytes"))
        .drop("pos", "min_length", "step", "byte_step", "chars", "span", "bytes")
    )


def _count_repositories_and_owners(
    candidates_df: DataFrame, matched_df: DataFrame
) -> DataFrame:
    """Count the distinct repositories and owners of each candidate value."""
    ownership_df = matched_df.select("text_hash", "repository", "owner", "serial")
    values_df = candidates_df.select("text_hash", "value_hash")
    return (
        lookup_join(ownership_df, values_df, "text_hash", spread_by="serial")
        .groupBy("value_hash")
        .agg(
            F.count_distinct("repository").alias("repositories"),
            F.count_distinct("owner").alias("owners"),
        )
    )


def _aggregate_findings_by_text(findings_df: DataFrame) -> DataFrame:
    """Collect ``secrets`` and ``edits`` per text. An edit is a byte range to keep plus a mask."""
    preceding_window = Window.partitionBy("text_hash").orderBy("byte_start", "rank")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    mask = F.create_map(*(F.lit(item) for pair in MASKS.items() for item in pair))[
        F.col("verdict")
    ]
    edit = F.struct("masked_to", "byte_start", mask.alias("mask"))
    sortable_finding = F.struct(
        "start", "rank", F.struct(*_FINDING_FIELDS).alias("finding")
    )
    return (
        findings_df.withColumn(
            "masked_to", F.coalesce(F.max("byte_end").over(preceding_window), F.lit(0))
        )
        .withColumn("edit", F.when(F.col("byte_start") >= F.col("masked_to"), edit))
        .groupBy("text_hash")
        .agg(
            F.sort_array(F.collect_list(sortable_finding))["finding"].alias("secrets"),
            F.sort_array(F.collect_list("edit")).alias("edits"),
            F.max("byte_end").alias("masked_to"),
        )
    )


def _apply_masks() -> Column:
    """Apply ``edits`` to the text. Slicing by byte offset avoids rescanning from the start."""

    def apply_edits(text_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            return F.substr(text_bytes, start + 1, end - start).cast("string")

        segments = F.transform(
            "edits",
            lambda e: F.concat(
                decode_slice(e["masked_to"], e["byte_start"]), e["mask"]
            ),
        )
        return F.concat(
            F.array_join(segments, ""),
            decode_slice(F.col("masked_to"), F.length(text_bytes)),
        )

    return F.transform(F.array(F.col("text").cast("binary")), apply_edits)[0]
