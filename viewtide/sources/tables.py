"""Parquet tables with atomic append, upsert and replace.

Every write goes to a new folder, a *commit*, which becomes visible once marked complete. Nothing is
renamed, overwritten or deleted, so a failed write leaves the table unchanged, a DataFrame keeps the
snapshot it was read from, and write cost depends on the rows written rather than the table size.

A table supports one writer at a time. A write that detects a concurrent commit fails uncommitted.
"""

import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtide import schemas
from viewtide.sources import folders

logger = logging.getLogger(__name__)

# Commits between compaction checks. An upsert compacts if the deltas total at least the base size.
MERGE_EVERY = 16

_EMPTY = "created.empty"
_COMMIT_NAME = re.compile(
    r"commit=(?P<number>\d+)-(?P<first>\d+)-[0-9a-f]+-(?P<label>[\w.-]*)"
)


@dataclass(frozen=True)
class Commit:
    """A commit folder. ``is_whole`` marks a full snapshot that supersedes all earlier commits."""

    name: str
    number: int
    is_whole: bool
    label: str


@dataclass(frozen=True)
class Table:
    """An unkeyed table, read as the union of its live commits.

    A write may carry a ``label``, such as a micro-batch label, which makes it idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    _copies: list[Observation] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self._live())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written."""
        return self._resolve(self._filled())

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows without modifying existing ones, and return them as written."""
        existing = [
            commit for commit in self._live() if label and commit.label == label
        ]
        return self._resolve(existing or [self._commit(df, label, is_whole=False)])

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, and return the rows as written."""
        return self._resolve([self._commit(df, "", is_whole=True)])

    def create_if_absent(self, seed_df: DataFrame | None = None) -> None:
        """Create the table if absent, empty or from ``seed_df`` with nulls for missing columns."""
        if not self.exists():
            observation = Observation()
            initial_df = self._or_copy_of(seed_df).observe(
                observation, F.count("*").alias("rows")
            )
            self.append(initial_df, _EMPTY if seed_df is None else "")
            self._copies.append(observation)

    def rows_copied(self) -> int | None:
        """Return the ``create_if_absent`` row count; None unless this object created the table."""
        return self._copies[-1].get["rows"] if self._copies else None

    def compact(self) -> None:
        """Rewrite the table as one commit with the same rows."""
        if len(live := self._live()) > 1:
            df = self.read().hint("rebalance", *filter(None, [self.partition_by]))
            # A stream replays only its last batch, so only the latest label needs to be kept.
            self._commit(df, live[-1].label, is_whole=True)

    def superseded_folders(self) -> list[str]:
        """List superseded and aborted commit folders, safe to delete once their readers finish."""
        live = self._live()
        candidates = (
            c for c in self._commits() if live and c.number <= live[-1].number
        )
        return [self._folder(commit) for commit in candidates if commit not in live]

    def _or_copy_of(self, seed_df: DataFrame | None) -> DataFrame:
        if seed_df is None or self.exists():
            return self.read()
        return self.read().unionByName(seed_df, allowMissingColumns=True)

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _commits(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_NAME.fullmatch, folders.list_names(self.spark, self.path))
        )
        return [
            Commit(m[0], int(m["number"]), int(m["first"]) == 0, m["label"])
            for m in matches
        ]

    def _live(self) -> list[Commit]:
        """Return the completed commits from the latest full snapshot onward."""
        live = []
        for commit in reversed(self._commits()):
            if folders.is_complete(self.spark, self._folder(commit)):
                live.append(commit)
                if commit.is_whole:
                    break
        return live[::-1]

    def _filled(self) -> list[Commit]:
        return [commit for commit in self._live() if commit.label != _EMPTY]

    def _commit(self, df: DataFrame, label: str, is_whole: bool) -> Commit:
        number = live_before[-1].number + 1 if (live_before := self._live()) else 0
        first_number = 0 if is_whole else number
        name = (
            f"commit={number:010d}-{first_number:010d}-{uuid.uuid4().hex[:8]}-{label}"
        )
        if not _COMMIT_NAME.fullmatch(name):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        commit = Commit(name, number, first_number == 0, label)
        typed_df = df.select(*self.schema.names).to(self.schema)
        typed_df.write.parquet(self._folder(commit), partitionBy=self.partition_by)
        if self._live() != live_before:
            raise RuntimeError(
                f"another job wrote to {self.path} meanwhile; run this one again"
            )
        folders.mark_complete(self.spark, self._folder(commit))
        logger.info("wrote %s", self._folder(commit))
        return commit

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the commits' rows, with a ``commit`` column that sorts in write order."""
        schema = schemas.build_struct(self.schema, commit=schemas.STRING)
        if not commits:
            empty_df = self.spark.range(1).limit(0)
            return empty_df.select(F.lit(None).cast(schema).alias("row")).select(
                "row.*"
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits))

    def _resolve(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits).select(*self.schema.names)


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table in which rows written for a ``key`` replace all its existing rows.

    With ``precedence`` columns, the rows with the greatest values are kept instead, regardless of
    write order. Key comparison is null-safe, except on the partition column. A row that fails the
    SQL predicate ``kept_if`` is a tombstone that deletes its key.
    """

    key: Sequence[str]
    precedence: Sequence[str] = ()
    kept_if: str = "true"

    def upsert(self, df: DataFrame, label: str = "") -> DataFrame:
        """Upsert ``df`` by writing it as a delta commit, and return the rows as written."""
        written_df = self.append(df, label)
        if len(commits := self._filled()) % MERGE_EVERY == 0:
            base_size, *delta_sizes = (
                folders.size(self.spark, self._folder(c)) for c in commits
            )
            if sum(delta_sizes) >= base_size:
                self.compact()
        return written_df

    def merge(self, df: DataFrame, start: DataFrame | None = None) -> DataFrame:
        """Upsert one row per key by rewriting the table, seeding it from ``start`` if absent.

        Returns the table with each row's ``outcome``: inserted, updated or kept.
        """
        versions = self._or_copy_of(start).withColumn("commit", F.lit(0))
        versions = versions.union(df.select(*self.schema.names, F.lit(1)))
        is_updated = F.count("*").over(Window.partitionBy(*self.key)) > 1
        outcome = F.when(is_updated, "updated").when(F.col("commit") == 1, "inserted")
        merged_df = self._winners(
            versions.withColumn("outcome", outcome.otherwise("kept"))
        )
        schema = schemas.build_struct(self.schema, outcome=schemas.STRING)
        return Table(self.spark, self.path, schema, self.partition_by).replace(
            merged_df
        )

    def _resolve(self, commits: Sequence[Commit]) -> DataFrame:
        if len(commits) < 2:
            df = self._scan(commits)
        elif self.precedence:
            df = self._winners(self._scan(commits))
        else:
            # The base commit is large, so anti-join it with the changed keys instead of ranking it.
            base = self._scan(commits[:1])
            deltas = self._scan(commits[1:])
            keys = deltas.select(*self.key).distinct()
            join_on = [base[name].eqNullSafe(keys[name]) for name in self.key]
            join_on += [
                base[name] == keys[name]
                for name in self.key
                if name == self.partition_by
            ]
            df = base.join(keys, join_on, "left_anti")
            df = df.unionByName(self._winners(deltas) if len(commits) > 2 else deltas)
        return df.filter(self.kept_if).select(*self.schema.names)

    def _winners(self, versions: DataFrame) -> DataFrame:
        order = [F.desc(name) for name in (*self.precedence, "commit")]
        rank = F.rank().over(Window.partitionBy(*self.key).orderBy(*order))
        return (
            versions.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")
        )
