"""Parquet tables versioned by numbered commits, for jobs that may stop and restart at any point.

Each commit attempt writes a new directory, which becomes visible once Spark writes its ``_SUCCESS`` marker. Readers
use the latest successful attempt of each commit, so retrying the last commit is idempotent and partial writes are
never visible. Nothing is overwritten or deleted. A table supports only one writer at a time.
"""

import re
from collections.abc import Callable, Collection, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from yieldlens.frames import create_literal_df
from yieldlens.operators.joins import is_broadcastable, join_lookup
from yieldlens.storage import files

_COMMIT_FOLDER_PATTERN = re.compile(r"commit=(\d+)-(\d+)-(changes|snapshot)$")
_SUCCESS_MARKER = "/_SUCCESS"


class _Commit(NamedTuple):
    number: int
    attempt: int
    is_snapshot: bool
    folder: str

    @classmethod
    def at(cls, folder: str) -> "_Commit":
        number, attempt, kind = _COMMIT_FOLDER_PATTERN.search(folder).groups()
        return cls(int(number), int(attempt), kind == "snapshot", folder)


class _CommittedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._stored_schema = StructType.fromDDL(schema)
        self._known: dict[int, _Commit] = {}

    def commits(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        return [commit.number for commit in self._complete()]

    def next_commit(self) -> int:
        """Return the number following the last completed commit, or 0 for a new table."""
        return max(self.commits(), default=-1) + 1

    def _complete(self, before: int | None = None) -> list[_Commit]:
        # Only the last commit can be retried, so earlier cached commits do not need to be listed again.
        pattern = (
            f"commit={_commit_glob_from(max(self._known, default=0))}*{_SUCCESS_MARKER}"
        )
        markers = files.glob(self.spark, files.join(self.path, pattern))
        attempts = sorted(
            _Commit.at(marker.removesuffix(_SUCCESS_MARKER)) for marker in markers
        )
        self._known = self._known | {attempt.number: attempt for attempt in attempts}
        return [
            commit
            for commit in self._known.values()
            if before is None or commit.number < before
        ]

    def _write(
        self, df: DataFrame, number: int, kind: str, partition_by: str | None = None
    ) -> _Commit:
        if number < self.next_commit() - 1:
            raise ValueError(
                f"{self.path} is past commit {number}; has the checkpoint of its job been lost?"
            )
        prefix = files.join(self.path, f"commit={number:010d}")
        prior_attempts = [
            _Commit.at(folder).attempt
            for folder in files.glob(self.spark, f"{prefix}-*")
        ]
        folder = f"{prefix}-{max(prior_attempts, default=-1) + 1}-{kind}"
        writer = df.select(*self._stored_schema.names).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, partitionBy=partition_by)
        return _Commit.at(folder)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given table directories, adding each row's ``commit`` number."""
        schema = StructType(list(self._stored_schema)).add("commit", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = (
            reader.parquet(*folders)
            if folders
            else create_literal_df(self.spark, [], schema)
        )
        return df.withColumn("commit", substring_index("commit", "-", 1).cast("bigint"))


class AppendTable(_CommittedTable):
    """An append-only table, optionally partitioned by the ``partition_by`` column within each commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.partition_by = partition_by
        self._partition_folders = cache(
            lambda commit: files.glob(spark, files.join(commit.folder, "*=*"))
        )

    def append(self, df: DataFrame, commit: int) -> DataFrame:
        """Write ``df`` as the given commit and return the written rows."""
        return self._scan(
            [self._write(df, commit, "changes", self.partition_by).folder]
        ).drop("commit")

    def read(
        self,
        since: int = 0,
        before: int | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the commits from ``since`` (inclusive) to ``before`` (exclusive), optionally only in ``partitions``."""
        commits = [
            commit for commit in self._complete(before) if commit.number >= since
        ]
        folders = [commit.folder for commit in commits]
        if self.partition_by:
            folders = [
                folder
                for commit in commits
                for folder in self._partition_folders(commit)
            ]
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if int(folder.rpartition("=")[2]) in partitions
            ]
        return self._scan(folders).drop("commit")


class KeyedTable(_CommittedTable):
    """A merge-on-read table in which each commit replaces or adds to the rows of some keys. Keys must not be null.

    A commit writes only the changed keys, without reading existing data. Reads return each key's rows from the latest
    commit that contains it or, if ``combine`` is given, apply it to the key's rows from all commits. The table is
    compacted into a new snapshot once at least ``max_changes`` commits have accumulated and their total size reaches
    that of the last snapshot, which keeps compaction cost proportional to the volume of changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path, f"{schema}, is_tombstone boolean")
        self.keys = list(keys)
        self.columns = self._stored_schema.names[:-1]
        self.max_changes = max_changes
        self.combine = combine
        self._size = cache(partial(files.size, spark))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state just before commit ``before``."""
        return self._resolve(self._live(before))

    def upsert(
        self, df: DataFrame, commit: int, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df`` by key, replacing or combining with existing rows, and return the written rows.

        Existing rows for the keys in ``cleared`` are deleted even if ``df`` has no rows for those keys.
        """
        if self.combine and cleared is not None:
            raise ValueError("a table that combines its commits cannot clear keys")
        changes = df.select(*self.columns, lit(False).alias("is_tombstone"))
        prior_commits = self._live(commit)
        if prior_commits and cleared is not None:
            tombstones = cleared.select(*self.keys, lit(True).alias("is_tombstone"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        new_commit = self._write(
            changes, commit, "changes" if prior_commits else "snapshot"
        )
        if len(prior_commits) >= self.max_changes:
            snapshot_size, *change_sizes = (
                self._size(c.folder) for c in [*prior_commits, new_commit]
            )
            if sum(change_sizes) >= snapshot_size:
                snapshot_df = self._resolve([*prior_commits, new_commit])
                self._write(
                    snapshot_df.withColumn("is_tombstone", lit(False)),
                    commit,
                    "snapshot",
                )
        return self._resolve([new_commit])

    def _live(self, before: int | None) -> list[_Commit]:
        """Return the latest snapshot and all subsequent commits."""
        commits = self._complete(before)
        return commits[
            max(
                (i for i, commit in enumerate(commits) if commit.is_snapshot), default=0
            ) :
        ]

    def _resolve(self, commits: Sequence[_Commit]) -> DataFrame:
        folders = [commit.folder for commit in commits]
        df = self._scan(folders).filter(~col("is_tombstone"))
        if len(commits) <= 1:
            return df.select(*self.columns)
        changed_keys = (
            self._scan(folders[1:])
            .groupBy(*self.keys)
            .agg(F.max("commit").alias("last_commit"))
        )
        if not self.combine:
            is_current = col("last_commit").isNull() | (
                col("commit") == col("last_commit")
            )
            return (
                join_lookup(df, changed_keys, self.keys, "left")
                .filter(is_current)
                .select(*self.columns)
            )
        if not is_broadcastable(changed_keys):
            return self.combine(df).select(*self.columns)
        unchanged_df, changed_df = (
            join_lookup(df, changed_keys, self.keys, how)
            for how in ("left_anti", "left_semi")
        )
        return unchanged_df.select(*self.columns).union(
            self.combine(changed_df).select(*self.columns)
        )


def _commit_glob_from(min_commit: int) -> str:
    """Build a glob matching the prefixes of all ten-digit commit numbers greater than or equal to ``min_commit``."""
    digits = f"{min_commit:010d}"
    greater_prefixes = [
        f"{digits[:i]}[{int(digit) + 1}-9]"
        for i, digit in enumerate(digits)
        if digit != "9"
    ]
    return "{" + ",".join([digits, *greater_prefixes]) + "}"
