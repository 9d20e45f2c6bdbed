"""Parquet tables with atomic writes.

Every write goes to a new subfolder and is committed by an empty marker file whose name holds the
row count. Failed writes are never visible, nothing is renamed or overwritten, and a DataFrame reads
the snapshot that was committed when it was created. A job that reads a table and then writes to it
must be its only writer.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from recordflow import paths
from recordflow.execution import create_empty_df, observe_metrics
from recordflow.operators.grouping import last_per_key
from recordflow.schemas import Schema, conform_to_schema, to_ddl

# An upsert triggers compaction once this many delta commits have accumulated.
_MAX_PENDING_CHANGES = 16

_COMMIT_MARKER_PREFIX = "_COMMITTED_ROWS_"


class _Commit(NamedTuple):
    """A committed write. Its name is ``number.kind.tag.attempt``, which sorts in commit order."""

    name: str
    number: int
    kind: str
    tag: str
    rows: int


class Table:
    """A persistent table with a fixed schema. It reads as empty until its first write.

    A write may carry an idempotency ``tag``, such as a streaming batch ID. Each tag is committed at
    most once, so replaying a batch is a no-op. Writes return the number of ``rows`` written, along
    with any additional metrics passed as keyword arguments.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.options = dict(options or {})

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        base_commits, delta_commits = self._live_commits()
        if not delta_commits:
            return self._scan(base_commits).selectExpr(*self.schema)
        changes = self._scan(delta_commits)
        unchanged = self._scan(base_commits).join(changes, self.key, "left_anti")
        latest = (
            last_per_key(changes, self.key, ["commit"])
            if len(delta_commits) > 1
            else changes
        )
        return unchanged.unionByName(latest).selectExpr(*self.schema)

    def read_tag(self, tag: str) -> DataFrame:
        """Read the rows committed with this tag."""
        tagged_commits = [commit for commit in self._commits() if commit.tag == tag]
        return self._scan(tagged_commits).selectExpr(*self.schema)

    def read_since(self, version: int) -> DataFrame:
        """Read the rows written after the given :meth:`version`. Compaction rewrites all rows."""
        newer_commits = [
            commit
            for group in self._live_commits()
            for commit in group
            if commit.number > version
        ]
        return self._scan(newer_commits).selectExpr(*self.schema)

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self._commits()), default=0)

    def read_stream(self) -> DataFrame:
        """Read the appends committed so far as a file stream, for jobs that catch up and stop."""
        appends = [commit.name for commit in self._commits() if commit.kind == "append"]
        reader = self.spark.readStream.schema(to_ddl(self.schema)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            f"{paths.escape_glob(self.path)}/commit={{{','.join(appends)}}}"
        )

    def count(self) -> int:
        """Return the current row count. Runs a Spark job only if there are uncompacted upserts."""
        base_commits, delta_commits = self._live_commits()
        return (
            self.read().count()
            if delta_commits
            else sum(commit.rows for commit in base_commits)
        )

    def latest_folder(self) -> str:
        """Return the folder of the latest commit."""
        if not (commits := self._commits()):
            raise FileNotFoundError(f"{self.path} has not been written yet")
        return self._folder(commits[-1].name)

    def tags(self) -> list[str]:
        """Return the committed tags, oldest first."""
        return [commit.tag for commit in self._commits() if commit.tag]

    def append(self, rows: DataFrame, tag: str = "", **metrics: Column) -> dict:
        """Append ``rows`` to the table."""
        return self._write("append", rows, tag, metrics)

    def replace(self, rows: DataFrame, tag: str = "", **metrics: Column) -> dict:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        return self._write("replace", rows, tag, metrics)

    def upsert(self, rows: DataFrame, tag: str = "", **metrics: Column) -> dict:
        """Insert or update ``rows`` by key. Their keys must be unique and non-null.

        Only these rows are written; they are merged with the existing rows on read.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        write_metrics = self._write("upsert", rows, tag, metrics)
        if len(self._live_commits()[1]) >= _MAX_PENDING_CHANGES:
            self.compact()
        return write_metrics

    def compact(self) -> None:
        """Rewrite the current rows as one folder of evenly sized files, for faster reading."""
        self.replace(self.read().hint("rebalance", *self.partition_by))

    def _write(
        self, kind: str, rows: DataFrame, tag: str, metrics: dict[str, Column]
    ) -> dict:
        if not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(f"A tag may hold only letters, digits, _ and -: {tag!r}")
        commits = self._commits()
        if tag and any(commit.tag == tag for commit in commits):
            return dict.fromkeys(["rows", *metrics], 0)
        # The first write has nothing to replace, so it is always recorded as an append.
        kind = kind if commits else "append"
        commit_number = commits[-1].number + 1 if commits else 1
        folder = self._folder(
            f"{commit_number:09d}.{kind}.{tag}.{uuid.uuid4().hex[:8]}"
        )
        rows, observation = observe_metrics(rows, **metrics)
        writer = conform_to_schema(rows, self.schema).write.options(**self.options)
        writer.parquet(folder, partitionBy=self.partition_by)
        write_metrics = observation.get
        paths.touch(
            self.spark, f"{folder}/{_COMMIT_MARKER_PREFIX}{write_metrics['rows']}"
        )
        return write_metrics

    def _folder(self, commit_name: str) -> str:
        return f"{self.path}/commit={commit_name}"

    def _commits(self) -> list[_Commit]:
        commits = []
        for path in paths.glob(
            self.spark,
            f"{paths.escape_glob(self.path)}/commit=*/{_COMMIT_MARKER_PREFIX}*",
        ):
            name, row_count = path.rsplit("/commit=", 1)[1].split(
                f"/{_COMMIT_MARKER_PREFIX}"
            )
            number, kind, tag, _ = name.split(".")
            commits.append(_Commit(name, int(number), kind, tag, int(row_count)))
        return sorted(commits)

    def _live_commits(self) -> tuple[list[_Commit], list[_Commit]]:
        """Return the base and delta commits from the last replace onward.

        Base commits precede the first upsert; delta commits are that upsert and all later writes.
        """
        base_commits, delta_commits = [], []
        for commit in self._commits():
            if commit.kind == "replace":
                base_commits, delta_commits = [commit], []
            elif commit.rows:
                (
                    delta_commits
                    if delta_commits or commit.kind == "upsert"
                    else base_commits
                ).append(commit)
        return base_commits, delta_commits

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = self.schema | {"commit": "string"}
        if not commits:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(
            *(paths.escape_glob(self._folder(commit.name)) for commit in commits)
        )
