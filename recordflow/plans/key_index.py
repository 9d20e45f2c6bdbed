"""Check which keys of a batch already exist in a table, without scanning all of the table's keys.

A copy of the keys is stored next to the table as a Spark bucketed table. A small batch reads only
the buckets for its own keys, and within those only the row groups whose Bloom filters match. A
large batch is shuffled to match the bucketing, so the stored keys need no shuffle.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, to_json

from recordflow import paths
from recordflow.execution import materialize
from recordflow.operators.grouping import first_per_key
from recordflow.operators.keys import (
    select_first_per_new_key,
    lookup_write_options,
    prefilter_by_values,
)
from recordflow.sources.tables import Table

DEFAULT_BUCKETS = 32
# Each bucket is read by a single task, so the bucket count grows once buckets exceed this size.
KEYS_PER_BUCKET = 1 << 23

_MARKER_PATTERN = re.compile(r"key-buckets-(\d+)(?:-merged-(\d+))?/_COVERS_(\d+)$")


class KeyIndex:
    """Bucketed key index for a table whose keys are never deleted. Loads use it once it exists.

    Keys are copied only from the table's committed writes, and an empty marker file then records
    the last table version indexed. An interrupted copy is retried; duplicate keys are harmless.

    Each copy adds a file to every bucket it touches. :meth:`compact` merges these files into the
    next generation of the index, which becomes active once its first marker is written.
    """

    def __init__(self, table: Table, buckets: int = DEFAULT_BUCKETS):
        self.table, self.buckets = table, buckets

    @classmethod
    def of(
        cls, table: Table, keys_per_bucket: int = KEYS_PER_BUCKET
    ) -> KeyIndex | None:
        """Return the table's committed index with the most buckets, or ``None`` if it has none.

        If the table has outgrown that index, return a larger one for :meth:`catch_up` to populate.
        The bucket count grows by factors of four, up to ``spark.sql.sources.bucketing.maxBuckets``.
        """
        if not (markers := _list_markers(table)):
            return None
        buckets = max(markers)[0]
        key_count = table.count()
        max_buckets = int(
            table.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        while key_count > buckets * keys_per_bucket and buckets < max_buckets:
            buckets = min(4 * buckets, max_buckets)
        return cls(table, buckets)

    def catch_up(self) -> None:
        """Create the index if needed, and add the keys written since the last indexed version."""
        generation, indexed_version = max(self._copies(), default=(0, -1))
        if (version := self.table.version()) > indexed_version:
            keys_df = self.table.read_since(indexed_version).select(self._spelled_key())
            self._store(keys_df, generation, version)

    def compact(self) -> None:
        """Update and compact to one sorted file per bucket, so a lookup opens one file per key."""
        self.catch_up()
        generations, versions = zip(*sorted(self._copies()))
        if generations.count(current_generation := generations[-1]) > 1:
            self._store(
                self._keys(current_generation).distinct(),
                current_generation + 1,
                versions[-1],
            )

    def absent(self, batch: DataFrame) -> DataFrame:
        """Return the rows of ``batch`` whose key is not in the table. The batch is read twice."""
        self.catch_up()
        stored_keys_df = self._keys(max(self._copies())[0])
        keyed_df = batch.select("*", self._spelled_key())
        return keyed_df.join(
            prefilter_by_values(stored_keys_df, "_key", keyed_df), "_key", "left_anti"
        ).drop("_key")

    def _copies(self) -> list[tuple[int, int]]:
        """Return ``(generation, table version)`` for each committed write at this bucket count."""
        return [
            marker[1:]
            for marker in _list_markers(self.table)
            if marker[0] == self.buckets
        ]

    def _folder(self, generation: int) -> str:
        suffix = f"-merged-{generation}" if generation else ""
        return f"{self.table.path}/key-buckets-{self.buckets}{suffix}"

    def _keys(self, generation: int) -> DataFrame:
        with self._in_catalog(generation) as table_name:
            return self.table.spark.table(table_name)

    def _store(self, keys_df: DataFrame, generation: int, version: int) -> None:
        with self._in_catalog(generation) as table_name:
            keys_df.repartition(self.buckets, "_key").write.insertInto(table_name)
        paths.touch(self.table.spark, f"{self._folder(generation)}/_COVERS_{version}")

    def _spelled_key(self) -> Column:
        """Serialize the key to JSON, since Spark's bucket pruning works only on a single column."""
        key_columns = (col(name).cast("string") for name in self.table.key)
        return to_json(array(*key_columns)).alias("_key")

    @contextmanager
    def _in_catalog(self, generation: int) -> Iterator[str]:
        """Temporarily register the index in the catalog and yield its table name.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it
        leaves the files in place.
        """
        spark = self.table.spark
        table_name = f"recordflow_keys_{uuid.uuid4().hex}"
        options = lookup_write_options("_key") | {"__globPaths__": "false"}
        options_sql = ", ".join(
            f"{option!r} = {value!r}" for option, value in options.items()
        )
        spark.sql(
            f"""CREATE TABLE {table_name} (_key string) USING parquet OPTIONS ({options_sql})
            CLUSTERED BY (_key) SORTED BY (_key) INTO {self.buckets} BUCKETS LOCATION :folder""",
            args={"folder": paths.qualify_path(spark, self._folder(generation))},
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def get_first_rows_for_new_keys(
    batch: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    """Apply ``keys.select_first_per_new_key`` against a table, using its key index if it has one."""
    if index := KeyIndex.of(table):
        first_rows_df = first_per_key(
            batch.select(*table.key, *order_by), table.key, order_by
        )
        return index.absent(materialize(first_rows_df))
    return select_first_per_new_key(batch, table.read(), table.key, order_by)


def _list_markers(table: Table) -> list[tuple[int, int, int]]:
    """Return ``(bucket count, generation, table version)`` for each committed index write."""
    marker_paths = paths.glob(
        table.spark, f"{paths.escape_glob(table.path)}/key-buckets-*/_COVERS_*"
    )
    return [
        tuple(map(int, _MARKER_PATTERN.search(path).groups(default="0")))
        for path in marker_paths
    ]
