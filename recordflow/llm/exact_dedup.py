"""Exact deduplication using a persistent, bucketed cuckoo filter index of active digests.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Each text is assigned to a bucket by its SHA-256 digest. A bucket stores a filter, the full
digests as keys, and one copy of each text. A filter miss means the digest is new. Hits are
verified against the bucket's content, so a false positive never drops a document. A filter that
overflows is rebuilt from the bucket's keys at twice the size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from recordflow.execution import (
    materialize,
    new_intermediate_path,
    register_pickle_by_value,
)
from recordflow.llm.batches import rows_of, to_record_batch
from recordflow.llm.cuckoo import CuckooFilter
from recordflow.llm.documents import select_one_row_per_key, null_to_empty
from recordflow.operators.grouping import look_up
from recordflow.operators.keys import fetch_by_values
from recordflow.schemas import Schema, conform_to_schema, to_ddl
from recordflow.sources.tables import Table

register_pickle_by_value(__name__)

# Message types, in the order they are processed within a bucket.
_FILTER, _KEY, _STORED_CONTENT, _INSERT, _DELETE, _PROBE = range(6)

_ENTRY_SCHEMA: Schema = {
    "digest": "binary",
    "content": "binary",
    "keep_id": "bigint",
    "copies": "bigint",
}
_MESSAGE_SCHEMA: Schema = (
    {"bucket": "bigint", "kind": "int"} | _ENTRY_SCHEMA | {"cuckoo": "binary"}
)
_STATE_SCHEMA: Schema = (
    {"change": "bigint", "bucket": "bigint"} | _ENTRY_SCHEMA | {"cuckoo": "binary"}
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "digest": pa.binary(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "copies": pa.int64(),
        "cuckoo": pa.binary(),
    }
)

_MIN_BUCKETS = 256
# Approximate memory footprint of one key in a task.
_KEY_BYTES = 256


def normalized(text: Column | str = "text") -> Column:
    """Normalize text to UTF-8 bytes for comparison. Null becomes empty; text is not trimmed."""
    whitespace_pattern = r"[ \t-\r](?:[ \t-\r]+|(?<! ))"
    return regexp_replace(null_to_empty(text), whitespace_pattern, " ").cast("binary")


def digest_of(content: Column | str) -> Column:
    """Return the binary SHA-256 digest of normalized content."""
    return unhex(sha2(content, 256))


class DigestIndex:
    """An index of a corpus's active texts, stored in ``folder``. Empty until the first insert.

    Each update atomically writes the new texts, plus the filters and keys of only the affected
    buckets. A task holds one bucket in memory at a time. The bucket count is doubled until each
    bucket's keys and share of the incoming text fit in about ``bucket_bytes``; only this resize
    rewrites all buckets. Concurrent updates are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, bucket_bytes: int = 1 << 18):
        self._table = Table(spark, folder, _STATE_SCHEMA)
        self._bucket_bytes = bucket_bytes

    @classmethod
    def of(cls, docs: DataFrame) -> DigestIndex:
        """Build an index of ``docs`` in a scratch directory."""
        spark = docs.sparkSession
        index = cls(spark, new_intermediate_path(spark))
        index.insert(docs)
        return index

    def keys(self) -> DataFrame:
        """Return each active ``digest`` with its retained ``keep_id`` and ``copies`` count."""
        return _select_keys(self._latest())

    def filters(self) -> DataFrame:
        """Return the serialized ``cuckoo`` filter of each ``bucket`` that has ever held keys."""
        return _select_filters(self._latest())

    def insert(self, docs: DataFrame) -> None:
        """Insert documents. Active texts keep their ``keep_id``; new texts use their minimum id.

        Duplicates are pre-aggregated map-side, so a large duplicate group shuffles few rows.
        """
        entries_df = (
            docs.select(normalized().alias("content"), col("doc_id").cast("bigint"))
            .withColumn("digest", digest_of("content"))
            .mapInArrow(_preaggregate_duplicates, to_ddl(_ENTRY_SCHEMA))
        )
        messages = {_INSERT: entries_df}
        if self._table.count():
            hits_df = self._hits(docs.select(digest_of(normalized()).alias("digest")))
            stored_df = fetch_by_values(
                self._table.read().where("content IS NOT NULL"), "digest", hits_df
            )
            messages[_STORED_CONTENT] = stored_df.select("digest", "content")
        incoming_bytes_df = docs.agg(
            F.sum(octet_length(null_to_empty()).cast("bigint") + _KEY_BYTES)
        )
        self._change(messages, incoming_bytes_df.first()[0] or 0)

    def delete(self, docs: DataFrame) -> None:
        """Delete the texts of ``docs`` from the index, so their next occurrence is treated as new.

        Unknown texts are ignored. Storage is append-only, so deleted content remains on disk.
        """
        self._change(
            {_DELETE: docs.select(digest_of(normalized()).alias("digest")).distinct()}
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` and ``digest``, plus ``keep_id`` and ``copies`` if indexed."""
        digests_df = materialize(
            docs.select("doc_id", digest_of(normalized()).alias("digest"))
        )
        active_keys_df = self.keys().join(self._hits(digests_df), "digest", "left_semi")
        return look_up(digests_df, active_keys_df, ["digest"], "doc_id")

    def _latest(self, buckets_df: DataFrame | None = None) -> DataFrame:
        """Return the latest state of each bucket, optionally limited to those in ``buckets_df``."""
        num_buckets = self._buckets()
        tags = self._table.tags()
        versions = [
            version
            for version, tag in enumerate(tags)
            if tag.endswith(f"-of-{num_buckets}")
        ]
        df = self._table.read_since(min(versions, default=0))
        df = df if buckets_df is None else fetch_by_values(df, "bucket", buckets_df)
        if len(versions) <= 1:
            return df
        latest_versions_df = (
            df.where("digest IS NULL")
            .groupBy("bucket")
            .agg(F.max("change").alias("change"))
        )
        return df.join(latest_versions_df, ["bucket", "change"], "left_semi")

    def _buckets(self) -> int:
        tags = self._table.tags()
        return int(tags[-1].rpartition("-")[2]) if tags else _MIN_BUCKETS

    def _hits(self, digests_df: DataFrame) -> DataFrame:
        """Return the digests that match the filters, without reading keys or content."""
        messages = {
            _FILTER: self.filters(),
            _PROBE: digests_df.select("digest").distinct(),
        }
        return materialize(
            _apply_per_bucket(messages, self._buckets(), _probe_filter).select("digest")
        )

    def _change(self, messages: dict[int, DataFrame], incoming_bytes: int = 0) -> None:
        num_buckets = prev_num_buckets = self._buckets()
        key_count_df = (
            self._latest().where("digest IS NULL").agg(zeroifnull(F.sum("copies")))
        )
        estimated_bytes = incoming_bytes + _KEY_BYTES * key_count_df.first()[0]
        while estimated_bytes > num_buckets * self._bucket_bytes:
            num_buckets *= 2
        if num_buckets == prev_num_buckets and self._table.count():
            digests_df = reduce(
                DataFrame.union, (df.select("digest") for df in messages.values())
            )
            state = self._latest(
                materialize(digests_df.select(_bucket_id(num_buckets)).distinct())
            )
            messages = messages | {
                _KEY: _select_keys(state),
                _FILTER: _select_filters(state),
            }
        else:
            messages = messages | {_KEY: self.keys()}
        version = self._table.version()
        updated_df = _apply_per_bucket(
            messages, num_buckets, _update_bucket
        ).withColumn("change", lit(version))
        self._table.append(updated_df, f"change-{version}-of-{num_buckets}")


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Exactly one row per duplicate group is kept: one with the smallest id. A null id is kept only
    if all ids in its group are null, in which case ``keep_id`` is null. Null and empty texts form
    one group, and repeated rows are each counted. Texts are compared in full. Other columns are
    ignored regardless of their names, and empty input produces empty output.
    """
    row_number = F.row_number().over(
        Window.partitionBy("digest", "doc_id").orderBy("doc_id")
    )
    matched_df = DigestIndex.of(docs).look_up(docs)
    return matched_df.select(
        "doc_id",
        "keep_id",
        col("copies").alias("group_size"),
        (col("doc_id").eqNullSafe(col("keep_id")) & (row_number == 1)).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with all columns unchanged."""
    keys_df = DigestIndex.of(docs).keys().select(struct("digest", "keep_id"))
    id_col = col("doc_id").cast("bigint").alias("keep_id")
    return select_one_row_per_key(
        docs, struct(digest_of(normalized()).alias("digest"), id_col), keys_df
    )


def _select_keys(state: DataFrame) -> DataFrame:
    return state.where("cuckoo IS NULL").select("digest", "keep_id", "copies")


def _select_filters(state: DataFrame) -> DataFrame:
    return state.where("cuckoo IS NOT NULL").select("bucket", "cuckoo")


def _bucket_id(buckets: int) -> Column:
    digest_prefix = conv(F.hex(substring("digest", 1, 7)), 16, 10).cast("bigint")
    return (digest_prefix % buckets).alias("bucket")


def _preaggregate_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(["digest", "content"], use_threads=False)
        aggregated = groups.aggregate([("doc_id", "min"), ([], "count_all")])
        yield from aggregated.rename_columns(list(_ENTRY_SCHEMA)).to_batches()


def _apply_per_bucket(
    messages: dict[int, DataFrame],
    buckets: int,
    handler: Callable[[Iterable[tuple]], Iterator[tuple]],
) -> DataFrame:
    """Partition messages by bucket and apply ``handler`` to each bucket's sorted messages."""
    bucketed_dfs = (
        conform_to_schema(
            df.withColumn("kind", lit(kind)).withColumn(
                "bucket", col("bucket") if kind == _FILTER else _bucket_id(buckets)
            ),
            _MESSAGE_SCHEMA,
        )
        for kind, df in messages.items()
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groupby(
            chain.from_iterable(map(rows_of, batches)), itemgetter(0)
        ):
            responses = handler(row[1:] for row in rows)
            yield to_record_batch(
                [(bucket, *response) for response in responses], _RESPONSE_SCHEMA
            )

    return (
        reduce(DataFrame.union, bucketed_dfs)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "kind", asc_nulls_last("keep_id"), "digest")
        .mapInArrow(process_partition, from_arrow_schema(_RESPONSE_SCHEMA))
    )


def _probe_filter(messages: Iterable[tuple]) -> Iterator[tuple]:
    cuckoo = CuckooFilter.holding(())
    for kind, digest, *_, filter_bytes in messages:
        if kind == _FILTER:
            cuckoo = CuckooFilter(filter_bytes)
        elif digest in cuckoo:
            yield digest, None, None, None, None


@dataclass(slots=True)
class _KeyState:
    keep_id: int | None
    copies: int
    content: bytes | None = None
    is_new: bool = False


def _update_bucket(messages: Iterable[tuple]) -> Iterator[tuple]:
    """Apply one bucket's inserts (in id order) and deletes.

    Yields the bucket's new state: one row per key, then a row with the key count and the filter.
    """
    keys: dict[bytes, _KeyState] = {}
    cuckoo = None
    for kind, digest, content, keep_id, copies, filter_bytes in messages:
        if kind == _FILTER:
            cuckoo = CuckooFilter(filter_bytes)
        elif kind == _KEY:
            keys[digest] = _KeyState(keep_id, copies)
        else:
            cuckoo = cuckoo or CuckooFilter.holding(keys)
            existing = keys.get(digest) if digest in cuckoo else None
            if kind == _STORED_CONTENT and existing:
                existing.content = content
            elif kind == _DELETE and existing:
                cuckoo.delete(digest)
                del keys[digest]
            elif kind == _INSERT and existing:
                if existing.content != content:
                    raise ValueError(f"Different texts have the digest {digest.hex()}.")
                existing.copies += copies
            elif kind == _INSERT:
                keys[digest] = _KeyState(keep_id, copies, content, is_new=True)
                if not cuckoo.insert(digest):
                    cuckoo = CuckooFilter.holding(keys, 2 * cuckoo.rows)

    for digest, entry in keys.items():
        yield digest, (
            entry.content if entry.is_new else None
        ), entry.keep_id, entry.copies, None
    yield None, None, None, len(keys), bytes(cuckoo or CuckooFilter.holding(keys))
