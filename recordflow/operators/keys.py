"""Generate surrogate keys and compare incoming batches with stored rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from recordflow.execution import MAX_BROADCAST_BYTES, estimate_size_bytes
from recordflow.operators.grouping import first_per_key

# Number of hash buckets in which new rows are numbered independently.
_ID_BUCKETS = 1 << 16

# Maximum number of keys to collect and push down to the scan. Larger sets rely on a join.
MAX_PUSHDOWN_KEYS = 1000
# Parquet prunes pages by only the min and max of a long IN list, so keys are split across lists.
_MAX_PUSHDOWN_LISTS = 16


def lookup_write_options(*key: str) -> dict[str, str]:
    """Return Parquet write options for sorted files that serve selective lookups.

    Pages and row groups are small, and each row group has a Bloom filter for every ``key`` column.
    """
    options = {
        "parquet.block.row.count.limit": "65536",
        "parquet.page.row.count.limit": "1024",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    for column in key:
        options |= {
            f"parquet.enable.dictionary#{column}": "false",
            f"parquet.bloom.filter.enabled#{column}": "true",
            f"parquet.bloom.filter.fpp#{column}": "0.00001",
            f"parquet.bloom.filter.candidates.number#{column}": "8",
        }
    return options


def prefilter_by_values(
    stored: DataFrame, column: str, lookup_values: DataFrame
) -> DataFrame:
    """Return a superset of the ``stored`` rows whose ``column`` value is in ``lookup_values``.

    A small set of values is pushed down to the scan, which can then prune partitions, buckets,
    row groups and pages.
    """
    values = (
        lookup_values.select(column).dropna().distinct().take(MAX_PUSHDOWN_KEYS + 1)
    )
    if len(values) > MAX_PUSHDOWN_KEYS:
        return stored
    values = sorted(value for (value,) in values)
    chunk_size = max(-(-len(values) // _MAX_PUSHDOWN_LISTS), 10)
    predicates = [
        col(column).isin(values[i : i + chunk_size])
        for i in range(0, len(values), chunk_size)
    ]
    return stored.filter(reduce(or_, predicates, lit(False)))


def fetch_by_values(
    stored: DataFrame, column: str, lookup_values: DataFrame
) -> DataFrame:
    """Return exactly the ``stored`` rows whose ``column`` value is in ``lookup_values``.

    ``lookup_values`` is read twice.
    """
    keys = lookup_values.select(column).distinct()
    return prefilter_by_values(stored, column, keys).join(keys, column, "left_semi")


def filter_to_batch_range(
    stored: DataFrame, column: str, batch: DataFrame
) -> DataFrame:
    """Filter ``stored`` to the batch's ID range. For newer IDs, the scan skips all old files."""
    return stored.filter(
        col(column).between(*batch.agg(F.min(column), F.max(column)).first())
    )


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``stored`` rows whose key occurs in ``batch``.

    An anti or outer join cannot broadcast its preserved side, so even a small batch would shuffle
    all of a large table. A semi join can broadcast the batch's keys and filter the table as it is
    scanned.
    """
    stored_bytes = estimate_size_bytes(stored)
    keys = batch.select(*key)
    if stored_bytes > MAX_BROADCAST_BYTES and stored_bytes > 10 * estimate_size_bytes(
        keys
    ):
        return stored.join(keys, list(key), "left_semi")
    return stored


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``batch`` rows whose key is not in ``stored``, reading only its key columns."""
    return batch.join(
        prefilter_by_batch_keys(stored.select(*key), batch, key), list(key), "left_anti"
    )


def select_first_per_new_key(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each ``batch`` key not yet stored, with its lowest ``order`` and no other columns.

    This selects rows without shuffling their payload. Use :func:`fetch_selected_rows` to retrieve
    the full rows.
    """
    return anti_join_stored(
        first_per_key(batch.select(*key, *order), key, order), stored, key
    )


def with_nullable_fields(df: DataFrame, key: str) -> DataFrame:
    """Make a struct column's fields nullable, for use as a join key with null-safe fields.

    If field nullability differed between the two sides, Spark would cast one side, lose its
    partitioning by the key, and shuffle it again for a subsequent window.
    """
    return df.withColumn(key, col(key).cast(df.schema[key].dataType.toNullable()))


def fetch_selected_rows(batch: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the ``batch`` row that matches each ``selected`` row on their shared columns.

    The comparison is null-safe. If several rows match, the first by the remaining columns is
    kept. Any additional columns of ``selected`` are included.
    """
    shared_columns = [name for name in selected.columns if name in batch.columns]
    other_columns = [name for name in batch.columns if name not in shared_columns]
    batch, selected = (
        with_nullable_fields(df.withColumn("_place", struct(*shared_columns)), "_place")
        for df in (batch, selected)
    )
    matched = batch.join(selected.drop(*shared_columns), "_place")
    row_number = F.row_number().over(
        Window.partitionBy("_place").orderBy(*other_columns)
    )
    return (
        matched.withColumn("_number", row_number)
        .filter("_number = 1")
        .drop("_place", "_number")
    )


def with_ordered_keys(
    new_rows: DataFrame, stored: DataFrame, id_column: str, order: Sequence[str]
) -> DataFrame:
    """Assign IDs above the stored maximum that increase with ``order``, which must be unique.

    The IDs are not consecutive.
    """
    max_id = stored.agg(greatest(F.max(id_column), lit(0))).scalar()
    sorted_rows = new_rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.withColumn(id_column, monotonically_increasing_id() + max_id + 1)


def with_surrogate_keys(
    new_rows: DataFrame, stored: DataFrame, id_column: str, key: Sequence[str]
) -> DataFrame:
    """Assign unique, non-consecutive IDs above the stored maximum to rows unique by ``key``.

    Rows are hashed into buckets with interleaved IDs, so no single task processes all rows and a
    retried task assigns the same IDs.
    """
    max_id = stored.agg(greatest(F.max(id_column), lit(0))).scalar()
    bucket = pmod(xxhash64(*key), lit(_ID_BUCKETS))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint") - 1
    )
    return new_rows.withColumn(
        id_column, row_index * _ID_BUCKETS + bucket + 1
    ).withColumn(id_column, col(id_column) + max_id)


def join_stored_rows(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the stored row with the same key as a ``stored`` struct, which is null for new keys."""
    stored_structs = prefilter_by_batch_keys(stored, batch, key).select(
        *key, struct("*").alias("stored")
    )
    return batch.join(stored_structs, list(key), "left")


def stored_values(columns: Sequence[str]) -> Column:
    """Return the given fields of the ``stored`` struct, to compare with ``struct(*columns)``."""
    return struct(*(f"stored.{name}" for name in columns))
