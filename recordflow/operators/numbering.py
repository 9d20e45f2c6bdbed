"""Assign global row numbers in a given order without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    from_json,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from recordflow.execution import materialize
from recordflow.operators.keys import with_nullable_fields


def int_divide(value: Column, divisor: Column | int) -> Column:
    """Perform integer division. Unlike ``/``, this is exact for all bigints."""
    return call_function("div", value, lit(divisor))


def row_hash(row: Column) -> Column:
    """Hash a struct with any field types, as the final tie-breaker between otherwise equal rows."""
    return xxhash64(row.cast("string"))


def number_rows(
    df: DataFrame, order_by: Sequence[Column], size: Column | None = None
) -> tuple[DataFrame, int]:
    """Return each ``row`` as a struct with its ``number``, and the total size of all rows.

    The number is the cumulative ``size`` of the preceding rows, sorted ascending by ``order_by``.
    The default size is 1, which gives consecutive numbers from 0. Ties are broken by a hash of the
    row, so the result does not depend on the partitioning.

    Only the sort keys are range-partitioned and summed; the full rows are shuffled once, to join
    them to their numbers. ``df`` is read twice, so materialize it first if it is expensive.
    """
    size = (lit(1) if size is None else size).cast("bigint")
    sort_key = struct(
        *(column.alias(f"order_{i}") for i, column in enumerate(order_by)),
        row_hash(struct("*")).alias("tie"),
        size.alias("size"),
    )
    keyed_df = with_nullable_fields(
        df.select(sort_key.alias("key"), struct("*").alias("row")), "key"
    )
    ranges_df = materialize(
        keyed_df.groupBy("key")
        .agg(F.sum("key.size").alias("size"))
        .repartitionByRange("key")
        .withColumn("range", spark_partition_id())
    )

    # Only one row per shuffle partition is collected and broadcast.
    partition_totals = sorted(ranges_df.groupBy("range").agg(F.sum("size")).collect())
    offsets = list(accumulate((total for _, total in partition_totals), initial=0))
    offsets_json = json.dumps(
        [
            {"range": pid, "start": offset}
            for (pid, _), offset in zip(partition_totals, offsets)
        ]
    )
    partition_offsets_df = df.sparkSession.range(1, numPartitions=1).select(
        inline(from_json(lit(offsets_json), "array<struct<range: int, start: bigint>>"))
    )

    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    key_offsets_df = ranges_df.join(broadcast(partition_offsets_df), "range").select(
        "key",
        (col("start") + F.sum("size").over(cumulative_window) - col("size")).alias(
            "first"
        ),
    )
    index_within_key = row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    number = col("first") + index_within_key * col("key.size")
    return (
        keyed_df.join(key_offsets_df, "key").select("row", number.alias("number")),
        offsets[-1],
    )
