"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

The mapping and its inverse depend only on the row number, the row count and the seed. No
permutation table is stored, and changing the seed gives the next epoch's order from the same row
numbers. The Feistel network operates on two digits of nearly equal radix (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002). Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, pmod, sequence, when, xxhash64

from recordflow.llm.documents import unpack_row_struct
from recordflow.operators.numbering import number_rows, int_divide


class FeistelPermutation:
    """A seeded permutation of ``0 .. size - 1``, implemented as column expressions."""

    def __init__(self, size: int, seed: int = 0, rounds: int = 8):
        self.size = size
        self.seed = seed
        self.rounds = rounds
        self._left = isqrt(max(size - 1, 0)) + 1
        self._right = max(-(-size // self._left), 1)

    def forward(self, number: Column) -> Column:
        """Return the permuted position of ``number``."""
        return self._walk(number, sequence(lit(1), lit(self.rounds)), self._round)

    def inverse(self, position: Column) -> Column:
        """Return the original number that maps to ``position``."""
        return self._walk(
            position, sequence(lit(self.rounds), lit(1)), self._round_undone
        )

    def _walk(
        self,
        value: Column,
        round_keys: Column,
        round_fn: Callable[[Column, Column], Column],
    ) -> Column:
        """Apply the network repeatedly until the value is below ``size`` (cycle walking).

        The network's domain has fewer than ``sqrt(size)`` out-of-range values, so at most that many
        rows need extra passes. A walk visits each such value at most once, so the fixed iteration
        count is always sufficient.
        """
        num_out_of_range = self._left * self._right - self.size

        def step(current: Column, _: Column) -> Column:
            next_value = aggregate(round_keys, current, round_fn)
            return when(current < self.size, current).otherwise(next_value)

        def cycle_walk(initial: Column) -> Column:
            steps = sequence(lit(0), lit(num_out_of_range))
            return when(initial < self.size, initial).otherwise(
                aggregate(steps, initial, step)
            )

        return aggregate(round_keys, value.cast("bigint"), round_fn, cycle_walk)

    def _round(self, value: Column, key: Column) -> Column:
        left = int_divide(value, self._right)
        right = value % self._right
        return right * self._left + (left + self._mask(right, key)) % self._left

    def _round_undone(self, value: Column, key: Column) -> Column:
        right = int_divide(value, self._left)
        masked = value % self._left
        return pmod(masked - self._mask(right, key), self._left) * self._right + right

    def _mask(self, right: Column, key: Column) -> Column:
        return pmod(xxhash64(lit(self.seed).cast("bigint"), key, right), self._left)


def shard_documents(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, replacing any with the same names.

    Rows are numbered by ``doc_id``, nulls first, and the permuted numbers are assigned to shards
    round-robin. Shard sizes therefore differ by at most one row, and slots are contiguous from 0.
    Rows with duplicate ids and fully duplicate rows each get their own slot. The text, whether
    null, empty or long, is only used as a tie-breaker. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    numbered_df, num_rows = number_rows(docs, [col("doc_id")])
    position = col("position")
    return unpack_row_struct(
        numbered_df.withColumn(
            "position", FeistelPermutation(num_rows, seed).forward(col("number"))
        ),
        {
            "row_number": col("number"),
            "shard": (position % num_shards).cast("int"),
            "slot": int_divide(position, num_shards),
        },
    )


def row_number_at(
    shard: Column, slot: Column, num_rows: int, num_shards: int, seed: int = 0
) -> Column:
    """Compute the ``row_number`` at a given shard and slot without reading the table."""
    return FeistelPermutation(num_rows, seed).inverse(slot * num_shards + shard)


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_part: int = 100_000
) -> None:
    """Write Parquet partitioned as ``shard=S/part=P``, each one sorted file of consecutive slots.

    Each shard is written by as many tasks as it has parts. An existing ``part`` column is
    preserved, and underscores are appended to the partition column's name until it is unique.
    """
    part_col = "part"
    existing_cols = {name.lower() for name in sharded_df.columns}
    while part_col in existing_cols:
        part_col += "_"
    (
        sharded_df.withColumn(part_col, int_divide(col("slot"), rows_per_part))
        .repartition("shard", part_col)
        .sortWithinPartitions("shard", part_col, "slot")
        .write.parquet(output_dir, partitionBy=["shard", part_col])
    )
