"""Data quality checks equivalent to database constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)


class DataQualityError(ValueError):
    """Raised when data violates an enforced constraint. The job writes no output."""


class ForeignKey(NamedTuple):
    """A column whose non-null values must exist in the parent table's column of the same name."""

    child_table: str
    column: str
    parent_table: str


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when any of the columns is null."""
    return reduce(or_, map(isnull, columns))


def with_orphan_flags(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``orphans``, listing ``orphan_<column>`` for each foreign key violation, or ``''`` if none.

    ``parents`` maps each column to the table that must contain its values under the same name.
    A trailing ``_id`` is stripped from the flag name. Nulls are never orphans.
    """
    reasons = []
    for column, parent_df in sorted(parents.items()):
        is_valid = isnull(column) | col(column).isin(parent_df.select(column))
        reasons.append(
            when(is_valid, None).otherwise(f"orphan_{column.removesuffix('_id')}")
        )
    return df.withColumn("orphans", concat_ws(",", *reasons))


def count_key_violations(
    df: DataFrame, key_cols: Sequence[str], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a single row with ``checked_rows``, ``null_keys`` and ``orphan_rows`` counts."""
    return with_orphan_flags(df, parents).agg(
        count("*").alias("checked_rows"),
        count_if(any_null(key_cols)).alias("null_keys"),
        count_if(col("orphans") != "").alias("orphan_rows"),
    )


def find_missing_parents(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return one row per foreign key and value missing from its parent, with the child row count."""

    def find_missing_values(fk: ForeignKey) -> DataFrame:
        value_counts_df = (
            tables[fk.child_table]
            .filter(isnotnull(fk.column))
            .groupBy(fk.column)
            .count()
        )
        return value_counts_df.join(
            tables[fk.parent_table], fk.column, "left_anti"
        ).select(
            lit(fk.child_table).alias("child_table"),
            lit(fk.column).alias("child_column"),
            col(fk.column).cast("string").alias("missing_value"),
            col("count").alias("row_count"),
        )

    return reduce(DataFrame.union, map(find_missing_values, foreign_keys))


def check_primary_key(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows with a null key column, plus duplicates after the first row of each non-null key."""
    return _count_duplicate_keys(df, columns, for_null_key=col("count"))


def unique(df: DataFrame, *columns: str) -> DataFrame:
    """Count duplicates after the first row of each key. Keys containing nulls may repeat."""
    return _count_duplicate_keys(df, columns, for_null_key=lit(0))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Count rows where ``column`` is null."""
    return _count_violations(df, isnull(column))


def check_vector_length(df: DataFrame, column: str, dimension: int) -> DataFrame:
    """Count non-null vectors whose length differs from ``dimension``."""
    return _count_violations(df, array_size(column) != dimension)


def constraint_report(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results of named checks into ``(constraint_name, checked_rows, violations)`` rows."""
    result_dfs = (
        check_df.select(lit(name).alias("constraint_name"), "*")
        for name, check_df in checks.items()
    )
    return reduce(DataFrame.union, result_dfs)


def enforce(check_df: DataFrame, description: str) -> None:
    """Evaluate a check eagerly and raise :class:`DataQualityError` if it finds any violations."""
    if violations := check_df.first()["violations"]:
        raise DataQualityError(f"{violations} rows break the rule: {description}")


def _count_violations(df: DataFrame, is_violation: Column) -> DataFrame:
    return df.agg(
        count("*").alias("checked_rows"), count_if(is_violation).alias("violations")
    )


def _count_duplicate_keys(
    df: DataFrame, columns: Sequence[str], for_null_key: Column
) -> DataFrame:
    violations = when(any_null(columns), for_null_key).otherwise(col("count") - 1)
    return (
        df.groupBy(*columns)
        .count()
        .agg(
            zeroifnull(F.sum("count")).alias("checked_rows"),
            zeroifnull(F.sum(violations)).alias("violations"),
        )
    )
