"""Build and extend validity intervals (SCD Type 2 history), and run as-of joins against them.

Intervals are half-open: ``valid_from`` is inclusive and ``valid_to`` is exclusive. A null
``valid_to`` marks an open-ended interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from recordflow.execution import materialize


def interval_covers(date_column: str) -> Column:
    """Return a condition that is true where the row's interval contains ``date_column``."""
    return expr(
        f"valid_from <= {date_column} AND (valid_to IS NULL OR {date_column} < valid_to)"
    )


def close_intervals(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Set ``valid_to`` to the key's next ``valid_from``. Expects at most one row per key and day."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*key).orderBy("valid_from")
    )
    return changes.withColumn("valid_to", next_valid_from)


def build_intervals(
    observations: DataFrame, key: str, value: str, date_column: str
) -> DataFrame:
    """Build one interval for each run of days on which a key was observed with the same value.

    Each day takes its most frequent value, with ties broken by the lowest. Observations are
    aggregated by day first, so each window partition holds at most one row per calendar day.
    """
    daily_values = (
        observations.groupBy(key, date_column, value)
        .count()
        .groupBy(key, date_column)
        .agg(F.min(struct(-col("count"), value))[value].alias(value))
    )
    date_window = Window.partitionBy(key).orderBy(date_column)
    runs = (
        daily_values.withColumn(
            "changed", ~lag(value).over(date_window).eqNullSafe(col(value))
        )
        .withColumn("run", count_if("changed").over(date_window))
        .groupBy(key, "run", value)
        .agg(F.min(date_column).alias("valid_from"), count("*").alias("observed_days"))
    )
    return close_intervals(runs, [key]).select(
        key, "valid_from", "valid_to", value, "observed_days"
    )


def extend_history(
    stored: DataFrame, observed: DataFrame, key: str, value: str
) -> DataFrame:
    """Extend the stored history with the observed intervals that start after it.

    A key's first new interval is skipped if it has the same value as the open stored interval.
    The open interval is closed at the start of the first inserted one. ``outcome`` is
    ``inserted``, ``closed`` or ``unchanged``.
    """
    columns = [key, "valid_from", "valid_to", value]
    latest_stored = stored.groupBy(key).agg(
        F.max(struct("valid_from", "valid_to", value)).alias("last")
    )
    new_intervals = observed.join(latest_stored, key, "left").filter(
        "last IS NULL OR valid_from > last.valid_from "
        "AND (last.valid_to IS NULL OR valid_from >= last.valid_to)"
    )
    is_first = col("valid_from") == F.min("valid_from").over(Window.partitionBy(key))
    same_as_open = expr(
        f"last IS NOT NULL AND last.valid_to IS NULL AND last.{value} <=> {value}"
    )
    inserted = new_intervals.withColumn("repeats", is_first & same_as_open).filter(
        "NOT repeats"
    )

    merged = stored.select(*columns, lit(False).alias("new")).unionByName(
        inserted.select(*columns, lit(True).alias("new"))
    )
    next_new_start = lead(when(col("new"), col("valid_from")))
    merged = merged.withColumn(
        "ends", next_new_start.over(Window.partitionBy(key).orderBy("valid_from"))
    )
    outcome = (
        when(col("new"), "inserted")
        .when(expr("valid_to IS NULL AND ends IS NOT NULL"), "closed")
        .otherwise("unchanged")
    )
    return merged.withColumns(
        {"outcome": outcome, "valid_to": coalesce("valid_to", "ends")}
    ).select(*columns, "outcome")


def as_of_join(
    df: DataFrame, intervals: DataFrame, key: Sequence[str], date_column: str
) -> DataFrame:
    """Left-join each row to its key's interval as of ``date_column``. Intervals must not overlap.

    Each row is compared with every interval of its key, which suits the short histories of
    dimension tables.
    """
    key_aliases = {name: f"_interval_{name}" for name in key}
    key_conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    joined = df.join(
        intervals.withColumnsRenamed(key_aliases),
        [*key_conditions, interval_covers(date_column)],
        "left",
    )
    return joined.drop(*key_aliases.values())


def build_district_timeline(terms: DataFrame) -> DataFrame:
    """Split each district's terms into non-overlapping intervals.

    ``terms`` counts the terms that cover an interval. ``holder_id`` is the supervisor whose term
    started most recently, with ties broken by the lowest ID. Vacant intervals are omitted.
    """
    boundaries = terms.select(
        "district",
        explode(array_compact(array("valid_from", "valid_to"))).alias("valid_from"),
    )
    intervals = close_intervals(boundaries.distinct(), ["district"]).toDF(
        "district", "start", "end"
    )
    precedence = struct(-unix_date("valid_from"), "supervisor_id")
    timeline = (
        intervals.join(terms, "district")
        .filter(interval_covers("start"))
        .groupBy("district", "start", "end")
        .agg(
            count("*").alias("terms"),
            F.min(precedence)["supervisor_id"].alias("holder_id"),
        )
    )
    return materialize(
        timeline.withColumnsRenamed({"start": "valid_from", "end": "valid_to"})
    )


def build_officeholder_timeline(terms: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Build the district timeline from the terms whose supervisor exists in ``supervisors``."""
    return build_district_timeline(
        terms.join(supervisors, "supervisor_id", "left_semi")
    )


def with_officeholder(
    df: DataFrame, timeline: DataFrame, date_column: str
) -> DataFrame:
    """Add ``holder_id``, the district's officeholder as of ``date_column``, or null if none."""
    return as_of_join(df, timeline, ["district"], date_column).select(
        *df.columns, "holder_id"
    )
