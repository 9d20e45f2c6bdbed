"""Reassemble records from the fragments of a large file whose separator may appear inside quotes.

A task that starts in the middle of such a file cannot tell whether it is inside quotes. Each split
is therefore scanned under both assumptions, and a second pass over one summary row per split
resolves the actual state (Ge et al., "Speculative Distributed CSV Data Parsing for Big Data
Analytics", 2019, call this the conservative two-pass approach).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    last,
    max_by,
    octet_length,
    sort_array,
    struct,
)

from recordflow.execution import materialize
from recordflow.operators.grouping import look_up
from recordflow.sources.files import MAX_WHOLE_FILE_BYTES

# A larger record (e.g. from two unescaped quotes far apart) fails its file. Files small enough to
# be read whole cannot exceed this limit.
MAX_RECORD_BYTES = 2 * MAX_WHOLE_FILE_BYTES
OVERSIZED_RECORD_ERROR = "record too large for one row"


def with_quote_state(
    fragments: DataFrame, from_outside: Column, from_inside: Column
) -> DataFrame:
    """Add ``starts_quoted`` and ``ends_quoted`` to ``(name, split, seq, piece)`` rows.

    ``from_outside`` and ``from_inside`` indicate whether a fragment ends inside quotes when it
    starts outside or inside them, respectively.
    """
    steps = fragments.repartition("name", "split").withColumns(
        {"from_outside": from_outside, "from_inside": from_inside}
    )
    steps = _with_start_states(
        steps, Window.partitionBy("name", "split").orderBy("seq")
    )
    splits = steps.groupBy("name", "split").agg(
        max_by(_end_state("if_outside"), "seq").alias("from_outside"),
        max_by(_end_state("if_inside"), "seq").alias("from_inside"),
    )
    splits = _with_start_states(splits, Window.partitionBy("name").orderBy("split"))
    return (
        steps.join(
            splits.selectExpr("name", "split", "if_outside AS inside"),
            ["name", "split"],
        )
        .withColumn("starts_quoted", expr("if(inside, if_inside, if_outside)"))
        .select(
            *fragments.columns,
            "starts_quoted",
            _end_state("starts_quoted").alias("ends_quoted"),
        )
    )


def concat_fragments(
    fragments: DataFrame, separator: str, **aggregates: Column
) -> DataFrame:
    """Concatenate the fragments of each ``(name, position)`` into one ``record``.

    The input is scanned twice. A record larger than ``MAX_RECORD_BYTES`` is never assembled; it
    and its aggregates are null.
    """
    key = ["name", "position"]
    record_size = F.sum(octet_length("piece") + len(separator)) - len(separator)
    oversized_keys = materialize(
        fragments.groupBy(*key)
        .agg(record_size.alias("size"))
        .filter(col("size") > MAX_RECORD_BYTES)
    ).select(*key)
    sorted_fragments = sort_array(collect_list(struct("split", "seq", "piece")))
    records = (
        look_up(fragments, oversized_keys, key, "split", "left_anti")
        .groupBy(*key)
        .agg(
            array_join(sorted_fragments["piece"], separator).alias("record"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return records.unionByName(oversized_keys, allowMissingColumns=True)


def _with_start_states(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Add each step's starting quote state, for a window that starts outside or inside quotes.

    Each step is a transition that toggles the state, preserves it, or sets it unconditionally. The
    current state is therefore the last one set, toggled once for every toggle since.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = count_if(expr("from_outside AND NOT from_inside")).over(
        preceding_rows
    )
    forced_state = expr(
        "if(from_outside = from_inside, int(from_outside) + flips, NULL)"
    )
    return (
        steps.withColumn("flips", toggle_count)
        .withColumn(
            "last_set", last(forced_state, ignorenulls=True).over(preceding_rows)
        )
        .selectExpr(
            "*",
            "(coalesce(last_set, 0) + flips) % 2 = 1 AS if_outside",
            "(coalesce(last_set, 1) + flips) % 2 = 1 AS if_inside",
        )
    )


def _end_state(start_state: str) -> Column:
    return expr(f"if({start_state}, from_inside, from_outside)")
