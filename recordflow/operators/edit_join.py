"""Edit-distance similarity join, implemented as equi-joins on string segments.

If a string is split into ``max_dist + 1`` segments, at least one appears unchanged, at a nearby
offset, in any string within ``max_dist`` edits (Li et al., "Pass-Join", 2011). Ids often share a
segment, such as a prefix, which would make every pair a candidate. To handle this skew, a hot
segment is removed from its strings, which does not increase their edit distance, and the
remainders are split again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    struct,
    xxhash64,
)

from recordflow.execution import materialize, materialize_and_count
from recordflow.operators.grouping import tiled_join, look_up

# A segment is hot if it produces more than this many candidate pairs per string, on average.
HOT_SEGMENT_THRESHOLD = 32
# Segments still hot after this many rounds go to the tiled join. Neither limit affects the result.
_MAX_SPLIT_ROUNDS = 4


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame | None,
    column: str,
    max_dist: int,
    blocking_keys: Sequence[str] = (),
    crowd: int = HOT_SEGMENT_THRESHOLD,
) -> DataFrame:
    """Return distinct pairs of ``column`` values with Levenshtein ``distance`` up to ``max_dist``.

    Edits are counted in Unicode characters, and only rows with equal ``blocking_keys`` are paired.
    The right value is named ``other_<column>``. If ``right`` is None, ``left`` is self-joined and
    each pair of different values is returned once. Nulls never match. ``crowd`` is the hot-segment
    threshold.
    """
    value = col(f"item.{column}")
    other_value = col(f"other_item.{column}")
    pairs = generate_candidate_pairs(
        left, right, column, max_dist, blocking_keys, crowd
    )
    for name in blocking_keys:
        pairs = pairs.filter(col(f"item.{name}") == col(f"other_item.{name}"))
    if right is None:
        pairs = pairs.filter(
            (length(value) < length(other_value)) | (value < other_value)
        )
    distance = levenshtein(value, other_value, max_dist).alias("distance")
    scored = pairs.select("item.*", other_value.alias(f"other_{column}"), distance)
    return scored.filter("distance >= 0").distinct()


def generate_candidate_pairs(
    left: DataFrame,
    right: DataFrame | None,
    column: str,
    max_dist: int,
    blocking_keys: Sequence[str] = (),
    crowd: int = HOT_SEGMENT_THRESHOLD,
) -> DataFrame:
    """Return ``(item, other_item)`` struct pairs for :func:`find_similar_pairs` to verify."""
    if max_dist < 1:
        raise ValueError(f"max_dist must be positive, not {max_dist}")
    # In a self-join, only the longer string of a pair needs to probe for the shorter one.
    length_diffs = range(0 if right is None else -max_dist, max_dist + 1)
    index_side = _expand_by_target_length(left, column, blocking_keys, range(1))
    probe_side = _expand_by_target_length(
        left if right is None else right, column, blocking_keys, length_diffs
    )
    join_inputs = []
    for split_round in range(1, _MAX_SPLIT_ROUNDS + 1):
        sides = _cut(index_side, max_dist, shifted=False), _cut(
            probe_side, max_dist, shifted=True
        )
        can_split = (col("size") > max_dist) & lit(split_round < _MAX_SPLIT_ROUNDS)
        is_hot = expr(f"filed * probing > {crowd} * (filed + probing)") & can_split
        shared_segments, hot_count = materialize_and_count(
            _count_shared_segments(*sides).select("segment", is_hot.alias("crowded")),
            col("crowded"),
        )
        sides = [
            materialize(look_up(side, shared_segments, ["segment"], "item", "inner"))
            for side in sides
        ]
        join_inputs.append(
            [side.filter("NOT crowded").select("segment", "item") for side in sides]
        )
        if not hot_count:
            break
        index_side, probe_side = (side.filter("crowded") for side in sides)
    index_side, probe_side = (
        reduce(DataFrame.union, side) for side in zip(*join_inputs)
    )
    probe_side = probe_side.withColumnRenamed("item", "other_item")
    return tiled_join(index_side, probe_side, ["segment"], "item", "other_item").drop(
        "segment"
    )


def _expand_by_target_length(
    df: DataFrame, column: str, blocking_keys: Sequence[str], length_diffs: range
) -> DataFrame:
    """Emit each distinct item once per length (``size``) of the indexed strings it could match."""
    items = df.select(*blocking_keys, column).dropna().distinct()
    return (
        items.select(struct("*").alias("item"), col(column).alias("rest"))
        .withColumn(
            "size", explode(array(*(length("rest") - diff for diff in length_diffs)))
        )
        .filter("size >= 0")
        .withColumn(
            "segment", xxhash64("size", *(f"item.{name}" for name in blocking_keys))
        )
    )


def _cut(strings: DataFrame, max_dist: int, shifted: bool) -> DataFrame:
    """Emit one row per segment, hashing it into ``segment`` and removing it from ``rest``.

    A match always has an unchanged segment with at most one edit per segment on either side of it.
    This bounds the segment's shift relative to both the start and the end of the probe string.
    """
    num_segments = max_dist + 1
    length_diff = "length(rest) - size"
    min_shift = f"greatest(-part, {length_diff} - ({max_dist} - part))"
    max_shift = f"least(part, {length_diff} + ({max_dist} - part))"
    shifts = f"sequence({min_shift}, {max_shift})" if shifted else "array(0)"
    return (
        strings.selectExpr("*", f"explode(sequence(0, {max_dist})) AS part")
        .selectExpr("*", f"explode({shifts}) AS shift")
        .selectExpr(
            "*",
            f"int(part * size div {num_segments}) + shift AS start",
            f"int((part + 1) * size div {num_segments} - part * size div {num_segments}) AS width",
        )
        .filter("start >= 0 AND start + width <= length(rest)")
        .selectExpr(
            "item",
            "xxhash64(segment, part, substr(rest, start + 1, width)) AS segment",
            "overlay(rest, '', start + 1, width) AS rest",
            "size - width AS size",
        )
    )


def _count_shared_segments(index_side: DataFrame, probe_side: DataFrame) -> DataFrame:
    """Return the segments present on both sides, with their row count on each side."""
    combined = index_side.withColumn("is_filed", lit(True)).union(
        probe_side.select("*", lit(False))
    )
    counts = combined.groupBy("segment").agg(
        expr("double(count_if(is_filed)) AS filed"),
        expr("double(count_if(NOT is_filed)) AS probing"),
        F.min("size").alias("size"),
    )
    return counts.filter("filed > 0 AND probing > 0")
