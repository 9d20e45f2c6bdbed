"""Interleave sources according to target weights using Pfair scheduling.

Block ``j`` (zero-based) of a source with weight ``w`` is released at slot ``floor(j / w)`` and due
before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest
deadline, which keeps every source less than one block from its target after any number of slots
(Baruah et al., "Proportionate Progress", 1996). With integer weights the schedule repeats with a
period equal to their sum, so only one period is computed and each block derives its slot from it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from recordflow.execution import create_literal_df, materialize
from recordflow.llm.documents import unpack_row_struct
from recordflow.llm.pfair import SLOTS_PER_CHUNK, schedule_period, schedule_chunk
from recordflow.operators.grouping import look_up
from recordflow.operators.keys import with_nullable_fields
from recordflow.operators.numbering import number_rows, int_divide, row_hash

# Float weights are rounded to the closest fraction (e.g. 1/3) with at most this denominator.
_MAX_DENOMINATOR = 10**9
# Limits the size of the broadcast table, which has one row per source.
MAX_SOURCES = 100_000

_SOURCES_SCHEMA = {
    "source": "string",
    "index": "bigint",
    "share": "bigint",
    "start": "bigint",
    "total": "bigint",
}
_TURN_KEY_COLUMNS = ["index", "turn"]


class Mixture(NamedTuple):
    """Relative target weights by source, and the length of the mixture in blocks.

    The key ``None`` represents documents with a null source. If no length is given, the mixture
    ends at the first slot whose source is exhausted. Otherwise such slots are left empty. Weights
    so precise that the period would exceed the corpus are rounded to whole blocks of the corpus.
    """

    weights: Mapping[str | None, int | float | Fraction]
    blocks: int | None = None


def build_budgeted_mixture(
    docs: DataFrame,
    weights: Mapping[str | None, int | float | Fraction],
    budget: int,
    default_weight: int | float | Fraction = 0,
    block_size: int = 1,
    size: Column | None = None,
) -> Mixture:
    """Allocate ``budget`` (in units of ``size``) across sources by weight, without oversampling.

    Sources missing from ``weights`` each get ``default_weight``. A source smaller than its share is
    used in full, and the remainder is redistributed proportionally among the others, to within one
    block. The budget is therefore met unless all weighted sources are exhausted.
    """
    block_counts = _to_block_counts(_collect_source_sizes(docs, size), block_size)
    normalized = _normalize_weights(
        {name: weights.get(name, default_weight) for name in block_counts}
    )
    quotas = {}
    remaining_blocks = budget // block_size
    remaining_weight = sum(normalized.values())
    for name in sorted(
        normalized, key=lambda name: block_counts[name] / normalized[name]
    ):
        quotas[name] = min(
            block_counts[name], remaining_blocks * normalized[name] / remaining_weight
        )
        remaining_blocks = remaining_blocks - quotas[name]
        remaining_weight = remaining_weight - normalized[name]
    bounds = pairwise(map(math.floor, accumulate(quotas.values(), initial=0)))
    integer_quotas = {name: stop - start for name, (start, stop) in zip(quotas, bounds)}
    return Mixture(integer_quotas, sum(integer_quotas.values()))


def build_temperature_mixture(
    docs: DataFrame,
    exponent: float = 0.5,
    block_size: int = 1,
    size: Column | None = None,
) -> Mixture:
    """Build a temperature-scaled mixture that downsamples large sources and never oversamples.

    The reference size is the size-weighted mean of the source sizes, so tiny sources barely affect
    it. A source of ``r`` times the reference size gets a quota of ``r ** exponent`` times the
    reference size, capped at its own size. Its weight is that quota rounded to the nearest block.
    The mixture length is the sum of the quotas, so every source contributes exactly its quota.
    """
    sizes = _collect_source_sizes(docs, size)
    block_counts = _to_block_counts(sizes, block_size)
    reference_size = sum(block_counts[name] * sizes[name] for name in sizes) / max(
        sum(sizes.values()), 1
    )
    quotas = {
        name: min(count, round(reference_size * (count / reference_size) ** exponent))
        for name, count in block_counts.items()
    }
    return Mixture(quotas, sum(quotas.values()))


def earliest_deadline_first(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each positive share in one period of ``sum(shares)`` slots."""
    slots = [[] for _ in shares]
    for source, _, slot in schedule_chunk(shares, 0, sum(shares), {}):
        slots[source].append(slot)
    return slots


def schedule_sources(
    docs: DataFrame,
    mixture: Mixture,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Annotate every document with its position in the mixture.

    Each source is shuffled using ``seed`` and split into blocks of ``block_size``. Large sources
    are distributed across tasks. Sizes are measured in documents, or by ``size`` if given (e.g. a
    token count), clamped to a minimum of 1. A document belongs to the block in which it starts.

    Adds or replaces the columns ``target_weight``, ``block``, ``block_offset``, ``release``,
    ``deadline``, ``slot`` and ``selected``. The mixture consists of the selected rows ordered by
    ``slot`` and ``block_offset``. Deadline ties are broken by source name, nulls first. Sources
    without a positive weight get no block or slot and are not selected. Duplicate rows are counted
    separately. Null ids and null, empty or long texts are treated like any others. Empty input
    produces no rows.
    """
    scheduled = _place(docs, mixture, block_size, size, seed)
    return unpack_row_struct(
        scheduled, {name: col(name) for name in scheduled.columns if name != "row"}
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by :func:`schedule_sources`, unchanged and in mixture order."""
    scheduled = _place(docs, mixture, block_size, size, seed)
    return scheduled.filter("selected").orderBy("slot", "block_offset").select("row.*")


def _place(
    docs: DataFrame, mixture: Mixture, block_size: int, size: Column | None, seed: int
) -> DataFrame:
    if block_size < 1:
        raise ValueError(f"block_size must be positive, not {block_size}")
    spark = docs.sparkSession
    source_sizes = _collect_source_sizes(docs, size)
    max_blocks = max(
        sum(_to_block_counts(source_sizes, block_size).values()), mixture.blocks or 0
    )
    shares = _to_integer_shares(mixture.weights, max(max_blocks, SLOTS_PER_CHUNK))
    period_schedule = schedule_period(spark, list(shares.values()))
    period = sum(shares.values()) or 1

    sizes = [source_sizes.get(name, 0) for name in shares]
    rows = zip(
        shares, range(len(shares)), shares.values(), accumulate(sizes, initial=0), sizes
    )
    sources = create_literal_df(
        spark, [dict(zip(_SOURCES_SCHEMA, row)) for row in rows], _SOURCES_SCHEMA
    )
    block, share = col("block"), col("share")

    def with_slots(blocks: DataFrame, row_id: str) -> DataFrame:
        with_phase = look_up(
            blocks.withColumn("turn", block % share),
            period_schedule,
            _TURN_KEY_COLUMNS,
            row_id,
        )
        return with_phase.withColumn(
            "slot", int_divide(block, share) * period + col("phase")
        )

    num_slots = mixture.blocks
    if num_slots is None:
        first_missing_blocks = sources.withColumn(
            "block", int_divide(col("total") + block_size - 1, block_size)
        )
        num_slots = (
            with_slots(first_missing_blocks, "index").agg(F.min("slot")).first()[0] or 0
        )

    # Look up slots using only the narrow keys, so the full documents are shuffled just once.
    packed = docs.select(struct("*").alias("row"), _size(size).alias("size"))
    shuffle_key = xxhash64(lit(seed), "row.doc_id")
    tiebreaker = row_hash(col("row"))
    key = struct(
        col("row.source").alias("name"),
        shuffle_key.alias("draw"),
        tiebreaker.alias("tie"),
        "size",
    )
    keyed = with_nullable_fields(packed.select(key.alias("key"), "row"), "key")
    weighted_keys = materialize(keyed.select("key")).join(
        broadcast(sources), col("key.name").eqNullSafe(col("source")), "left"
    )
    order_by = [coalesce("index", lit(len(shares))), col("key.draw")]
    numbered, _ = number_rows(weighted_keys, order_by, col("key.size"))

    source_offset = col("number") - col("row.start")
    blocks = numbered.select(
        "row.*",
        int_divide(source_offset, block_size).alias("block"),
        (source_offset % block_size).alias("block_offset"),
    )
    sorted_positions = sort_array(
        collect_list(struct("block", "block_offset", "share", "slot"))
    )
    positions = (
        with_slots(blocks, "key").groupBy("key").agg(sorted_positions.alias("places"))
    )
    decimal_block = block.cast("decimal(19)")
    return (
        keyed.withColumn(
            "repeat", row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .join(positions, "key")
        .select("row", element_at("places", col("repeat")).alias("place"))
        .select("row", "place.*")
        .select(
            "row",
            (zeroifnull(share) / period).alias("target_weight"),
            "block",
            "block_offset",
            int_divide(decimal_block * period, share).alias("release"),
            int_divide((decimal_block + 1) * period + share - 1, share).alias(
                "deadline"
            ),
            "slot",
            coalesce(col("slot") < num_slots, lit(False)).alias("selected"),
        )
    )


def _size(size: Column | None) -> Column:
    return lit(1) if size is None else greatest(size.cast("bigint"), lit(1))


def _collect_source_sizes(
    docs: DataFrame, size: Column | None
) -> dict[str | None, int]:
    sizes = (
        docs.groupBy("source").agg(F.sum(_size(size))).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources. Group them before mixing."
        )
    return dict(sizes)


def _to_block_counts(
    sizes: Mapping[str | None, int], block_size: int
) -> dict[str | None, int]:
    return {name: -(-total // block_size) for name, total in sizes.items()}


def _normalize_weights(
    weights: Mapping[str | None, int | float | Fraction],
) -> dict[str | None, Fraction]:
    """Return the positive weights as fractions of the largest, sorted by source name."""

    def to_fraction(weight: int | float | Fraction) -> Fraction:
        return Fraction(weight).limit_denominator(_MAX_DENOMINATOR) or Fraction(weight)

    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    names = sorted(
        filter(weights.get, weights), key=lambda name: (name is not None, name)
    )
    max_weight = to_fraction(max(weights.values(), default=0))
    return {name: to_fraction(weights[name]) / max_weight for name in names}


def _to_integer_shares(
    weights: Mapping[str | None, int | float | Fraction], max_period: int
) -> dict[str | None, int]:
    """Convert weights to the smallest integers with the same ratios.

    If their sum would exceed ``max_period``, scale and round them to sum to roughly that instead.
    """
    normalized = _normalize_weights(weights)
    scale, total = math.lcm(
        *(weight.denominator for weight in normalized.values())
    ), sum(normalized.values())
    if scale * total > max_period:
        scale = max_period / total
    return {name: max(round(weight * scale), 1) for name, weight in normalized.items()}
