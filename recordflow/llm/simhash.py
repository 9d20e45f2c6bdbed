"""Near-duplicate detection using 64-bit SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs in at most one bit. Masking that bit as a wildcard makes the segments equal.
Each fingerprint is therefore indexed under its 64 single-wildcard variants, the index is
self-joined on the variant, and candidates are verified by their exact distance. There are no false
negatives.

A variant has only about twenty bits, so in a large corpus unrelated fingerprints collide and create
hot keys. Fingerprints under a hot key are joined again on ``d + 1`` interleaved bands of bits, at
least one of which must match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from recordflow.execution import materialize, register_pickle_by_value
from recordflow.llm.documents import select_one_row_per_key, null_to_empty
from recordflow.operators.graph import connected_components, label_components
from recordflow.operators.grouping import look_up

register_pickle_by_value(__name__)

HASH_SEED = 42
# A variant with more fingerprints than this is treated as a hot key.
HOT_KEY_THRESHOLD = 16
# A hot variant's fingerprints are hash-partitioned into cells of roughly this size.
CELL_SIZE = 1 << 14

_FINGERPRINT_BITS = 64
_SHINGLES_PER_CHUNK = 1 << 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def simhash_fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed bigint.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    ``shingle_words`` words (or all words, if there are fewer) is joined with spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes, so ties give 0. Null text and
    text without words hash to 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(null_to_empty(text).cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _segment_bounds(max_distance: int) -> list[int]:
    num_segments = max_distance // 2 + 1
    return [_FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)]


def _extract_segment(fingerprints: Column, low: int, high: int) -> Column:
    # Six key bits hold the wildcard position. Truncating a segment to fit only adds candidates.
    width = min(high - low, _FINGERPRINT_BITS - 7)
    return shiftrightunsigned(fingerprints, low).bitwiseAND((1 << width) - 1)


def _variant_key(segment: Column, wildcard: Column, position: Column | int) -> Column:
    return shiftleft(segment.bitwiseAND(bitwise_not(wildcard)), 6).bitwiseOR(position)


def wildcard_variants(fingerprints: Column, max_distance: int) -> Column:
    """Return an array with one join key per bit, encoding its position and its masked segment."""
    keys = []
    for low, high in pairwise(_segment_bounds(max_distance)):
        segment = _extract_segment(fingerprints, low, high)
        for position in range(low, high):
            keys.append(
                _variant_key(
                    segment, expr(f"shiftleft(1L, {position - low})"), position
                )
            )
    return array(*keys)


def find_hot_variants(
    fingerprints: DataFrame, max_distance: int, hot_key_threshold: int
) -> DataFrame:
    """Return each ``variant`` with more than ``hot_key_threshold`` fingerprints and its ``count``.

    A variant matches two segment values, one of which accounts for at least half of its
    fingerprints. It is therefore enough to count segments, which are far fewer than variants.
    """
    segments = [
        struct(
            lit(low).alias("low"),
            lit(high).alias("high"),
            _extract_segment(fingerprints[0], low, high).alias("value"),
        )
        for low, high in pairwise(_segment_bounds(max_distance))
    ]
    counts_df = materialize(
        fingerprints.select(inline(array(*segments)))
        .groupBy("low", "high", "value")
        .count()
    )
    flipped_counts_df = counts_df.selectExpr("low", "value AS twin", "count AS twins")
    return (
        counts_df.filter(2 * col("count") > hot_key_threshold)
        .selectExpr("*", "explode(sequence(low, high - 1)) AS position")
        .selectExpr(
            "*", "shiftleft(1L, position - low) AS wildcard", "value ^ wildcard AS twin"
        )
        .join(flipped_counts_df.hint("merge"), ["low", "twin"], "left")
        .select(
            _variant_key(col("value"), col("wildcard"), col("position")).alias(
                "variant"
            ),
            (col("count") + zeroifnull("twins")).alias("count"),
        )
        .filter(col("count") > hot_key_threshold)
        .distinct()
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 4,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct near-duplicate fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    ``hot_key_threshold`` and ``cell_size`` only affect the join strategy, never the components.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    index_df = fingerprints.toDF("fingerprint").withColumn(
        "variant", explode(wildcard_variants(col("fingerprint"), max_distance))
    )
    hot_variants_df = materialize(
        find_hot_variants(fingerprints, max_distance, hot_key_threshold).select(
            "variant", ceil(col("count") / cell_size).alias("cells")
        )
    )
    cold_df, hot_df = (
        look_up(index_df, hot_variants_df, ["variant"], "fingerprint", how)
        for how in ("left_anti", "inner")
    )
    return _join_fingerprints(cold_df, max_distance).union(
        _join_cells(hot_df, max_distance)
    )


def _required_diff_mask(max_distance: int) -> Column:
    """Return the bit a pair must differ in for its ``variant`` to emit it: the wildcard bit, or 0.

    Equal segments share all their variants, so only the first one emits such a pair.
    """
    wildcard = (col("variant") % _FINGERPRINT_BITS).cast("int")
    bit = call_function("shiftleft", lit(1).cast("bigint"), wildcard)
    return when(wildcard.isin(_segment_bounds(max_distance)), 0).otherwise(bit)


def _join_fingerprints(index_df: DataFrame, max_distance: int) -> DataFrame:
    diff_bits = col("a").bitwiseXOR(col("b"))
    required_mask = _required_diff_mask(max_distance)
    should_emit = diff_bits.bitwiseAND(required_mask) == required_mask
    left_df, right_df = (
        index_df.withColumnRenamed("fingerprint", name) for name in "ab"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    return (
        left_df.join(right_df.hint("merge"), "variant")
        .filter(
            (col("a") < col("b")) & (bit_count(diff_bits) <= max_distance) & should_emit
        )
        .select("a", "b")
    )


def _join_cells(index_df: DataFrame, max_distance: int) -> DataFrame:
    """Self-join hot variants by cell to avoid emitting every pair of fingerprints.

    Each pair of a variant's cells can be processed by a different task.
    """
    cells_df = materialize(
        index_df.withColumn("number", pmod(xxhash64("fingerprint"), "cells"))
        .repartition("variant", "number")
        .groupBy("variant", "cells", "number")
        .agg(collect_list("fingerprint").alias("members"))
    )
    left_df = cells_df.selectExpr(
        "variant",
        "number AS a",
        "explode(sequence(number, cells - 1)) AS b",
        "members AS left",
    )
    right_df = cells_df.selectExpr(
        "variant",
        "explode(sequence(0L, number)) AS a",
        "number AS b",
        "members AS right",
    )
    return (
        left_df.join(right_df, ["variant", "a", "b"])
        .select("left", "right", _required_diff_mask(max_distance).alias("must_differ"))
        .mapInArrow(
            lambda batches: _verify_cell_pairs(batches, max_distance),
            "a bigint, b bigint",
        )
    )


def _verify_cell_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each fingerprint to the smallest in its component, within each batch."""
    for batch in batches:
        left, right = (batch[side].flatten().to_numpy() for side in ("left", "right"))
        values, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
        roots = np.arange(len(values))
        for left_idx, right_idx in _find_close_pairs(batch, max_distance):
            a = roots[nodes[left_idx]]
            b = roots[nodes[len(left) + right_idx]]
            if (a != b).any():
                roots = label_components(len(values), a, b)[roots]
        is_non_root = values[roots] != values
        yield pa.record_batch(
            {"a": values[is_non_root], "b": values[roots][is_non_root]}
        )


def _find_close_pairs(
    cell_pairs: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield near-duplicate pairs between each row's cells as indices into the flattened columns."""
    (left, left_rows), (right, right_rows) = (
        (
            cells.flatten().to_numpy().view(np.uint64),
            pc.list_parent_indices(cells).to_numpy(),
        )
        for cells in (cell_pairs["left"], cell_pairs["right"])
    )
    must_differ = cell_pairs["must_differ"].to_numpy().view(np.uint64)
    # Salt the join keys by row to separate cell pairs. A collision only adds a candidate.
    salt = np.arange(len(cell_pairs), dtype=np.uint64) * _ODD_MULTIPLIER
    flipped = right ^ must_differ[right_rows]
    for band in range(max_distance + 1):
        band_mask = np.uint64(
            sum(1 << bit for bit in range(band, _FINGERPRINT_BITS, max_distance + 1))
        )
        key_mask = must_differ | band_mask
        for left_idx, right_idx in _iter_key_matches(
            (left & key_mask[left_rows]) ^ salt[left_rows],
            (flipped & key_mask[right_rows]) ^ salt[right_rows],
        ):
            matches = np.flatnonzero(
                np.bitwise_count(left[left_idx] ^ right[right_idx]) <= max_distance
            )
            yield left_idx[matches], right_idx[matches]


def _iter_key_matches(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs with equal keys, one match per left key at a time to keep memory linear."""
    left_idx = np.argsort(left)
    right_idx = np.argsort(right)
    left, right = left[left_idx], right[right_idx]
    starts = np.searchsorted(right, left)
    match_counts = np.searchsorted(right, left, "right") - starts
    order = np.argsort(match_counts, kind="stable")
    left_idx = left_idx[order]
    starts = starts[order]
    match_counts = match_counts[order]
    for offset, num_exhausted in enumerate(
        np.searchsorted(match_counts, np.arange(match_counts[-1]), "right")
    ):
        yield left_idx[num_exhausted:], right_idx[starts[num_exhausted:] + offset]


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each document.

    ``component_id`` is the smallest id reachable through fingerprints at most ``max_distance`` bits
    apart, and is null only if every id in the component is null. Texts without words have
    fingerprint 0 and are matched like any other. Each row is fingerprinted from its own full text,
    regardless of length, even if its id or the whole row is duplicated. Other columns are ignored
    regardless of their names. Empty input returns no rows.
    """
    fingerprints_df, components_df = _find_components(docs, shingle_words, max_distance)
    labelled_df = look_up(
        components_df.drop("first"),
        _first_row_per_component(components_df),
        ["root"],
        "fingerprint",
    )
    labels_df = labelled_df.select(
        "fingerprint", col("first.doc_id").alias("component_id")
    )
    doc_fingerprints_df = fingerprints_df.select("identity.doc_id", "fingerprint")
    return look_up(doc_fingerprints_df, labels_df, ["fingerprint"], "doc_id").select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), _FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`mark_near_duplicates` component."""
    _, components_df = _find_components(docs, shingle_words, max_distance)
    return select_one_row_per_key(
        docs, _row_key(), _first_row_per_component(components_df).select("first")
    )


def _row_key() -> Column:
    """Build a key that identifies a row and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(null_to_empty()).alias("text_hash"),
    )


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each distinct fingerprint's ``first`` row and ``root``."""
    fingerprints_df = materialize(
        docs.select(
            _row_key().alias("identity"),
            simhash_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    edges_df = materialize(
        find_near_duplicate_edges(
            distinct_df.select("fingerprint"), max_distance
        ).distinct()
    )
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    components_df = distinct_df.join(roots_df, "fingerprint", "left")
    return fingerprints_df, components_df.withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _first_row_per_component(components_df: DataFrame) -> DataFrame:
    return components_df.groupBy("root").agg(F.min("first").alias("first"))
