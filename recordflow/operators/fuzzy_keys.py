"""Fuzzy-match request ids by edit distance, using equi-joins instead of comparing all pairs."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    length,
    lit,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from recordflow.execution import materialize
from recordflow.functions.text import is_not_blank
from recordflow.operators.edit_join import find_similar_pairs
from recordflow.operators.grouping import tiled_join, look_up, find_duplicate_key_rows

# Format of a valid request id; each # is a digit.
REQUEST_ID_TEMPLATE = "SR-#########"

# Consecutive valid ids are also one edit apart, so only compare ids with the same address and date.
_BLOCKING_KEY = ["address", "opened_date"]
_BLOCK_CASE_KEY = [*_BLOCKING_KEY, "case_id"]


def find_edit_pairs(requests: DataFrame, max_dist: int = 1) -> DataFrame:
    """Return row pairs in the same block whose ``case_id`` differs by 1 to ``max_dist`` edits.

    A block is the rows that share an address and date. The lower ``emb_id`` comes first, and
    ``distance`` is the edit distance.
    """
    candidates = _drop_singleton_blocks(requests)
    if max_dist == 1:
        id_pairs = _find_one_edit_neighbours(candidates).filter(
            "first_id < other_first_id"
        )
        id_pairs = id_pairs.selectExpr(
            *_BLOCK_CASE_KEY, "other_case_id", "1 AS distance"
        ).distinct()
    else:
        id_pairs = find_similar_pairs(
            candidates, None, "case_id", max_dist, _BLOCKING_KEY
        )
    left = materialize(
        look_up(candidates, materialize(id_pairs), _BLOCK_CASE_KEY, "emb_id", "inner")
    )
    right = candidates.withColumnsRenamed(
        {"case_id": "other_case_id", "emb_id": "other_id"}
    )
    pair_structs = (
        "struct(emb_id, case_id), struct(other_id AS emb_id, other_case_id AS case_id)"
    )
    return (
        tiled_join(left, right, [*_BLOCKING_KEY, "other_case_id"], "emb_id", "other_id")
        .selectExpr(
            f"least({pair_structs}) AS a", f"greatest({pair_structs}) AS b", "distance"
        )
        .selectExpr(
            "a.emb_id AS emb_id_a",
            "b.emb_id AS emb_id_b",
            "a.case_id AS case_id_a",
            "b.case_id AS case_id_b",
            "distance",
        )
    )


def find_one_edit_pairs(requests: DataFrame) -> DataFrame:
    """Return the pairs from :func:`find_edit_pairs` with an edit distance of exactly one."""
    return find_edit_pairs(requests).drop("distance")


def find_min_partners(requests: DataFrame) -> DataFrame:
    """Return ``(emb_id, partner_id)`` with the lowest-id match of each row in a one-edit pair."""
    candidates = _drop_singleton_blocks(requests)
    return _join_min_partners(candidates, _find_one_edit_neighbours(candidates))


def build_pair_links(requests: DataFrame) -> DataFrame:
    """Return sparse ``(emb_id, partner_id)`` edges with the same connected components as all pairs."""
    candidates = _drop_singleton_blocks(requests)
    neighbours = _find_one_edit_neighbours(candidates)
    # Ids with the same entry and gap form a clique, so an edge to the lowest of them is enough.
    star_edges = neighbours.groupBy(*_BLOCK_CASE_KEY, "first_id", "entry", "other_gap")
    star_edges = star_edges.agg(F.min("other_first_id").alias("other_first_id"))
    star_edges = materialize(star_edges.drop("entry", "other_gap"))
    return _join_min_partners(candidates, star_edges).union(
        star_edges.select("first_id", "other_first_id")
    )


def find_repair_candidates(
    requests: DataFrame, template: str = REQUEST_ID_TEMPLATE
) -> DataFrame:
    """For each ``case_id`` that violates the template, find the known valid ids one edit away.

    A malformed id has few valid single-edit variants, so they are generated and looked up by join.
    """
    valid_pattern = _template_to_regex(template)
    ids = (
        requests.filter("case_id IS NOT NULL")
        .groupBy("case_id")
        .agg(count("*").alias("row_count"))
    )
    malformed_ids = ids.filter(~col("case_id").rlike(valid_pattern)).withColumnRenamed(
        "case_id", "garbled_id"
    )
    valid_ids = ids.filter(col("case_id").rlike(valid_pattern)).selectExpr(
        "case_id AS spelling", "case_id"
    )

    # The length difference determines the edit: deletion (+1), substitution (0) or insertion (-1).
    malformed_id = col("garbled_id")
    length_diff = length(malformed_id) - len(template)
    alphabet = sorted(set(template.replace("#", string.digits)))
    replacements = when(length_diff == 1, lit([""])).when(
        length_diff.isin(0, -1), lit(alphabet)
    )

    def generate_edits_at(position: Column) -> Column:
        def apply_edit(replacement: Column) -> Column:
            suffix = substr(
                malformed_id, position + 1 + length(replacement) + length_diff
            )
            return concat(F.left(malformed_id, position), replacement, suffix)

        return transform(replacements, apply_edit)

    variants = flatten(
        transform(lit(list(range(len(template) + 1))), generate_edits_at)
    )
    valid_variants = array_distinct(
        F.filter(variants, lambda variant: variant.rlike(valid_pattern))
    )
    # Append the malformed id, which never matches, so explode keeps ids with no valid variants.
    lookup_keys = array_append(coalesce(valid_variants, array()), malformed_id)
    return (
        malformed_ids.withColumn("spelling", explode(lookup_keys))
        .join(valid_ids, "spelling", "left")
        .groupBy("garbled_id", "row_count")
        .agg(
            count("case_id").alias("candidates"),
            when(count("case_id") == 1, F.min("case_id")).alias("repaired_id"),
        )
    )


def find_nearest_valid_ids(
    requests: DataFrame, max_dist: int = 2, template: str = REQUEST_ID_TEMPLATE
) -> DataFrame:
    """For each malformed id, find the nearest valid ids in the table within ``max_dist`` edits.

    Returns the ``garbled_id``, the minimum ``distance``, the number of ``candidates`` at that
    distance, and the ``repaired_id`` if there is only one. Two edits also cover a transposition.
    """
    ids = materialize(requests.select("case_id").dropna().distinct())
    is_valid = col("case_id").rlike(_template_to_regex(template))
    closest = (
        find_similar_pairs(
            ids.filter(is_valid), ids.filter(~is_valid), "case_id", max_dist
        )
        .groupBy(col("other_case_id").alias("garbled_id"), "distance")
        .agg(count("*").alias("candidates"), F.min("case_id").alias("first"))
        .groupBy("garbled_id")
        .agg(F.min(struct("distance", "candidates", "first")).alias("closest"))
    )
    malformed_ids = ids.filter(~is_valid).toDF("garbled_id")
    return malformed_ids.join(closest, "garbled_id", "left").selectExpr(
        "garbled_id",
        "closest.distance",
        "zeroifnull(closest.candidates) AS candidates",
        "if(closest.candidates = 1, closest.first, NULL) AS repaired_id",
    )


def _template_to_regex(template: str) -> str:
    return (
        "^"
        + "".join(r"\d" if char == "#" else re.escape(char) for char in template)
        + r"\z"
    )


def _drop_singleton_blocks(requests: DataFrame) -> DataFrame:
    """Keep rows that have an id and share an address and date with another. Most rows do not."""
    non_blank = requests.filter(
        is_not_blank("address") & is_not_blank("case_id")
    ).select("emb_id", *_BLOCK_CASE_KEY)
    return materialize(
        find_duplicate_key_rows(non_blank, _BLOCKING_KEY, "emb_id").select(
            "emb_id", *_BLOCK_CASE_KEY
        )
    )


def _find_one_edit_neighbours(candidates: DataFrame) -> DataFrame:
    """Pair the distinct ids in a block that are one edit apart, with each id's lowest ``emb_id``.

    Uses a symmetric-delete index: each id is indexed under itself (``gap`` 0) and under each
    single-character deletion (``gap`` is the deleted position). Two ids are one edit apart if they
    share an entry and their gaps are equal or either is 0. An entry therefore holds at most one id
    per gap and character of the alphabet.
    """
    ids = candidates.groupBy(*_BLOCK_CASE_KEY).agg(F.min("emb_id").alias("first_id"))
    with_gaps = ids.withColumn("gap", explode(sequence(lit(0), length("case_id"))))
    deletion_variant = expr("if(gap = 0, case_id, overlay(case_id, '', gap, 1))")
    entries = with_gaps.withColumn("entry", xxhash64(deletion_variant))
    other_entries = entries.withColumnsRenamed(
        {name: f"other_{name}" for name in ("case_id", "first_id", "gap")}
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could pick a broadcast.
    return entries.join(other_entries.hint("merge"), [*_BLOCKING_KEY, "entry"]).filter(
        "first_id != other_first_id AND (gap = other_gap OR gap = 0 OR other_gap = 0) "
        "AND levenshtein(case_id, other_case_id, 1) = 1"
    )


def _join_min_partners(candidates: DataFrame, neighbours: DataFrame) -> DataFrame:
    min_partners = neighbours.groupBy(*_BLOCK_CASE_KEY).agg(
        F.min("other_first_id").alias("partner_id")
    )
    return (
        look_up(candidates, min_partners, _BLOCK_CASE_KEY, "emb_id")
        .select("emb_id", "partner_id")
        .dropna()
    )
