"""Build a binary Merkle tree over a document snapshot, with inclusion and absence proofs.

A leaf hash is ``SHA-256(0x00 || document SHA-256 || path)`` and a parent hash is
``SHA-256(0x01 || left || right)``. An unpaired last node is promoted unchanged. The tree is built
in tiers of eight levels: each row holds a block of 256 nodes and the subtree above them, so a
trillion documents need five tiers, and tasks only ever work on one block at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    encode,
    expr,
    get,
    getbit,
    isnull,
    lit,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from recordflow.execution import materialize
from recordflow.operators.grouping import look_up
from recordflow.operators.numbering import number_rows

_LEVELS_PER_TIER = 8


def seal(manifest: DataFrame, tier_levels: int = _LEVELS_PER_TIER) -> DataFrame:
    """Add ``leaf_no``, ``leaf_count``, ``root`` and ``proof`` to each ``(doc_path, sha256)`` row.

    Leaves are numbered from 0 in path order. A proof lists the sibling hashes of the leaf and its
    ancestors, bottom-up. Hashes are lower-case hex, independent of partitioning and ``tier_levels``.
    """
    numbered_df, num_leaves = number_rows(
        manifest.select("doc_path", "sha256"), [col("doc_path")]
    )
    leaves = materialize(numbered_df.selectExpr("row.*", "number AS place"))
    nodes = leaves.withColumn("node", _hash_leaf())
    tiers = []
    for _ in range(0, max((num_leaves - 1).bit_length(), 1), tier_levels):
        tiers.append(materialize(_build_tier(nodes, tier_levels)))
        nodes = tiers[-1].selectExpr(
            "block AS place", f"levels[{tier_levels}][0] AS node"
        )
    proofs = nodes.selectExpr(
        "place", "node AS root", "CAST(array() AS array<string>) AS proof"
    )
    for tier in reversed(tiers):
        proofs = _propagate_proofs(tier, proofs, tier_levels)
    leaf_count = lit(num_leaves).cast("bigint").alias("leaf_count")
    return leaves.join(proofs.hint("merge"), "place").select(
        "doc_path", "sha256", col("place").alias("leaf_no"), leaf_count, "root", "proof"
    )


def verify_inclusion_proof(struct_col: str | None = None) -> Column:
    """Check that ``sha256``, ``doc_path``, ``leaf_no`` and ``proof`` reproduce ``root``.

    The row also needs the snapshot's ``leaf_count``, but no other document. The result is never
    null. If ``struct_col`` is given, the four document columns are read from that struct.
    """
    prefix = f"{struct_col}." if struct_col else ""
    leaf_no = col(f"{prefix}leaf_no")
    proof = col(f"{prefix}proof")
    sibling_start_sql = f"shiftleft(shiftright({prefix}leaf_no, height) ^ 1, height)"
    heights = expr(
        f"filter(sequence(0, 61), height -> {sibling_start_sql} < leaf_count)"
    )
    steps = arrays_zip(proof.alias("node"), heights.alias("at"))

    def hash_with_sibling(node: Column, step: Column) -> Column:
        is_right = getbit(leaf_no, step["at"]) == 1
        return when(is_right, _hash_parent(step["node"], node)).otherwise(
            _hash_parent(node, step["node"])
        )

    computed_root = aggregate(steps, _hash_leaf(prefix), hash_with_sibling)
    is_well_formed = leaf_no.between(0, col("leaf_count") - 1) & (
        size(proof) == size(heights)
    )
    return (is_well_formed & (computed_root == col("root"))).eqNullSafe(True)


def find_absence_neighbours(sealed_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Return each distinct, non-null requested ``doc_path`` not in the tree, with its neighbours.

    ``before`` and ``after`` are the adjacent leaves in path order, each with its proof, or null
    past either end of the snapshot. Absent paths are numbered together with the leaves but with
    zero weight, which gives the count of preceding leaves without a range join.
    """
    absent_paths = (
        requested_df.select("doc_path")
        .dropna()
        .distinct()
        .join(sealed_df, "doc_path", "left_anti")
    )
    all_paths = sealed_df.selectExpr("doc_path", "1 AS leaves").union(
        absent_paths.selectExpr("doc_path", "0")
    )
    numbered_df, _ = number_rows(
        materialize(all_paths), [col("doc_path")], col("leaves")
    )
    gaps = materialize(
        numbered_df.filter("row.leaves = 0").select("row.doc_path", "number")
    )
    inclusion_proof = struct("doc_path", "sha256", "leaf_no", "proof")
    for side, offset in (("before", 1), ("after", 0)):
        leaves = sealed_df.select(
            (col("leaf_no") + offset).alias("number"), inclusion_proof.alias(side)
        )
        leaves = materialize(
            leaves.join(gaps.select("number").distinct(), "number", "left_semi")
        )
        gaps = look_up(gaps, leaves, ["number"], "doc_path")
    return gaps.select("doc_path", "before", "after")


def verify_absence_proof() -> Column:
    """Check that ``before`` and ``after`` prove no leaf under ``root`` has this ``doc_path``.

    Both must have valid inclusion proofs, be consecutive leaves, and enclose the path. This relies
    on the leaf order used by :func:`seal`, and on the ``leaf_count`` published with the root.
    """
    is_consecutive = expr(
        "coalesce(before.leaf_no, -1) + 1 = coalesce(after.leaf_no, leaf_count)"
    )
    is_before_valid = isnull("before") | (
        verify_inclusion_proof("before") & expr("before.doc_path < doc_path")
    )
    is_after_valid = isnull("after") | (
        verify_inclusion_proof("after") & expr("after.doc_path > doc_path")
    )
    return (is_consecutive & is_before_valid & is_after_valid).eqNullSafe(True)


def _hash_leaf(prefix: str = "") -> Column:
    payload = concat(unhex(f"{prefix}sha256"), encode(f"{prefix}doc_path", "UTF-8"))
    return sha2(concat(lit(b"\x00"), payload), 256)


def _hash_parent(left: Column, right: Column) -> Column:
    return sha2(concat(lit(b"\x01"), unhex(left), unhex(right)), 256)


def _build_tier(nodes: DataFrame, tier_levels: int) -> DataFrame:
    """Group numbered nodes by ``block`` and compute each block's ``levels`` up to its root."""

    def append_level(levels: Column, height: Column) -> Column:
        def hash_pair(idx: Column) -> Column:
            return coalesce(
                _hash_parent(children[idx], get(children, idx + 1)), children[idx]
            )

        children = levels[height]
        left_indices = sequence(lit(0), size(children) - 1, lit(2))
        return concat(levels, array(transform(left_indices, hash_pair)))

    sorted_nodes = sort_array(collect_list(struct("place", "node")))["node"]
    levels = aggregate(lit(list(range(tier_levels))), array(sorted_nodes), append_level)
    blocks = nodes.groupBy(shiftright("place", tier_levels).alias("block"))
    return blocks.agg(levels.alias("levels"))


def _propagate_proofs(
    tier: DataFrame, proofs: DataFrame, tier_levels: int
) -> DataFrame:
    """Extend the proof of each block's root to the nodes in the block's bottom level."""
    siblings_sql = f"""array_compact(transform(sequence(0, {tier_levels - 1}),
        height -> get(levels[height], shiftright(at, height) ^ 1)))"""
    node_proofs_sql = f"""inline(transform(levels[0], (node, at) -> struct(
        shiftleft(block, {tier_levels}) + at AS place, root, {siblings_sql} || proof AS proof)))"""
    block_proofs = proofs.withColumnRenamed("place", "block")
    return tier.join(block_proofs.hint("merge"), "block").selectExpr(node_proofs_sql)
