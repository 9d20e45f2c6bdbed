"""Brute-force reference implementations of the operators that share no logic with the library."""

from __future__ import annotations

import math
from hashlib import sha256


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: dict) -> str:
    values = [row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                {
                    "before": nodes[start:position],
                    "after": nodes[position + 1 : start + arity],
                }
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def build_manifest_entries(rows: list[dict], arity: int = 8) -> list[dict]:
    def nulls_first(value):
        return (False, 0) if value is None else (True, value)

    subtrees = []
    for lang in sorted({row["lang"] for row in rows}, key=nulls_first):
        leaves = [
            (row["doc_id"], compute_leaf_hash(row))
            for row in rows
            if row["lang"] == lang
        ]
        leaves.sort(key=lambda pair: (nulls_first(pair[0]), pair[1]))
        subtrees.append(
            (leaves, *build_merkle_tree([leaf for _, leaf in leaves], arity))
        )
    root, subroot_proofs = build_merkle_tree(
        [subroot for _, subroot, _ in subtrees], arity
    )
    return [
        {
            "doc_id": doc_id,
            "leaf": leaf,
            "subroot": subroot,
            "root": root,
            "proof": proof + subroot_proof,
        }
        for (leaves, subroot, proofs), subroot_proof in zip(subtrees, subroot_proofs)
        for (doc_id, leaf), proof in zip(leaves, proofs)
    ]


def compute_root_from_proof(node: str, proof: list[dict]) -> str:
    for step in proof:
        node = digest(*step["before"], node, *step["after"])
    return node


def mine_triplets(
    rows: list[tuple],
    anchor_stride: int,
    max_positives: int = 5,
    max_negatives: int = 3,
) -> list[tuple]:
    """Mine hard-negative triplets from ``(vec_id, embedding, label)`` rows with distinct IDs."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in valid_rows:
        if anchor_id % anchor_stride:
            continue
        scored = [
            (i, sum(a * b for a, b in zip(anchor, v)), label)
            for i, v, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[1], row[0]))
        positives = [
            (i, score)
            for i, score, label in scored
            if label == anchor_label and i != anchor_id
        ]
        for positive_id, positive_score in positives[:max_positives]:
            hard_negatives = [
                r
                for r in scored
                if r[2] != anchor_label
                and 50 * positive_score <= 100 * r[1] <= 95 * positive_score
            ]
            for rank, (negative_id, negative_score, _) in enumerate(
                hard_negatives[:max_negatives], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sorted(triplets)
