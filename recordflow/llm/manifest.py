"""Merkle manifest with a dataset root, a subroot per group, and an inclusion proof per row.

Each tree level is a DataFrame of numbered nodes, split into sibling groups (the ``run`` column) of
size ``arity``. Within a window over one sibling group, ``lag`` and ``lead`` at fixed offsets collect
each node's siblings, and the first node computes the parent hash. Proofs are then propagated down
level by level. Each window partition holds a single sibling group, so even a very large tree is
distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from recordflow.execution import create_literal_df, materialize, materialize_and_count
from recordflow.operators.grouping import look_up
from recordflow.operators.numbering import number_rows, int_divide
from recordflow.paths import escape_glob

DEFAULT_LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"
_SIBLING_GROUP_COLUMNS = ["tree", "run"]
_HEADER_SCHEMA = {
    "fields": "array<string>",
    "arity": "int",
    "group_levels": "int",
    "top_levels": "int",
}


def leaf_hash(fields: Sequence[str] = DEFAULT_LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<bytes>:<value>`` (``-`` if null)."""
    values = [col(name).cast("string") for name in fields]
    prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return _sha256_concat(*(coalesce(value, lit("-")) for value in prefixed))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its proof, without reading the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _sha256_concat(step["before"], node, step["after"]),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of all sibling hashes in a proof, ordered bottom-up and left to right."""
    steps = transform(proof, lambda step: concat_ws("", step["before"], step["after"]))
    return _sha256_concat(steps)


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the per-group trees and of the top tree over their subroots, leaves first."""

    fields: Sequence[str]
    arity: int
    group_levels: Sequence[DataFrame]
    top_levels: Sequence[DataFrame]

    def root(self) -> str | None:
        """Return the root hash of the dataset, or ``None`` if the dataset is empty."""
        root_row = self.top_levels[-1].first()
        return root_row["node"] if root_row else None

    def entries(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every row.

        A proof has one step per hashed sibling group, listing the siblings ``before`` and ``after``
        the node.
        """
        return self._with_proofs(self.group_levels[0])

    def entries_of(self, doc_ids: DataFrame) -> DataFrame:
        """Return the :meth:`entries` whose ``doc_id`` appears in ``doc_ids``.

        Only the sibling groups on the paths from those leaves to their subroots are windowed, so
        proving a few rows sorts only a few nodes per level. Duplicate ids count once. Unknown and
        null ids are ignored.
        """
        ids = materialize(doc_ids.select(col("doc_id").cast("bigint")).distinct())
        leaves = materialize(self.group_levels[0].join(ids, "doc_id", "left_semi"))

        def prune_level(nodes: DataFrame, height: int) -> DataFrame:
            sibling_group = int_divide(col("place"), self.arity ** (height + 1)).alias(
                "run"
            )
            nodes = nodes.withColumn("run", int_divide(col("place"), self.arity))
            return nodes.join(
                leaves.select("tree", sibling_group).distinct(),
                _SIBLING_GROUP_COLUMNS,
                "left_semi",
            )

        levels = [
            prune_level(nodes, height) for height, nodes in enumerate(self.group_levels)
        ]
        return (
            replace(self, group_levels=levels)
            .entries()
            .join(ids, "doc_id", "left_semi")
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset against the manifest.

        Returns the :meth:`entries` with two extra columns: ``folded_root``, the root recomputed
        from the row of ``docs`` with the same id, and ``verified``, whether it equals ``root``. If
        several rows share an id (including null), an unchanged row is preferred, then the one with
        the smallest leaf hash. An entry with no matching row has a null ``folded_root`` and fails
        verification. Use :meth:`unlisted` to find rows that have no entry.
        """
        id_key = struct(col("doc_id").cast("bigint").alias("id")).alias("identity")
        actual_leaves = materialize(
            docs.select(id_key, leaf_hash(self.fields).alias("node"))
        )
        actual_hashes = (
            actual_leaves.select("node").distinct().withColumn("unchanged", lit(True))
        )
        min_hashes = actual_leaves.groupBy("identity").agg(
            F.min("node").alias("lowest")
        )
        leaves = look_up(
            self.group_levels[0].select("*", id_key), actual_hashes, ["node"], "place"
        )
        leaves = look_up(leaves, min_hashes, ["identity"], "place").selectExpr(
            "* EXCEPT (identity, unchanged, lowest)",
            "if(unchanged, node, lowest) AS shown",
        )
        return (
            self._with_proofs(leaves, "shown")
            .withColumn(
                "folded_root",
                when(isnotnull("shown"), compute_root_from_proof("shown", "proof")),
            )
            .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
            .drop("shown")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``leaf`` of added or changed rows in ``docs``."""
        actual_leaves = docs.select(
            "doc_id", leaf_hash(self.fields).alias("leaf")
        ).distinct()
        expected_leaves = self.group_levels[0].selectExpr("node AS leaf").distinct()
        return actual_leaves.join(expected_leaves, "leaf", "left_anti").select(
            "doc_id", "leaf"
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each ``doc_id`` whose rows differ, with its ``change``: added, removed or changed.

        Only hashes are compared, and groups with an unchanged subroot are skipped. Null is treated
        as a regular id, and an extra duplicate of a row counts as added.
        """
        if tuple(self.fields) != tuple(previous.fields):
            raise ValueError("The manifests hash different fields.")
        new_leaves = self._leaves_of_groups_unlike(previous).withColumn(
            "copies", lit(1)
        )
        old_leaves = previous._leaves_of_groups_unlike(self).withColumn(
            "copies", lit(-1)
        )
        deltas = (
            new_leaves.union(old_leaves)
            .groupBy("doc_id", "node")
            .agg(F.sum("copies").alias("gain"))
        )
        change_type = when(F.min("gain") > 0, "added").when(
            F.max("gain") < 0, "removed"
        )
        deltas_by_id = deltas.filter("gain != 0").groupBy("doc_id")
        return deltas_by_id.agg(change_type.otherwise("changed").alias("change"))

    def write(self, folder: str) -> None:
        """Write the levels to a new folder for :func:`read_manifest`. The header is written last."""
        header = {"fields": list(self.fields), "arity": self.arity}
        for name, levels in (
            ("group_levels", self.group_levels),
            ("top_levels", self.top_levels),
        ):
            header[name] = len(levels)
            for height, level in enumerate(levels):
                level.write.parquet(f"{folder}/{name}/{height}")
        spark = self.top_levels[-1].sparkSession
        create_literal_df(spark, [header], _HEADER_SCHEMA).write.parquet(
            f"{folder}/header"
        )

    def _leaves_of_groups_unlike(self, other: Manifest) -> DataFrame:
        changed_trees = self.group_levels[-1].join(
            other.group_levels[-1], "node", "left_anti"
        )
        changed_trees = materialize(changed_trees.select("tree"))
        return look_up(self.group_levels[0], changed_trees, ["tree"], "place", "inner")[
            "doc_id", "node"
        ]

    def _with_proofs(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        root = self.top_levels[-1].selectExpr(
            "tree", "place", "node AS root", f"CAST(array() AS {_PROOF_TYPE}) AS proof"
        )
        subroots = _propagate_proofs(root, self.top_levels[:-1], self.arity).selectExpr(
            "group_tree AS tree", "0L AS place", "node AS subroot", "root", "proof"
        )
        leaf_proofs = _propagate_proofs(
            subroots, [leaves, *self.group_levels[1:-1]], self.arity
        )
        return leaf_proofs.selectExpr(
            "doc_id", "node AS leaf", "subroot", "root", "proof", *extra_columns
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_LEAF_FIELDS,
    group_column: str = "lang",
    arity: int = 8,
) -> Manifest:
    """Hash each row's ``fields`` into a leaf, each group into a subroot, and those into a root.

    Leaves are sorted by ``doc_id`` and groups by value, ascending with nulls first. Ties on id are
    broken by leaf hash. Each parent is the SHA-256 of the concatenated hex digests of ``arity``
    siblings (possibly fewer at the end of a level), repeated until one node remains. A group with a
    single leaf uses it as the subroot. Every row becomes a leaf, including duplicates. Null and
    empty values hash differently, texts are never truncated, and other columns are ignored. Empty
    input produces no entries and no root.
    """
    if arity < 2:
        raise ValueError(f"arity must be at least 2, not {arity}")
    leaves = docs.select(
        struct(col(group_column).alias("value")).alias("grouping"),
        col("doc_id").cast("bigint"),
        leaf_hash(fields).alias("node"),
        # Allows duplicate rows to be numbered by different tasks. Does not affect the result.
        monotonically_increasing_id().alias("copy"),
    )
    numbered = materialize(
        _with_row_numbers(materialize(leaves), "grouping", "doc_id", "node")
    )
    trees = numbered.groupBy("grouping").agg(
        F.min("number").alias("tree"), count("*").alias("width")
    )
    leaves = look_up(numbered, materialize(trees), ["grouping"], "number", "inner")
    leaves = leaves.selectExpr(
        "doc_id", "tree", "number - tree AS place", "width", "node"
    )
    group_levels = _build_tree_levels(leaves, arity)

    subroots = _with_row_numbers(group_levels[-1], "tree").selectExpr(
        "tree AS group_tree", "0L AS tree", "number AS place", "total AS width", "node"
    )
    return Manifest(
        tuple(fields),
        arity,
        group_levels,
        _build_tree_levels(materialize(subroots), arity),
    )


def read_manifest(
    spark: SparkSession, folder: str, expected_root: str | None = None
) -> Manifest:
    """Read a manifest written by :meth:`Manifest.write`.

    To read from an untrusted folder, pass the root published with the dataset as ``expected_root``.
    A manifest with a different root is rejected, and a forged leaf or sibling will not hash to the
    expected root.
    """

    def read_table(subpath: str) -> DataFrame:
        return spark.read.parquet(f"{escape_glob(folder)}/{subpath}")

    header = read_table("header").first()
    group_levels, top_levels = (
        [read_table(f"{name}/{height}") for height in range(header[name])]
        for name in ("group_levels", "top_levels")
    )
    manifest = Manifest(
        tuple(header["fields"]), header["arity"], group_levels, top_levels
    )
    if expected_root is not None and manifest.root() != expected_root:
        raise ValueError(
            f"The manifest in {folder} does not have the root {expected_root}."
        )
    return manifest


def _sha256_concat(*parts: Column) -> Column:
    return sha2(concat_ws("", *parts), 256)


def _with_row_numbers(df: DataFrame, *order_by: str) -> DataFrame:
    numbered, total = number_rows(df, [col(name) for name in order_by])
    return numbered.select("row.*", "number", lit(total).cast("bigint").alias("total"))


def _build_tree_levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """Build all levels, leaves first. There are at least two, and the last has one node per tree."""
    levels, needs_next_level = [leaves], True
    while needs_next_level:
        first_children = _with_siblings(levels[-1], arity).filter("slot = 0")
        parent_hash = when(col("width") > 1, _sha256_concat(col("node"), col("after")))
        parents = first_children.select(
            "tree",
            col("run").alias("place"),
            int_divide(col("width") + arity - 1, arity).alias("width"),
            parent_hash.otherwise(col("node")).alias("node"),
        )
        parents, needs_next_level = materialize_and_count(parents, col("width") > 1)
        levels.append(parents)
    return levels


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the sibling group (``run``), index in it (``slot``) and siblings ``before``/``after``."""
    position, slot = col("place"), col("slot")
    nodes = nodes.withColumns(
        {"run": int_divide(position, arity), "slot": position % arity}
    )
    group_size = least(col("width") - (position - slot), lit(arity))
    window = Window.partitionBy(*_SIBLING_GROUP_COLUMNS).orderBy("slot")
    offsets = range(1, arity)
    before = [
        when(slot >= offset, lag("node", offset).over(window))
        for offset in reversed(offsets)
    ]
    after = [
        when(slot + offset < group_size, lead("node", offset).over(window))
        for offset in offsets
    ]
    return nodes.withColumns(
        {"before": array_compact(array(*before)), "after": array_compact(array(*after))}
    )


def _propagate_proofs(
    roots: DataFrame, levels: Sequence[DataFrame], arity: int
) -> DataFrame:
    """Propagate the columns of ``roots`` to the lowest level, extending ``proof`` at each level."""
    current_level = roots
    for nodes in reversed(levels):
        parents = current_level.select(*roots.columns).withColumnRenamed("place", "run")
        extended_proof = concat(array(struct("before", "after")), "proof")
        current_level = (
            _with_siblings(nodes, arity)
            # Force a sort-merge join: proofs compress so well that Spark would broadcast them.
            .join(parents.hint("merge"), _SIBLING_GROUP_COLUMNS).withColumn(
                "proof", when(col("width") > 1, extended_proof).otherwise(col("proof"))
            )
        )
    return current_level
