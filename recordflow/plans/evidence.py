"""Source document provenance: manifests, Merkle proofs, an immutable store and parsed minutes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2

from recordflow import paths
from recordflow.execution import cached, observe_metrics
from recordflow.operators import minutes, seals
from recordflow.operators.evidence import compare_manifests, hash_documents
from recordflow.operators.grouping import look_up
from recordflow.operators.keys import (
    anti_join_stored,
    fetch_selected_rows,
    select_first_per_new_key,
)
from recordflow.operators.quality import DataQualityError
from recordflow.plans.warehouse import PipelineRun, Warehouse
from recordflow.registry import DATASETS
from recordflow.schemas import Schema

MANIFEST: Schema = {"doc_path": "string", "byte_length": "bigint", "sha256": "string"}
STORED_CONTENTS: Schema = {
    "sha256": "string",
    "byte_length": "bigint",
    "first_snapshot": "string",
    "first_path": "string",
    "content": "binary",
}
DOCUMENT_OBSERVATIONS: Schema = {
    "snapshot": "string",
    "doc_path": "string",
    "sha256": "string",
}
MERKLE_ROOTS: Schema = {
    "snapshot": "string",
    "leaf_count": "bigint",
    "root": "string",
    "sealed_at": "timestamp",
}
MERKLE_PROOFS: Schema = DOCUMENT_OBSERVATIONS | {
    "leaf_no": "bigint",
    "proof": "array<string>",
}


def record_manifest(run: PipelineRun, snapshot: str, documents: DataFrame) -> DataFrame:
    """Write and return the hashes of a snapshot's documents.

    Manifests are immutable. Recording different documents under the same name raises an error.
    """
    manifests = run.warehouse.table("evidence/manifests", MANIFEST)
    hashes = hash_documents(documents).drop("content").hint("rebalance", "doc_path")
    if snapshot in manifests.tags():
        diff = compare_manifests(manifests.read_tag(snapshot), hashes)
        if mismatch := diff.filter("status != 'unchanged'").orderBy("doc_path").first():
            change = f"{mismatch['doc_path']} is {mismatch['status']}"
            raise DataQualityError(
                f"The manifest {snapshot!r} is already recorded, and {change}"
            )
    metrics = manifests.append(hashes, tag=snapshot)
    run.log("evidence", "manifest", detail=snapshot, rows_inserted=metrics["rows"])
    return manifests.read_tag(snapshot)


class MerkleProofStore:
    """An immutable store of one Merkle root per snapshot and one inclusion proof per document."""

    def __init__(self, warehouse: Warehouse):
        self.roots = warehouse.table("evidence/seals", MERKLE_ROOTS)
        self.proofs = warehouse.table("evidence/proofs", MERKLE_PROOFS)

    def seal(self, run: PipelineRun, snapshot: str, documents: DataFrame) -> str | None:
        """Seal a snapshot by storing the Merkle root and proofs of its ``(name, content)`` rows.

        Return the root, or ``None`` if the snapshot is empty. Sealing is idempotent for the same
        documents. Sealing different documents under the same name raises an error.
        """
        manifest = record_manifest(run, snapshot, documents)
        if snapshot not in self.roots.tags():
            with cached(seals.seal(manifest)) as proofs:
                self.proofs.append(run.stamp(proofs, snapshot=snapshot), snapshot)
                root_record = proofs.agg(
                    count("*").alias("leaf_count"), F.max("root").alias("root")
                )
                self.roots.append(
                    run.stamp(root_record, "sealed_at", snapshot=snapshot), snapshot
                )
        root_record = self.roots.read_tag(snapshot).first()
        run.log(
            "evidence",
            "seal",
            detail=f"{snapshot} {root_record.root}",
            rows_total=root_record.leaf_count,
        )
        return root_record.root

    def certificates(self) -> DataFrame:
        """Return a self-contained inclusion proof, with its root, for each sealed document."""
        proofs_with_roots = look_up(
            self.proofs.read(), self.roots.read(), ["snapshot"], "leaf_no", "inner"
        )
        return proofs_with_roots.select(
            "snapshot", "doc_path", "sha256", "leaf_no", "leaf_count", "root", "proof"
        )

    def verify(self, snapshot: str, documents: DataFrame) -> DataFrame:
        """Return whether each ``(name, content)`` is ``verified`` as part of a sealed snapshot.

        Only the stored root is trusted. Any subset of a snapshot can be verified independently.
        """
        root_record = self._top(snapshot)
        proofs = self.proofs.read_tag(snapshot).select("doc_path", "leaf_no", "proof")
        candidates = (
            hash_documents(documents).drop("content").join(proofs, "doc_path", "left")
        )
        candidates = candidates.withColumns(
            {"root": lit(root_record.root), "leaf_count": lit(root_record.leaf_count)}
        )
        return candidates.select(
            "doc_path", seals.verify_inclusion_proof().alias("verified")
        )

    def prove_absent(self, snapshot: str, doc_paths: DataFrame) -> DataFrame:
        """Return a self-contained non-inclusion proof for each ``doc_path`` not in the snapshot.

        It consists of the two neighbouring documents in sort order, with their inclusion proofs.
        ``verified`` indicates whether these match the stored root. Null paths and paths present in
        the sealed snapshot are omitted.
        """
        root_record = self._top(snapshot)
        neighbours = seals.find_absence_neighbours(
            self.proofs.read_tag(snapshot), doc_paths
        )
        return neighbours.select(
            lit(snapshot).alias("snapshot"),
            "*",
            lit(root_record.leaf_count).cast("bigint").alias("leaf_count"),
            lit(root_record.root).cast("string").alias("root"),
        ).withColumn("verified", seals.verify_absence_proof())

    def _top(self, snapshot: str) -> Row:
        if snapshot not in self.roots.tags():
            raise DataQualityError(f"The snapshot {snapshot!r} has not been sealed")
        return self.roots.read_tag(snapshot).first()


class EvidenceStore:
    """An append-only, content-addressed document store, deduplicated by SHA-256."""

    def __init__(self, warehouse: Warehouse):
        self.contents = warehouse.table(
            "evidence/contents", STORED_CONTENTS, key=["sha256"]
        )
        self.sightings = warehouse.table(
            "evidence/sightings", DOCUMENT_OBSERVATIONS, key=list(DOCUMENT_OBSERVATIONS)
        )

    def archive(self, run: PipelineRun, snapshot: str, documents: DataFrame) -> int:
        """Store a snapshot's new document contents, and record where each document was observed."""
        with cached(
            hash_documents(documents).withColumn("snapshot", lit(snapshot))
        ) as hashed_docs:
            existing = self.contents.read()
            new_contents = fetch_selected_rows(
                hashed_docs,
                select_first_per_new_key(
                    hashed_docs, existing, ["sha256"], ["doc_path"]
                ),
            )
            new_contents = new_contents.withColumnsRenamed(
                {"snapshot": "first_snapshot", "doc_path": "first_path"}
            )
            rows_inserted = self.contents.append(new_contents)["rows"]
            new_observations = anti_join_stored(
                hashed_docs, self.sightings.read(), self.sightings.key
            )
            self.sightings.append(
                new_observations.drop("content").hint("rebalance", "doc_path")
            )
        run.log("evidence", "archive", detail=snapshot, rows_inserted=rows_inserted)
        return rows_inserted

    def verified_index(self) -> DataFrame:
        """List stored contents with a ``sightings`` count and a ``verified`` checksum flag."""
        checked_contents = self.contents.read().withColumn(
            "verified", sha2("content", 256) == col("sha256")
        )
        counts = (
            self.sightings.read().groupBy("sha256").agg(count("*").alias("sightings"))
        )
        return (
            checked_contents.drop("content")
            .join(counts, "sha256", "left")
            .fillna({"sightings": 0})
        )


def extract_minutes_records(
    run: PipelineRun, lines: DataFrame, vote_files: DataFrame
) -> DataFrame:
    """Extract agenda items from lines of meeting minutes, write them as JSON and read them back.

    The output goes to a new drop folder under ``outbox``, ready to load as the ``minutes`` dataset.
    """
    spec = DATASETS["minutes"]
    drop_folder = (
        f"{run.warehouse.root}/outbox/{run.at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    items = minutes.with_known_file(
        minutes.build_agenda_items(minutes.parse_item_lines(lines)), vote_files
    )
    items, observation = observe_metrics(items)
    items.write.json(f"{drop_folder}/{spec.raw_dir}", ignoreNullFields=False)
    run.log(
        spec.name, "outbox", detail=drop_folder, rows_inserted=observation.get["rows"]
    )
    reader = run.warehouse.spark.read.schema(items.schema)
    return reader.json(paths.escape_glob(f"{drop_folder}/{spec.raw_dir}"))
