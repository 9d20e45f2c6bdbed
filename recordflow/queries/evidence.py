"""Queries over the two snapshots of meeting minutes in the drop folder's ``evidence`` folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat, count, lit

from recordflow.operators import evidence, minutes, staging, votes
from recordflow.operators.quality import DataQualityError
from recordflow.plans import layers
from recordflow.plans.evidence import (
    EvidenceStore,
    MerkleProofStore,
    record_manifest,
    extract_minutes_records,
)
from recordflow.queries.accountability import (
    get_deduplicated_votes,
    get_votes_with_stance,
)
from recordflow.queries.workspace import create_warehouse
from recordflow.registry import DATASETS
from recordflow.sources.files import FileSet
from recordflow.sources.inputs import Inputs

SNAPSHOTS = ("previous", "current")


def evidence_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash every document, and compare the hashes with the previous snapshot's stored manifest."""
    inputs = Inputs(spark, data_dir)
    with create_warehouse(inputs, "manifests").run() as run:
        previous, current = (
            record_manifest(run, *snapshot)
            for snapshot in _read_snapshots(inputs).items()
        )
    return evidence.compare_manifests(previous, current)


def evidence_snapshot_seal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Merkle root for each snapshot and an inclusion proof for each document."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "seals")
    proof_store = MerkleProofStore(warehouse)
    with warehouse.run() as run:
        for snapshot, documents in _read_snapshots(inputs).items():
            proof_store.seal(run, snapshot, documents)
            if (
                failed := proof_store.verify(snapshot, documents)
                .filter("NOT verified")
                .first()
            ):
                raise DataQualityError(
                    f"{failed.doc_path} changed while {snapshot} was sealed"
                )
    return proof_store.certificates()


def missing_minutes_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build non-inclusion proofs for minutes cited by votes but not in the current snapshot."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "absences")
    proof_store = MerkleProofStore(warehouse)
    with warehouse.run() as run:
        proof_store.seal(run, "current", _get_current_minutes_files(inputs).contents())
    cited_paths = inputs["vote_records"].selectExpr("source_file AS doc_path")
    adjacent_leaf_columns = [
        col(f"{side}.{field}").alias(f"{side}_{field}")
        for side in ("before", "after")
        for field in ("doc_path", "sha256", "leaf_no", "proof")
    ]
    proofs = proof_store.prove_absent("current", cited_paths)
    return proofs.select(
        "doc_path", *adjacent_leaf_columns, "leaf_count", "root", "verified"
    )


def evidence_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both snapshots in the content-addressed store, and verify every stored document."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "evidence")
    store = EvidenceStore(warehouse)
    with warehouse.run() as run:
        for snapshot, documents in _read_snapshots(inputs).items():
            full_path = concat(lit(f"evidence/{snapshot}/"), "name")
            store.archive(run, snapshot, documents.withColumn("name", full_path))
    return store.verified_index().select(
        "sha256", "byte_length", "first_snapshot", "first_path", "sightings", "verified"
    )


def contradiction_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contradicting vote with the hash and integrity status of its source minutes."""
    contradictions = get_votes_with_stance(Inputs(spark, data_dir)).filter(
        "contradicts"
    )
    with_sources = evidence.with_source_verification(
        contradictions, evidence_manifest(spark, data_dir), "file_no"
    )
    return with_sources.select(
        "supervisor_id",
        "file_no",
        "vote_date",
        "source_file",
        "doc_status",
        "sha256",
        "verifiable",
    )


def minutes_tabulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current minutes into one JSON record per agenda item for the landing layer."""
    inputs = Inputs(spark, data_dir)
    with create_warehouse(inputs, "minutes").run() as run:
        items = extract_minutes_records(
            run, _get_current_minutes_files(inputs).lines(), inputs["vote_files"]
        )
    return items.drop("title", *minutes.ROLL_CALL_KEYWORDS)


def roll_call_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each recorded roll call against the current version of the minutes it cites."""
    inputs = Inputs(spark, data_dir)
    documents = _get_current_minutes_files(inputs)
    items = minutes.build_agenda_items(minutes.parse_item_lines(documents.lines()))
    return minutes.verify_roll_calls(
        get_deduplicated_votes(inputs), items, documents.listing()
    )


def legislation_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hearing history and latest roll call tally for each legislative file."""
    inputs = Inputs(spark, data_dir)
    items = minutes.build_agenda_items(
        minutes.parse_item_lines(_get_current_minutes_files(inputs).lines())
    )
    return votes.build_legislation_history(
        inputs["vote_files"], items, get_deduplicated_votes(inputs)
    )


def minutes_files_to_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both minutes snapshots into core as one fact per hearing, with its document's hash."""
    inputs = Inputs(spark, data_dir)
    spec = DATASETS["hearings"]
    warehouse = create_warehouse(inputs, spec.name, "vote_files")
    drop_folder = inputs.drop_folder("evidence")
    for snapshot in SNAPSHOTS:
        registry = {spec.name: replace(spec, raw_dir=f"evidence/{snapshot}")}
        layers.load_dataset(
            warehouse, spec.name, drop_folder, dry_run=False, registry=registry
        )
    landed = staging.parse_and_validate_records(warehouse.landing(spec).read(), spec)
    landing_stats = landed.groupBy(*spec.business_key).agg(
        count("*").alias("landed_rows"),
        bool_or(col("file_path").startswith("evidence/current/")).alias("still_listed"),
    )
    facts = warehouse.core(spec).read().select(*spec.fields)
    facts = facts.withColumn("line_no", col("line_no").cast("int"))
    return facts.join(landing_stats, list(spec.business_key))


def _read_snapshots(inputs: Inputs) -> dict[str, DataFrame]:
    drop_folder = inputs.drop_folder("evidence")
    return {
        name: FileSet(inputs.spark, f"{drop_folder}/evidence/{name}").contents()
        for name in SNAPSHOTS
    }


def _get_current_minutes_files(inputs: Inputs) -> FileSet:
    folder = "evidence/current"
    return FileSet(inputs.spark, f"{inputs.drop_folder(folder)}/{folder}")
