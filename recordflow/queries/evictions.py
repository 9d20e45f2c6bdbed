"""Queries that load eviction records from landing to staging and core, and reconcile the layers."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    unix_micros,
    when,
    zeroifnull,
)

from recordflow.execution import run_concurrently
from recordflow.operators import reconciliation, staging
from recordflow.operators.grouping import split_into_ranges
from recordflow.plans import layers, merges, screening
from recordflow.plans.key_index import KeyIndex
from recordflow.queries.workspace import REPLAY_BATCHES, create_warehouse
from recordflow.registry import EVICTIONS
from recordflow.sources.inputs import Inputs
from recordflow.streaming.facts import load_new_records


def evictions_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed records and stage each distinct version with its first source file and row."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "staging")
    with warehouse.run() as run:
        layers.load_staging(run, EVICTIONS, inputs.eviction_landing())
    staged = warehouse.staging(EVICTIONS).read()
    return staged.select("row_hash", *EVICTIONS.fields, "source_file", "row_number")


def evictions_core_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged cases that are not yet in the fact table, using first-write-wins semantics."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "core", "districts", "eviction_facts")
    with warehouse.run() as run:
        layers.load_landed_records(run, EVICTIONS, inputs.eviction_landing())
    facts = (
        warehouse.core(EVICTIONS).read().withColumn("inserted", isnotnull("landed_at"))
    )
    return facts.select(
        *EVICTIONS.fields, "eviction_id", "supervisor_id", "source", "inserted"
    )


def evictions_core_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each case into the fact table so corrections are applied."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "upsert", "districts", "eviction_facts")
    with warehouse.run() as run:
        merges.apply_corrections(run, EVICTIONS, inputs.eviction_landing())
    max_existing_id = inputs["eviction_facts"].agg(F.max("eviction_id")).scalar()
    outcome = (
        when(isnull("landed_at"), "unchanged")
        .when(col("eviction_id") <= max_existing_id, "updated")
        .otherwise("inserted")
    )
    facts = warehouse.core(EVICTIONS).read()
    return facts.select(
        *EVICTIONS.fields, "eviction_id", "supervisor_id", outcome.alias("outcome")
    )


def evictions_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staging for null keys and unknown districts, and count the records dropped."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "checks", "districts")
    with warehouse.run() as run:
        layers.load_staging(run, EVICTIONS, inputs.eviction_landing())
    dropped_count = warehouse.audit_log().read().agg(F.sum("rows_dropped")).scalar()
    return layers.compute_staging_checks(warehouse, EVICTIONS).select(
        col("checked_rows").alias("staged_rows"),
        col("null_keys").alias("null_case_numbers"),
        col("orphan_rows").alias("missing_district_refs"),
        dropped_count.alias("dropped_null_keys"),
        expr("null_keys = 0 AND orphan_rows = 0 AS passed"),
    )


def evictions_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery atomically, and report the failure reason for rejected deliveries."""
    inputs = Inputs(spark, data_dir)
    with create_warehouse(inputs, "strict", "districts").run() as run:
        load_results = screening.load_deliveries_atomically(
            run, EVICTIONS, inputs.eviction_landing()
        )
    return load_results.withColumnRenamed("landed_at", "ingested_at").drop(
        "run_at", "offender"
    )


def evictions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed records and return the quarantined ones with all their rejection reasons."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "quarantine", "districts")
    with warehouse.run() as run:
        screening.validate_landing(run, EVICTIONS, inputs.eviction_landing())
    rejected = warehouse.quarantine(EVICTIONS).read()
    return rejected.selectExpr(
        "source_file", "row_number", "landed_at AS ingested_at", "reasons", "data"
    )


def evictions_header_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the records that the normal load drops because of a header case mismatch."""
    inputs = Inputs(spark, data_dir)
    landing = inputs.eviction_landing()
    with create_warehouse(inputs, "recovery").run() as run:
        layers.load_staging(run, EVICTIONS, landing)
        recovered = screening.recover_case_mismatched_records(run, EVICTIONS, landing)
    return recovered.select(
        "row_hash", *EVICTIONS.fields, "landed_rows", "already_staged"
    )


def landing_replay_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect loads that duplicate an earlier load, and write the landing data without them."""
    inputs = Inputs(spark, data_dir)
    with create_warehouse(inputs, "compaction").run() as run:
        return screening.compact_landing(run, EVICTIONS, inputs.eviction_landing())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed records in each source file by load outcome."""
    inputs = Inputs(spark, data_dir)
    parsed = staging.parse_and_validate_records(inputs.eviction_landing(), EVICTIONS)
    parent_tables = {"district": inputs["districts"]}
    return reconciliation.count_outcomes_per_file(
        parsed, inputs["eviction_facts"], EVICTIONS, parent_tables
    )


def evictions_unapplied_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged values that differ from the fact table and that an insert-only load ignores."""
    inputs = Inputs(spark, data_dir)
    accepted = staging.select_accepted(
        staging.parse_and_validate_records(inputs.eviction_landing(), EVICTIONS)
    )
    versions = staging.deduplicate_versions(accepted, EVICTIONS)
    return reconciliation.find_unapplied_corrections(
        versions, inputs["eviction_facts"], EVICTIONS
    )


def evictions_stream_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed records into core in arrival order, and return the inserted facts."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "core-stream", "districts", "eviction_facts")
    arrival_time = unix_micros("ingested_at")
    for batch in split_into_ranges(
        inputs.eviction_landing(), arrival_time, REPLAY_BATCHES
    ):
        warehouse.landing(EVICTIONS).append(batch)
        load_new_records(warehouse, EVICTIONS)
    inserted = warehouse.core(EVICTIONS).read().filter("landed_at IS NOT NULL")
    return inserted.select(*EVICTIONS.fields, "source_file", "row_number")


def evictions_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches incrementally, probing bucketed key indexes instead of scanning the tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "keyed", "districts", "eviction_facts")
    staging_table = warehouse.staging(EVICTIONS)
    core_table = warehouse.core(EVICTIONS)
    run_concurrently(
        spark, KeyIndex(staging_table).catch_up, KeyIndex(core_table).catch_up
    )
    arrival_time = unix_micros("ingested_at")
    for batch in split_into_ranges(
        inputs.eviction_landing(), arrival_time, REPLAY_BATCHES
    ):
        with warehouse.run() as run:
            previous_version = staging_table.version()
            layers.load_staging(run, EVICTIONS, batch)
            layers.load_core(run, EVICTIONS, staging_table.read_since(previous_version))
    inserted = core_table.read().filter("landed_at IS NOT NULL")
    return inserted.select(*EVICTIONS.fields, "source_file", "row_number")


def evictions_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog in three attempts, resuming after interruptions in staging and in core."""
    inputs = Inputs(spark, data_dir)
    landing = inputs.eviction_landing()
    warehouse = create_warehouse(inputs, "resume", "districts", "eviction_facts")
    for steps_before_stop in (1, 3, None):
        with warehouse.run() as run:
            list(
                islice(
                    layers.load_in_batches(run, EVICTIONS, landing, steps=2),
                    steps_before_stop,
                )
            )
    version_counts = warehouse.staging(EVICTIONS).read().groupBy("case_number").count()
    facts = warehouse.core(EVICTIONS).read().join(version_counts, "case_number", "left")
    return facts.select(
        *EVICTIONS.fields, "eviction_id", zeroifnull("count").alias("staged_versions")
    )
