"""Load any registered dataset from source files through the landing, staging and core layers.

Landing appends every delivery. Staging and core loads are idempotent: they insert only missing
rows, so either can be rerun after a failure, or on the same records, without creating duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, unix_micros, when

from recordflow.execution import cached, run_concurrently
from recordflow.operators import quality, staging
from recordflow.operators.grouping import first_per_key
from recordflow.operators.keys import (
    anti_join_stored,
    fetch_selected_rows,
    with_surrogate_keys,
)
from recordflow.plans.dimensions import seed_dimensions
from recordflow.plans.key_index import get_first_rows_for_new_keys
from recordflow.plans.merges import merge_latest
from recordflow.plans.quarantine import (
    raise_on_invalid_rows,
    set_aside,
    quarantine_orphans,
)
from recordflow.plans.steps import compute_checksum, run_in_steps
from recordflow.plans.warehouse import PipelineRun, Warehouse
from recordflow.registry import DATASETS, DatasetSpec
from recordflow.schemas import LANDED_RECORDS
from recordflow.sources.csv_files import CSV_FILE_PATTERN, read_csv_files
from recordflow.sources.files import FileSet
from recordflow.sources.json_files import JSON_FILE_PATTERN, read_json_files
from recordflow.sources.minutes_files import read_minutes_files
from recordflow.sources.parsed import ParsedFiles
from recordflow.sources.tables import Table

_FILE_NAME_PATTERNS = {
    "csv": CSV_FILE_PATTERN,
    "json": JSON_FILE_PATTERN,
    "json_lines": JSON_FILE_PATTERN,
    "minutes": "(?s).*",
}


def load_dataset(
    warehouse: Warehouse,
    dataset: str,
    drop_folder: str,
    *,
    dry_run: bool = True,
    seed: bool = False,
    strict: bool = False,
    registry: Mapping[str, DatasetSpec] = DATASETS,
    at: datetime | None = None,
) -> DataFrame:
    """Load a dataset's files through all layers, run the staging checks and return the file report.

    Defaults to a dry run, which counts and logs each file's records without loading them. With
    ``seed``, missing seed members are added to the dimensions before any facts are loaded.
    """
    spec = registry[dataset]
    with warehouse.run(at) as run:
        files = get_dataset_files(warehouse.spark, spec, drop_folder)
        seed_tasks = [partial(seed_dimensions, run)] if seed and not dry_run else []
        landing_task = partial(land_files, run, spec, files, dry_run=dry_run)
        report_df, *_ = run_concurrently(warehouse.spark, landing_task, *seed_tasks)
        if not dry_run:
            load_landed_records(run, spec, strict=strict)
            check_staging(run, spec)
    return report_df


def get_dataset_files(
    spark: SparkSession, spec: DatasetSpec, drop_folder: str, **file_filters
) -> FileSet:
    """Return the files matching the dataset's format in its subdirectory of the drop folder.

    ``file_filters`` are passed to ``FileSet`` to select a subset of the files.
    """
    return FileSet(
        spark,
        f"{drop_folder}/{spec.raw_dir}",
        _FILE_NAME_PATTERNS[spec.file_format],
        **file_filters,
    )


def land_files(
    run: PipelineRun,
    spec: DatasetSpec,
    files: FileSet,
    *,
    dry_run: bool = True,
    tag: str = "",
) -> DataFrame:
    """Append the records of all valid files to landing, then log and return the file report.

    An invalid file's ``status`` is ``failed``. Others are ``loaded``, or ``prepared`` in a dry run.
    """
    parsed = _read_files(spec, files, counts_only=dry_run)
    if not dry_run:
        _append_to_landing(run, spec, parsed, tag)
    status = when(isnotnull("problem"), "failed").otherwise(
        "prepared" if dry_run else "loaded"
    )
    report_df = run.stamp(
        parsed.report.withColumn("status", status), "run_at", dataset=spec.name
    )
    run.warehouse.file_log().append(report_df, tag)
    return report_df


def load_landed_records(
    run: PipelineRun,
    spec: DatasetSpec,
    landing: DataFrame | None = None,
    *,
    strict: bool = False,
) -> None:
    """Stage landed records and update core. This also resumes an interrupted load."""
    load_staging(run, spec, landing, strict=strict)
    update_core(run, spec, landing=landing, strict=strict)


def update_core(
    run: PipelineRun,
    spec: DatasetSpec,
    *,
    landing: DataFrame | None = None,
    staged: DataFrame | None = None,
    strict: bool = False,
) -> None:
    """Insert staged cases into core or, if the latest delivery wins, merge from landing.

    Staging cannot determine the latest state, because a redelivered version keeps its original
    landing time there.
    """
    if spec.winner == "first":
        load_core(run, spec, staged, strict=strict)
    else:
        landing = run.warehouse.landing(spec).read() if landing is None else landing
        merge_latest(run, spec, landing, strict=strict)


def load_in_batches(
    run: PipelineRun, spec: DatasetSpec, landing: DataFrame, steps: int
) -> Iterator[int]:
    """Load a first-delivery-wins dataset in several batches per stage, oldest first.

    A failure loses at most one batch of work. Yields the number of rows inserted after each batch,
    so the caller can stop there and resume later. Completed batches then yield 0. They are rerun
    only if the backlog has changed or, for core, if staging or a dimension has changed.
    """
    warehouse = run.warehouse
    run_batches = partial(run_in_steps, run, spec, steps=steps)
    backlog_checksum = compute_checksum(landing.select(*LANDED_RECORDS))
    arrival_micros = unix_micros("ingested_at")
    yield from run_batches(
        "staging",
        load_staging,
        landing,
        position=arrival_micros,
        depends_on=backlog_checksum,
    )

    staging_table = warehouse.staging(spec)
    source_tables = [
        staging_table,
        *map(warehouse.dimension, spec.foreign_keys.values()),
    ]
    source_versions = [table.version() for table in source_tables]
    arrival_micros = unix_micros("landed_at")
    yield from run_batches(
        "core",
        load_core,
        staging_table.read(),
        position=arrival_micros,
        depends_on=source_versions,
    )


def load_staging(
    run: PipelineRun,
    spec: DatasetSpec,
    landing: DataFrame | None = None,
    *,
    strict: bool = False,
    tag: str = "",
) -> int:
    """Parse landed records (by default all of them) and insert each new version into staging once.

    Invalid records are quarantined. In ``strict`` mode, the first one fails the load instead.
    """
    if landing is None:
        landing = run.warehouse.landing(spec).read()
    existing_count = run.warehouse.staging(spec).count()
    # Only quarantined rows need the raw text, so keep it out of the cache for all other rows.
    raw_data = when(expr(staging.IS_SET_ASIDE), col("data"))
    parsed_df = staging.with_row_hash(
        staging.parse_and_validate_records(landing, spec), spec
    )
    with cached(parsed_df.withColumn("data", raw_data)) as parsed_df:
        counts = _count_validation_results(parsed_df)
        write_tasks = [
            partial(insert_versions, run, spec, staging.select_accepted(parsed_df), tag)
        ]
        if counts["rows_set_aside"]:
            invalid_df = parsed_df.filter(staging.IS_SET_ASIDE)
            if strict:
                raise_on_invalid_rows(spec, invalid_df)
            write_tasks.append(partial(set_aside, run, spec, "staging", invalid_df))
        inserted_count, *_ = run_concurrently(parsed_df.sparkSession, *write_tasks)
    run.log(
        spec.name,
        "staging",
        **counts,
        rows_inserted=inserted_count,
        rows_total=existing_count + inserted_count,
    )
    return inserted_count


def load_core(
    run: PipelineRun,
    spec: DatasetSpec,
    staged: DataFrame | None = None,
    *,
    strict: bool = False,
) -> int:
    """Insert the first version of each staged case not yet in core. Defaults to all of staging.

    Versions that reference an unknown dimension member are quarantined. In ``strict`` mode, the
    load fails instead if such a version would become a fact.
    """
    if staged is None:
        staged = run.warehouse.staging(spec).read()
    core = run.warehouse.core(spec)
    existing_count = core.count()
    validated_df = quality.with_orphan_flags(staged, run.warehouse.parents(spec))
    validated_df = validated_df.withColumnRenamed("orphans", "reasons")
    if strict:
        new_df = anti_join_stored(
            staging.get_first_versions(validated_df, spec), core.read(), core.key
        )
        raise_on_invalid_rows(spec, new_df.filter("reasons != ''"))
    counts, inserted_count = run_concurrently(
        core.spark,
        lambda: quarantine_orphans(run, spec, validated_df),
        lambda: insert_facts(run, spec, validated_df.filter("reasons = ''")),
    )
    run.log(
        spec.name,
        "core",
        **counts,
        rows_inserted=inserted_count,
        rows_total=existing_count + inserted_count,
    )
    return inserted_count


def compute_staging_checks(warehouse: Warehouse, spec: DatasetSpec) -> DataFrame:
    """Count the total rows, null keys and orphan rows in the staging table."""
    staged = staging.with_core_key(warehouse.staging(spec).read(), spec)
    return quality.count_key_violations(staged, spec.core_key, warehouse.parents(spec))


def check_staging(run: PipelineRun, spec: DatasetSpec) -> bool:
    """Run :func:`compute_staging_checks`, log the result and return whether all checks passed."""
    checked_rows, null_keys, orphan_rows = compute_staging_checks(
        run.warehouse, spec
    ).first()
    passed = not (null_keys or orphan_rows)
    run.log(
        spec.name,
        "checks",
        status="passed" if passed else "failed",
        detail=f"null_keys={null_keys} orphan_rows={orphan_rows}",
        rows_read=checked_rows,
    )
    return passed


def insert_versions(
    run: PipelineRun, spec: DatasetSpec, rows: DataFrame, tag: str = ""
) -> int:
    """Insert the record versions not yet in staging, keeping the earliest delivery of each."""
    table = run.warehouse.staging(spec)
    rows = staging.with_row_hash(rows, spec)
    return table.append(run.stamp(_select_new_rows(rows, table)), tag)["rows"]


def insert_facts(run: PipelineRun, spec: DatasetSpec, rows: DataFrame) -> int:
    """Insert the earliest version of each business key not yet in core."""
    table = run.warehouse.core(spec)
    versions_df = staging.with_core_key(
        rows.select(*spec.fields, *staging.LANDING_ORDER), spec
    )
    new_df = _select_new_rows(versions_df, table, spec.surrogate_key)
    return table.append(run.stamp(new_df, source="staging"))["rows"]


def _select_new_rows(
    rows: DataFrame, table: Table, surrogate_key: str | None = None
) -> DataFrame:
    """Return the earliest row for each key not in the table, assigning surrogate keys if requested.

    Rows are selected by key first, and only then fetched in full. If the table is empty, every key
    is new, so a single shuffle of the full rows does both.
    """
    if not table.count() and not surrogate_key:
        return first_per_key(rows, table.key, staging.LANDING_ORDER)
    selected_df = get_first_rows_for_new_keys(rows, table, staging.LANDING_ORDER)
    if surrogate_key:
        selected_df = with_surrogate_keys(
            selected_df, table.read(), surrogate_key, table.key
        )
    return fetch_selected_rows(rows, selected_df)


def _read_files(spec: DatasetSpec, files: FileSet, counts_only: bool) -> ParsedFiles:
    if spec.file_format == "csv":
        return read_csv_files(files, counts_only=counts_only)
    if spec.file_format == "minutes":
        return read_minutes_files(files, spec.raw_dir)
    return read_json_files(
        files, counts_only=counts_only, arrays=spec.file_format == "json"
    )


def _append_to_landing(
    run: PipelineRun, spec: DatasetSpec, parsed: ParsedFiles, tag: str
) -> None:
    landing_table = run.warehouse.landing(spec)
    existing_count = landing_table.count()
    write_tasks = [partial(landing_table.append, run.stamp(parsed.records), tag)]
    if parsed.rejects is not None:
        rejected_df = run.stamp(parsed.rejects, "landed_at")
        write_tasks.append(partial(set_aside, run, spec, "landing", rejected_df, tag))
    write_metrics, *rejected_counts = run_concurrently(
        landing_table.spark, *write_tasks
    )
    run.log(
        spec.name,
        "landing",
        rows_read=write_metrics["rows"] + sum(rejected_counts),
        rows_set_aside=sum(rejected_counts),
        rows_inserted=write_metrics["rows"],
        rows_total=existing_count + write_metrics["rows"],
    )


def _count_validation_results(parsed_df: DataFrame) -> dict[str, int]:
    """Count the read, dropped and quarantined records for the audit log."""
    counts_df = parsed_df.selectExpr(
        "count(*) AS rows_read",
        f"count_if({staging.IS_DROPPED}) AS rows_dropped",
        f"count_if({staging.IS_SET_ASIDE}) AS rows_set_aside",
    )
    return counts_df.first().asDict()
