"""Queries that ingest raw files from the drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from recordflow import paths
from recordflow.operators.evictions import REPORT_VIEW, select_report_columns
from recordflow.operators.grouping import split_into_ranges
from recordflow.plans import audit, layers
from recordflow.plans.warehouse import Warehouse
from recordflow.queries.workspace import REPLAY_BATCHES, create_warehouse
from recordflow.registry import DATASETS, EVICTIONS, REQUESTS, DatasetSpec
from recordflow.sources.csv_files import detect_header_drift
from recordflow.sources.file_archive import unpack_files
from recordflow.sources.inputs import Inputs
from recordflow.streaming.landing import land_new_files

_LANDING_COLUMNS = ("source_file", "row_number", "data", "row_hash")


def evictions_landing_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count or failure of each eviction CSV file without loading any data."""
    drop_folder = Inputs(spark, data_dir).drop_folder(EVICTIONS.raw_dir)
    report = layers.load_dataset(
        Warehouse.fresh(spark, "dry-run"), "evictions", drop_folder
    )
    return report.select("source_file", "record_count", "status")


def evictions_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid eviction files into landing as JSON records, with row number and row hash."""
    return _land_dataset(Inputs(spark, data_dir), EVICTIONS)


def requests_json_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load service-request JSON objects into landing unchanged, with row number and row hash."""
    return _land_dataset(Inputs(spark, data_dir), REQUESTS)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eviction files whose header drift would cause staging to drop fields or records."""
    drop_folder = Inputs(spark, data_dir).drop_folder(EVICTIONS.raw_dir)
    return detect_header_drift(
        layers.get_dataset_files(spark, EVICTIONS, drop_folder), list(EVICTIONS.fields)
    )


def evictions_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eviction files through all layers of an empty warehouse and return the report view."""
    drop_folder = Inputs(spark, data_dir).drop_folder(EVICTIONS.raw_dir)
    warehouse = Warehouse.fresh(spark, "first-run")
    layers.load_dataset(warehouse, "evictions", drop_folder, dry_run=False, seed=True)
    view = select_report_columns(warehouse.core(EVICTIONS).read())
    view.createOrReplaceTempView(REPORT_VIEW)
    return view


def evictions_rerun_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eviction files twice and return audit row counts, showing that only landing grows."""
    drop_folder = Inputs(spark, data_dir).drop_folder(EVICTIONS.raw_dir)
    warehouse = Warehouse.fresh(spark, "rerun")
    for _ in range(2):
        layers.load_dataset(
            warehouse, "evictions", drop_folder, dry_run=False, seed=True
        )
    return audit.count_rows_per_layer(warehouse, EVICTIONS)


def requests_files_to_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request dumps through all layers and summarise record outcomes per file."""
    drop_folder = Inputs(spark, data_dir).drop_folder(REQUESTS.raw_dir)
    warehouse = Warehouse.fresh(spark, "request-files")
    layers.load_dataset(warehouse, "requests", drop_folder, dry_run=False)
    return audit.summarise_file_outcomes(warehouse, REQUESTS)


def crime_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping crime exports to one fact per incident number and offence code."""
    inputs = Inputs(spark, data_dir)
    spec = DATASETS["crime_exports"]
    warehouse = create_warehouse(inputs, "crime-exports", "districts")
    layers.load_dataset(
        warehouse, spec.name, inputs.drop_folder(spec.raw_dir), dry_run=False
    )
    return warehouse.core(spec).read().select(*spec.fields, "source_file")


def evictions_stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the eviction files into landing, restarting the stream after each batch of files."""
    files = Inputs(spark, data_dir).files_in(EVICTIONS.raw_dir)
    drop_folder = paths.new_scratch_folder(spark, "drop")
    warehouse = Warehouse.fresh(spark, "file-stream")
    for batch in split_into_ranges(files, unix_micros("modified_at"), REPLAY_BATCHES):
        unpack_files(batch, drop_folder)
        land_new_files(warehouse, EVICTIONS, drop_folder)
    land_new_files(warehouse, EVICTIONS, drop_folder)
    return warehouse.landing(EVICTIONS).read().select(*_LANDING_COLUMNS)


def _land_dataset(inputs: Inputs, spec: DatasetSpec) -> DataFrame:
    files = layers.get_dataset_files(
        inputs.spark, spec, inputs.drop_folder(spec.raw_dir)
    )
    warehouse = Warehouse.fresh(inputs.spark, "landing")
    with warehouse.run() as run:
        layers.land_files(run, spec, files, dry_run=False)
    return warehouse.landing(spec).read().select(*_LANDING_COLUMNS)
