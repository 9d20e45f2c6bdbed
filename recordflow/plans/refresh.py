"""Incrementally refresh a service-request warehouse and its indexes."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull

from recordflow.execution import (
    run_concurrently,
    create_literal_df,
    materialize_and_count,
    scratch_scope,
)
from recordflow.operators.encoders import Encoder
from recordflow.plans import layers
from recordflow.plans.cases import CaseIndex
from recordflow.plans.corpus import embed_requests, search_table
from recordflow.plans.key_index import DEFAULT_BUCKETS, KeyIndex
from recordflow.plans.search import validate_encoder, update_indexes
from recordflow.plans.warehouse import PipelineRun
from recordflow.plans.word_index import WordIndex
from recordflow.registry import REQUESTS, DatasetSpec
from recordflow.sources.files import FILE_SIZES

# Approximate limit on files per landing batch, since their names are collected to the driver.
_FILES_PER_WRITE = 10_000


def refresh_requests(
    run: PipelineRun,
    drop_folder: str,
    encoder: Encoder,
    spec: DatasetSpec = REQUESTS,
    key_buckets: int = DEFAULT_BUCKETS,
) -> bool:
    """Load new files through all layers and update the indexes. Return whether there was new data.

    Each stage reads only the rows added upstream since the last completed refresh, and checks their
    keys against a key index, created with ``key_buckets`` buckets if the table has none. Stored rows
    are never updated. Every stage is idempotent, so a failed refresh can safely be rerun.
    """
    warehouse = run.warehouse
    validate_encoder(warehouse, encoder)
    tables = {
        "landing": warehouse.landing(spec),
        "staging": warehouse.staging(spec),
        "core": warehouse.core(spec),
        "search": search_table(warehouse),
    }
    progress_table = warehouse.table(
        f"progress/refresh-{spec.name}", dict.fromkeys(tables, "bigint")
    )
    processed_versions = (
        progress_table.read()
        .agg(*(zeroifnull(F.max(name)).alias(name) for name in tables))
        .first()
    )

    def get_current_versions() -> dict[str, int]:
        return {name: table.version() for name, table in tables.items()}

    def read_new_rows(name: str) -> DataFrame:
        return tables[name].read_since(processed_versions[name])

    with scratch_scope(warehouse.spark):
        land_unprocessed_files(run, spec, drop_folder)
        if get_current_versions() == processed_versions.asDict():
            run.log(spec.name, "refresh", detail="nothing new", rows_inserted=0)
            return False
        keyed_tables = [tables[name] for name in ("staging", "core", "search")]
        key_indexes = [
            KeyIndex.of(table) or KeyIndex(table, key_buckets) for table in keyed_tables
        ]
        layers.load_staging(run, spec, read_new_rows("landing"))
        layers.load_core(run, spec, read_new_rows("staging"))
        embed_requests(run, read_new_rows("core"), encoder)
        indexing_task = partial(
            update_indexes, run, encoder, spec, read_new_rows("search")
        )
        run_concurrently(
            warehouse.spark, indexing_task, *(index.catch_up for index in key_indexes)
        )
    progress_table.append(
        create_literal_df(
            warehouse.spark, [get_current_versions()], progress_table.schema
        )
    )
    return True


def compact_indexes(run: PipelineRun, spec: DatasetSpec = REQUESTS) -> None:
    """Compact the files that refreshes have added to the inverted, case and key indexes.

    Query results are unaffected. Without compaction, lookups open more files with every delivery.
    """
    warehouse = run.warehouse
    keyed_tables = (
        warehouse.staging(spec),
        warehouse.core(spec),
        search_table(warehouse),
    )
    run_concurrently(
        warehouse.spark,
        lambda: WordIndex(warehouse).compact(run),
        lambda: CaseIndex(warehouse, spec).compact(run),
        *(index.compact for index in map(KeyIndex.of, keyed_tables) if index),
    )


def land_unprocessed_files(
    run: PipelineRun, spec: DatasetSpec, drop_folder: str
) -> None:
    """Land each file that is not yet in the file log exactly once. No other files are opened.

    File names are checkpointed first, so an interrupted batch is retried with the same files.
    """
    spark = run.warehouse.spark
    file_log = run.warehouse.file_log()
    claims_table = run.warehouse.table(f"progress/claimed-{spec.name}", FILE_SIZES)
    logged_df = file_log.read().filter(
        (col("dataset") == spec.name) & (col("status") != "prepared")
    )
    known_files_df = (
        claims_table.read().select("name").union(logged_df.select("source_file"))
    )
    source_files = layers.get_dataset_files(spark, spec, drop_folder)
    new_files_df = source_files.listing().join(known_files_df, "name", "left_anti")
    new_files_df, file_count = materialize_and_count(
        new_files_df.join(source_files.hidden_files(), "name", "left")
    )
    batch_count = math.ceil(file_count / _FILES_PER_WRITE)
    for batch_index in range(batch_count):
        batch_df = new_files_df.filter(
            pmod(xxhash64("name"), lit(batch_count)) == batch_index
        )
        claims_table.append(batch_df, f"refresh-{spec.name}-{claims_table.version()}")

    completed_tags = set(file_log.tags())
    for tag in (tag for tag in claims_table.tags() if tag not in completed_tags):
        batch_df = claims_table.read_tag(tag)
        visible_names = [
            row["name"] for row in batch_df.filter("size IS NULL").collect()
        ]
        hidden_files_df = batch_df.filter("size IS NOT NULL")
        files = layers.get_dataset_files(
            spark, spec, drop_folder, only=visible_names, hidden=hidden_files_df
        )
        layers.land_files(run, spec, files, dry_run=False, tag=tag)
