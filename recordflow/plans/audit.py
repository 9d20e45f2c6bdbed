"""Audit reports on past loads, built from the warehouse's logs and layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, dense_rank, lit

from recordflow.plans.warehouse import Warehouse
from recordflow.registry import DatasetSpec


def count_rows_per_layer(warehouse: Warehouse, spec: DatasetSpec) -> DataFrame:
    """Return the read, inserted and total row counts per layer for each run of a dataset."""
    run_no = dense_rank().over(Window.partitionBy("dataset").orderBy("run_at"))
    return (
        warehouse.audit_log()
        .read()
        .filter(
            (col("dataset") == spec.name)
            & col("stage").isin("landing", "staging", "core")
        )
        .select(
            run_no.alias("run_no"), "stage", "rows_read", "rows_inserted", "rows_total"
        )
    )


def summarise_file_outcomes(warehouse: Warehouse, spec: DatasetSpec) -> DataFrame:
    """Count each file's landed records by outcome: rejected, duplicate, later version or fact."""
    is_hash_keyed = "key_kind = 'hash'" if spec.fallback_key else "false"
    layers = {
        "landed": warehouse.landing(spec).read(),
        "rejected": warehouse.quarantine(spec).read().filter("stage = 'staging'"),
        "staged": warehouse.staging(spec).read(),
        "facts": warehouse.core(spec).read(),
        "hash_keyed": warehouse.core(spec).read().filter(is_hash_keyed),
    }
    labelled_dfs = (
        df.select("source_file", lit(name).alias("layer"))
        for name, df in layers.items()
    )
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("source_file")
        .agg(*(count_if(col("layer") == name).alias(name) for name in layers))
        .selectExpr(
            "source_file",
            "landed",
            "rejected",
            "landed - rejected - staged AS repeats",
            "staged - facts AS later_versions",
            "facts",
            "hash_keyed",
        )
    )
