"""Spark execution helpers for materialisation, caching, partitioning and broadcast sizing."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    expr,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from recordflow import paths
from recordflow.schemas import Schema, conform_to_schema, to_ddl

MAX_BROADCAST_BYTES = 8 << 20

_intermediate_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins against it."""
    return conform_to_schema(spark.range(0), schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from mappings without starting Python workers.

    Missing values become null.
    """
    if not rows:
        return create_empty_df(spark, schema)
    columns = {name: [row.get(name) for row in rows] for name in schema}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects a ``rows`` count and ``metrics`` on the next action."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, expr("count(*) AS rows"), *aliased_metrics),
        observation,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialised inside the block on exit, rather than when the application ends.

    DataFrames created inside the block must not be used after it exits.
    """
    with paths.temporary_folder(spark, "intermediate") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique shared path that lives until the current scope, or else the application, ends."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _intermediate_folders:
        _intermediate_folders[app_id] = paths.new_scratch_folder(spark, "intermediate")
    return f"{_scope_folder.get() or _intermediate_folders[app_id]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the
    result's on-disk size, so Spark broadcasts it in a join only if it is small.
    """
    spark = rows.sparkSession
    path = new_intermediate_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(paths.escape_glob(path))


def materialize_and_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialise ``rows`` and, in the same pass, count all rows or those matching ``where``."""
    metrics = {} if where is None else {"matching": count_if(where)}
    rows, observation = observe_metrics(rows, **metrics)
    materialized_df = materialize(rows)
    return materialized_df, observation.get["matching" if metrics else "rows"]


def materialize_and_measure(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``rows`` and, in the same pass, measure their JSON-serialised size in bytes."""
    rows, observation = observe_metrics(rows, size=_total_json_bytes(rows))
    materialized_df = materialize(rows)
    return materialized_df, observation.get["size"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor() as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. Passing the columns through a generator blocks that predicate pushdown.
    """
    struct_array = array(
        struct(*(column.alias(name) for name, column in columns.items()))
    )
    return (
        rows.select("*", struct_array.alias("_packed"))
        .drop(*columns)
        .selectExpr("* EXCEPT (_packed)", "inline_outer(_packed)")
    )


def repartition_small_scan(
    rows: DataFrame, *partition_cols: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan with too few splits across all cores. A large scan is returned unchanged.

    If ``rows`` is more than a plain scan, pass the underlying scan as ``scan``.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = (rows if scan is None else scan).rdd.getNumPartitions()
    return (
        rows.repartition(parallelism, *partition_cols)
        if num_splits * 2 <= parallelism
        else rows
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate for ``rows`` without running a job. May be inaccurate."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the measured JSON-serialised size of ``rows`` is at most ``max_bytes``."""
    return rows.select(_total_json_bytes(rows)).first()[0] <= max_bytes


def _total_json_bytes(rows: DataFrame) -> Column:
    return zeroifnull(F.sum(octet_length(to_json(struct(*rows.columns)))))
