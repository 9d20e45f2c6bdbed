"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from recordflow import schemas
from recordflow.execution import create_literal_df
from recordflow.sources.tables import Table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def at(day: int, month: int = 1, year: int = 2024) -> datetime:
    return datetime(year, month, day, tzinfo=timezone.utc)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def create_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[tuple]
) -> DataFrame:
    return create_literal_df(spark, [dict(zip(schema, row)) for row in rows], schema)


def create_landing_df(
    spark: SparkSession, *batches: tuple[str, datetime, list]
) -> DataFrame:
    """Build a landing DataFrame from ``(file name, ingestion time, records)`` batches.

    String records are used as is; all other records are serialized to JSON.
    """
    rows = [
        (
            file_name,
            row_number,
            record if isinstance(record, str) else json.dumps(record),
            ingested_at,
        )
        for file_name, ingested_at, records in batches
        for row_number, record in enumerate(records, 1)
    ]
    return create_df(spark, schemas.LANDED_RECORDS, rows)


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match on the columns of ``expected``, ignoring order and floating-point error."""
    assert len(actual) == len(expected)
    if not expected:
        return
    is_float = {
        name: any(isinstance(row[name], float) for row in expected)
        for name in expected[0]
    }
    columns = sorted(is_float, key=is_float.get)
    actual_rows, expected_rows = (
        sorted(
            (tuple(_normalize_value(row[name]) for name in columns) for row in rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(_values_match, actual_row, expected_row)):
            raise AssertionError(
                f"{columns}\n  got    {actual_row}\n  wanted {expected_row}"
            )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def crash_before_writing(table_name):
    """Inject a failure before any write to the given table and assert that the block raises it."""
    original_write = Table._write

    def failing_write(table, *args):
        if table.path.endswith(table_name):
            raise RuntimeError("made-up crash")
        return original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield


def measure_bytes_read(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Run a job and return its sorted rows and the total bytes read from files of any format."""

    def get_total_bytes_read() -> int:
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    # Vectored reads bypass Hadoop's counters, and its read-ahead adds 64 KB to every small read.
    measurement_conf = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "fs.file.impl.disable.cache": "true",
        "io.file.buffer.size": "512",
    }
    for name, value in measurement_conf.items():
        spark.conf.set(name, value)
    try:
        bytes_before = get_total_bytes_read()
        return collect_tuples(job()), get_total_bytes_read() - bytes_before
    finally:
        for name in measurement_conf:
            spark.conf.unset(name)


def count_rows_scanned(df: DataFrame, path: str) -> int:
    """Execute ``df`` and count the rows output by its Parquet scans under ``path``."""
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in _find_parquet_scans(df, path)
    )


def count_buckets_scanned(df: DataFrame, path: str) -> int:
    """Execute ``df`` and count the distinct buckets scanned in the table under ``path``."""
    partitions = [
        partition
        for scan in _find_parquet_scans(df, path)
        for partition in scan.inputRDD().partitions()
    ]
    file_paths = [
        file.urlEncodedPath() for partition in partitions for file in partition.files()
    ]
    return len({re.search(r"_(\d+)\.[^/]*$", file_path)[1] for file_path in file_paths})


def _find_parquet_scans(df: DataFrame, path: str) -> list:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return [
        scan
        for scan in map(leaves.apply, range(leaves.size()))
        if scan.nodeName().startswith("Scan parquet")
        and path in scan.relation().location().rootPaths().toString()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, without truncating scan metadata."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)
