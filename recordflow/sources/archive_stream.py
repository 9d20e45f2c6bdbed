"""Streaming source over a growing Parquet archive of landed records.

Offsets are ``ingested_at`` timestamps, which mark when each record was added to the archive. Spark
stores them in the query checkpoint, so jobs do not need to track a cursor. Unlike Spark's file
stream source, this source is unaffected when the archive's files are compacted or rewritten.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from recordflow import paths, schemas
from recordflow.execution import register_pickle_by_value
from recordflow.sources.file_archive import resolve_filesystem

register_pickle_by_value(__name__)

_SCHEMA = schemas.to_ddl(schemas.LANDED_RECORDS)
_ARROW_TIMESTAMP = pa.timestamp("us", "UTC")
_ARROW_SCHEMA = pa.schema(
    zip(
        schemas.LANDED_RECORDS, [pa.string(), pa.int64(), pa.string(), _ARROW_TIMESTAMP]
    )
)
_INITIAL_OFFSET = -(2**63)
_BYTES_PER_TASK = 64 << 20


def read_archive_stream(
    spark: SparkSession, archive: str, dataset: str, until: int
) -> DataFrame:
    """Stream a dataset's records up to and including ``until``, in epoch microseconds.

    All records ingested at or before ``until`` must already be in the archive.
    """
    spark.dataSource.register(ArchiveSource)
    reader = spark.readStream.options(
        archive=paths.qualify_path(spark, archive), dataset=dataset
    )
    return reader.option("until", until).format(ArchiveSource.name()).load()


class ArchiveSource(DataSource):
    """Streaming data source that requires the options ``archive``, ``dataset`` and ``until``."""

    @classmethod
    def name(cls) -> str:
        return "landed_archive"

    def schema(self) -> str:
        return _SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ArchiveStreamReader(
            self.options["archive"], self.options["dataset"], int(self.options["until"])
        )


class _ArchiveStreamReader(DataSourceStreamReader):
    """Plan partitions by file size only. Tasks prune row groups outside the offset range."""

    def __init__(self, archive: str, dataset: str, until: int):
        self._archive = archive
        self._dataset = dataset
        self._until = until

    def initialOffset(self) -> dict:
        return {"until": _INITIAL_OFFSET}

    def latestOffset(self) -> dict:
        return {"until": self._until}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        file_system, root = resolve_filesystem(self._archive)
        input_partitions = [
            InputPartition(
                (file.path, slice(i, None, num_splits), start["until"], end["until"])
            )
            for file in _list_data_files(file_system, root)
            for num_splits in [math.ceil(file.size / _BYTES_PER_TASK)]
            for i in range(num_splits)
        ]
        return input_partitions or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        path, group_slice, after, until = partition.value
        file_system, _ = resolve_filesystem(self._archive)
        row_group_ids = [
            group.id
            for group in ds.ParquetFileFormat()
            .make_fragment(path, file_system)
            .row_groups[group_slice]
            if _may_overlap(group.statistics.get("ingested_at"), after, until)
        ]
        if not row_group_ids:
            return
        with pq.ParquetFile(
            path, filesystem=file_system, coerce_int96_timestamp_unit="us"
        ) as file:
            for batch in file.iter_batches(
                10_000, row_group_ids, ["dataset", *_ARROW_SCHEMA.names]
            ):
                dataset_batch = batch.filter(pc.equal(batch["dataset"], self._dataset))
                records = dataset_batch.select(_ARROW_SCHEMA.names).cast(_ARROW_SCHEMA)
                timestamps = records["ingested_at"].cast(pa.int64()).to_numpy()
                if len(
                    new_records := records.filter(
                        (timestamps > after) & (timestamps <= until)
                    )
                ):
                    yield new_records


def _list_data_files(file_system: fs.FileSystem, root: str) -> list[fs.FileInfo]:
    """List the non-hidden files under ``root``, or ``root`` itself if it is a file."""
    if (root_info := file_system.get_file_info(root)).is_file:
        return [root_info]
    entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
    return [
        info
        for info in entries
        if info.is_file and not re.search("/[_.]", info.path[len(root) :])
    ]


def _may_overlap(statistics: dict | None, after: int, until: int) -> bool:
    if not statistics:
        return True
    min_ts, max_ts = (
        pa.scalar(statistics[key], _ARROW_TIMESTAMP).value for key in ("min", "max")
    )
    return max_ts > after and min_ts <= until
