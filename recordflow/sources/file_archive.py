"""Write and copy individual files on executors, with exact control over file names.

Spark's writers generate their own file names and its readers skip some files, so these helpers
use Arrow's file systems instead.
"""

from __future__ import annotations

import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from recordflow import paths
from recordflow.execution import (
    create_literal_df,
    materialize_and_count,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and the path within it."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def read_file(file_system: fs.FileSystem, path: str) -> bytes:
    """Read a file's raw bytes without decompressing, regardless of its extension."""
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def write_file_atomically(
    file_system: fs.FileSystem, root: str, name: str, content: pa.Buffer
) -> None:
    """Write to a temporary file, then rename it. A no-op if the target has identical content."""
    if name.startswith("/") or ".." in name.split("/"):
        raise ValueError(f"{name!r} lies outside the folder")
    target_path = f"{root}/{name}"
    temp_path = f"{root}/.partial-{uuid.uuid4().hex}"
    if file_system.get_file_info(target_path).is_file:
        if read_file(file_system, target_path) != content.to_pybytes():
            raise FileExistsError(f"{target_path} exists with other content")
        return
    file_system.create_dir(posixpath.dirname(target_path))
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, target_path)


def unpack_files(files_df: DataFrame, folder: str) -> int:
    """Write each ``(file_path, file_text)`` row as a UTF-8 file under ``folder``; return the count.

    Writes are atomic, so a retried or failed task never leaves a partially written target file.
    Existing files are never overwritten.
    """
    folder = paths.qualify_path(files_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(folder)
        for batch in batches:
            for name, text in zip(batch["file_path"].to_pylist(), batch["file_text"]):
                write_file_atomically(file_system, root, name, text.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = files_df.select("file_path", "file_text").mapInArrow(
        write_batches, "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def copy_files(files_df: DataFrame, src_folder: str, dst_folder: str) -> None:
    """Copy each file from ``src_folder/<name>`` to ``dst_folder/<alias>`` on the executors."""
    src_folder, dst_folder = (
        paths.qualify_path(files_df.sparkSession, path)
        for path in (src_folder, dst_folder)
    )

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (src_fs, src_root), (dst_fs, dst_root) = resolve_filesystem(
            src_folder
        ), resolve_filesystem(dst_folder)
        for batch in batches:
            for file in batch.to_pylist():
                dst_path = f"{dst_root}/{file['alias']}"
                temp_path = f"{dst_root}/.{uuid.uuid4().hex}"
                dst_fs.create_dir(posixpath.dirname(dst_path))
                with (
                    src_fs.open_input_stream(
                        f"{src_root}/{file['name']}", compression=None
                    ) as src,
                    dst_fs.open_output_stream(temp_path, compression=None) as dst,
                ):
                    shutil.copyfileobj(src, dst)
                dst_fs.move(temp_path, dst_path)
            yield batch

    files_df.mapInArrow(copy_batches, files_df.schema).write.mode("append").format(
        "noop"
    ).save()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under ``folder`` as ``(name, size)`` rows.

    Executors list the folders breadth-first, so file names are never collected to the driver.
    """
    folder = paths.qualify_path(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(folder)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            if entries := file_system.get_file_info(
                fs.FileSelector(posixpath.join(root, name))
            ):
                yield pa.record_batch(
                    {
                        "name": [
                            posixpath.join(name, entry.base_name) for entry in entries
                        ],
                        "size": pa.array([entry.size for entry in entries], pa.int64()),
                    }
                )

    is_folder, files_by_level = isnull("size"), []
    folders_df = create_literal_df(spark, [{"name": ""}], {"name": "string"})
    folder_count = 1
    while folder_count:
        num_partitions = min(folder_count, spark.sparkContext.defaultParallelism)
        entries_df = folders_df.repartition(num_partitions).mapInArrow(
            list_entries, "name string, size bigint"
        )
        entries_df, folder_count = materialize_and_count(entries_df, is_folder)
        files_by_level.append(entries_df.filter(~is_folder))
        folders_df = entries_df.filter(is_folder)
    return reduce(DataFrame.union, files_by_level)
