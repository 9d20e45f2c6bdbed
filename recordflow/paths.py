"""Path utilities built on the Hadoop FileSystem API, supporting any URI scheme Spark can read."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to strings in bulk, avoiding one Py4J call per element."""
    if not java_array:
        return []
    return (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(java_array)
        .mkString("\0")
        .split("\0")
    )


def _statuses_to_paths(spark: SparkSession, statuses) -> list[str]:
    if not statuses:
        return []
    return _java_array_to_strings(
        spark,
        _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses),
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme and without a trailing slash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fail if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return _statuses_to_paths(spark, file_system.globStatus(hadoop_path))


def list_input_files(scan: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``url`` of each input file of a scan, including empty files, and the file count.

    The file list stays in the JVM, which already holds it, and is never transferred to Python.
    """
    spark = scan.sparkSession
    urls = scan._jdf.inputFiles()
    url_dataset = spark._jsparkSession.createDataset(
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(urls).toList(),
        _get_jvm_class(spark, "org.apache.spark.sql.Encoders").STRING(),
    )
    return DataFrame(url_dataset.toDF(), spark).toDF("url"), len(urls)


def get_folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def new_shared_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the session's checkpoint folder, accessible to all executors.

    On a cluster, that folder must be configured with ``spark.checkpoint.dir``. Only a local session
    without the setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/recordflow/{label}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder for intermediate files that is deleted when the application exits."""
    folder = new_shared_folder(spark, label)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a shared folder and delete it when the context exits."""
    folder = new_shared_folder(spark, label)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)
