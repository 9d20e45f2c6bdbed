"""List and read the files in a folder, splitting large files across tasks."""

from __future__ import annotations

import copy
import re
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import quote, urlsplit

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    split,
    unhex,
    url_decode,
)

from recordflow import paths
from recordflow.execution import new_intermediate_path, create_empty_df
from recordflow.operators.grouping import with_running_totals
from recordflow.schemas import Schema
from recordflow.sources.file_archive import copy_files, list_files

FILE_SIZES: Schema = {"name": "string", "size": "bigint"}

# A file is parsed by a single task unless it exceeds twice the folder's bytes per core. That
# threshold is clamped to these bounds: splitting has a fixed cost, and task memory is limited.
_MIN_SPLIT_FILE_BYTES = 4 << 20
MAX_WHOLE_FILE_BYTES = 32 << 20

# Spark's batch and streaming file readers skip these paths.
_HIDDEN_PATH_PATTERN = r"(?:^|/)[_.]"
# Hadoop cannot open a name with a colon, and would decompress a file with one of these extensions.
_UNSUPPORTED_PATH_PATTERN = r":|(?i)\.(?:bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\z"


class FileSet:
    """The files under a folder whose relative path (``name``) matches a regular expression.

    Spark's readers skip empty files and names starting with ``_`` or ``.``, and mishandle some
    other names. A ``FileSet`` includes these files too: executors copy them to safe names that
    Spark can read. A file's name and size never affect the content read from it. A missing folder
    is treated as empty.

    ``only`` restricts the set to names previously listed by Spark, and ``hidden`` to a DataFrame
    returned by :meth:`hidden_files`. Passing either avoids listing the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pattern: str = "(?s).*",
        *,
        only: Sequence[str] | None = None,
        hidden: DataFrame | None = None,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        self.spark = spark
        self.folder = paths.qualify_path(spark, folder)
        self._pattern = pattern
        self._hidden = hidden
        self._whole_file_bytes = whole_file_bytes
        # Spark and Hadoop format the same folder URI in several ways, but its depth is constant.
        depth = urlsplit(quote(self.folder, safe=":/@")).path.rstrip("/").count("/")
        self._prefix = rf"^[^:]*:(?://[^/]*)?(?:/[^/]*){{{depth}}}/"
        if (
            only is not None
            or hidden is not None
            or not paths.exists(spark, self.folder)
        ):
            self._open([f"{self.folder}/{name}" for name in only or ()])
            return
        file_count, total_bytes = paths.get_folder_size(spark, self.folder)
        split_threshold = 2 * total_bytes // spark.sparkContext.defaultParallelism
        self._whole_file_bytes = min(
            whole_file_bytes, max(split_threshold, _MIN_SPLIT_FILE_BYTES)
        )
        if self._open([self.folder]) < file_count:
            self._hidden = list_files(spark, self.folder).filter(
                col("name").rlike(_HIDDEN_PATH_PATTERN)
            )

    def ending_in(self, suffix: str) -> FileSet:
        """Return the subset whose names end in ``suffix``. Reading it never opens other files."""
        subset = copy.copy(self)
        subset._pattern = f"(?:{self._pattern})(?<={re.escape(suffix)})"
        subset._counts = subset._count_files() if any(self._counts) else self._counts
        return subset

    def listing(self) -> DataFrame:
        """Return the ``name`` of every file."""
        return self._listed.filter(self._is_member()).union(
            self.hidden_files().select("name")
        )

    def hidden_files(self) -> DataFrame:
        """Return ``(name, size)`` for the files that Spark skips because of their names."""
        hidden_df = (
            create_empty_df(self.spark, FILE_SIZES)
            if self._hidden is None
            else self._hidden
        )
        return hidden_df.filter(self._is_member())

    def empty_files(self) -> DataFrame:
        """Return the ``name`` of each file that Spark skips only because it is empty."""
        listed_df = self._listed.filter(self._is_member())
        return listed_df.join(self._scanned.select("name"), "name", "left_anti")

    def contents(self) -> DataFrame:
        """Return ``(name, content)`` for every file, for processing that needs whole documents."""
        empty_files_df = self.empty_files().withColumn("content", lit(b""))
        return self._contents(lit(True)).union(empty_files_df)

    def small_texts(self) -> DataFrame:
        """Return ``(name, text)`` for files small enough for one task, with any BOM removed."""
        text = regexp_replace(col("content").cast("string"), r"^\x{FEFF}", "")
        return self._contents(~self._is_large()).select("name", text.alias("text"))

    def has_large_files(self) -> bool:
        """Return whether any file is too large for :meth:`small_texts`."""
        return bool(self._counts["large"])

    def large_files(self) -> DataFrame:
        """Return ``(name, size)`` for the files that are too large for :meth:`small_texts`."""
        sizes_df = self._scanned.select(*FILE_SIZES).union(self.hidden_files())
        return sizes_df.filter(self._is_large())

    def large_pieces(self, separator: str, end_offset: int = 2**63 - 1) -> DataFrame:
        """Split large files on ``separator`` into ``(name, size, split, piece, seq)`` fragments.

        ``(split, seq)`` orders the fragments within a file. Each input split has a bounded size and
        is identified by its starting byte offset. Only splits that start before ``end_offset`` are
        read.
        """
        fragments_df = create_empty_df(
            self.spark, FILE_SIZES | {"split": "bigint", "piece": "string"}
        )
        if self._roots:
            fragments_df = fragments_df.union(
                self._load("text", "value", lineSep=separator).filter(
                    ~_is_unsupported_path()
                )
            )
        if self._counts["copied"]:
            fragments_df = fragments_df.union(
                self._load_copies("text", "value", lineSep=separator)
            )
        fragments_df = fragments_df.filter(
            self._is_member() & self._is_large() & (col("split") < end_offset)
        )
        return fragments_df.withColumn("seq", monotonically_increasing_id())

    def lines(self, *, skip_blank: bool = False) -> DataFrame:
        """Return ``(name, line_no, line)`` rows, numbered from 1. Skipped lines are not counted."""

        def should_keep(line: Column) -> Column:
            return line.rlike(r"\P{IsWhite_Space}") if skip_blank else lit(True)

        line_array = F.filter(
            split(regexp_replace("text", r"\n\z", ""), "\n"), should_keep
        )
        lines_df = self.small_texts().select("name", posexplode(line_array))
        lines_df = lines_df.selectExpr("name", "pos + 1L AS line_no", "col AS line")
        if not self.has_large_files():
            return lines_df
        fragments_df = self.large_pieces("\n").filter(should_keep(col("piece")))
        numbered_df = with_running_totals(
            fragments_df.withColumn("line_no", lit(1)),
            "name",
            "split",
            "seq",
            sums=["line_no"],
        )
        return lines_df.unionByName(
            numbered_df.selectExpr("name", "line_no", "piece AS line")
        )

    @cached_property
    def _counts(self) -> Row:
        return self._count_files()

    def _count_files(self) -> Row:
        """Count the ``large`` files and the files that must be ``copied`` to safe names."""
        files_df = self._scanned.select(*FILE_SIZES).union(self.hidden_files())
        needs_copy = _is_unsupported_path() | col("name").rlike(_HIDDEN_PATH_PATTERN)
        counts = count_if(self._is_large()).alias("large"), count_if(needs_copy).alias(
            "copied"
        )
        return files_df.agg(*counts).first()

    @cached_property
    def _copies(self) -> FileSet:
        """Scratch copies of the files with hidden or unsupported names.

        Names are hex-encoded, and long names are split into nested folders.
        """
        folder = new_intermediate_path(self.spark)
        to_copy_df = (
            self._scanned.filter(_is_unsupported_path())
            .select(*FILE_SIZES)
            .union(self.hidden_files())
        )
        alias = regexp_replace(F.hex("name"), "(.{200})(?=.)", "$1-/").alias("alias")
        num_partitions = min(
            self._counts["copied"], self.spark.sparkContext.defaultParallelism
        )
        copy_files(
            to_copy_df.select("name", alias).repartition(num_partitions),
            self.folder,
            folder,
        )
        return FileSet(self.spark, folder)

    def _load_copies(self, file_format: str, column: str, **options: str) -> DataFrame:
        original_name = unhex(replace("name", lit("-/"))).cast("string")
        return self._copies._load(file_format, column, **options).withColumn(
            "name", original_name
        )

    def _contents(self, predicate: Column) -> DataFrame:
        contents_df = self._scanned.filter(predicate & ~_is_unsupported_path()).select(
            "name", "content"
        )
        if not self._counts["copied"]:
            return contents_df
        copies_df = self._load_copies("binaryFile", "content").filter(
            predicate & self._is_member()
        )
        empty_files_df = self.hidden_files().filter("size = 0").select("name", lit(b""))
        return contents_df.union(copies_df.select("name", "content")).union(
            empty_files_df
        )

    def _open(self, roots: list[str]) -> int:
        """List the given folder or files once with Spark, and return the number of files found."""
        self._roots = roots
        schema = FILE_SIZES | {"content": "binary"}
        self._scan = (
            self._load("binaryFile", "content")
            if roots
            else create_empty_df(self.spark, schema)
        )
        urls_df, file_count = paths.list_input_files(self._scan)
        self._listed = urls_df.select(self._name_in("url"))
        return file_count

    @property
    def _scanned(self) -> DataFrame:
        return self._scan.filter(self._is_member())

    def _is_member(self) -> Column:
        """Match the file pattern. Like other name and size filters, it prunes files unopened."""
        return col("name").rlike(rf"^(?:{self._pattern})\z")

    def _is_large(self) -> Column:
        return col("size") > self._whole_file_bytes

    def _name_in(self, url_column: str) -> Column:
        encoded_name = regexp_replace(url_column, self._prefix, "")
        return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("name")

    def _load(self, file_format: str, column: str, **options: str) -> DataFrame:
        reader = self.spark.read.format(file_format).options(
            recursiveFileLookup=True, **options
        )
        return reader.load([paths.escape_glob(root) for root in self._roots]).select(
            self._name_in("_metadata.file_path"),
            col("_metadata.file_size").alias("size"),
            col("_metadata.file_block_start").alias("split"),
            column,
        )


def _is_unsupported_path() -> Column:
    return col("name").rlike(_UNSUPPORTED_PATH_PATTERN)
