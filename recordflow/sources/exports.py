"""Versioned exports of a view, published atomically and recorded in a version log."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from recordflow import paths
from recordflow.execution import create_literal_df, create_empty_df, observe_metrics
from recordflow.schemas import Schema, conform_to_schema, to_ddl
from recordflow.sources.tables import Table

VERSION_LOG: Schema = {
    "version_no": "int",
    "exported_at": "timestamp",
    "source_view": "string",
    "row_count": "bigint",
    "folder": "string",
}

# RFC 4180, with null as an empty field and '' as a pair of quotes. Whitespace is preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable and are read by a single task, so keep each file small.
_ROWS_PER_FILE = 1_000_000


class VersionedExport:
    """A folder of versioned CSV or Parquet exports of a view.

    Each export is written to its own subfolder and committed by appending to the version log.
    Readers use the latest log entry, so they never see a partially written export.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema, file_format: str = "csv"
    ):
        if file_format not in ("csv", "parquet"):
            raise ValueError(f"Cannot publish as {file_format!r}")
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.file_format = file_format
        self._options = _CSV_DIALECT if file_format == "csv" else {}
        self._log = Table(spark, f"{folder}/versions", VERSION_LOG)

    def publish(
        self,
        df: DataFrame,
        source_view: str,
        *,
        enabled: bool = False,
        exported_at: datetime | None = None,
    ) -> int | None:
        """Publish a new version and return its row count. Does nothing unless ``enabled``."""
        if not enabled:
            return None
        version_no = len(self._log.tags()) + 1
        version_folder = f"v{version_no:06d}-{uuid.uuid4().hex[:8]}"
        export_df, observation = observe_metrics(conform_to_schema(df, self.schema))
        writer = export_df.write.options(
            **self._options, maxRecordsPerFile=_ROWS_PER_FILE
        )
        writer.save(f"{self.folder}/{version_folder}", self.file_format)
        log_entry = {
            "version_no": version_no,
            "exported_at": exported_at or datetime.now(timezone.utc),
            "source_view": source_view,
            "row_count": observation.get["rows"],
            "folder": version_folder,
        }
        self._log.append(
            create_literal_df(self.spark, [log_entry], VERSION_LOG), tag=version_folder
        )
        return log_entry["row_count"]

    def current_folder(self) -> str | None:
        """Return the path of the latest version, or ``None`` if nothing has been published."""
        version_folders = self._log.tags()
        return f"{self.folder}/{version_folders[-1]}" if version_folders else None

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        folder = self.current_folder()
        if folder is None:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).options(**self._options)
        if self.file_format == "csv":
            # By default Spark reads a quoted empty string as null and treats NUL as an escape.
            reader.options(
                multiLine=True,
                nullValue=uuid.uuid4().hex,
                charToEscapeQuoteEscaping='"',
            )
        return reader.load(paths.escape_glob(folder), self.file_format)

    def versions(self) -> DataFrame:
        """Return the version log, with one row per completed export."""
        return self._log.read()
