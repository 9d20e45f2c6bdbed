"""Layered warehouse tables and the audited pipeline runs that write to them."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recordflow import paths, schemas
from recordflow.execution import create_literal_df
from recordflow.registry import DatasetSpec
from recordflow.schemas import Schema
from recordflow.sources.exports import VersionedExport
from recordflow.sources.tables import Table

logger = logging.getLogger(__name__)

# Schema and key columns of each dimension table.
DIMENSIONS = {
    "districts": (schemas.DISTRICTS, ["district"]),
    "supervisors": (schemas.SUPERVISORS, ["supervisor_id"]),
    "supervisor_terms": (schemas.SUPERVISOR_TERMS, ["supervisor_id", "valid_from"]),
    "vote_files": (schemas.VOTE_FILES, ["file_no"]),
}


class Warehouse:
    """A catalog of the tables under a root directory. Construction performs no I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse under the session's checkpoint directory."""
        return cls(spark, paths.new_shared_folder(spark, label))

    def table(self, name: str, schema: Schema, **kwargs) -> Table:
        """Return the table at a path relative to the root, forwarding ``kwargs`` to ``Table``."""
        return Table(self.spark, f"{self.root}/{name}", schema, **kwargs)

    def landing(self, spec: DatasetSpec) -> Table:
        """Return the landing table: all raw records as JSON, including duplicates."""
        return self.table(spec.landing_table, schemas.LANDING)

    def staging(self, spec: DatasetSpec) -> Table:
        """Return the staging table: one typed row per distinct record version."""
        return self.table(spec.staging_table, spec.staging_schema, key=["row_hash"])

    def core(self, spec: DatasetSpec) -> Table:
        """Return the core fact table: one row per business key."""
        return self.table(spec.core_table, spec.core_schema, key=spec.core_key)

    def quarantine(self, spec: DatasetSpec) -> Table:
        """Return the quarantine table: records rejected by any stage, with the reasons."""
        key = ["stage", *schemas.LINEAGE]
        return self.table(f"quarantine/{spec.name}", schemas.QUARANTINE, key=key)

    def dimension(self, name: str) -> Table:
        """Return the named dimension table from ``DIMENSIONS``."""
        schema, key = DIMENSIONS[name]
        return self.table(f"dimensions/{name}", schema, key=key)

    def parents(
        self, spec: DatasetSpec, columns: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Map each foreign key in ``columns`` (default: ``spec.fields``) to its dimension."""
        return {
            column: self.dimension(name).read()
            for column, name in spec.foreign_keys.items()
            if column in (columns or spec.fields)
        }

    def derived(self, name: str) -> DataFrame:
        """Read the latest version of a :meth:`PipelineRun.rewrite` table, e.g. ``core/votes``."""
        return self.spark.read.parquet(
            paths.escape_glob(self.table(name, {}).latest_folder())
        )

    def audit_log(self) -> Table:
        """Return the audit log of row counts read and written per run and stage."""
        return self.table("audit/stages", schemas.AUDIT)

    def file_log(self) -> Table:
        """Return the log of each input file's processing status."""
        return self.table("audit/files", schemas.FILE_LOG)

    def publication(
        self, name: str, schema: Schema, file_format: str = "csv"
    ) -> VersionedExport:
        """Return the versioned export of a published view."""
        return VersionedExport(
            self.spark, f"{self.root}/published/{name}", schema, file_format
        )

    def progress_folder(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, kept alongside its output tables."""
        return f"{self.root}/progress/{job_name}"

    @contextmanager
    def run(self, at: datetime | None = None) -> Iterator[PipelineRun]:
        """Start a run with one load timestamp. Audit rows are written on exit, even on failure."""
        run = PipelineRun(self, at or datetime.now(timezone.utc))
        try:
            yield run
        except Exception as error:
            run.log(
                None, "run", status="failed", detail=f"{type(error).__name__}: {error}"
            )
            raise
        finally:
            if run.entries:
                audit_df = create_literal_df(self.spark, run.entries, schemas.AUDIT)
                self.audit_log().append(audit_df.coalesce(1))


class PipelineRun:
    """A single execution of one or more stages against a warehouse."""

    def __init__(self, warehouse: Warehouse, at: datetime):
        self.warehouse = warehouse
        self.at = at.astimezone(timezone.utc)
        self.entries: list[dict] = []

    def stamp(
        self, df: DataFrame, column: str = "ingested_at", **literals: str
    ) -> DataFrame:
        """Set ``column`` to the run's load timestamp and add ``literals`` as constant columns."""
        values = literals | {column: self.at}
        return df.withColumns({name: lit(value) for name, value in values.items()})

    def rewrite(self, dataset: str, table_name: str, df: DataFrame) -> DataFrame:
        """Fully refresh a derived table, log its row count, and read it back."""
        table = self.warehouse.table(table_name, dict(df.dtypes))
        row_count = table.replace(df)["rows"]
        self.log(
            dataset,
            "rewrite",
            detail=table_name,
            rows_inserted=row_count,
            rows_total=row_count,
        )
        return table.read()

    def log(
        self,
        dataset: str | None,
        stage: str,
        *,
        status: str = "done",
        detail: str | None = None,
        **counts: int,
    ) -> None:
        """Add an audit row. Keys of ``counts`` must match the audit log's ``rows_*`` columns."""
        if unknown_columns := set(counts) - set(schemas.AUDIT):
            raise ValueError(f"The audit log has no columns {sorted(unknown_columns)}")
        logger.info("%s %s %s %s %s", dataset, stage, status, detail or "", counts)
        entry = {"dataset": dataset, "stage": stage, "status": status, "detail": detail}
        self.entries.append({"run_at": self.at} | entry | counts)
