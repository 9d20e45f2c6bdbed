"""Incrementally ingest new data into landing from a drop folder, an archive or a query."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from recordflow import paths, schemas
from recordflow.operators.keys import anti_join_stored
from recordflow.operators.landing import with_fingerprints
from recordflow.plans import layers
from recordflow.plans.warehouse import PipelineRun, Warehouse
from recordflow.registry import DatasetSpec
from recordflow.sources.archive_stream import read_archive_stream
from recordflow.sources.files import FILE_SIZES
from recordflow.streaming.batches import process_available_batches

# Caps the file names collected to the driver per batch. Remaining files go to later batches.
_FILES_PER_BATCH = 10_000

_FILE_STREAM_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

CURSORS: schemas.Schema = {"dataset": "string", "last_seen": "timestamp"}


def land_new_files(warehouse: Warehouse, spec: DatasetSpec, drop_folder: str) -> None:
    """Land each file of the dataset that this job has not seen before, exactly once."""
    spark = warehouse.spark
    job_name = f"land-{spec.name}"
    folder = paths.qualify_path(spark, f"{drop_folder}/{spec.raw_dir}")
    if not paths.exists(spark, folder):
        return

    def land_batch(run: PipelineRun, batch: DataFrame, tag: str) -> None:
        file_names = [row["path"][len(folder) + 1 :] for row in batch.collect()]
        files = layers.get_dataset_files(spark, spec, drop_folder, only=file_names)
        if not files.listing().isEmpty():
            layers.land_files(run, spec, files, dry_run=False, tag=tag)

    stream = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_STREAM_SCHEMA)
        # By default Spark skips files that are more than a week older than the newest one.
        .options(
            maxFileAge="36500d",
            maxFilesPerTrigger=_FILES_PER_BATCH,
            recursiveFileLookup=True,
        )
        .load(paths.escape_glob(folder))
    )
    process_available_batches(warehouse, job_name, stream.select("path"), land_batch)
    _land_hidden_and_empty_files(warehouse, spec, drop_folder)


def _land_hidden_and_empty_files(
    warehouse: Warehouse, spec: DatasetSpec, drop_folder: str
) -> None:
    """Land new hidden files in one load and log empty files, since the file stream skips both.

    Hidden files are recorded before loading, so an interrupted load is retried with the same files.
    """
    file_log = warehouse.file_log()
    dataset_files = layers.get_dataset_files(warehouse.spark, spec, drop_folder)
    with warehouse.run() as run:
        empty_files = dataset_files.empty_files().selectExpr(
            "name AS source_file", "0 AS record_count"
        )
        empty_files = run.stamp(
            empty_files, "run_at", dataset=spec.name, status="empty"
        )
        if not (
            new_files := anti_join_stored(
                empty_files, file_log.read(), ["dataset", "source_file"]
            )
        ).isEmpty():
            file_log.append(new_files)

    hidden_table = warehouse.table(
        f"progress/hidden-{spec.name}", FILE_SIZES, key=["name"]
    )
    if not (
        new_files := anti_join_stored(
            dataset_files.hidden_files(), hidden_table.read(), hidden_table.key
        )
    ).isEmpty():
        hidden_table.append(
            new_files, f"land-{spec.name}-hidden-{len(hidden_table.tags())}"
        )
    for tag in sorted(set(hidden_table.tags()) - set(file_log.tags())):
        files = layers.get_dataset_files(
            warehouse.spark, spec, drop_folder, hidden=hidden_table.read_tag(tag)
        )
        with warehouse.run() as run:
            layers.land_files(run, spec, files, dry_run=False, tag=tag)


def land_archive_records(
    warehouse: Warehouse, spec: DatasetSpec, archive_path: str, until: datetime
) -> None:
    """Land the dataset's records that were added to a Parquet archive by ``until``, exactly once.

    Spark's offsets track progress, and an interrupted batch is retried with the same offsets.
    Identical rows are deduplicated. Moving ``until`` backwards has no effect.
    """
    job_name = f"follow-{spec.name}"
    landing = warehouse.landing(spec)
    until_micros = (until - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        microseconds=1
    )

    def land_batch(run: PipelineRun, batch: DataFrame, tag: str) -> None:
        inserted_count = landing.append(with_fingerprints(batch.distinct()), tag)[
            "rows"
        ]
        run.log(
            spec.name,
            "landing",
            rows_inserted=inserted_count,
            rows_total=landing.count(),
        )

    # Spark would treat an earlier offset as new, so save each cutoff as a marker and use the max.
    marker_folder = warehouse.progress_folder(f"{job_name}-until")
    previous_cutoffs = paths.glob(
        warehouse.spark, f"{paths.escape_glob(marker_folder)}/*"
    )
    previous_cutoffs = [int(path.rpartition("/")[2]) for path in previous_cutoffs]
    if until_micros not in previous_cutoffs:
        paths.touch(warehouse.spark, f"{marker_folder}/{until_micros}")
    stream = read_archive_stream(
        warehouse.spark, archive_path, spec.name, max([until_micros, *previous_cutoffs])
    )
    process_available_batches(
        warehouse, job_name, stream, land_batch, self_limiting=True
    )


class CursorPoller:
    """Polls a growing source and lands the rows that are newer than a stored cursor.

    The source has the landed-record schema, and each row becomes visible at its ``ingested_at``.
    The cursor is saved only after its rows are committed. Each landing write is tagged with its
    starting cursor, so a poll interrupted between the two writes resumes without duplicating rows.
    """

    def __init__(self, warehouse: Warehouse, spec: DatasetSpec):
        self.landing = warehouse.landing(spec)
        self.cursors = warehouse.table(f"progress/poll-{spec.name}", CURSORS)
        self._dataset = spec.name

    def last_seen(self) -> int | None:
        """Return the cursor in epoch microseconds, or ``None`` before the first row has landed."""
        tags = self.cursors.tags()
        return int(tags[-1]) if tags else None

    def poll(self, source: DataFrame) -> int:
        """Land new rows, advance the cursor, and return the number of rows landed."""
        if self._tag() in self.landing.tags():
            landed_df = self.landing.read_tag(self._tag())
            self._save(landed_df.agg(F.max(unix_micros("ingested_at"))).first()[0])
        write_metrics = self.land(source)
        if write_metrics["rows"]:
            self._save(write_metrics["last_seen"])
        return write_metrics["rows"]

    def land(self, source: DataFrame) -> dict:
        """Deduplicate and append the rows newer than the cursor, without advancing it."""
        new_df = source.select(*schemas.LANDED_RECORDS)
        if (last_seen := self.last_seen()) is not None:
            new_df = new_df.filter(
                col("ingested_at") > timestamp_micros(lit(last_seen))
            )
        if new_df.isEmpty():
            return {"rows": 0}
        max_ingested_at = F.max(unix_micros("ingested_at"))
        return self.landing.append(
            with_fingerprints(new_df.distinct()), self._tag(), last_seen=max_ingested_at
        )

    def _tag(self) -> str:
        return f"poll-after-{self.last_seen()}"

    def _save(self, last_seen: int) -> None:
        cursor = self.cursors.spark.range(1, numPartitions=1).select(
            lit(self._dataset).alias("dataset"),
            timestamp_micros(lit(last_seen)).alias("last_seen"),
        )
        self.cursors.append(cursor, tag=str(last_seen))
