"""Queries over the landed JSON archives of service requests, crime and building permits."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, unix_micros

from recordflow.execution import run_concurrently, repartition_small_scan
from recordflow.functions import json_canonical
from recordflow.functions.values import utc_date
from recordflow.operators import landing
from recordflow.operators.grouping import (
    deduplicate_wide_rows,
    lower_median,
    split_into_ranges,
)
from recordflow.plans import layers, merges
from recordflow.queries.workspace import REPLAY_BATCHES, create_warehouse
from recordflow.registry import DATASETS, REQUESTS, DatasetSpec
from recordflow.sources.inputs import Inputs
from recordflow.streaming.facts import count_new_requests, get_request_counts_table
from recordflow.streaming.landing import CursorPoller, land_archive_records

_ARCHIVE_ROW_KEY = ("dataset", "source_file", "row_number", "ingested_at")

_DUPLICATE_RECORDS_SQL = """
    SELECT md5(canonical) AS content_md5, canonical,
           count(*) AS landed_rows, count(DISTINCT source_file) AS source_files
    FROM (SELECT canonical_json(data) AS canonical, source_file FROM {landing})
    GROUP BY canonical
    HAVING count(canonical) > 1
"""


def record_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash every archived record, ignoring JSON key order, key case and whitespace padding."""
    records = landing.with_fingerprints(_read_deduplicated_archive(spark, data_dir))
    return records.select(*_ARCHIVE_ROW_KEY, "normalized", "row_hash")


def canonical_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise every archived record as canonical JSON without changing any key or value."""
    records = _read_deduplicated_archive(spark, data_dir)
    return records.select(
        *_ARCHIVE_ROW_KEY, json_canonical.canonical_json("data").alias("canonical")
    )


def canonical_json_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate eviction records in the landing table using Spark SQL."""
    json_canonical.register_sql_functions(spark)
    return spark.sql(
        _DUPLICATE_RECORDS_SQL, landing=Inputs(spark, data_dir).eviction_landing()
    )


def landing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of the JSON fields in each archive."""
    return landing.profile_fields(Inputs(spark, data_dir).archive(), by="dataset")


def requests_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and normalise the landed service requests, and stage each distinct version once."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "request-staging")
    with warehouse.run() as run:
        layers.load_staging(run, REQUESTS, inputs.archive("requests"))
    staged = warehouse.staging(REQUESTS).read()
    return staged.select(
        "landed_at", "source_file", "row_number", *REQUESTS.fields, "row_hash"
    )


def requests_core_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per service request, keyed by its ID or, if missing, a content hash."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "request-core")
    with warehouse.run() as run:
        layers.load_landed_records(run, REQUESTS, inputs.archive("requests"))
    facts = warehouse.core(REQUESTS).read()
    return facts.select("case_id", "key_kind", *REQUESTS.fields, "source_file")


def registry_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load crime and permits with the same job as evictions, configured only by the registry."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "registry", "districts")
    crime_spec = DATASETS["crime"]
    permits_spec = DATASETS["permits"]

    def load_dataset(spec: DatasetSpec) -> None:
        with warehouse.run() as run:
            layers.load_landed_records(run, spec, inputs.archive(spec.name))
            layers.check_staging(run, spec)

    run_concurrently(
        spark, lambda: load_dataset(crime_spec), lambda: load_dataset(permits_spec)
    )
    offences = (
        warehouse.core(crime_spec)
        .read()
        .selectExpr(
            "'crime'",
            "incident_number",
            "incident_code",
            "incident_date",
            "address",
            "district",
        )
    )
    permits = (
        warehouse.core(permits_spec)
        .read()
        .selectExpr(
            "'permits'", "permit_number", "''", "filed_date", "address", "district"
        )
    )
    return offences.union(permits).toDF(
        "dataset", "record_key", "sub_key", "event_date", "address", "district"
    )


def crime_archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the crime archive, keeping the latest record for each offence."""
    inputs = Inputs(spark, data_dir)
    with create_warehouse(inputs, "crime-archive").run() as run:
        return merges.deduplicate_archive(
            run, DATASETS["crime_current"], inputs.archive("crime")
        )


def permits_latest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the permit records in two batches, oldest first, keeping the latest row per permit."""
    inputs = Inputs(spark, data_dir)
    spec = DATASETS["permits_current"]
    warehouse = create_warehouse(inputs, "permits")
    with warehouse.run() as run:
        for batch in split_into_ranges(
            inputs.archive("permits"), unix_micros("ingested_at"), 2
        ):
            merges.merge_latest(run, spec, batch)
    permits = warehouse.core(spec).read().select(*spec.fields)
    return permits.withColumn("units", col("units").cast("int"))


def requests_stream_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed requests into counts per district, month and category."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "request-counts")
    ingested_micros = unix_micros("ingested_at")
    for batch in split_into_ranges(
        inputs.archive("requests"), ingested_micros, REPLAY_BATCHES
    ):
        warehouse.landing(REQUESTS).append(batch)
        count_new_requests(warehouse)
    return get_request_counts_table(warehouse).read()


def requests_cursor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll year-end snapshots of the requests, and count the rows ingested by each poll.

    The middle poll simulates a failure before the cursor is saved, and is then retried.
    """
    inputs = Inputs(spark, data_dir)
    source = inputs["archive_landing"].filter("dataset = 'requests'")
    poller = CursorPoller(create_warehouse(inputs, "polls"), REQUESTS)
    poll_year = F.year(utc_date("ingested_at")).alias("poll_year")
    years = sorted(year for (year,) in source.select(poll_year).distinct().collect())
    for year in years:
        snapshot = source.filter(
            col("ingested_at") < datetime(year + 1, 1, 1, tzinfo=timezone.utc)
        )
        if year == years[len(years) // 2]:
            poller.land(snapshot)
        poller.poll(snapshot)
    poller.poll(source)

    cursors = poller.cursors.read().withColumn(
        "poll_year", F.year(utc_date("last_seen"))
    )
    yearly_counts = (
        poller.landing.read().groupBy(poll_year).agg(count("*").alias("landed_rows"))
    )
    running_total = F.sum("landed_rows").over(
        Window.partitionBy("dataset").orderBy("poll_year")
    )
    return yearly_counts.join(cursors, "poll_year", "full").select(
        "poll_year", "landed_rows", running_total.alias("total_rows"), "last_seen"
    )


def requests_offset_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived requests in two streaming runs, and count the landed rows per year."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "offsets")
    timestamps = inputs["archive_landing"].filter("dataset = 'requests'")
    timestamps = timestamps.select(unix_micros("ingested_at").alias("micros"))
    for cutoff_micros in (
        lower_median(timestamps, "micros"),
        timestamps.agg(F.max("micros")).first()[0],
    ):
        if cutoff_micros is not None:
            cutoff = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
                microseconds=cutoff_micros
            )
            land_archive_records(
                warehouse, REQUESTS, f"{data_dir}/archive_landing.parquet", cutoff
            )
    by_year = (
        warehouse.landing(REQUESTS).read().groupBy(F.year(utc_date("ingested_at")))
    )
    return by_year.agg(
        count("*"), count_distinct("source_file"), F.max("ingested_at")
    ).toDF("landing_year", "landed_rows", "source_files", "last_seen")


def _read_deduplicated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Inputs(spark, data_dir)["archive_landing"]
    return repartition_small_scan(
        deduplicate_wide_rows(archive, _ARCHIVE_ROW_KEY),
        *_ARCHIVE_ROW_KEY,
        scan=archive,
    )
