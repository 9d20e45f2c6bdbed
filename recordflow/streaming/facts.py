"""Incrementally load newly landed records into the fact tables and their aggregate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit, trunc

from recordflow.functions.values import utc_date
from recordflow.operators import staging
from recordflow.operators.keys import anti_join_stored
from recordflow.plans import layers
from recordflow.plans.merges import merge_aggregates
from recordflow.plans.warehouse import PipelineRun, Warehouse
from recordflow.registry import REQUESTS, DatasetSpec
from recordflow.schemas import Schema
from recordflow.sources.tables import Table
from recordflow.streaming.batches import process_available_batches

REQUEST_COUNTS: Schema = {
    "district": "bigint",
    "month_start": "date",
    "category": "string",
    "requests": "bigint",
    "late_requests": "bigint",
}


def load_new_records(warehouse: Warehouse, spec: DatasetSpec) -> None:
    """Load the records landed since the last run through staging into core.

    The job's state lives in the stored tables, so there is no watermark: an existing case is
    matched no matter how long ago it was stored.
    """

    def load_batch(run: PipelineRun, batch: DataFrame, tag: str) -> None:
        layers.load_staging(run, spec, batch, tag=tag)
        layers.update_core(
            run, spec, landing=batch, staged=warehouse.staging(spec).read_tag(tag)
        )

    process_available_batches(
        warehouse,
        f"load-{spec.name}",
        warehouse.landing(spec).read_stream(),
        load_batch,
    )


def get_request_counts_table(warehouse: Warehouse) -> Table:
    """Return the table of service request counts per district, month and category."""
    key = ["district", "month_start", "category"]
    return warehouse.table("marts/request_counts", REQUEST_COUNTS, key=key)


def count_new_requests(warehouse: Warehouse, late_after_days: int = 30) -> None:
    """Add the requests first landed since the last run to the stored counts.

    Each request is counted once, using the values of its first version. It is late if that version
    landed more than ``late_after_days`` after the request was opened.
    """
    counts_table = get_request_counts_table(warehouse)
    processed_table = warehouse.table(
        "progress/counted_requests",
        dict.fromkeys(REQUESTS.core_key, "string") | REQUEST_COUNTS,
        key=REQUESTS.core_key,
    )

    def count_batch(run: PipelineRun, batch: DataFrame, tag: str) -> None:
        is_late = datediff(utc_date("landed_at"), "opened_date") > late_after_days
        first_versions = staging.get_first_state(
            batch, REQUESTS, "district", "opened_date", "category"
        )
        requests = first_versions.select(
            *processed_table.key,
            "district",
            trunc("opened_date", "month").alias("month_start"),
            coalesce("category", lit("")).alias("category"),
            lit(1).alias("requests"),
            is_late.cast("int").alias("late_requests"),
        )
        inserted_count = processed_table.append(
            anti_join_stored(requests, processed_table.read(), processed_table.key), tag
        )["rows"]
        increments = (
            processed_table.read_tag(tag)
            .select(*counts_table.schema)
            .dropna(subset=counts_table.key)
        )
        merge_metrics = merge_aggregates(
            counts_table, increments, {"requests": F.sum, "late_requests": F.sum}, tag
        )
        run.log(
            REQUESTS.name,
            "counts",
            rows_inserted=inserted_count,
            rows_updated=merge_metrics["rows"],
        )

    process_available_batches(
        warehouse,
        "count-requests",
        warehouse.landing(REQUESTS).read_stream(),
        count_batch,
    )
