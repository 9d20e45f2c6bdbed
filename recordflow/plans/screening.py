"""Stricter and more lenient alternatives to the standard load for handling dirty data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    split,
    struct,
    when,
)

from recordflow import schemas
from recordflow.execution import cached, materialize
from recordflow.functions.text import empty_to_null
from recordflow.operators import quality, staging
from recordflow.operators.grouping import look_up
from recordflow.operators.keys import anti_join_stored, join_stored_rows
from recordflow.operators.landing import LOAD_KEY, find_duplicate_loads
from recordflow.plans import layers
from recordflow.plans.quarantine import set_aside
from recordflow.plans.warehouse import PipelineRun, Warehouse
from recordflow.registry import DatasetSpec
from recordflow.sources.tables import Table

LOAD_RESULTS: schemas.Schema = {
    "run_at": "timestamp",
    "source_file": "string",
    "landed_at": "timestamp",
    "landed_rows": "bigint",
    "bad_values": "bigint",
    "orphans": "bigint",
    "status": "string",
    "facts_inserted": "bigint",
    "offender": "struct<row_number: bigint, reasons: string, data: string>",
}


def get_validated_landing_table(warehouse: Warehouse, spec: DatasetSpec) -> Table:
    """Return the table of landed records that passed :func:`validate_landing`."""
    key_columns = ["source_file", "row_number", "ingested_at"]
    return warehouse.table(
        f"{spec.landing_table}_screened", schemas.LANDED_RECORDS, key=key_columns
    )


def get_compacted_landing_table(warehouse: Warehouse, spec: DatasetSpec) -> Table:
    """Return the deduplicated copy of landing written by :func:`compact_landing`."""
    return warehouse.table(f"{spec.landing_table}_compacted", schemas.LANDING)


def validate_landing(run: PipelineRun, spec: DatasetSpec, landing: DataFrame) -> None:
    """Split landed records into valid and quarantined records without dropping any.

    Every check runs on every record, and missing or blank keys count as violations.
    """
    parsed_df = staging.parse_and_validate_records(
        landing, replace(spec, on_missing_key="set_aside")
    )
    validated_df = quality.with_orphan_flags(
        parsed_df, run.warehouse.parents(spec)
    ).select(
        *schemas.LINEAGE,
        "data",
        concat_ws(",", empty_to_null("reasons"), empty_to_null("orphans")).alias(
            "reasons"
        ),
    )
    with cached(validated_df) as validated_df:
        grouped_by_reason = validated_df.select(
            explode(split("reasons", ",")).alias("reason")
        ).groupBy("reason")
        for reason, row_count in (
            grouped_by_reason.count().filter("reason != ''").collect()
        ):
            run.log(spec.name, "screening", detail=reason, rows_set_aside=row_count)
        quarantined_count = set_aside(
            run, spec, "screening", validated_df.filter("reasons != ''")
        )
        table = get_validated_landing_table(run.warehouse, spec)
        valid_df = validated_df.filter("reasons = ''").withColumnRenamed(
            "landed_at", "ingested_at"
        )
        inserted_count = table.append(
            anti_join_stored(valid_df, table.read(), table.key)
        )["rows"]
    run.log(
        spec.name,
        "screening",
        rows_set_aside=quarantined_count,
        rows_inserted=inserted_count,
    )


def load_deliveries_atomically(
    run: PipelineRun, spec: DatasetSpec, landing: DataFrame
) -> DataFrame:
    """Load each delivery atomically and return the logged load results.

    Any unparseable value excludes a delivery from staging, and any unknown dimension member excludes
    it from core. All deliveries are validated in a single pass before anything is written.
    """
    delivery_key = ["source_file", "landed_at"]
    parsed_df = quality.with_orphan_flags(
        staging.parse_and_validate_records(landing, spec), run.warehouse.parents(spec)
    )
    is_invalid = expr(staging.IS_SET_ASIDE)
    is_orphan = expr(f"{staging.IS_ACCEPTED} AND orphans != ''")
    with cached(
        parsed_df.withColumn("data", when(is_invalid | is_orphan, col("data")))
    ) as parsed_df:
        results_df = parsed_df.groupBy(*delivery_key).agg(
            count("*").alias("landed_rows"),
            count_if(is_invalid).alias("bad_values"),
            count_if(is_orphan).alias("orphans"),
            coalesce(
                F.min(when(is_invalid, struct("row_number", "reasons", "data"))),
                F.min(
                    when(
                        is_orphan, expr("struct(row_number, orphans AS reasons, data)")
                    )
                ),
            ).alias("offender"),
        )
        status = (
            when(col("bad_values") > 0, "staging_failed")
            .when(col("orphans") > 0, "core_failed")
            .otherwise("loaded")
        )
        results_df = materialize(results_df.withColumn("status", status))

        def exclude_deliveries(condition: str) -> DataFrame:
            accepted_df = staging.select_accepted(parsed_df)
            return look_up(
                accepted_df,
                results_df.filter(condition),
                delivery_key,
                "row_number",
                "left_anti",
            )

        staged_count = layers.insert_versions(
            run, spec, exclude_deliveries("status = 'staging_failed'")
        )
        run.log(spec.name, "staging", rows_inserted=staged_count)
        inserted_count = layers.insert_facts(
            run, spec, exclude_deliveries("status != 'loaded'")
        )
        run.log(spec.name, "core", rows_inserted=inserted_count)

    new_facts_df = run.warehouse.core(spec).read().filter(col("ingested_at") == run.at)
    fact_counts_df = new_facts_df.groupBy(*delivery_key).agg(
        count("*").alias("facts_inserted")
    )
    audit_table = run.warehouse.table(f"audit/deliveries/{spec.name}", LOAD_RESULTS)
    audit_table.append(
        run.stamp(
            results_df.join(fact_counts_df, delivery_key, "left").fillna(0), "run_at"
        )
    )
    return audit_table.read().filter(col("run_at") == run.at)


def recover_case_mismatched_records(
    run: PipelineRun, spec: DatasetSpec, landing: DataFrame
) -> DataFrame:
    """Stage records that were dropped only because of a case mismatch in their field names.

    Return each recovered version with its ``landed_rows`` count and an ``already_staged`` flag.
    """
    table = run.warehouse.staging(spec)
    parsed_df = staging.parse_and_validate_records(
        staging.normalize_field_name_case(landing, spec), spec
    )
    versions_df = staging.deduplicate_versions(
        staging.select_accepted(parsed_df), spec, landed_rows=count("*")
    )
    joined_df = join_stored_rows(
        versions_df, table.read().select(*table.key), table.key
    )
    recovered_df = materialize(
        joined_df.withColumn("already_staged", isnotnull("stored")).drop("stored")
    )
    inserted_count = table.append(run.stamp(recovered_df.filter("NOT already_staged")))[
        "rows"
    ]
    run.log(spec.name, "header_recovery", rows_inserted=inserted_count)
    return recovered_df


def compact_landing(
    run: PipelineRun, spec: DatasetSpec, landing: DataFrame
) -> DataFrame:
    """Write a copy of ``landing`` without replayed loads, and return all loads with replay flags."""
    loads_df = materialize(find_duplicate_loads(landing))
    deduplicated_df = look_up(
        landing, loads_df.filter("is_replay"), LOAD_KEY, "row_number", "left_anti"
    )
    row_count = get_compacted_landing_table(run.warehouse, spec).replace(
        deduplicated_df
    )["rows"]
    run.log(spec.name, "compaction", rows_inserted=row_count, rows_total=row_count)
    return loads_df
