"""Merge loads, in which later deliveries overwrite stored rows.

Each load is a single atomic write. Records that staging would drop or quarantine are excluded.
Records that reference an unknown dimension member are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, struct, zeroifnull

from recordflow.execution import cached, materialize
from recordflow.operators import quality, staging
from recordflow.operators.keys import (
    join_stored_rows,
    prefilter_by_batch_keys,
    stored_values,
    with_surrogate_keys,
)
from recordflow.plans.quarantine import raise_on_invalid_rows, quarantine_orphans
from recordflow.plans.warehouse import PipelineRun
from recordflow.registry import DatasetSpec
from recordflow.sources.tables import Table


def merge_aggregates(
    table: Table,
    increments: DataFrame,
    aggregations: Mapping[str, Callable[[str], Column]],
    tag: str = "",
) -> dict:
    """Merge increments into the stored aggregates by key, using each column's aggregate function."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    stored_df = prefilter_by_batch_keys(
        table.read(), increments.select(*table.key).distinct(), table.key
    )
    combined_df = increments.withColumn("_new", lit(True)).unionByName(
        stored_df, allowMissingColumns=True
    )
    aggregated_df = combined_df.groupBy(*table.key).agg(
        *agg_exprs, bool_or("_new").alias("_new")
    )
    return table.upsert(aggregated_df.filter("_new"), tag)


def merge_latest(
    run: PipelineRun, spec: DatasetSpec, landing: DataFrame, *, strict: bool = False
) -> None:
    """Upsert the latest landed row for each business key into core.

    A row replaces only rows that landed before it, so batches can arrive out of order or be
    replayed. In ``strict`` mode, the load fails if a row that would become a fact references an
    unknown dimension member.
    """
    is_newer = struct(*staging.LANDING_ORDER) > stored_values(staging.LANDING_ORDER)

    def select_changes(df: DataFrame) -> DataFrame:
        return _join_latest_with_stored(run, spec, df).filter(
            isnull("stored") | is_newer
        )

    with _validate_records(run, spec, landing) as validated_df:
        if strict:
            raise_on_invalid_rows(
                spec, select_changes(validated_df).filter("reasons != ''")
            )
        counts = quarantine_orphans(run, spec, validated_df)
        _upsert(
            run,
            spec,
            run.stamp(select_changes(validated_df.filter("reasons = ''"))),
            counts,
        )


def apply_corrections(run: PipelineRun, spec: DatasetSpec, landing: DataFrame) -> None:
    """Insert new cases, and update stored facts when a later delivery has different values.

    A fact's ``ingested_at`` is set to its delivery time, which later corrections must exceed.
    """
    has_changed = ~struct(*spec.fields).eqNullSafe(stored_values(list(spec.fields)))
    is_newer = col("landed_at") > col("stored.ingested_at")
    with _validate_records(run, spec, landing) as validated_df:
        counts = quarantine_orphans(run, spec, validated_df)
        joined_df = _join_latest_with_stored(
            run, spec, validated_df.filter("reasons = ''")
        )
        changes_df = joined_df.filter(isnull("stored") | (is_newer & has_changed))
        _upsert(
            run, spec, changes_df.withColumn("ingested_at", col("landed_at")), counts
        )


def deduplicate_archive(
    run: PipelineRun, spec: DatasetSpec, landing: DataFrame
) -> DataFrame:
    """Overwrite the archive with the latest record for each key and its ``deliveries`` count."""
    table = run.warehouse.table(
        f"archives/{spec.name}", spec.field_schema | {"deliveries": "bigint"}
    )
    accepted_df = staging.select_accepted(
        staging.parse_and_validate_records(landing, spec)
    )
    latest_df = staging.get_latest_versions(accepted_df, spec, deliveries=count("*"))
    write_metrics = table.replace(latest_df, usable=zeroifnull(F.sum("deliveries")))
    landed_count = landing.count()
    run.log(
        spec.name,
        "archive",
        rows_read=landed_count,
        rows_dropped=landed_count - write_metrics["usable"],
        rows_inserted=write_metrics["rows"],
        rows_total=write_metrics["rows"],
    )
    return table.read()


def _validate_records(
    run: PipelineRun, spec: DatasetSpec, landing: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Cache the accepted records, with their foreign key violations listed in ``reasons``."""
    accepted_df = staging.select_accepted(
        staging.parse_and_validate_records(landing, spec)
    )
    validated_df = quality.with_orphan_flags(accepted_df, run.warehouse.parents(spec))
    return cached(validated_df.withColumnRenamed("orphans", "reasons"))


def _join_latest_with_stored(
    run: PipelineRun, spec: DatasetSpec, df: DataFrame
) -> DataFrame:
    """Return the latest row for each key, with the matching core fact in ``stored``."""
    stored_df = run.warehouse.core(spec).read()
    return join_stored_rows(
        staging.get_latest_versions(df, spec), stored_df, spec.core_key
    )


def _upsert(
    run: PipelineRun, spec: DatasetSpec, changes_df: DataFrame, counts: dict[str, int]
) -> None:
    """Upsert new and changed facts. Updates preserve the surrogate key and core-only columns."""
    table = run.warehouse.core(spec)
    preserved_columns = (f"stored.{name}" for name in spec.core_columns)
    changes_df = changes_df.select(
        "*", *preserved_columns, lit("landing").alias("source")
    )
    if id_column := spec.surrogate_key:
        changes_df = materialize(changes_df)
        inserts_df = changes_df.filter("stored IS NULL")
        updates_df = changes_df.filter("stored IS NOT NULL")
        changes_df = with_surrogate_keys(
            inserts_df, table.read(), id_column, table.key
        ).unionByName(updates_df.select("*", f"stored.{id_column}"))
    write_metrics = table.upsert(changes_df, updated=count("stored"))
    inserted_count = write_metrics["rows"] - write_metrics["updated"]
    run.log(
        spec.name,
        "merge",
        **counts,
        rows_inserted=inserted_count,
        rows_updated=write_metrics["updated"],
    )
