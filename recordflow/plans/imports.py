"""Import prebuilt facts from an external system, checking referential integrity on write.

A fact that references an unknown dimension member, or whose business key belongs to another fact,
is quarantined with its failure reasons. Quarantined facts can be retried once the missing dimension
members have been added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, expr, lit, struct, when

from recordflow.execution import materialize
from recordflow.functions.text import empty_to_null
from recordflow.operators import quality
from recordflow.operators.grouping import look_up
from recordflow.operators.keys import anti_join_stored, prefilter_by_batch_keys
from recordflow.plans.warehouse import PipelineRun, Warehouse
from recordflow.registry import DatasetSpec
from recordflow.sources.tables import Table

_IS_QUARANTINED = "open_reasons != ''"


def get_quarantined_facts_table(warehouse: Warehouse, spec: DatasetSpec) -> Table:
    """Return the table of all facts ever quarantined. Released facts have empty ``open_reasons``."""
    schema = spec.core_schema | {"first_reasons": "string", "open_reasons": "string"}
    return warehouse.table(f"held/{spec.name}", schema, key=[spec.surrogate_key])


def import_facts(
    run: PipelineRun, spec: DatasetSpec, facts: DataFrame, *, strict: bool = False
) -> None:
    """Insert valid facts with their original IDs and quarantine the rest. Existing IDs are skipped.

    In ``strict`` mode, any violation fails the import and nothing is written.
    """
    core = run.warehouse.core(spec)
    quarantine = get_quarantined_facts_table(run.warehouse, spec)
    new_df = anti_join_stored(
        anti_join_stored(facts, core.read(), quarantine.key),
        quarantine.read(),
        quarantine.key,
    )
    validated_df = _with_open_violations(run.warehouse, spec, new_df)
    invalid_df = validated_df.filter(_IS_QUARANTINED).withColumn(
        "first_reasons", col("open_reasons")
    )
    if strict and (first_invalid := invalid_df.orderBy(*quarantine.key).first()):
        fact_label = f"{spec.surrogate_key} {first_invalid[spec.surrogate_key]}"
        raise quality.DataQualityError(
            f"{spec.name}: {fact_label}: {first_invalid['open_reasons']}"
        )
    imported_count = core.append(validated_df.filter(f"NOT {_IS_QUARANTINED}"))["rows"]
    run.log(
        spec.name,
        "import",
        rows_inserted=imported_count,
        rows_set_aside=quarantine.append(invalid_df)["rows"],
    )


def retry_quarantined_facts(run: PipelineRun, spec: DatasetSpec) -> None:
    """Revalidate quarantined facts and release those that now pass into core."""
    core = run.warehouse.core(spec)
    quarantine = get_quarantined_facts_table(run.warehouse, spec)
    validated_df = _with_open_violations(
        run.warehouse, spec, quarantine.read().filter(_IS_QUARANTINED)
    )
    valid_df = anti_join_stored(
        validated_df.filter(f"NOT {_IS_QUARANTINED}"), core.read(), quarantine.key
    )
    released_count = core.append(valid_df)["rows"]
    quarantined_count = quarantine.upsert(
        validated_df, held=count_if(expr(_IS_QUARANTINED))
    )["held"]
    run.log(
        spec.name,
        "release",
        rows_inserted=released_count,
        rows_set_aside=quarantined_count,
    )


def get_import_outcomes(warehouse: Warehouse, spec: DatasetSpec) -> DataFrame:
    """Label each fact ``imported``, ``released`` or ``held``, with its initial and open reasons."""
    quarantine = get_quarantined_facts_table(warehouse, spec)
    quarantine_df = quarantine.read()
    history_df = quarantine_df.select(*quarantine.key, "first_reasons")
    core_df = warehouse.core(spec).read().join(history_df, quarantine.key, "left")
    outcome = (
        when(expr(_IS_QUARANTINED), "held")
        .when(col("first_reasons") != "", "released")
        .otherwise("imported")
    )
    return (
        core_df.unionByName(
            quarantine_df.filter(_IS_QUARANTINED), allowMissingColumns=True
        )
        .fillna("", ["first_reasons", "open_reasons"])
        .withColumn("outcome", outcome)
    )


def _with_open_violations(
    warehouse: Warehouse, spec: DatasetSpec, facts: DataFrame
) -> DataFrame:
    """Add ``open_reasons``, listing each fact's foreign key and duplicate business key violations.

    A business key belongs to its fact in core, or else to the lowest quarantined or incoming ID.
    """
    key_columns = list(spec.core_key)
    id_column = spec.surrogate_key

    def select_owner_candidates(df: DataFrame, rank: int) -> DataFrame:
        return df.select(
            *key_columns, struct(lit(rank).alias("rank"), id_column).alias("owner")
        )

    owners_df = (
        select_owner_candidates(
            prefilter_by_batch_keys(warehouse.core(spec).read(), facts, key_columns), 0
        )
        .union(
            select_owner_candidates(
                get_quarantined_facts_table(warehouse, spec).read(), 1
            )
        )
        .union(select_owner_candidates(facts, 1))
        .groupBy(*key_columns)
        .agg(
            F.min("owner")[id_column].alias("owner"),
            F.max("owner")[id_column].alias("last"),
        )
    )
    duplicate_keys_df = materialize(owners_df.filter("owner != last").drop("last"))
    flagged_df = quality.with_orphan_flags(
        look_up(facts, duplicate_keys_df, key_columns, id_column),
        warehouse.parents(spec, facts.columns),
    )
    duplicate_reason = when(col("owner") != col(id_column), "repeated_case")
    reasons = concat_ws(",", empty_to_null("orphans"), duplicate_reason)
    return materialize(
        flagged_df.withColumn("open_reasons", reasons).drop("orphans", "owner")
    )
