"""Reconciliation reports showing which landed records the layered load applies or skips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from recordflow.execution import materialize
from recordflow.functions.hashes import typed_row_hash
from recordflow.operators.grouping import first_per_key
from recordflow.operators.keys import join_stored_rows
from recordflow.operators.quality import with_orphan_flags
from recordflow.operators.staging import (
    IS_ACCEPTED,
    IS_DROPPED,
    LANDING_ORDER,
    IS_SET_ASIDE,
    with_core_key,
)
from recordflow.registry import DatasetSpec


def count_outcomes_per_file(
    typed_df: DataFrame,
    stored_df: DataFrame,
    spec: DatasetSpec,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Count each source file's records by their outcome when loaded on top of ``stored_df``.

    Each record gets the first outcome that applies: ``null_key``, ``unreadable``, ``repeated``
    (duplicate of an earlier record), ``orphaned``, ``already_stored``, ``superseded`` (an earlier
    version of its key is inserted instead) or ``inserted``.
    """
    key_cols = spec.core_key
    selected_cols = dict.fromkeys([*LANDING_ORDER, *key_cols, *parents, "verdict"])
    records = materialize(
        with_core_key(typed_df, spec).select(
            *selected_cols, typed_row_hash(spec.fields).alias("row_hash")
        )
    )
    versions = first_per_key(records.filter(IS_ACCEPTED), ["row_hash"], LANDING_ORDER)
    versions = materialize(
        join_stored_rows(
            with_orphan_flags(versions, parents), stored_df.select(*key_cols), key_cols
        )
    )
    is_candidate = expr("orphans = '' AND stored IS NULL")
    new_facts = first_per_key(
        versions.filter(is_candidate).select(*key_cols, *LANDING_ORDER),
        key_cols,
        LANDING_ORDER,
    )

    landed_counts = records.groupBy("source_file").agg(
        count("*").alias("landed"),
        count_if(expr(IS_DROPPED)).alias("null_key"),
        count_if(expr(IS_SET_ASIDE)).alias("unreadable"),
    )
    staged_counts = versions.groupBy("source_file").agg(
        count("*").alias("staged"),
        count_if(col("orphans") != "").alias("orphaned"),
        count_if(is_candidate).alias("candidates"),
    )
    inserted_counts = new_facts.groupBy("source_file").agg(count("*").alias("inserted"))
    counts = landed_counts.join(staged_counts, "source_file", "left").join(
        inserted_counts, "source_file", "left"
    )
    return counts.fillna(0).selectExpr(
        "source_file",
        "landed",
        "null_key",
        "unreadable",
        "landed - null_key - unreadable - staged AS repeated",
        "orphaned",
        "staged - orphaned - candidates AS already_stored",
        "candidates - inserted AS superseded",
        "inserted",
    )


def find_unapplied_corrections(
    staged_df: DataFrame, stored_df: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Return one row per staged version and field whose value differs from the stored fact."""
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            col(f"stored.{name}").cast("string").alias("stored_value"),
            col(name).cast("string").alias("staged_value"),
        )
        for name in spec.fields
        if name not in spec.business_key
    ]
    return (
        join_stored_rows(with_core_key(staged_df, spec), stored_df, spec.core_key)
        .filter("stored IS NOT NULL")
        .select("row_hash", *spec.core_key, inline(array(*comparisons)))
        .filter("stored_value IS DISTINCT FROM staged_value")
        .select(
            "row_hash", "field_name", *spec.core_key, "stored_value", "staged_value"
        )
    )
