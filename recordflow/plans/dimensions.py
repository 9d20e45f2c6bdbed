"""Seed the dimension tables and maintain the supervisor history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from recordflow.execution import create_literal_df, materialize
from recordflow.operators import history, quality
from recordflow.operators.keys import anti_join_stored
from recordflow.plans.warehouse import PipelineRun
from recordflow.registry import EVICTIONS

# The city's eleven districts, and placeholder supervisors for the first two.
SEEDS = {
    "districts": [
        {"district": number, "name": f"District {number}"} for number in range(1, 12)
    ],
    "supervisors": [
        {"supervisor_id": "sup-01", "full_name": "TBD Supervisor 1", "district": 1},
        {"supervisor_id": "sup-02", "full_name": "TBD Supervisor 2", "district": 2},
    ],
}


def seed_dimensions(run: PipelineRun) -> None:
    """Insert the seed rows whose keys are missing. Existing rows are never updated."""
    for name, rows in SEEDS.items():
        schema = run.warehouse.dimension(name).schema
        rows_inserted = insert_missing_members(
            run, name, create_literal_df(run.warehouse.spark, rows, schema).coalesce(1)
        )
        run.log(name, "seed", rows_read=len(rows), rows_inserted=rows_inserted)


def insert_missing_members(run: PipelineRun, name: str, members: DataFrame) -> int:
    """Insert the members that are missing from a dimension. ``members`` must have unique keys."""
    table = run.warehouse.dimension(name)
    return table.append(anti_join_stored(members, table.read(), table.key))["rows"]


def merge_supervisor_history(run: PipelineRun, observed_terms: DataFrame) -> DataFrame:
    """Merge observed terms into the stored history. Return it with each term's ``outcome``."""
    table = run.warehouse.dimension("supervisor_terms")
    merged = materialize(
        history.extend_history(
            table.read(), observed_terms, "supervisor_id", "district"
        )
    )
    quality.enforce(
        quality.check_primary_key(merged, *table.key),
        "one term per supervisor and first day",
    )
    metrics = table.upsert(
        merged.filter("outcome != 'unchanged'"),
        closed=expr("count_if(outcome = 'closed')"),
    )
    run.log(
        "supervisor_terms",
        "merge",
        rows_inserted=metrics["rows"] - metrics["closed"],
        rows_updated=metrics["closed"],
    )
    return table.read().join(merged.select(*table.key, "outcome"), table.key)


def backfill_supervisors(run: PipelineRun, officeholders: DataFrame) -> int:
    """Backfill missing eviction supervisors with the district's officeholder on the filing date."""
    fact_table = run.warehouse.core(EVICTIONS)
    unassigned = history.with_officeholder(
        fact_table.read().filter("supervisor_id IS NULL"), officeholders, "filing_date"
    )
    backfilled = unassigned.filter("holder_id IS NOT NULL").withColumn(
        "supervisor_id", col("holder_id")
    )
    rows_updated = fact_table.upsert(backfilled)["rows"]
    run.log(EVICTIONS.name, "supervisor_backfill", rows_updated=rows_updated)
    return rows_updated
