"""Queries for dimension tables, supervisor history and data integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from recordflow.operators import evictions, history, quality, votes
from recordflow.operators.keys import join_stored_rows
from recordflow.operators.quality import ForeignKey
from recordflow.plans import dimensions, imports
from recordflow.queries.workspace import create_warehouse
from recordflow.registry import EVICTIONS
from recordflow.schemas import EMBEDDING_DIMENSION
from recordflow.sources.inputs import Inputs

FOREIGN_KEYS = (
    ForeignKey("eviction_facts", "district", "districts"),
    ForeignKey("supervisor_terms", "district", "districts"),
    ForeignKey("vote_records", "district", "districts"),
    ForeignKey("eviction_facts", "supervisor_id", "supervisors"),
    ForeignKey("supervisor_terms", "supervisor_id", "supervisors"),
    ForeignKey("campaign_positions", "supervisor_id", "supervisors"),
    ForeignKey("vote_records", "file_no", "vote_files"),
)


def seed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing seed districts and supervisors, and return the members of both dimensions."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "seeds", "districts", "supervisors")
    with warehouse.run() as run:
        dimensions.seed_dimensions(run)

    def read_members(table_name: str, label: str, name_column: str) -> DataFrame:
        table = warehouse.dimension(table_name)
        return join_stored_rows(table.read(), inputs[table_name], table.key).selectExpr(
            f"'{label}' AS dimension",
            f"string({table.key[0]}) AS member_key",
            f"{name_column} AS name",
            "district",
            "stored IS NULL AS inserted",
        )

    return read_members("districts", "district", "name").union(
        read_members("supervisors", "supervisor", "full_name")
    )


def evictions_fact_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import eviction facts into a freshly seeded warehouse.

    Quarantined rows are retried after the missing dimension members have been inserted.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "fact-import")
    with warehouse.run() as run:
        dimensions.seed_dimensions(run)
        imports.import_facts(run, EVICTIONS, inputs["eviction_facts"])
        for name in EVICTIONS.foreign_keys.values():
            run.log(
                name,
                "members",
                rows_inserted=dimensions.insert_missing_members(
                    run, name, inputs[name]
                ),
            )
        imports.retry_quarantined_facts(run, EVICTIONS)
    fact_columns = ("eviction_id", *EVICTIONS.fields, "supervisor_id")
    outcomes = imports.get_import_outcomes(warehouse, EVICTIONS)
    return outcomes.select(*fact_columns, "outcome", "first_reasons", "open_reasons")


def evictions_star_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each eviction with attributes from the district and supervisor dimensions."""
    inputs = Inputs(spark, data_dir)
    enriched = evictions.enrich_with_dimensions(
        inputs["eviction_facts"], inputs["districts"], inputs["supervisors"]
    )
    return enriched.select(
        "eviction_id",
        "case_number",
        "filing_date",
        "district",
        "district_name",
        "population",
        "renter_percent",
        "supervisor_id",
        "supervisor_name",
        "party",
    )


def evictions_supervisor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing supervisor IDs from the term history, and flag IDs that conflict with it."""
    inputs = Inputs(spark, data_dir)
    officeholders = history.build_officeholder_timeline(
        inputs["supervisor_terms"], inputs["supervisors"]
    )
    warehouse = create_warehouse(inputs, "backfill", "eviction_facts")
    with warehouse.run() as run:
        dimensions.backfill_supervisors(run, officeholders)
    facts = history.with_officeholder(
        warehouse.core(EVICTIONS).read(), officeholders, "filing_date"
    )
    has_conflict = expr("coalesce(supervisor_id != holder_id, false) AS conflict")
    return facts.select("eviction_id", "holder_id", "supervisor_id", has_conflict)


def supervisor_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each supervisor's terms from the districts listed in the voting records."""
    inputs = Inputs(spark, data_dir)
    observed_terms = votes.build_seat_history(
        inputs.vote_records(), inputs["supervisors"]
    )
    with create_warehouse(inputs, "history").run() as run:
        return run.rewrite(
            "supervisor_terms", "dimensions/observed_terms", observed_terms
        )


def supervisor_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge seat changes found only in the voting records into the stored term history."""
    inputs = Inputs(spark, data_dir)
    observed_terms = votes.build_seat_history(
        inputs.vote_records(), inputs["supervisors"]
    )
    with create_warehouse(inputs, "history-merge", "supervisor_terms").run() as run:
        return dimensions.merge_supervisor_history(run, observed_terms)


def term_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the evictions that fall into gaps or overlaps in the supervisor term history."""
    inputs = Inputs(spark, data_dir)
    return evictions.compute_term_coverage(
        inputs["eviction_facts"], inputs["supervisor_terms"]
    )


def supervisor_term_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the eviction rate during each term with the year before it."""
    inputs = Inputs(spark, data_dir)
    return evictions.compare_term_eviction_rates(
        inputs["eviction_facts"], inputs["supervisor_terms"]
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the district, supervisor and legislative file foreign keys that have no parent row."""
    return quality.find_missing_parents(Inputs(spark, data_dir), FOREIGN_KEYS)


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each primary key, unique, not-null and vector length constraint."""
    inputs = Inputs(spark, data_dir)
    facts = inputs["eviction_facts"]
    corpus = inputs["request_corpus"]
    terms = inputs["supervisor_terms"]
    vote_records = inputs["vote_records"]
    return quality.constraint_report(
        {
            "facts_key": quality.check_primary_key(facts, "eviction_id"),
            "corpus_key": quality.check_primary_key(corpus, "emb_id"),
            "terms_key": quality.check_primary_key(
                terms, "supervisor_id", "valid_from"
            ),
            "votes_key": quality.check_primary_key(
                vote_records, "file_no", "voter", "vote_date"
            ),
            "facts_case_unique": quality.unique(facts, "case_number"),
            "corpus_text_unique": quality.unique(corpus, "text"),
            "supervisor_name_filled": quality.check_not_null(
                inputs["supervisors"], "full_name"
            ),
            "corpus_text_filled": quality.check_not_null(corpus, "text"),
            "corpus_vector_length": quality.check_vector_length(
                corpus, "embedding", EMBEDDING_DIMENSION
            ),
        }
    )
