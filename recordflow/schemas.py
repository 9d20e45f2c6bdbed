"""Table schemas as column names mapped to SQL types. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql import DataFrame

Schema = dict[str, str]

EMBEDDING_DIMENSION = 64

# Row lineage columns. Sorting by them in this order gives the ingestion order.
LINEAGE: Schema = {
    "landed_at": "timestamp",
    "source_file": "string",
    "row_number": "bigint",
}

RAW_FILES: Schema = {
    "file_path": "string",
    "modified_at": "timestamp",
    "file_text": "string",
}

LANDED_RECORDS: Schema = {
    "source_file": "string",
    "row_number": "bigint",
    "data": "string",
    "ingested_at": "timestamp",
}

LANDING: Schema = LANDED_RECORDS | {"row_hash": "string"}

ARCHIVE_LANDING: Schema = {"dataset": "string"} | LANDED_RECORDS

QUARANTINE: Schema = LINEAGE | {
    "stage": "string",
    "reasons": "string",
    "data": "string",
    "ingested_at": "timestamp",
}

EVICTION_REPORT: Schema = {
    "case_number": "string",
    "address": "string",
    "filing_date": "date",
    "reason": "string",
    "district": "bigint",
}

EVICTION_FACTS: Schema = (
    {"eviction_id": "bigint"}
    | EVICTION_REPORT
    | {"supervisor_id": "string", "source": "string", "ingested_at": "timestamp"}
)

REQUEST_CORPUS: Schema = {
    "emb_id": "bigint",
    "case_id": "string",
    "text": "string",
    "embedding": "array<float>",
    "meta": "string",
}

SEARCH_QUERIES: Schema = {
    "query_id": "bigint",
    "query_text": "string",
    "embedding": "array<float>",
    "district": "bigint",
    "category": "string",
    "date_from": "date",
    "date_to": "date",
}

DISTRICTS: Schema = {
    "district": "bigint",
    "name": "string",
    "population": "int",
    "demographics": "string",
}

SUPERVISORS: Schema = {
    "supervisor_id": "string",
    "full_name": "string",
    "district": "bigint",
    "party": "string",
    "start_date": "date",
    "end_date": "date",
}

SUPERVISOR_TERMS: Schema = {
    "supervisor_id": "string",
    "valid_from": "date",
    "valid_to": "date",
    "district": "bigint",
}

VOTE_FILES: Schema = {
    "file_no": "string",
    "title": "string",
    "committee": "string",
    "subject": "string",
    "introduced_date": "date",
}

VOTE_RECORDS: Schema = {
    "file_no": "string",
    "voter": "string",
    "district": "bigint",
    "vote_date": "string",
    "vote": "string",
    "source_file": "string",
    "recorded_at": "timestamp",
}

CAMPAIGN_POSITIONS: Schema = {
    "supervisor_id": "string",
    "subject": "string",
    "stance": "string",
    "stated_date": "date",
    "remark": "string",
}

FLASHPOINT_RULES: Schema = {
    "rule_id": "bigint",
    "rule_set": "string",
    "tier": "int",
    "signal": "string",
    "subject": "string",
    "threshold": "double",
    "min_receipts": "int",
    "date_from": "date",
    "date_to": "date",
}

GOLDEN_CASES: Schema = {
    "golden_id": "bigint",
    "rule_set": "string",
    "supervisor_id": "string",
    "subject": "string",
    "claimed": "boolean",
}

AUDIT: Schema = {
    "run_at": "timestamp",
    "dataset": "string",
    "stage": "string",
    "status": "string",
    "detail": "string",
    "rows_read": "bigint",
    "rows_dropped": "bigint",
    "rows_set_aside": "bigint",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "rows_total": "bigint",
}

FILE_LOG: Schema = {
    "run_at": "timestamp",
    "dataset": "string",
    "source_file": "string",
    "record_count": "bigint",
    "status": "string",
    "problem": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and UDFs."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with null."""
    existing_columns = set(df.columns)
    exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )
