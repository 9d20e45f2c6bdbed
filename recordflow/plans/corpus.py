"""Populate the search table, mark its duplicates, and re-embed it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, size, struct, when

from recordflow.execution import materialize
from recordflow.functions.hashes import content_hash
from recordflow.operators import duplicates, encoders
from recordflow.operators.grouping import look_up
from recordflow.operators.keys import (
    fetch_selected_rows,
    lookup_write_options,
    with_ordered_keys,
)
from recordflow.operators.near_duplicates import NearRule
from recordflow.operators.requests import pack_metadata, search_text
from recordflow.operators.staging import LANDING_ORDER
from recordflow.plans.key_index import get_first_rows_for_new_keys
from recordflow.plans.warehouse import PipelineRun, Warehouse
from recordflow.registry import REQUESTS
from recordflow.schemas import LINEAGE, REQUEST_CORPUS, Schema
from recordflow.sources.tables import Table

SEARCH_TABLE_SCHEMA: Schema = (
    REQUEST_CORPUS
    | {"address": "string", "encoder": "string", "content_hash": "string"}
    | LINEAGE
    | {"ingested_at": "timestamp"}
)

DUPLICATE_MARKS_SCHEMA: Schema = {
    "emb_id": "bigint",
    "tier": "string",
    "duplicate_of": "bigint",
}

DUPLICATE_METRICS_SCHEMA: Schema = {
    "run_at": "timestamp",
    "scope": "string",
    "source_file": "string",
    "input_rows": "bigint",
} | {f"{tier}_rows": "bigint" for tier in duplicates.TIERS}


def search_table(warehouse: Warehouse) -> Table:
    """Return the table of distinct request texts, each with its embedding, encoder and metadata."""
    options = lookup_write_options("emb_id")
    return warehouse.table(
        "search/requests", SEARCH_TABLE_SCHEMA, key=["content_hash"], options=options
    )


def duplicate_marks(warehouse: Warehouse) -> Table:
    """Return the table of duplicate tiers per search row, as of the last :func:`mark_duplicates`."""
    return warehouse.table("search/duplicate_marks", DUPLICATE_MARKS_SCHEMA)


def import_corpus(
    warehouse: Warehouse, corpus: DataFrame, encoder_name: str = "imported"
) -> None:
    """Import rows with precomputed embeddings, so that later loads do not embed them again."""
    extra_columns = {"content_hash": content_hash("text"), "encoder": lit(encoder_name)}
    search_table(warehouse).append(
        corpus.withColumns(extra_columns).sortWithinPartitions("emb_id")
    )


def embed_requests(
    run: PipelineRun, facts: DataFrame, encoder: encoders.Encoder
) -> int:
    """Embed and append only the texts missing from the search table, each from its earliest fact.

    Ids are assigned in landing order. An embedding of the wrong dimension fails the whole load.
    """
    table = search_table(run.warehouse)
    existing = table.read()
    texts = facts.select(
        *LANDING_ORDER,
        col("service_request_id").alias("case_id"),
        search_text().alias("text"),
        pack_metadata().alias("meta"),
        "address",
    ).withColumn("content_hash", content_hash("text"))
    selected = get_first_rows_for_new_keys(texts, table, LANDING_ORDER)
    selected = with_ordered_keys(
        selected, existing, "emb_id", [*LANDING_ORDER, *table.key]
    )
    new_rows = fetch_selected_rows(texts, materialize(selected)).sortWithinPartitions(
        "emb_id"
    )
    new_rows = encoder.embed(new_rows, "text", "emb_id")
    validated_embedding = when(
        size("embedding") == encoder.dimension, col("embedding")
    ).otherwise(
        raise_error(
            f"The encoder must return {encoder.dimension} numbers for every text"
        )
    )
    metrics = table.append(
        run.stamp(
            new_rows.withColumn("embedding", validated_embedding), encoder=encoder.name
        )
    )
    run.log(
        REQUESTS.name, "embedding", detail=encoder.name, rows_inserted=metrics["rows"]
    )
    return metrics["rows"]


def mark_duplicates(run: PipelineRun, corpus: DataFrame, rule: NearRule) -> DataFrame:
    """Write and return the duplicate tier of every row."""
    table = duplicate_marks(run.warehouse)
    marked = duplicates.with_tier(corpus, duplicates.classify_duplicates(corpus, rule))
    metrics = table.replace(marked, **duplicates.tier_count_aggs())
    for tier in duplicates.TIERS:
        run.log(
            REQUESTS.name,
            "duplicates",
            detail=tier,
            rows_inserted=metrics[f"{tier}_rows"],
        )
    return table.read()


def with_duplicate_marks(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Add each request fact's ``text``, ``tier``, and the ``original`` that it duplicates.

    A fact whose text was embedded from another fact is an ``exact`` duplicate of it. All other
    facts get their ``emb_id``, ``encoder`` and ``embedding``. ``original`` holds an ``emb_id``.
    """
    search_rows = (
        search_table(warehouse).read().join(duplicate_marks(warehouse).read(), "emb_id")
    )
    embedding_columns = ["emb_id", "encoder", "embedding"]
    search_rows = search_rows.select(
        "content_hash",
        struct(*LANDING_ORDER).alias("origin"),
        *embedding_columns,
        "tier",
        "duplicate_of",
    )
    texts = facts.withColumn("text", search_text()).withColumn(
        "content_hash", content_hash("text")
    )
    is_origin = col("origin") == struct(*LANDING_ORDER)
    return look_up(texts, search_rows, ["content_hash"], "row_number", "inner").select(
        *facts.columns,
        "text",
        *(when(is_origin, col(name)).alias(name) for name in embedding_columns),
        when(is_origin, col("tier")).otherwise("exact").alias("tier"),
        when(is_origin, col("duplicate_of")).otherwise(col("emb_id")).alias("original"),
    )


def record_duplicate_metrics(
    run: PipelineRun, corpus: DataFrame, marks: DataFrame
) -> DataFrame:
    """Append this run's row counts per duplicate tier to the metrics table, and return them."""
    table = run.warehouse.table("audit/duplicate_metrics", DUPLICATE_METRICS_SCHEMA)
    table.append(run.stamp(duplicates.compute_tier_metrics(corpus, marks), "run_at"))
    return table.read().filter(col("run_at") == run.at).drop("run_at")


def fit_encoder(
    run: PipelineRun, corpus: DataFrame, dimension: int, name: str = "default"
) -> None:
    """Fit an encoder on the corpus texts and save it under ``name``."""
    metrics = _word_vectors_table(run.warehouse, name).replace(
        encoders.fit_word_vectors(corpus, dimension)
    )
    run.log(REQUESTS.name, "encoder", detail=name, rows_inserted=metrics["rows"])


def load_encoder(warehouse: Warehouse, name: str = "default") -> encoders.Encoder:
    """Load a saved encoder, to embed new texts and queries in the same vector space."""
    return encoders.word_vector_encoder(
        f"fitted-{name}", _word_vectors_table(warehouse, name).read()
    )


def reembed(run: PipelineRun, corpus: DataFrame, name: str = "default") -> DataFrame:
    """Embed every row with a saved encoder into a separate table, keeping the original vectors."""
    schema = {"emb_id": "bigint", "embedding": "array<float>"}
    table = run.warehouse.table(f"search/encoders/{name}/vectors", schema)
    encoder = load_encoder(run.warehouse, name)
    metrics = table.replace(
        encoder.embed(corpus.select("emb_id", "text"), "text", "emb_id")
    )
    run.log(REQUESTS.name, "reembedding", detail=name, rows_inserted=metrics["rows"])
    return table.read()


def _word_vectors_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(
        f"search/encoders/{name}/words", encoders.WORD_VECTORS_SCHEMA
    )
