"""Queries that detect exact, near and fuzzy duplicates among service requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordflow.operators import duplicates, fuzzy_keys
from recordflow.operators.grouping import split_into_ranges
from recordflow.operators.near_duplicates import NearRule, find_earliest_matches
from recordflow.plans.corpus import (
    mark_duplicates,
    record_duplicate_metrics,
    search_table,
)
from recordflow.queries.workspace import REPLAY_BATCHES, create_warehouse
from recordflow.schemas import EMBEDDING_DIMENSION
from recordflow.sources.inputs import Inputs
from recordflow.streaming.corpus import (
    mark_new_near_duplicates,
    get_near_duplicate_matches_table,
)

NEAR_DUPLICATE_RULE = NearRule(EMBEDDING_DIMENSION)


def content_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests by text, ignoring case and spacing; keep the first and count copies."""
    corpus = Inputs(spark, data_dir).corpus().select("emb_id", "case_id", "text")
    return duplicates.deduplicate_by_content(corpus).select(
        *corpus.columns, "copies", "content_hash"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to its earliest near duplicate.

    A near duplicate has a similar embedding, has the same address and was opened up to three
    days earlier.
    """
    inputs = Inputs(spark, data_dir)
    matches = find_earliest_matches(
        duplicates.with_address_and_date(inputs.corpus()), NEAR_DUPLICATE_RULE
    )
    return (
        inputs["request_corpus"]
        .join(matches, "emb_id", "left")
        .select("emb_id", "duplicate_of", "cos")
    )


def fuzzy_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request pairs with the same address and date whose case IDs are one edit apart."""
    return fuzzy_keys.find_one_edit_pairs(
        duplicates.with_address_and_date(Inputs(spark, data_dir).corpus())
    )


def fuzzy_key_pairs_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request pairs with the same address and date whose case IDs are 1-3 edits apart."""
    return fuzzy_keys.find_edit_pairs(
        duplicates.with_address_and_date(Inputs(spark, data_dir).corpus()), max_dist=3
    )


def fuzzy_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use embedding cosine similarity to distinguish corrupted IDs from similar valid IDs."""
    return duplicates.confirm_fuzzy_pairs(
        Inputs(spark, data_dir).corpus(), NEAR_DUPLICATE_RULE
    )


def garbled_id_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a repair for each malformed ID that has exactly one valid ID at edit distance 1."""
    return fuzzy_keys.find_repair_candidates(Inputs(spark, data_dir)["request_corpus"])


def garbled_id_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the whole table for the nearest valid IDs within two edits of each malformed ID."""
    return fuzzy_keys.find_nearest_valid_ids(
        Inputs(spark, data_dir)["request_corpus"], max_dist=2
    )


def requests_dedup_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as an exact, near or fuzzy duplicate, or as kept."""
    inputs = Inputs(spark, data_dir)
    with create_warehouse(inputs, "tiers").run() as run:
        return mark_duplicates(run, inputs.corpus(), NEAR_DUPLICATE_RULE)


def dedup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each deduplication tier, per source file and overall."""
    inputs = Inputs(spark, data_dir)
    corpus = inputs.corpus()
    with create_warehouse(inputs, "tier-metrics").run() as run:
        return record_duplicate_metrics(
            run, corpus, duplicates.classify_duplicates(corpus, NEAR_DUPLICATE_RULE)
        )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requests into the connected components of the duplicate-pair graph."""
    return duplicates.cluster_duplicates(
        Inputs(spark, data_dir).corpus(), NEAR_DUPLICATE_RULE
    )


def duplicate_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each near duplicate to the original request at the root of its match chain."""
    return duplicates.resolve_chain_roots(
        Inputs(spark, data_dir).corpus(), NEAR_DUPLICATE_RULE
    )


def near_duplicates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests in arrival order and incrementally update their near-duplicate matches."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "near-stream")
    for batch in split_into_ranges(
        inputs["request_corpus"], col("emb_id"), REPLAY_BATCHES
    ):
        search_table(warehouse).append(batch)
        mark_new_near_duplicates(warehouse, NEAR_DUPLICATE_RULE)
    return (
        get_near_duplicate_matches_table(warehouse)
        .read()
        .select("emb_id", "duplicate_of", "cos")
    )
