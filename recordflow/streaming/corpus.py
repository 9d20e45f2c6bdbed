"""Incrementally update the inverted index and near-duplicate matches from the search table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    date_add,
    date_sub,
    explode,
    expr,
    isnotnull,
    isnull,
    sequence,
)

from recordflow.execution import materialize
from recordflow.functions.text import is_not_blank
from recordflow.operators import duplicates, near_duplicates
from recordflow.operators.keys import join_stored_rows
from recordflow.operators.near_duplicates import NearRule
from recordflow.plans.corpus import search_table
from recordflow.plans.warehouse import PipelineRun, Warehouse
from recordflow.plans.word_index import WordIndex
from recordflow.registry import REQUESTS
from recordflow.schemas import Schema
from recordflow.sources.tables import Table
from recordflow.streaming.batches import process_available_batches

COMPARED_REQUESTS: Schema = {
    "emb_id": "bigint",
    "address": "string",
    "opened_date": "date",
    "embedding": "array<float>",
    "encoder": "string",
}
NEAR_DUPLICATE_MATCHES: Schema = {
    "emb_id": "bigint",
    "duplicate_of": "bigint",
    "cos": "double",
    "days_apart": "int",
}


def index_new_texts(warehouse: Warehouse) -> None:
    """Add the rows appended to the search table since the last run to the inverted index."""
    index = WordIndex(warehouse)
    stream = search_table(warehouse).read_stream().select("emb_id", "text")
    process_available_batches(
        warehouse, "index-words", stream, lambda run, batch, _: index.add(run, batch)
    )


def get_near_duplicate_matches_table(warehouse: Warehouse) -> Table:
    """Return the table of each request's earliest preceding near-duplicate, if it has one."""
    return warehouse.table("search/near_marks", NEAR_DUPLICATE_MATCHES, key=["emb_id"])


def mark_new_near_duplicates(warehouse: Warehouse, rule: NearRule) -> None:
    """Match the rows appended to the search table since the last run against all rows so far.

    Only rows at the same address and within the date window of a new row are compared again. A
    stored match is updated when a late-arriving row turns out to be an earlier original.
    """
    compared_table = warehouse.table("progress/compared_requests", COMPARED_REQUESTS)
    matches_table = get_near_duplicate_matches_table(warehouse)
    is_earlier = expr(
        "days_apart > stored.days_apart "
        "OR days_apart = stored.days_apart AND duplicate_of < stored.duplicate_of"
    )

    def match_batch(run: PipelineRun, batch: DataFrame, tag: str) -> None:
        valid_df = duplicates.with_address_and_date(batch).filter(
            is_not_blank("address") & isnotnull("opened_date")
        )
        compared_table.append(valid_df, tag)
        date_window = sequence(
            date_sub("opened_date", rule.days), date_add("opened_date", rule.days)
        )
        join_keys = ["address", "opened_date"]
        affected_keys = compared_table.read_tag(tag).select(*join_keys).distinct()
        candidates = compared_table.read().join(
            affected_keys.withColumn("opened_date", explode(date_window)),
            join_keys,
            "left_semi",
        )
        matches = near_duplicates.find_earliest_matches(materialize(candidates), rule)
        joined_df = join_stored_rows(matches, matches_table.read(), matches_table.key)
        changes = joined_df.filter(isnull("stored") | is_earlier)
        write_metrics = matches_table.upsert(changes, tag, revised=count("stored"))
        run.log(
            REQUESTS.name,
            "near_marks",
            rows_inserted=write_metrics["rows"] - write_metrics["revised"],
            rows_updated=write_metrics["revised"],
        )

    stream = search_table(warehouse).read_stream()
    stream = stream.select("emb_id", "embedding", "encoder", "address", "meta")
    process_available_batches(warehouse, "mark-near-duplicates", stream, match_batch)
