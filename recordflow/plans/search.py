"""Index a warehouse's search table and run free-text queries against the stored indexes."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recordflow.execution import run_concurrently, create_literal_df, materialize
from recordflow.operators.encoders import Encoder
from recordflow.operators.hybrid_search import Blend, merge_hits
from recordflow.operators.keys import anti_join_stored, prefilter_by_values
from recordflow.operators.quality import DataQualityError
from recordflow.operators.search_filters import FILTERS
from recordflow.plans.cases import CaseIndex
from recordflow.plans.corpus import search_table
from recordflow.plans.vector_index import VectorIndex
from recordflow.plans.warehouse import PipelineRun, Warehouse
from recordflow.plans.word_index import WordIndex
from recordflow.registry import REQUESTS, DatasetSpec
from recordflow.sources.tables import Table

# The hashed embedding of a short query is far from every IVF centroid, so a search must probe many
# lists to reach 95% recall. Embeddings from a trained model need far fewer probes.
DEFAULT_PROBED_PERCENT = 60
_MIN_VECTORS_PER_HIT = 10


def update_indexes(
    run: PipelineRun,
    encoder: Encoder,
    spec: DatasetSpec = REQUESTS,
    corpus: DataFrame | None = None,
    regrow: bool = False,
) -> None:
    """Add the search table's new rows to the inverted, vector and case indexes.

    ``corpus`` is the subset of the table that may contain new rows, by default the whole table. Its
    embeddings, and those already indexed, must come from ``encoder``. Tombstoned rows are excluded.
    If the vector index has outgrown its IVF lists, this is logged. With ``regrow``, an outgrown
    index is rebuilt, and any other index only has its oversized lists split.
    """
    warehouse = run.warehouse
    corpus = search_table(warehouse).read() if corpus is None else corpus
    validate_encoder(warehouse, encoder)
    if (
        mismatched_row := corpus.filter(~col("encoder").eqNullSafe(encoder.name))
        .select("encoder")
        .first()
    ):
        raise DataQualityError(
            f"The search table has vectors of {mismatched_row[0]}, not {encoder.name}"
        )
    corpus = anti_join_stored(
        corpus, get_tombstones_table(warehouse).read(), ["emb_id"]
    )
    vector_index = VectorIndex(warehouse, encoder.dimension)
    run_concurrently(
        warehouse.spark,
        lambda: WordIndex(warehouse).add(run, corpus),
        lambda: vector_index.add(run, corpus),
        lambda: CaseIndex(warehouse, spec).update(run),
    )
    encoder_table = _get_indexed_encoder_table(warehouse)
    encoder_table.replace(
        create_literal_df(
            warehouse.spark, [{"encoder": encoder.name}], encoder_table.schema
        )
    )
    if vector_index.is_outgrown():
        run.log(spec.name, "vector_index", status="outgrown")
        if regrow:
            vector_index.reorganise(run)
    elif regrow:
        vector_index.split_long_lists(run)


def withdraw(run: PipelineRun, df: DataFrame, dimension: int) -> None:
    """Soft-delete rows by ``emb_id``, excluding them from all searches even after index updates.

    The rows remain in the search table and in their case histories. A failed call can safely be
    rerun.
    """
    warehouse = run.warehouse
    tombstones = get_tombstones_table(run.warehouse)
    deleted_ids_df = materialize(df.select("emb_id").dropna().distinct())
    tombstones.append(anti_join_stored(deleted_ids_df, tombstones.read(), ["emb_id"]))
    run_concurrently(
        warehouse.spark,
        lambda: WordIndex(warehouse).withdraw(run, deleted_ids_df),
        lambda: VectorIndex(warehouse, dimension).withdraw(run, deleted_ids_df),
    )


def get_tombstones_table(warehouse: Warehouse) -> Table:
    """Return the table of row IDs that are excluded from all searches."""
    return warehouse.table("search/withdrawn", {"emb_id": "bigint"})


def search(
    warehouse: Warehouse,
    queries: DataFrame,
    encoder: Encoder,
    fusion_config: Blend = Blend(),
    probes: int | None = None,
    bm25: bool = False,
    *,
    filtered: bool = False,
    any_word: bool = False,
) -> DataFrame:
    """Return the hybrid search hits for each ``(query_id, query_text)``, joined to the stored rows.

    Only the query terms' postings and the ``probes`` nearest IVF lists are searched, or more lists
    if those are small. Keyword hits are ranked by cover density, or by BM25 if ``bm25`` is set.
    ``any_word`` also uses BM25, but includes rows that match only some of the terms. With
    ``filtered``, each query is restricted by its non-null ``district``, ``category``, ``date_from``
    and ``date_to``. Raises ``DataQualityError`` if the indexes were built with a different encoder.
    """
    if not _get_indexed_encoder_table(warehouse).count():
        raise DataQualityError("The search table has not been indexed yet")
    validate_encoder(warehouse, encoder)
    inverted_index = WordIndex(warehouse)
    vector_index = VectorIndex(warehouse, encoder.dimension)
    queries_df = queries.select(
        "query_id", "query_text", *(FILTERS if filtered else ())
    )
    queries_df = materialize(encoder.embed(queries_df, "query_text", "query_id"))
    probes = probes or math.ceil(
        vector_index.list_count() * DEFAULT_PROBED_PERCENT / 100
    )
    probe_options = {
        "probes": probes,
        "min_vectors": _MIN_VECTORS_PER_HIT * fusion_config.pool,
    }
    search_keywords = (
        partial(inverted_index.search_bm25, any_word=any_word)
        if bm25 or any_word
        else inverted_index.search
    )
    keyword_hits_df, vector_hits_df = run_concurrently(
        warehouse.spark,
        lambda: search_keywords(queries_df, fusion_config.pool, filtered=filtered),
        lambda: vector_index.search(
            queries_df, fusion_config.pool, filtered=filtered, **probe_options
        ),
    )
    hits_df = materialize(merge_hits(keyword_hits_df, vector_hits_df, fusion_config))
    documents_df = prefilter_by_values(
        search_table(warehouse).read(), "emb_id", hits_df
    )
    queries_df = queries_df.selectExpr("query_id", "embedding AS query_embedding")
    return hits_df.join(documents_df, "emb_id").join(queries_df, "query_id")


def validate_encoder(warehouse: Warehouse, encoder: Encoder) -> None:
    """Raise ``DataQualityError`` if the indexes were built with a different encoder."""
    encoder_row = _get_indexed_encoder_table(warehouse).read().first()
    if encoder_row and encoder_row["encoder"] != encoder.name:
        raise DataQualityError(
            f"The indexes hold vectors of {encoder_row[0]}, not {encoder.name}"
        )


def _get_indexed_encoder_table(warehouse: Warehouse) -> Table:
    return warehouse.table("search/indexed_encoder", {"encoder": "string"})
