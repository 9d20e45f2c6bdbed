"""Queries that embed, index and search the service requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros

from recordflow.execution import run_concurrently, materialize
from recordflow.functions.values import per_10k
from recordflow.functions.vectors import is_valid_vector
from recordflow.operators import duplicates, staging, text_search, vector_search
from recordflow.operators import hybrid_search as hybrid
from recordflow.operators.encoders import hashing_encoder
from recordflow.operators.grouping import (
    look_up,
    lower_median,
    select_nth_smallest,
    split_into_ranges,
)
from recordflow.operators.requests import with_metadata
from recordflow.plans import corpus as corpus_jobs
from recordflow.plans import layers
from recordflow.plans.cases import CaseIndex
from recordflow.plans.search import withdraw
from recordflow.plans.vector_index import DEFAULT_PROBES, VectorIndex
from recordflow.plans.warehouse import Warehouse
from recordflow.plans.word_index import WordIndex
from recordflow.queries.duplicates import NEAR_DUPLICATE_RULE
from recordflow.queries.workspace import REPLAY_BATCHES, create_warehouse
from recordflow.registry import REQUESTS
from recordflow.schemas import EMBEDDING_DIMENSION
from recordflow.sources.inputs import Inputs
from recordflow.streaming.corpus import index_new_texts

RECALL_DEPTHS = (1, 2, 5, 10, 20, 100)


def requests_embedding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed request texts missing from the search table and return the inserted rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "embedding")
    facts, _ = run_concurrently(
        spark,
        lambda: materialize(
            staging.get_first_state(inputs.archive("requests"), REQUESTS)
        ),
        lambda: corpus_jobs.import_corpus(warehouse, inputs.corpus()),
    )
    with warehouse.run() as run:
        corpus_jobs.embed_requests(run, facts, hashing_encoder(EMBEDDING_DIMENSION))
    inserted = (
        corpus_jobs.search_table(warehouse).read().filter(col("ingested_at") == run.at)
    )
    return inserted.select(
        "text", "case_id", "meta", "emb_id", "content_hash", "embedding"
    )


def text_encoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoder on the request texts only and re-embed every request with it."""
    inputs = Inputs(spark, data_dir)
    corpus = inputs.corpus()
    with create_warehouse(inputs, "encoder").run() as run:
        corpus_jobs.fit_encoder(run, corpus, EMBEDDING_DIMENSION)
        return corpus_jobs.reembed(run, corpus)


def text_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index and return its postings with term frequencies and positions."""
    inputs = Inputs(spark, data_dir)
    postings = _build_inverted_index(
        create_warehouse(inputs, "words"), inputs
    ).postings.read()
    return postings.select("term", "emb_id", "tf", "positions")


def text_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests into the inverted index and return per-term statistics."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "word-stream")
    for batch in split_into_ranges(inputs.corpus(), col("emb_id"), REPLAY_BATCHES):
        corpus_jobs.search_table(warehouse).append(batch)
        index_new_texts(warehouse)
    return WordIndex(warehouse).term_statistics()


def word_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by BM25 using only the inverted index, before and after removing duplicate content."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "word-upkeep")
    queries = inputs["search_queries"]
    index = WordIndex(warehouse)
    corpus = inputs.corpus().select("emb_id", "text")
    with warehouse.run() as run:
        for batch in split_into_ranges(corpus, col("emb_id"), 2):
            index.add(run, batch)
        initial_hits = index.search_bm25(queries).selectExpr(
            "'loaded' AS index_state", "*"
        )
        index.withdraw(
            run,
            corpus.join(duplicates.deduplicate_by_content(corpus), "emb_id", "anti"),
        )
    return initial_hits.union(index.search_bm25(queries).selectExpr("'pruned'", "*"))


def fulltext_match_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all matches using the inverted index's bitmaps, with first and last term positions."""
    inputs = Inputs(spark, data_dir)
    matches = _build_inverted_index(create_warehouse(inputs, "words"), inputs).matches(
        inputs["search_queries"]
    )
    return matches.selectExpr(
        "query_id",
        "emb_id",
        "array_min(flatten(positions)) AS first_position",
        "array_max(flatten(positions)) AS last_position",
    )


def fulltext_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every request that contains all terms of a query."""
    corpus, queries = _read_corpus_and_queries(spark, data_dir)
    tokenized_queries = text_search.with_terms(queries.select("query_id", "query_text"))
    matches = text_search.find_matches(
        corpus.select("emb_id", "case_id", "text"), tokenized_queries
    )
    return matches.select("query_id", "emb_id", "case_id")


def text_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 matches per query by cover density (term frequency and proximity)."""
    return text_search.cover_density_topk(*_read_corpus_and_queries(spark, data_dir))


def bm25_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 matches per query by BM25."""
    return text_search.bm25_topk(*_read_corpus_and_queries(spark, data_dir))


def bm25_filtered_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by BM25 using the inverted index and each query's district, category and date filters."""
    inputs = Inputs(spark, data_dir)
    index = _build_inverted_index(create_warehouse(inputs, "words"), inputs)
    return index.search_bm25(inputs["search_queries"], filtered=True)


def bm25_any_word_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank requests containing at least one query term by BM25, using the inverted index."""
    inputs = Inputs(spark, data_dir)
    index = _build_inverted_index(create_warehouse(inputs, "words"), inputs)
    return index.search_bm25(inputs["search_queries"], any_word=True)


def vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 nearest requests per query by exact cosine similarity."""
    corpus, queries = _read_corpus_and_queries(spark, data_dir)
    return vector_search.vector_topk(corpus, queries, dimension=EMBEDDING_DIMENSION)


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge keyword and vector hits into one ranking and return the top 50 per query."""
    corpus, queries = _read_corpus_and_queries(spark, data_dir)
    return hybrid.hybrid_search(corpus, queries, dimension=EMBEDDING_DIMENSION)


def hybrid_search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hybrid search with BM25 as the keyword score."""
    corpus, queries = _read_corpus_and_queries(spark, data_dir)
    return hybrid.hybrid_search(
        corpus,
        queries,
        dimension=EMBEDDING_DIMENSION,
        keyword_topk=text_search.bm25_topk,
    )


def hybrid_search_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hybrid search with each query's district, category and date range filters."""
    corpus, queries = _read_corpus_and_queries(spark, data_dir)
    return hybrid.hybrid_search(
        corpus, queries, dimension=EMBEDDING_DIMENSION, filtered=True
    )


def hybrid_search_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted and vector indexes and use them for hybrid search instead of the corpus."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "indexes")
    inverted_index, vector_index = run_concurrently(
        spark,
        lambda: _build_inverted_index(warehouse, inputs),
        lambda: _build_vector_index(warehouse, inputs["request_corpus"]),
    )
    queries = inputs["search_queries"]
    return hybrid.merge_hits(
        inverted_index.search(queries), vector_index.search(queries)
    )


def hybrid_search_filtered_indexed(
    spark: SparkSession, data_dir: str, probes: int = DEFAULT_PROBES
) -> DataFrame:
    """Run hybrid search against the inverted and vector indexes, applying each query's filters."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "filtered-indexes")
    queries = inputs["search_queries"]

    def get_vector_hits() -> DataFrame:
        index = _build_vector_index(warehouse, inputs["request_corpus"])
        return index.search(queries, probes=probes, filtered=True)

    def get_keyword_hits() -> DataFrame:
        return _build_inverted_index(warehouse, inputs).search(queries, filtered=True)

    return hybrid.merge_hits(
        *run_concurrently(spark, get_keyword_hits, get_vector_hits)
    )


def hybrid_search_deduplicated(
    spark: SparkSession, data_dir: str, probes: int = DEFAULT_PROBES
) -> DataFrame:
    """Remove duplicates of all tiers from both indexes, then run hybrid search."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "deduplicated-indexes")
    inverted_index, vector_index, duplicate_marks = run_concurrently(
        spark,
        lambda: _build_inverted_index(warehouse, inputs),
        lambda: _build_vector_index(warehouse, inputs["request_corpus"]),
        lambda: duplicates.classify_duplicates(inputs.corpus(), NEAR_DUPLICATE_RULE),
    )
    with warehouse.run() as run:
        withdraw(run, duplicate_marks, EMBEDDING_DIMENSION)
    queries = inputs["search_queries"]
    return hybrid.merge_hits(
        inverted_index.search(queries), vector_index.search(queries, probes=probes)
    )


def hybrid_search_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hybrid search, embedding requests and queries with a fitted encoder (no external model)."""
    inputs = Inputs(spark, data_dir)
    corpus = inputs.corpus()
    warehouse = create_warehouse(inputs, "fitted-search")
    with warehouse.run() as run:
        corpus_jobs.fit_encoder(run, corpus, EMBEDDING_DIMENSION)
        embeddings = corpus_jobs.reembed(run, corpus)
    encoder = corpus_jobs.load_encoder(warehouse)
    queries = materialize(
        encoder.embed(inputs["search_queries"], "query_text", "query_id")
    )
    return hybrid.merge_hits(
        text_search.cover_density_topk(corpus, queries),
        vector_search.vector_topk(embeddings, queries, dimension=EMBEDDING_DIMENSION),
    )


def hits_to_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join hybrid search hits to their service-request facts."""
    detail_columns = ("opened_date", "category", "address", "district")
    linked_hits = _build_case_index(Inputs(spark, data_dir)).link(
        hybrid_search(spark, data_dir)
    )
    return linked_hits.select(
        "query_id", "emb_id", "hit_rank", "score", "case_id", "linked", *detail_columns
    )


def case_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up by ID all versions of the cases that hybrid search hits, with their search row counts."""
    return _build_case_index(Inputs(spark, data_dir)).history(
        hybrid_search(spark, data_dir)
    )


def case_history_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the case index in batches, compact it, and return the case history of the hybrid hits."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs, "compacted-cases")
    index = CaseIndex(warehouse)
    corpus_jobs.import_corpus(warehouse, inputs.corpus())
    with warehouse.run() as run:
        for batch in split_into_ranges(
            inputs.archive("requests"), unix_micros("ingested_at"), 2
        ):
            layers.load_staging(run, REQUESTS, batch)
            index.update(run)
        index.compact(run)
    return index.history(hybrid_search(spark, data_dir))


def search_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per query and district: total, deduplicated, and the latter per 10k residents."""
    inputs = Inputs(spark, data_dir)
    corpus = inputs.corpus()
    texts = with_metadata(corpus, "district").select("emb_id", "text", "district")
    tokenized_queries = text_search.with_terms(
        inputs["search_queries"].select("query_id", "query_text")
    )
    matches = text_search.find_matches(texts, tokenized_queries)
    counts = (
        duplicates.with_tier(
            matches, duplicates.classify_duplicates(corpus, NEAR_DUPLICATE_RULE)
        )
        .groupBy("query_id", "district")
        .agg(
            F.count("*").alias("matches"),
            expr("count_if(tier = 'kept') AS kept_matches"),
        )
    )
    rate = per_10k("kept_matches", "population").alias("kept_per_10k")
    return counts.join(inputs["districts"], "district").select(*counts.columns, rate)


def vector_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 centroids and assign each valid vector to its nearest centroid's inverted list."""
    inputs = Inputs(spark, data_dir)
    index = _build_vector_index(
        create_warehouse(inputs, "vectors"), inputs["request_corpus"]
    )
    return index.lists.read().select("emb_id", "list_id", "centroid_cos")


def vector_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the older half of the requests, then append the rest to the existing index."""
    inputs = Inputs(spark, data_dir)
    corpus = inputs["request_corpus"]
    warehouse = create_warehouse(inputs, "vector-append")
    _build_vector_index(
        warehouse, corpus.filter(col("emb_id") <= lower_median(corpus, "emb_id"))
    )
    index = VectorIndex(warehouse, EMBEDDING_DIMENSION)
    with warehouse.run() as run:
        index.add(run, corpus)
    is_appended = (col("ingested_at") == run.at).alias("appended")
    return index.lists.read().select("emb_id", is_appended, "list_id", "centroid_cos")


def vector_index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the first 1% of the vectors, append the rest, and rebalance the inverted lists."""
    index, initial_load_at = _build_reorganised_index(Inputs(spark, data_dir))
    members = look_up(index.lists.read(), index.centroids.read(), ["list_id"], "emb_id")
    is_appended = (col("ingested_at") > initial_load_at).alias("appended")
    return members.select("emb_id", is_appended, "list_id", "centroid", "centroid_cos")


def vector_index_local_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow a vector index 100x, then split and rewrite only the oversized inverted lists."""
    warehouse, index, _ = _build_grown_index(Inputs(spark, data_dir))
    initial_list_count = index.list_count()
    with warehouse.run() as run:
        index.split_long_lists(run)
    is_moved = (col("list_id") >= initial_list_count).alias("moved")
    return index.members().select(
        "emb_id", is_moved, "list_id", "centroid", "centroid_cos"
    )


def vector_index_local_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate content from the vector index, then merge the undersized inverted lists."""
    inputs = Inputs(spark, data_dir)
    corpus = inputs.corpus()
    warehouse = create_warehouse(inputs, "vector-merge")
    index = _build_vector_index(warehouse, inputs["request_corpus"])
    previous_assignments = index.members().selectExpr(
        "emb_id", "list_id AS former_list_id"
    )
    with warehouse.run() as run:
        index.withdraw(
            run,
            corpus.join(duplicates.deduplicate_by_content(corpus), "emb_id", "anti"),
        )
        index.merge_short_lists(run)
    return previous_assignments.join(
        index.members().select("emb_id", "list_id", "centroid_cos"), "emb_id"
    )


def vector_index_coded_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a reorganised vector index by quantized codes and rerank candidates by exact cosine."""
    inputs = Inputs(spark, data_dir)
    index, _ = _build_reorganised_index(inputs)
    return index.search(
        inputs["search_queries"], min_vectors=max(1000, index.lists.count() // 10)
    )


def vector_index_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 200 nearest requests per query, probing only the closest lists."""
    inputs = Inputs(spark, data_dir)
    index = _build_vector_index(
        create_warehouse(inputs, "vectors"), inputs["request_corpus"].drop("meta")
    )
    return index.search(inputs["search_queries"])


def vector_index_filtered_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 nearest requests that pass each query's filters, probing more lists as needed."""
    inputs = Inputs(spark, data_dir)
    index = _build_vector_index(
        create_warehouse(inputs, "vectors"), inputs["request_corpus"]
    )
    return index.search(inputs["search_queries"], filtered=True)


def vector_index_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and the fraction of vectors scanned for several probe counts."""
    inputs = Inputs(spark, data_dir)
    index = _build_vector_index(
        create_warehouse(inputs, "vectors"), inputs["request_corpus"]
    )
    return index.recall(
        inputs["search_queries"], vector_topk(spark, data_dir), RECALL_DEPTHS
    )


def _read_corpus_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.corpus(), inputs["search_queries"]


def _build_inverted_index(warehouse: Warehouse, inputs: Inputs) -> WordIndex:
    index = WordIndex(warehouse)
    with warehouse.run() as run:
        index.add(run, inputs.corpus())
    return index


def _build_vector_index(warehouse: Warehouse, corpus: DataFrame) -> VectorIndex:
    index = VectorIndex(warehouse, EMBEDDING_DIMENSION)
    with warehouse.run() as run:
        index.add(run, corpus)
    return index


def _build_grown_index(inputs: Inputs) -> tuple[Warehouse, VectorIndex, datetime]:
    """Index 1% of the vectors, append the rest, and return the warehouse, index and initial load time."""
    warehouse = create_warehouse(inputs, "vector-rebuild")
    index = VectorIndex(warehouse, EMBEDDING_DIMENSION)
    corpus = inputs["request_corpus"]
    valid_ids = corpus.filter(is_valid_vector("embedding", EMBEDDING_DIMENSION)).select(
        "emb_id"
    )
    cutoff_id = select_nth_smallest(
        materialize(valid_ids), "emb_id", lambda count: -(-count // 100)
    )
    with warehouse.run() as initial_run:
        index.add(initial_run, corpus.filter(col("emb_id") <= cutoff_id))
    with warehouse.run() as run:
        index.add(run, corpus.filter(col("emb_id") > cutoff_id))
    return warehouse, index, initial_run.at


def _build_reorganised_index(inputs: Inputs) -> tuple[VectorIndex, datetime]:
    """Reorganise the index from ``_build_grown_index`` and return it with its initial load time."""
    warehouse, index, initial_load_at = _build_grown_index(inputs)
    with warehouse.run() as run:
        index.reorganise(run, queries=inputs["search_queries"])
    return index, initial_load_at


def _build_case_index(inputs: Inputs) -> CaseIndex:
    warehouse = create_warehouse(inputs, "cases")
    index = CaseIndex(warehouse)
    with warehouse.run() as run:
        run_concurrently(
            inputs.spark,
            lambda: layers.load_staging(run, REQUESTS, inputs.archive("requests")),
            lambda: corpus_jobs.import_corpus(warehouse, inputs.corpus()),
        )
        index.update(run)
    return index
