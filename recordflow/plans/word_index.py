"""Persistent inverted index that lets keyword searches skip blocks of their terms' postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bit_count, col, explode, expr, zeroifnull

from recordflow.execution import run_concurrently, materialize, materialize_and_count
from recordflow.functions.text import tokenize
from recordflow.operators import block_max, text_search
from recordflow.operators.block_max import DOCS_PER_BLOCK
from recordflow.operators.keys import (
    anti_join_stored,
    fetch_by_values,
    filter_to_batch_range,
    lookup_write_options,
    prefilter_by_values,
    with_ordered_keys,
)
from recordflow.operators.search_filters import FACETS_TYPE, with_facets, with_filters
from recordflow.plans.merges import merge_aggregates
from recordflow.plans.warehouse import PipelineRun, Warehouse
from recordflow.registry import REQUESTS
from recordflow.schemas import Schema

INDEXED_TEXTS: Schema = {
    "emb_id": "bigint",
    "length": "int",
    "block": "bigint",
    "bit": "int",
}
POSTINGS: Schema = (
    {"term": "string", "tf": "int", "positions": "array<int>"}
    | INDEXED_TEXTS
    | {"facets": FACETS_TYPE}
)
BLOCK_FACETS: Schema = {
    "block": "bigint",
    "bits": "array<int>",
    "facets": f"array<{FACETS_TYPE}>",
}
BLOCK_SUMMARIES: Schema = {
    "term": "string",
    "block": "bigint",
    "members": "bigint",
    "max_tf": "int",
    "min_length": "int",
    "min_id": "bigint",
}
TERM_STATISTICS: Schema = {
    "term": "string",
    "doc_count": "bigint",
    "occurrences": "bigint",
    "first_emb_id": "bigint",
}
SEGMENT_STATISTICS: Schema = {
    "texts": "bigint",
    "tokens": "bigint",
    "last_block": "bigint",
}

_TERM_AGGREGATES = {"doc_count": F.sum, "occurrences": F.sum, "first_emb_id": F.min}
# Only this posting stores its document's facets. Interrupted segments are recovered from these.
_IS_FIRST_TOKEN = "positions[0] = 1"


class WordIndex:
    """A positional inverted index with a summary per term and block of 64 documents.

    Each insert writes a segment that is range-partitioned by term and block, so searches can skip
    irrelevant files. A frequent term spans several files. Documents of similar length share a
    block, which keeps their score bounds tight. A segment is visible only once committed.

    Deletes only write tombstones. Searches clear the deleted documents from the bitmaps, which
    are also used to compute document frequencies. :meth:`compact` removes their postings.

    A ``filtered`` search applies each query's district, category and date filters. Facets are
    extracted from ``meta`` on insert and stored per block.
    """

    def __init__(self, warehouse: Warehouse, name: str = "words"):
        def index_table(table_name: str, schema: Schema, **kwargs):
            return warehouse.table(f"search/{name}/{table_name}", schema, **kwargs)

        self.postings = index_table(
            "postings", POSTINGS, options=lookup_write_options()
        )
        self.summaries = index_table(
            "blocks", BLOCK_SUMMARIES, options=lookup_write_options()
        )
        self._facets = index_table(
            "facets", BLOCK_FACETS, options=lookup_write_options()
        )
        self._statistics = index_table("terms", TERM_STATISTICS, key=["term"])
        self._indexed = index_table(
            "indexed", INDEXED_TEXTS, options=lookup_write_options("emb_id")
        )
        self._withdrawn = index_table("withdrawn", INDEXED_TEXTS)
        self._additions = index_table("additions", SEGMENT_STATISTICS)

    def add(self, run: PipelineRun, corpus: DataFrame) -> None:
        """Index documents not already in the index, after recovering any interrupted segment."""
        self._finish_pending(run)
        new_docs = with_facets(corpus, "text")
        if self._indexed.count():
            live_docs = self._held(
                filter_to_batch_range(self._indexed.read(), "emb_id", corpus)
            )
            new_docs = anti_join_stored(new_docs, live_docs, ["emb_id"])
        last_slots = self._additions.read().selectExpr(
            f"(last_block + 1) * {DOCS_PER_BLOCK} - 1 AS place"
        )
        new_docs = new_docs.withColumn(
            "length", zeroifnull(array_size(tokenize("text")))
        )
        assigned_docs, count = materialize_and_count(
            with_ordered_keys(
                new_docs, last_slots, "place", ["length", "emb_id"]
            ).selectExpr(
                *new_docs.columns,
                f"place div {DOCS_PER_BLOCK} AS block",
                f"place % {DOCS_PER_BLOCK} AS bit",
            )
        )
        if not count:
            run.log(REQUESTS.name, "word_index", rows_inserted=0)
            return
        tag = f"addition-{self.postings.version()}"
        postings = text_search.postings(assigned_docs.drop("length"))
        postings = postings.withColumn(
            "facets", expr(f"if({_IS_FIRST_TOKEN}, facets, NULL)")
        )
        # Range partitioning samples its input, so materialize the postings to avoid recomputation.
        self.postings.append(_partition_by_term(materialize(postings)), tag)
        self._finish(run, tag, assigned_docs)

    def withdraw(self, run: PipelineRun, df: DataFrame) -> None:
        """Soft-delete documents by ``emb_id``, ignoring unknown IDs. They can be re-added later."""
        self._finish_pending(run)
        tombstones = fetch_by_values(
            self._indexed.read(), "emb_id", materialize(df.select("emb_id"))
        )
        tombstones, count = materialize_and_count(self._held(tombstones))
        if count:
            self._withdrawn.append(tombstones)
        run.log(REQUESTS.name, "word_index", rows_dropped=count)

    def compact(self, run: PipelineRun) -> None:
        """Merge all segments into one, dropping the postings of deleted documents."""
        self._finish_pending(run)
        self._statistics.replace(self.term_statistics(), self._withdrawals_tag())
        self.postings.replace(_partition_by_term(self._held(self.postings.read())))
        self.summaries.replace(_build_block_summaries(self.postings.read()))
        run.log(
            REQUESTS.name,
            "word_index",
            detail="compacted",
            rows_total=self.postings.count(),
        )

    def term_statistics(self) -> DataFrame:
        """Return ``doc_count``, ``occurrences`` and ``first_emb_id`` per term of live documents.

        These are precomputed, but after a delete they are recomputed until the next compaction.
        """
        if (
            not self._withdrawn.count()
            or self._withdrawals_tag() in self._statistics.tags()
        ):
            return self._statistics.read()
        by_term = _build_term_increments(self._held(self.postings.read())).groupBy(
            "term"
        )
        return by_term.agg(
            *(agg_fn(name).alias(name) for name, agg_fn in _TERM_AGGREGATES.items())
        )

    def matches(self, queries: DataFrame, *, filtered: bool = False) -> DataFrame:
        """Return the documents containing every term of a ``query_text``, as in ``text_search``.

        Bitmaps are intersected first, so positions are fetched only for matching documents.
        """
        queries, postings, summaries = self._of_terms(queries, self._size(), filtered)
        blocks = materialize(self._matching_blocks(summaries, queries))
        return block_max.fetch_matches(postings, blocks, "positions")

    def search(
        self, queries: DataFrame, k: int = 200, *, filtered: bool = False
    ) -> DataFrame:
        """Return each query's top ``k`` matches ranked by cover density."""
        matches = self.matches(queries, filtered=filtered)
        return text_search.select_top_hits(text_search.with_cover_density(matches), k)

    def search_bm25(
        self,
        queries: DataFrame,
        k: int = 200,
        k1: float = 1.2,
        b: float = 0.75,
        *,
        filtered: bool = False,
        any_word: bool = False,
    ) -> DataFrame:
        """Return each query's top ``k`` matches by exact BM25 score over the live documents.

        With ``any_word``, a document only needs to match one term (OR semantics), so a typo does
        not empty the result. Filters do not affect the corpus statistics.
        """
        if k1 < 0 or not 0 <= b <= 1:
            raise ValueError("k1 must not be negative, and b must lie between 0 and 1.")
        corpus_stats = self._size()
        queries, postings, summaries = self._of_terms(queries, corpus_stats, filtered)
        doc_freqs = summaries.groupBy("term").agg(
            F.sum(bit_count("members")).alias("holders")
        )
        queries = text_search.with_term_weights(
            queries, doc_freqs, corpus_stats["texts"], corpus_stats["tokens"]
        )
        blocks = self._matching_blocks(summaries, materialize(queries), any_word)
        return block_max.bm25_topk(postings, blocks, k, k1, b, any_word)

    def _matching_blocks(
        self, summaries: DataFrame, queries: DataFrame, any_word: bool = False
    ) -> DataFrame:
        blocks = block_max.find_matching_blocks(summaries, queries, any_word)
        if "filters" not in queries.columns:
            return blocks
        return block_max.apply_facet_filters(blocks, self._facets.read())

    def _of_terms(
        self, queries: DataFrame, corpus_stats: Row, filtered: bool
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the queries with ``terms``, and a superset of their postings and summaries."""
        query_df = queries.select("query_id", "query_text")
        query_df = with_filters(queries, "query_text") if filtered else query_df
        queries = materialize(text_search.with_terms(query_df))
        terms = queries.select(explode("terms").alias("term"))
        summaries = prefilter_by_values(self.summaries.read(), "term", terms)
        summaries = summaries.filter(col("block") <= corpus_stats["last_block"])
        summaries = block_max.remove_docs_from_summaries(
            summaries, self._withdrawn.read()
        )
        return (
            queries,
            prefilter_by_values(self.postings.read(), "term", terms),
            summaries,
        )

    def _size(self) -> Row:
        """Return the live ``texts`` and ``tokens`` counts and the committed ``last_block``."""
        deletion_deltas = self._withdrawn.read().selectExpr("-1", "-length", "block")
        totals = self._additions.read().union(deletion_deltas)
        return totals.selectExpr(
            "zeroifnull(sum(texts)) AS texts",
            "zeroifnull(sum(tokens)) AS tokens",
            "coalesce(max(last_block), -1) AS last_block",
        ).first()

    def _held(self, df: DataFrame) -> DataFrame:
        return df.join(self._withdrawn.read(), ["block", "bit"], "left_anti")

    def _withdrawals_tag(self) -> str:
        return f"without-{self._withdrawn.count()}"

    def _finish_pending(self, run: PipelineRun) -> None:
        """Commit interrupted segments. Tokenless documents lack postings and must be re-added."""
        for tag in sorted(set(self.postings.tags()) - set(self._additions.tags())):
            self._finish(run, tag, self.postings.read_tag(tag).filter(_IS_FIRST_TOKEN))

    def _finish(self, run: PipelineRun, tag: str, docs: DataFrame) -> None:
        postings = self.postings.read_tag(tag)
        facets = block_max.build_block_facets(docs)
        run_concurrently(
            postings.sparkSession,
            lambda: self.summaries.append(_build_block_summaries(postings), tag),
            lambda: self._facets.append(facets.orderBy("block"), tag),
            lambda: merge_aggregates(
                self._statistics,
                _build_term_increments(postings),
                _TERM_AGGREGATES,
                tag,
            ),
            lambda: self._indexed.append(docs.sortWithinPartitions("emb_id"), tag),
        )
        segment_stats = self._indexed.read_tag(tag).selectExpr(
            "count(*) AS texts", "sum(length) AS tokens", "max(block) AS last_block"
        )
        metrics = self._additions.append(segment_stats, tag, texts=F.sum("texts"))
        run.log(REQUESTS.name, "word_index", rows_inserted=metrics["texts"])


def _partition_by_term(df: DataFrame) -> DataFrame:
    return df.repartitionByRange("term", "block").sortWithinPartitions("term", "block")


def _build_block_summaries(postings: DataFrame) -> DataFrame:
    return _partition_by_term(block_max.build_block_summaries(postings))


def _build_term_increments(postings: DataFrame) -> DataFrame:
    return postings.selectExpr(
        "term", "1L AS doc_count", "tf AS occurrences", "emb_id AS first_emb_id"
    )
