"""Block-max search over postings, pruning blocks that cannot contain a hit.

The index groups documents into blocks of 64. For each term and block it stores a summary: a
``members`` bitmap of the documents containing the term, their maximum term frequency and their
minimum length. The bitmaps give a query's exact matches without reading postings, and the other two
values give an upper bound on BM25 scores (Ding and Suel, "Faster Top-k Document Retrieval Using
Block-Max Indexes", 2011). Filters are applied to a query's bitmaps before any postings are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from recordflow.execution import materialize
from recordflow.operators.grouping import look_up, ranking_key, ranking_order, top_k
from recordflow.operators.keys import prefilter_by_values
from recordflow.operators.search_filters import HAS_FILTERS_SQL, PASSES_FILTERS_SQL
from recordflow.operators.text_search import select_top_hits, bm25_score

DOCS_PER_BLOCK = 64

# Safety margin added to score upper bounds, well above any floating-point error.
_SCORE_TOLERANCE = 1e-12


def bitmap_agg() -> Column:
    """Aggregate the rows' ``bit`` positions into a bigint bitmap."""
    return bit_or(expr("shiftleft(1L, bit)"))


def build_block_summaries(postings: DataFrame) -> DataFrame:
    """Summarize postings by ``term`` and ``block``. Each needs its ``bit`` within the block."""
    return postings.groupBy("term", "block").agg(
        bitmap_agg().alias("members"),
        F.max("tf").alias("max_tf"),
        F.min("length").alias("min_length"),
        F.min("emb_id").alias("min_id"),
    )


def build_block_facets(texts: DataFrame) -> DataFrame:
    """Collect the documents' ``bits`` and ``facets`` into parallel arrays per ``block``."""
    sorted_entries = sort_array(collect_list(struct("bit", "facets"))).alias("texts")
    blocks = texts.filter("facets IS NOT NULL").groupBy("block").agg(sorted_entries)
    return blocks.selectExpr("block", "texts.bit AS bits", "texts.facets AS facets")


def remove_docs_from_summaries(summaries: DataFrame, texts: DataFrame) -> DataFrame:
    """Clear the given documents' bits. The bounds are not recomputed but remain valid."""
    removed_bitmaps = texts.groupBy("block").agg(bitmap_agg().alias("gone"))
    return (
        summaries.join(removed_bitmaps, "block", "left")
        .withColumn("members", expr("members & ~coalesce(gone, 0L)"))
        .filter("members != 0")
        .drop("gone")
    )


def find_matching_blocks(
    summaries: DataFrame, queries: DataFrame, any_word: bool = False
) -> DataFrame:
    """Return, per query and ``block``, the ``members`` that contain all of the query's ``terms``.

    With ``any_word``, one term is enough. Blocks with no match are omitted. ``max_tf`` holds upper
    bounds on the members' term frequencies; ``length`` and ``min_id`` are lower bounds on their
    token counts and ids.
    """
    merge_bitmaps, merge_bounds = (bit_or, F.min) if any_word else (bit_and, F.max)
    min_matching_terms = lit(1) if any_word else size("terms")
    return (
        look_up(summaries, _explode_terms(queries), ["term"], "block", "inner")
        .groupBy(*queries.columns, "block")
        .agg(
            merge_bitmaps("members").alias("members"),
            _collect_by_slot("max_tf"),
            merge_bounds("min_length").alias("length"),
            merge_bounds("min_id").alias("min_id"),
        )
        .filter((size("max_tf") >= min_matching_terms) & (col("members") != 0))
        .withColumn("max_tf", _to_term_order("max_tf"))
    )


def apply_facet_filters(blocks: DataFrame, facets: DataFrame) -> DataFrame:
    """Clear the members from :func:`find_matching_blocks` that fail their query's ``filters``.

    ``facets`` comes from :func:`build_block_facets` and is pruned to the blocks matched by queries
    that have filters.
    """
    blocks = materialize(blocks)
    blocks_with_filters = blocks.filter(HAS_FILTERS_SQL)
    filter_mask_sql = f"""aggregate(
        zip_with(bits, facets, (bit, facets) -> if({PASSES_FILTERS_SQL}, shiftleft(1L, bit), 0L)),
        0L, (mask, own) -> mask | own)"""
    return (
        blocks_with_filters.join(
            prefilter_by_values(facets, "block", blocks_with_filters), "block"
        )
        .withColumn("members", expr(f"members & {filter_mask_sql}"))
        .filter("members != 0")
        .drop("bits", "facets")
        .unionByName(blocks.filter(f"NOT ({HAS_FILTERS_SQL})"))
        .drop("filters")
    )


def fetch_matches(postings: DataFrame, blocks: DataFrame, detail: str) -> DataFrame:
    """Expand :func:`find_matching_blocks` rows into documents, with each term's ``detail`` value.

    The scan skips the pages of other blocks, and only postings of matching documents are
    aggregated. The ``detail`` value is null for terms that a document does not contain.
    """
    blocks = blocks.drop("max_tf", "length", "min_id")
    query_columns = [
        name for name in blocks.columns if name not in ("block", "members")
    ]
    return (
        prefilter_by_values(postings, "block", blocks)
        .join(_explode_terms(blocks), ["term", "block"])
        .filter("getbit(members, bit) = 1")
        .groupBy(*query_columns, "emb_id", "length")
        .agg(_collect_by_slot(detail))
        .withColumn(detail, _to_term_order(detail))
    )


def bm25_topk(
    postings: DataFrame,
    blocks: DataFrame,
    k: int,
    k1: float,
    b: float,
    any_word: bool = False,
) -> DataFrame:
    """Return the exact top ``k`` hits from :func:`find_matching_blocks` for BM25-weighted queries.

    The first pass scores just enough of a query's highest-bound blocks to cover ``k`` matches. The
    second scores only the remaining blocks whose upper bound and minimum id could outrank the
    ``k``-th hit. With ``any_word``, most documents score far below their block's bound, so the
    first pass takes ``k`` blocks.
    """

    def score_blocks(selected_blocks: DataFrame) -> DataFrame:
        matches = fetch_matches(postings, selected_blocks.select(*blocks.columns), "tf")
        return matches.select(
            "query_id", "emb_id", bm25_score(k1, b, "tf").alias("score")
        )

    blocks_with_bounds = materialize(
        blocks.withColumn("bound", bm25_score(k1, b, "max_tf") + _SCORE_TOLERANCE)
    )
    rank_window = Window.partitionBy("query_id").orderBy("hit_rank")
    estimated_hits = lit(1) if any_word else bit_count("members")
    preceding_hits = F.sum(estimated_hits).over(rank_window) - estimated_hits
    top_blocks = top_k(
        blocks_with_bounds, "query_id", ranking_order("bound", "min_id"), k
    )
    top_blocks = materialize(
        top_blocks.withColumn("held", preceding_hits).filter(col("held") < k)
    )
    first_pass_hits = materialize(select_top_hits(score_blocks(top_blocks), k))

    kth_hits = first_pass_hits.filter(col("hit_rank") == k).drop("hit_rank")
    bound = ranking_key("bound")
    threshold = ranking_key("score")
    candidate_blocks = (
        look_up(blocks_with_bounds, kth_hits, ["query_id"], "block", "inner")
        .filter(
            (bound > threshold)
            | ((bound == threshold) & (col("min_id") < col("emb_id")))
        )
        .join(top_blocks, ["query_id", "block"], "left_anti")
    )
    return select_top_hits(
        first_pass_hits.drop("hit_rank").union(
            score_blocks(materialize(candidate_blocks))
        ),
        k,
    )


def _explode_terms(queries: DataFrame) -> DataFrame:
    return queries.select("*", posexplode("terms").alias("slot", "term"))


def _collect_by_slot(column: str) -> Column:
    return map_from_entries(collect_list(struct("slot", column))).alias(column)


def _to_term_order(map_column: str) -> Column:
    return transform("terms", lambda _, slot: try_element_at(map_column, slot))
