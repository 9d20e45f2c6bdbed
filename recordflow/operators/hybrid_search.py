"""Fuse keyword and vector search results into one ranking, and join the hits to their cases."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from recordflow.execution import materialize
from recordflow.operators.grouping import rank_and_limit, ranking_order
from recordflow.operators.text_search import cover_density_topk
from recordflow.operators.vector_search import vector_topk


@dataclass(frozen=True)
class Blend:
    """Weights and limits for fusing two lists of ``pool`` candidates into the top ``k`` results."""

    text_weight: float = 0.6
    vector_weight: float = 0.4
    pool: int = 200
    k: int = 50


def hybrid_search(
    corpus: DataFrame,
    queries: DataFrame,
    config: Blend = Blend(),
    *,
    dimension: int,
    keyword_topk: Callable[..., DataFrame] = cover_density_topk,
    filtered: bool = False,
) -> DataFrame:
    """Search the corpus for a batch of queries, applying each query's filters if ``filtered``."""
    return merge_hits(
        keyword_topk(corpus, queries, config.pool, filtered=filtered),
        vector_topk(
            corpus, queries, config.pool, dimension=dimension, filtered=filtered
        ),
        config,
    )


def merge_hits(
    text_hits: DataFrame, vector_hits: DataFrame, config: Blend = Blend()
) -> DataFrame:
    """Rank the union of both lists by the weighted sum of ``bm25`` (keyword score) and ``cos``.

    A hit missing from one list gets 0 for that score. Neither score is normalized.
    """
    candidates = text_hits.selectExpr(
        "query_id", "emb_id", "score AS bm25"
    ).unionByName(
        vector_hits.select("query_id", "emb_id", "cos"), allowMissingColumns=True
    )
    merged = (
        candidates.repartition("query_id")
        .groupBy("query_id", "emb_id")
        .agg(*(zeroifnull(F.max(score)).alias(score) for score in ("bm25", "cos")))
        .withColumn(
            "score",
            config.text_weight * col("bm25") + config.vector_weight * col("cos"),
        )
    )
    return rank_and_limit(
        merged, ["query_id"], ranking_order("score", "emb_id"), config.k
    )


def join_hits_to_cases(
    hits: DataFrame, corpus: DataFrame, facts: DataFrame
) -> DataFrame:
    """Add each hit's ``case_id``, whether it is ``linked`` to a fact row, and that row's columns.

    The facts are prefiltered to the hits' cases with a semi join, because the outer join cannot
    prune them itself.
    """
    hits = materialize(
        materialize(hits).join(corpus.select("emb_id", "case_id"), "emb_id")
    )
    matched_facts = facts.join(hits, "case_id", "left_semi").withColumn(
        "linked", lit(True)
    )
    return hits.join(matched_facts, "case_id", "left").fillna({"linked": False})
