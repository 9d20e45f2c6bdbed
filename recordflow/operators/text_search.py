"""Keyword search: a document matches a query if its text contains every term of ``query_text``.

Each match has ``positions``, with one ascending array for each of the query's ``terms``, and the
document's ``length`` in tokens. Rankers compute their score from these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    lit,
    ln,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from recordflow.execution import (
    with_columns_no_pushdown,
    fits_broadcast,
    materialize,
    observe_metrics,
)
from recordflow.functions.text import tokenize
from recordflow.operators.grouping import look_up, ranking_order, top_k
from recordflow.operators.search_filters import passes_filters, prepare_search_inputs

# Score contribution of a cover that contains only query terms.
_COVER_WEIGHT = 0.1

# About 500 queries. Checking a document against that many costs no more than tokenising it.
SMALL_BATCH_BYTES = 32 << 10


def postings(corpus: DataFrame) -> DataFrame:
    """Replace ``text`` with one ``(term, tf, positions, length)`` row per distinct term.

    Tokens are sorted and grouped within each row, so building the inverted index needs no shuffle.
    """
    passthrough_cols = [name for name in corpus.columns if name != "text"]
    positioned_tokens = transform(
        tokenize("text"),
        lambda term, idx: struct(term.alias("term"), (idx + 1).alias("position")),
    )
    tokenized_df = with_columns_no_pushdown(
        corpus, {"words": sort_array(positioned_tokens)}
    ).filter("size(words) > 0")
    # The start index of each run of identical terms, plus the end of the last run.
    run_starts_sql = """filter(sequence(0, size(words)),
        at -> NOT get(words, at).term <=> get(words, at - 1).term)"""
    runs_df = with_columns_no_pushdown(
        tokenized_df, {"starts": expr(run_starts_sql), "length": size("words")}
    )
    # A generator copies the other selected columns into every output row, so keep them narrow.
    return runs_df.selectExpr(
        *passthrough_cols,
        "length",
        """inline(transform(slice(starts, 1, size(starts) - 1), (start, run) -> struct(
            words[start].term,
            starts[run + 1] - start AS tf,
            slice(words, start + 1, starts[run + 1] - start).position AS positions)))""",
    )


def with_terms(queries: DataFrame) -> DataFrame:
    """Replace ``query_text`` with its distinct ``terms``, dropping queries that have none."""
    tokenized_df = queries.withColumn("terms", array_distinct(tokenize("query_text")))
    return tokenized_df.filter("size(terms) > 0").drop("query_text")


def find_matches(
    corpus: DataFrame, queries: DataFrame, max_broadcast_bytes: int = SMALL_BATCH_BYTES
) -> DataFrame:
    """Match the queries' ``terms`` against the ``text`` of a corpus.

    A small batch of queries is broadcast and matched map-side. A large batch is joined with the
    corpus's postings instead.
    """
    if not fits_broadcast(queries, max_broadcast_bytes):
        return find_matches_in_postings(postings(corpus), queries)
    queries = queries.withColumn("anchor", _longest_term())
    anchor_terms = queries.agg(collect_set("anchor")).scalar()
    return (
        with_columns_no_pushdown(corpus, {"words": tokenize("text")})
        .withColumn("anchors", array_intersect(anchor_terms, "words"))
        .selectExpr("* EXCEPT (text, anchors)", "explode_outer(anchors) AS anchor")
        .join(broadcast(queries), "anchor")
        .filter("size(array_intersect(words, terms)) = size(terms)")
        .selectExpr(
            "* EXCEPT (anchor, words)",
            "size(words) AS length",
            """transform(terms,
                term -> filter(sequence(1, size(words)), at -> words[at - 1] = term)
            ) AS positions""",
        )
    )


def _longest_term() -> Column:
    """Return the query's longest term, used as the join key as it is likely the most selective."""
    return expr("array_max(transform(terms, term -> struct(length(term), term))).term")


def find_matches_in_postings(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Match the queries' ``terms`` against the postings of an inverted index."""
    query_terms = queries.select("*", posexplode("terms").alias("slot", "term"))
    doc_cols = [
        name for name in index.columns if name not in ("term", "tf", "positions")
    ]
    ordered_positions = sort_array(collect_list(struct("slot", "positions")))[
        "positions"
    ]
    return (
        look_up(index, query_terms, ["term"], "emb_id", "inner")
        .groupBy(*doc_cols, *queries.columns)
        .agg(ordered_positions.alias("positions"))
        .filter("size(positions) = size(terms)")
    )


def with_cover_density(matches: DataFrame) -> DataFrame:
    """Add the cover density ``score`` (Clarke, Cormack and Tudhope, 2000), which rewards proximity.

    A cover is a minimal span containing every term. Each adds ``0.1 / (1 + other words in it)``.
    """
    term_occurrences = expr(
        "transform(positions, (places, term) -> transform(places, place -> struct(place, term)))"
    )
    # Wrap the occurrences in a one-element array so that Spark sorts them only once.
    scan_score = transform(
        array(sort_array(flatten(term_occurrences))), _sum_cover_scores
    )[0]

    # Fast paths: most matches have one term, or one occurrence per term, and need no scan.
    num_terms = size("positions")
    num_occurrences = size(flatten("positions"))
    num_other_words = (
        expr("array_max(positions)[0] - array_min(positions)[0] + 1") - num_terms
    )
    score = (
        when(num_terms == 1, _COVER_WEIGHT * num_occurrences)
        .when(num_terms == num_occurrences, _COVER_WEIGHT / (1 + num_other_words))
        .otherwise(scan_score)
    )
    return matches.withColumn("score", score)


def _sum_cover_scores(occurrences: Column) -> Column:
    """Sum cover scores by scanning the ``(place, term)`` occurrences in text order.

    The scan tracks each term's latest occurrence. The earliest of those starts the span that ends
    at the current occurrence, and a new cover is counted whenever that start advances.
    """

    def update_state(state: Column, end: Column) -> Column:
        current = occurrences[end]
        latest = transform(
            state["latest"],
            lambda idx, term: when(term == current["term"], end).otherwise(idx),
        )
        start = array_min(latest)
        num_other_words = (
            current["place"] - get(occurrences, start)["place"] - (end - start)
        )
        cover_score = when(
            start > array_min(state["latest"]), _COVER_WEIGHT / (1 + num_other_words)
        )
        return struct(
            latest.alias("latest"),
            (state["sum"] + cover_score.otherwise(0.0)).alias("sum"),
        )

    initial_state = expr(
        "struct(array_repeat(-1, size(positions)) AS latest, 0D AS sum)"
    )
    return aggregate(
        sequence(lit(0), size(occurrences) - 1), initial_state, update_state
    )["sum"]


def find_bm25_matches(
    corpus: DataFrame, queries: DataFrame, max_broadcast_bytes: int = SMALL_BATCH_BYTES
) -> DataFrame:
    """Match the queries' ``terms``, adding term frequencies (``tf``) and term weights.

    Documents are read and tokenised once. A small batch materializes only its own terms' counts,
    and derives both statistics and matches from those. A large batch materializes all postings.
    """

    def build_weighted_queries(
        doc_terms: DataFrame, num_docs: int, num_tokens: int | None
    ) -> DataFrame:
        doc_freqs = doc_terms.groupBy("term").agg(count("*").alias("holders"))
        return materialize(
            with_term_weights(queries, doc_freqs, num_docs, num_tokens or 0)
        )

    if not fits_broadcast(queries, max_broadcast_bytes):
        index, metrics = observe_metrics(postings(corpus), words=F.sum("tf"))
        index = materialize(index)
        weighted_queries = build_weighted_queries(
            index, corpus.count(), metrics.get["words"]
        )
        term_freqs = transform("positions", lambda positions: size(positions))
        return find_matches_in_postings(index, weighted_queries).withColumn(
            "tf", term_freqs
        )

    term_counts_df, metrics = observe_metrics(
        _count_query_terms(corpus, queries), words=F.sum("length")
    )
    doc_terms = materialize(term_counts_df.filter("size(held) > 0")).withColumn(
        "term", explode("held")
    )
    weighted_queries = build_weighted_queries(
        doc_terms, metrics.get["rows"], metrics.get["words"]
    )
    return (
        doc_terms.join(
            broadcast(weighted_queries.withColumn("term", _longest_term())), "term"
        )
        .filter("size(array_intersect(held, terms)) = size(terms)")
        .selectExpr(
            "* EXCEPT (term, held, counts)",
            "transform(terms, word -> get(counts, int(array_position(held, word)) - 1)) AS tf",
        )
    )


def _count_query_terms(corpus: DataFrame, queries: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``length``, matching query terms (``held``) and their ``counts``."""
    query_terms = (
        queries.select(explode("terms").alias("term")).agg(collect_set("term")).scalar()
    )
    return (
        with_columns_no_pushdown(corpus, {"words": tokenize("text")})
        .withColumn("held", array_intersect(query_terms, "words"))
        .selectExpr(
            "* EXCEPT (text, words)",
            "array_size(words) AS length",
            "transform(held, term -> size(words) - size(array_remove(words, term))) AS counts",
        )
    )


def with_term_weights(
    queries: DataFrame, doc_freqs: DataFrame, num_docs: int, num_tokens: int
) -> DataFrame:
    """Add the ``idf`` of each query term and the corpus's ``mean_length``.

    ``num_docs`` and ``num_tokens`` are corpus totals. ``doc_freqs`` has each term's document
    frequency in its ``holders`` column.
    """
    idf = ln(1 + (num_docs - col("holders") + 0.5) / (col("holders") + 0.5)).alias(
        "idf"
    )
    return (
        queries.select("*", posexplode("terms").alias("slot", "term"))
        .join(doc_freqs.select("term", "holders"), "term", "left")
        .groupBy(*queries.columns)
        .agg(sort_array(collect_list(struct("slot", idf)))["idf"].alias("idf"))
        .withColumn("mean_length", lit(num_tokens / max(num_docs, 1)))
    )


def bm25_score(k1: float, b: float, term_freqs: Column | str) -> Column:
    """Compute the BM25 score (Robertson and Zaragoza, 2009) from term weights and ``term_freqs``.

    Terms with a null frequency contribute nothing.
    """
    length_norm = k1 * (1 - b + b * col("length") / col("mean_length"))
    term_scores = zip_with(
        "idf", term_freqs, lambda idf, tf: idf * (k1 + 1) * tf / (tf + length_norm)
    )
    return aggregate(term_scores, lit(0.0), lambda acc, x: coalesce(acc + x, acc))


def select_top_hits(scored_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches as ``(query_id, emb_id, score, hit_rank)``."""
    hits = scored_df.select("query_id", "emb_id", "score")
    return top_k(hits, "query_id", ranking_order("score", "emb_id"), k)


def cover_density_topk(
    corpus: DataFrame, queries: DataFrame, k: int = 200, *, filtered: bool = False
) -> DataFrame:
    """Return each query's top ``k`` matches by cover density."""
    corpus, queries = prepare_search_inputs(
        corpus, "text", queries, "query_text", filtered
    )
    matches = find_matches(corpus, with_terms(queries))
    matches = matches.filter(passes_filters()) if filtered else matches
    return select_top_hits(with_cover_density(matches), k)


def bm25_topk(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 200,
    *,
    filtered: bool = False,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return each query's top ``k`` matches by BM25. Filters do not affect corpus statistics."""
    corpus, queries = prepare_search_inputs(
        corpus, "text", queries, "query_text", filtered
    )
    matches = find_bm25_matches(corpus, with_terms(queries))
    matches = matches.filter(passes_filters()) if filtered else matches
    return select_top_hits(matches.withColumn("score", bm25_score(k1, b, "tf")), k)
