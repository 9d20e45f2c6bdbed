"""Test the persisted inverted index against full-scan text search, using synthetic data."""

import math
import random

import pytest

from recordflow.operators import block_max, text_search
from recordflow.plans.word_index import WordIndex
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    crash_before_writing,
    create_df,
    collect_dicts,
    count_rows_scanned,
    settings,
    collect_tuples,
)

TEXT_SCHEMA = {"emb_id": "bigint", "text": "string"}
QUERY_SCHEMA = {"query_id": "bigint", "query_text": "string"}
QUERY_TEXTS = ["a", "b a", "A c d", "e f a b", "a a", "nowhere", "a nowhere", "?", None]


def reference_bm25(texts, k):
    doc_tokens = {emb_id: text.split() for emb_id, text in texts.items()}
    avg_doc_len = sum(map(len, doc_tokens.values())) / len(doc_tokens)
    doc_freq = {
        term: sum(term in tokens for tokens in doc_tokens.values()) for term in "abcdef"
    }

    def score_term(term, tokens):
        idf = math.log(
            1 + (len(doc_tokens) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        return (
            idf
            * 2.2
            * tokens.count(term)
            / (tokens.count(term) + 0.3 + 0.9 * len(tokens) / avg_doc_len)
        )

    for query_id, text in enumerate(QUERY_TEXTS):
        if terms := set((text or "").lower().split()):
            matches = {
                emb_id: tokens
                for emb_id, tokens in doc_tokens.items()
                if terms <= set(tokens)
            }
            scores = {
                i: sum(score_term(term, tokens) for term in terms)
                for i, tokens in matches.items()
            }
            for rank, i in enumerate(
                sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:k]
            ):
                yield {
                    "query_id": query_id,
                    "emb_id": i,
                    "score": scores[i],
                    "hit_rank": rank + 1,
                }


def test_rankings_match_reference_after_inserts_deletes_and_compaction(
    spark, warehouse
):
    rng = random.Random(0)
    index = WordIndex(warehouse)
    ids = rng.sample(range(-(2**40), 2**40), 1200)
    texts = {i: " ".join(rng.choices("aaabbcdef", k=rng.randrange(7))) for i in ids}
    queries_df = create_df(spark, QUERY_SCHEMA, enumerate(QUERY_TEXTS))

    def create_docs_df(doc_ids):
        return create_df(spark, TEXT_SCHEMA, [(i, texts.get(i)) for i in doc_ids])

    def assert_matches_reference(k):
        assert_same_rows(
            collect_dicts(index.search_bm25(queries_df, k)),
            list(reference_bm25(texts, k)),
        )
        doc_ids_by_term = {
            term: [i for i in texts if term in texts[i]] for term in "abcdef"
        }
        assert collect_tuples(index.term_statistics()) == [
            (term, len(doc_ids), "".join(texts.values()).count(term), min(doc_ids))
            for term, doc_ids in doc_ids_by_term.items()
        ]

    with warehouse.run() as run:
        index.add(run, create_docs_df(ids[:700]))
        index.add(run, create_docs_df(ids[500:]))
        assert_matches_reference(k=25)

        deleted_ids = sorted(ids)[:500]
        texts = {i: text for i, text in texts.items() if i not in deleted_ids}
        for _ in range(2):
            index.withdraw(run, create_docs_df([*deleted_ids, *deleted_ids, 7]))
        texts[deleted_ids[0]] = "f f f a"
        index.add(run, create_docs_df(texts))
        with settings(spark, NO_BROADCAST_CONF):
            assert_matches_reference(k=70)
        index.compact(run)
        assert_matches_reference(k=1)
    rows_affected = [
        entry.get("rows_inserted", entry.get("rows_dropped")) for entry in run.entries
    ]
    assert rows_affected[:5] == [700, 500, 500, 0, 1]
    assert index.postings.count() == sum(
        len(set(text.split())) for text in texts.values()
    )


def test_uncommitted_insert_is_not_visible_to_search(spark, warehouse):
    index = WordIndex(warehouse)
    queries_df = create_df(spark, QUERY_SCHEMA, enumerate(QUERY_TEXTS))
    with warehouse.run() as run:
        index.add(run, create_df(spark, TEXT_SCHEMA, [(1, "a b"), (2, "")]))
        with crash_before_writing("words/additions"):
            index.add(run, create_df(spark, TEXT_SCHEMA, [(3, "a")]))
    assert_same_rows(
        collect_dicts(index.search_bm25(queries_df)),
        list(reference_bm25({1: "a b", 2: ""}, 9)),
    )


@pytest.fixture
def fetched(monkeypatch):
    """Record the DataFrame returned by `block_max.fetch_matches` on each search pass."""
    fetched_dfs = []
    original_fetch = block_max.fetch_matches

    def recording_fetch(*args):
        fetched_dfs.append(original_fetch(*args))
        return fetched_dfs[-1]

    monkeypatch.setattr(block_max, "fetch_matches", recording_fetch)
    return fetched_dfs


def test_any_word_search_skips_blocks_with_only_common_term(spark, warehouse, fetched):
    text_expr = (
        "'lamp' || repeat(' x', pmod(hash(id), 30)) || if(id % 500 = 7, ' rare', '')"
    )
    index = WordIndex(warehouse)
    with warehouse.run() as run:
        index.add(
            run, spark.range(20_000).selectExpr("id AS emb_id", f"{text_expr} AS text")
        )
    hits_df = index.search_bm25(
        create_df(spark, QUERY_SCHEMA, [(1, "lamp rare typo")]), 10, any_word=True
    )
    assert [emb_id % 500 for (emb_id,) in collect_tuples(hits_df, "emb_id")] == [7] * 10
    assert (
        sum(matches_df.count() for matches_df in fetched)
        <= 20 * block_max.DOCS_PER_BLOCK
    )


def test_search_skips_most_postings_for_common_term(spark, warehouse, fetched):
    text_expr = (
        "'lamp' || repeat(' x', pmod(hash(id), 30)) || if(id % 20000 = 7, ' rare', '')"
    )
    corpus_df = spark.range(60_000).selectExpr("id AS emb_id", f"{text_expr} AS text")
    index = WordIndex(warehouse)
    with warehouse.run() as run:
        index.add(run, corpus_df)

    common_query_df = create_df(spark, QUERY_SCHEMA, [(1, "lamp")])
    hits = collect_dicts(index.search_bm25(common_query_df, 10))
    assert_same_rows(
        hits, collect_dicts(text_search.bm25_topk(corpus_df, common_query_df, 10))
    )
    assert (
        sum(matches_df.count() for matches_df in fetched)
        <= 2 * block_max.DOCS_PER_BLOCK
    )
    assert (
        0
        < sum(
            count_rows_scanned(matches_df, index.postings.path)
            for matches_df in fetched
        )
        < 6000
    )

    both_terms_df = index.matches(create_df(spark, QUERY_SCHEMA, [(1, "lamp rare")]))
    assert collect_tuples(both_terms_df, "emb_id") == [(7,), (20_007,), (40_007,)]
    assert count_rows_scanned(both_terms_df, index.postings.path) < 8000
