"""Compare filtered and any-term index searches with brute-force results on synthetic data."""

import json
import math
import random
from collections import Counter
from datetime import date

import numpy as np

from recordflow.operators import text_search
from recordflow.operators.vector_search import vector_topk
from recordflow.plans.vector_index import VectorIndex
from recordflow.plans.word_index import WordIndex
from recordflow.queries import search, search_sql
from recordflow.sources.inputs import Inputs
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    crash_before_writing,
    create_df,
    collect_dicts,
    run_sql,
    settings,
    collect_tuples,
)

CORPUS_SCHEMA = {
    "emb_id": "bigint",
    "text": "string",
    "embedding": "array<float>",
    "meta": "string",
}
QUERY_SCHEMA = {
    "query_id": "bigint",
    "query_text": "string",
    "embedding": "array<float>",
    "district": "bigint",
    "category": "string",
    "date_from": "date",
    "date_to": "date",
}
FILTERS = [
    (None, None, None, None),
    (2, None, None, None),
    (None, "Lights", date(2024, 3, 1), None),
    (1, "Trees", date(2024, 2, 1), date(2024, 2, 1)),
    (99, None, None, None),
    (None, None, date(2024, 4, 1), date(2024, 1, 1)),
]
QUERY_TEXTS = ["a b", "c nowhere", "a", "b e", "a", "a"]


def generate_corpus_rows(count):
    rng = random.Random(0)
    for emb_id in range(count):
        meta = {
            "district": rng.choice([1, 1, 2, 3, None]),
            "category": rng.choice(["Lights", "lights", "Trees", None]),
            "opened_date": rng.choice(
                ["2024-02-01", "2024-03-01", "2024-04-01", "soon"]
            ),
        }
        text = " ".join(rng.choices("aaabbcdef", k=rng.randrange(1, 7)))
        vector = [rng.gauss(0, 1) for _ in range(8)]
        yield emb_id, text, vector, rng.choice([json.dumps(meta)] * 8 + [None, "{"])


def create_queries_df(spark):
    vectors = np.random.default_rng(0).normal(size=(len(QUERY_TEXTS), 8)).tolist()
    return create_df(
        spark,
        QUERY_SCHEMA,
        [(n, QUERY_TEXTS[n], vectors[n], *FILTERS[n]) for n in range(6)],
    )


def reference_any_term_bm25(docs, k):
    avg_doc_len = sum(map(len, docs.values())) / len(docs)
    doc_freq = Counter(term for tokens in docs.values() for term in set(tokens))

    def score_term(term, tokens):
        idf = math.log(1 + (len(docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return (
            idf
            * 2.2
            * tokens.count(term)
            / (tokens.count(term) + 0.3 + 0.9 * len(tokens) / avg_doc_len)
        )

    for query_id, query_text in enumerate(QUERY_TEXTS):
        matched_terms = {
            i: set(query_text.split()) & set(tokens) for i, tokens in docs.items()
        }
        scores = {
            i: sum(score_term(term, docs[i]) for term in terms)
            for i, terms in matched_terms.items()
            if terms
        }
        for rank, i in enumerate(
            sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:k], 1
        ):
            yield {
                "query_id": query_id,
                "emb_id": i,
                "score": scores[i],
                "hit_rank": rank,
            }


def test_keyword_search_is_correct_after_crash_and_deletion(spark, warehouse):
    rows = list(generate_corpus_rows(900))
    index = WordIndex(warehouse)
    queries = create_queries_df(spark)
    corpus = create_df(spark, CORPUS_SCHEMA, rows)
    with warehouse.run() as run:
        with crash_before_writing("words/facets"):
            index.add(run, corpus.filter("emb_id < 500"))
        index.add(run, corpus)
        index.withdraw(run, corpus.filter("emb_id % 5 = 0"))
    remaining_df = corpus.filter("emb_id % 5 != 0")

    expected = collect_dicts(
        text_search.bm25_topk(remaining_df, queries, 7, filtered=True)
    )
    assert {hit["query_id"] for hit in expected} == {0, 2, 3}
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            collect_dicts(index.search_bm25(queries, 7, filtered=True)), expected
        )

    docs = {emb_id: text.split() for emb_id, text, *_ in rows if emb_id % 5}
    actual = collect_dicts(index.search_bm25(queries, 3, any_word=True))
    assert_same_rows(actual, list(reference_any_term_bm25(docs, 3)))


def test_selective_filters_probe_more_lists_and_skip_lists_without_matches(
    spark, warehouse
):
    corpus = create_df(spark, CORPUS_SCHEMA, generate_corpus_rows(900))
    queries = create_queries_df(spark)
    index = VectorIndex(warehouse, 8)
    with warehouse.run() as run:
        index.add(run, corpus, lists=30)
        index.withdraw(run, corpus.filter("emb_id % 5 = 0"))
    remaining_df = corpus.filter("emb_id % 5 != 0")
    probe_options = {"probes": 1, "min_vectors": 60}

    actual = collect_dicts(index.search(queries, 40, filtered=True, **probe_options))
    all_matches = collect_dicts(
        vector_topk(remaining_df, queries, 900, dimension=8, filtered=True)
    )
    selective_hits = [hit for hit in all_matches if hit["query_id"] == 3]
    assert Counter(hit["query_id"] for hit in actual) == {
        0: 40,
        1: 40,
        2: 40,
        3: len(selective_hits),
    }
    assert_same_rows([hit for hit in actual if hit["query_id"] == 3], selective_hits)
    assert pairs(actual) <= pairs(all_matches)

    assignments = dict(collect_tuples(index.members(), "emb_id", "list_id"))
    probed_df = index._current().filtered_order(
        queries.filter("query_id >= 3"), **probe_options
    )
    assert set(collect_tuples(probed_df, "list_id")) == {
        (assignments[hit["emb_id"]],) for hit in selective_hits
    }


def test_facets_are_preserved_in_quantized_lists(spark, warehouse):
    corpus = create_df(spark, CORPUS_SCHEMA, generate_corpus_rows(300))
    queries = create_queries_df(spark)
    index = VectorIndex(warehouse, 8)
    assert index.search(queries, filtered=True).isEmpty()
    with warehouse.run() as run:
        index.add(run, corpus.filter("emb_id < 200"), lists=3)
        index.reorganise(run)
        assert index.merge_short_lists(run, 25)
        index.add(run, corpus)
    exact_df = vector_topk(corpus, queries, 100, dimension=8, filtered=True)
    assert_same_rows(
        collect_dicts(index.search(queries, 100, filtered=True)),
        collect_dicts(exact_df),
    )


def pairs(hits):
    return {(hit["query_id"], hit["emb_id"]) for hit in hits}


def assert_complete_with_high_recall(actual, expected):
    assert Counter(hit["query_id"] for hit in actual) == Counter(
        hit["query_id"] for hit in expected
    )
    assert len(pairs(actual) & pairs(expected)) >= 0.95 * len(expected)


def test_filtered_vector_search_approximates_reference_sql_on_edge_cases(
    spark, data_dir
):
    actual = collect_dicts(search.vector_index_filtered_topk(spark, data_dir))
    assert_complete_with_high_recall(
        actual, run_sql(data_dir, search_sql.FILTERED_NEAREST_VECTORS)
    )


def test_filtered_vector_search_returns_full_hit_count_with_high_recall(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    inputs = Inputs(spark, data_dir)
    exact_df = vector_topk(
        inputs.corpus(), inputs["search_queries"], dimension=64, filtered=True
    )
    actual_df = search.vector_index_filtered_topk(spark, data_dir)
    assert_complete_with_high_recall(collect_dicts(actual_df), collect_dicts(exact_df))


def test_filtered_hybrid_search_is_exact_when_probing_all_lists(spark, data_dir):
    actual = collect_dicts(
        search.hybrid_search_filtered_indexed(spark, data_dir, probes=100)
    )
    assert_same_rows(actual, run_sql(data_dir, search_sql.FILTERED_HYBRID_HITS))
