"""Tests for keyword, vector and hybrid search against brute-force results on synthetic data."""

import json
import math
import random
from datetime import date

import numpy as np
import pytest

from recordflow import schemas
from recordflow.execution import MAX_BROADCAST_BYTES
from recordflow.operators import text_search, vector_search
from recordflow.operators.hybrid_search import Blend, hybrid_search, merge_hits
from tests.support import (
    assert_same_rows,
    measure_bytes_read,
    create_df,
    collect_dicts,
    settings,
    collect_tuples,
)

TEXT_SCHEMA = {"emb_id": "bigint", "text": "string"}
QUERY_SCHEMA = {"query_id": "bigint", "query_text": "string"}

_rng = random.Random(8)
DOCUMENTS = [_rng.choices("abcxy", k=_rng.randrange(14)) for _ in range(80)]
QUERY_TEXTS = ["a", "a b", "B, a b!", "c a b", "a z", "", None]


def matches():
    for query_id, query_text in enumerate(QUERY_TEXTS):
        terms = set(filter(str.isalpha, (query_text or "").lower()))
        for emb_id, tokens in enumerate(DOCUMENTS):
            if terms and terms <= set(tokens):
                yield {"query_id": query_id, "emb_id": emb_id}, terms, tokens


def reference_cover_density(terms, tokens):
    spans = [
        tokens[start:end] for end in range(len(tokens) + 1) for start in range(end)
    ]
    return sum(
        0.1 / (1 + sum(token not in terms for token in span))
        for span in spans
        if terms <= set(span)
        and not terms <= set(span[1:])
        and not terms <= set(span[:-1])
    )


@pytest.fixture
def texts_and_queries(spark):
    return create_df(
        spark, TEXT_SCHEMA, enumerate(map(" ".join, DOCUMENTS))
    ), create_df(spark, QUERY_SCHEMA, enumerate(QUERY_TEXTS))


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_cover_density_with_and_without_broadcast(texts_and_queries, broadcast_bytes):
    texts_df, queries_df = texts_and_queries
    matches_df = text_search.find_matches(
        texts_df, text_search.with_terms(queries_df), broadcast_bytes
    )
    expected = [
        ids | {"score": reference_cover_density(terms, tokens)}
        for ids, terms, tokens in matches()
    ]
    assert_same_rows(
        collect_dicts(text_search.with_cover_density(matches_df)), expected
    )


def test_bm25_scores_match_reference(texts_and_queries):
    def score_term(term, tokens):
        doc_freq = sum(term in document for document in DOCUMENTS)
        idf = math.log(1 + (len(DOCUMENTS) - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = len(tokens) / np.mean(
            [len(document) for document in DOCUMENTS]
        )
        return (
            idf
            * 2.2
            * tokens.count(term)
            / (tokens.count(term) + 1.2 * (0.25 + 0.75 * relative_length))
        )

    expected = [
        ids | {"score": sum(score_term(term, tokens) for term in terms)}
        for ids, terms, tokens in matches()
    ]
    assert_same_rows(collect_dicts(text_search.bm25_topk(*texts_and_queries)), expected)

    texts_df, queries_df = texts_and_queries
    matches_df = text_search.find_bm25_matches(
        texts_df, text_search.with_terms(queries_df), max_broadcast_bytes=0
    )
    score = text_search.bm25_score(1.2, 0.75, "tf")
    assert_same_rows(collect_dicts(matches_df.withColumn("score", score)), expected)


def test_bm25_scans_corpus_once(spark, tmp_path):
    text_expr = "if(id % 1000 = 0, 'lamp ', '') || sha2(string(id), 512) || sha2(string(~id), 512)"
    texts_dir = tmp_path / "texts"
    spark.range(0, 20_000, 1, 1).selectExpr(
        "id emb_id", f"{text_expr} text"
    ).write.parquet(str(texts_dir))
    texts_df = spark.read.parquet(str(texts_dir))
    queries_df = create_df(spark, QUERY_SCHEMA, [(1, "lamp")])
    hits, bytes_read = measure_bytes_read(
        spark, lambda: text_search.bm25_topk(texts_df, queries_df)
    )
    [parquet_file] = texts_dir.glob("*.parquet")
    assert len(hits) == 20 and 0.9 < bytes_read / parquet_file.stat().st_size < 1.5


def test_long_text_is_indexed_and_searched_without_truncation(spark):
    tokens = [f"w{i % 40_000}" for i in range(120_000)] + ["last"]
    texts_df = create_df(spark, TEXT_SCHEMA, [(1, " ".join(tokens)), (2, " - ")])
    postings = {
        term: posting
        for term, *posting in collect_tuples(
            text_search.postings(texts_df), "term", "tf", "positions"
        )
    }
    assert len(postings) == 40_001
    assert postings["w1"] == [3, [2, 40_002, 80_002]] and postings["last"] == [
        1,
        [120_001],
    ]
    hits_df = text_search.cover_density_topk(
        texts_df, create_df(spark, QUERY_SCHEMA, [(1, "last w39998")])
    )
    assert collect_tuples(hits_df) == [(1, 1, 0.05, 1)]


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_nearest_vectors_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(vector_search, "_TILE_VECTORS", 30)
    monkeypatch.setattr(vector_search, "_TILE_QUERIES", 2)
    rng = np.random.default_rng(3)
    vectors = np.tile(
        rng.integers(1, 9, (60, 4)) * rng.choice([-1.0, 1.0], (60, 4)), (4, 1)
    )
    queries = rng.integers(1, 9, (9, 4)).astype(float)
    schema = {"list_id": "int", "embedding": "array<float>"}
    vector_rows = [
        (emb_id, emb_id % 3, vector.tolist()) for emb_id, vector in enumerate(vectors)
    ]
    probe_rows = [
        (query_id, (query_id + offset) % 3, query.tolist())
        for query_id, query in enumerate(queries)
        for offset in (0, 1)
    ]

    expected = []
    for query_id, query in enumerate(queries):
        cos = vectors @ query / np.linalg.norm(vectors, axis=1) / np.linalg.norm(query)
        candidate_ids = [
            emb_id for emb_id in range(len(vectors)) if emb_id % 3 != (query_id + 2) % 3
        ]
        for rank, emb_id in enumerate(
            sorted(candidate_ids, key=lambda i: -round(cos[i], 9))[:7], 1
        ):
            expected.append(
                {
                    "query_id": query_id,
                    "emb_id": emb_id,
                    "cos": cos[emb_id],
                    "hit_rank": rank,
                }
            )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}):
        hits_df = vector_search.nearest_in_lists(
            create_df(spark, {"emb_id": "bigint"} | schema, vector_rows),
            create_df(spark, {"query_id": "bigint"} | schema, probe_rows),
            7,
            broadcast_bytes,
        )
        assert_same_rows(collect_dicts(hits_df), expected)


def test_merge_hits_defaults_missing_scores_to_zero_and_preserves_negatives(spark):
    key_schema = {"query_id": "bigint", "emb_id": "bigint"}
    text_hits_df = create_df(
        spark, key_schema | {"score": "double"}, [(1, 1, 0.5), (1, 3, 0.2)]
    )
    vector_hits_df = create_df(
        spark, key_schema | {"cos": "double"}, [(1, 2, 0.9), (1, 3, 0.8), (2, 1, -0.5)]
    )
    assert collect_tuples(merge_hits(text_hits_df, vector_hits_df)) == [
        (1, 1, 0.5, 0.0, pytest.approx(0.30), 3),
        (1, 2, 0.0, 0.9, pytest.approx(0.36), 2),
        (1, 3, 0.2, 0.8, pytest.approx(0.44), 1),
        (2, 1, 0.0, -0.5, pytest.approx(-0.2), 1),
    ]
    text_only_df = merge_hits(
        text_hits_df, vector_hits_df, Blend(text_weight=1, vector_weight=0, k=1)
    )
    assert collect_tuples(text_only_df, "query_id", "emb_id") == [(1, 1), (2, 1)]


@pytest.mark.parametrize(
    "ranker", [text_search.cover_density_topk, text_search.bm25_topk]
)
def test_filters_are_applied_before_top_k(spark, ranker):
    def make_metadata_json(district, opened_date):
        return json.dumps(
            {"district": district, "category": "Lights", "opened_date": opened_date}
        )

    corpus_rows = [
        (1, None, "lamp lamp lamp", [1.0, 0.0], None),
        (2, None, "lamp lamp out", [1.0, 1.0], make_metadata_json(3, "soon")),
        (3, None, "lamp is out", [0.0, 1.0], make_metadata_json(4, "2024-01-05")),
    ]
    filter_date = date(2024, 1, 5)
    filters = [
        (),
        (3,),
        (None, "Lights"),
        (None, "lights"),
        (None, None, filter_date, filter_date),
        (3, None, None, filter_date),
    ]
    query_rows = [
        (query_id, "lamp", [1.0, 0.0], *values)
        for query_id, values in enumerate(filters)
    ]
    hits_df = hybrid_search(
        create_df(spark, schemas.REQUEST_CORPUS, corpus_rows),
        create_df(spark, schemas.SEARCH_QUERIES, query_rows),
        Blend(pool=1),
        dimension=2,
        keyword_topk=ranker,
        filtered=True,
    )
    assert collect_tuples(hits_df, "query_id", "emb_id") == [
        (0, 1),
        (1, 2),
        (2, 2),
        (4, 3),
    ]
