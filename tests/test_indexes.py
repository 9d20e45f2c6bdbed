"""Tests for index and encoder invariants, and for accuracy against exact search."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    lower,
    raise_error,
    when,
)

from recordflow.execution import materialize
from recordflow.operators import clustering, encoders, staging
from recordflow.operators.requests import with_metadata
from recordflow.plans import corpus as corpus_jobs
from recordflow.plans.vector_index import VectorIndex
from recordflow.queries import search, search_sql
from recordflow.registry import REQUESTS
from recordflow.sources.inputs import Inputs
from tests.support import (
    at,
    create_df,
    read_input_rows,
    create_landing_df,
    collect_dicts,
    run_sql,
    collect_tuples,
)

VECTOR_SCHEMA = {"emb_id": "bigint", "embedding": "array<float>"}


def key_by_query_and_emb_id(rows):
    return {(row["query_id"], row["emb_id"]): row for row in rows}


@pytest.fixture(scope="module")
def units(data_dir):
    return {
        row["emb_id"]: np.array(vector) / np.linalg.norm(vector)
        for row in read_input_rows(data_dir, "request_corpus")
        if (vector := row["embedding"]) and len(vector) == 64 and any(vector)
        if None not in vector and np.isfinite(vector).all()
    }


def test_inverted_lists_are_converged_clusters(spark, data_dir, units):
    ids, assignments = zip(
        *collect_tuples(search.vector_index_build(spark, data_dir), "emb_id", "list_id")
    )
    assert list(ids) == sorted(units)
    list_ids, assignments = np.unique(assignments, return_inverse=True)
    assert list(list_ids) == list(range(100))
    matrix = np.array([units[emb_id] for emb_id in ids])
    means = np.array(
        [
            matrix[assignments == list_id].mean(axis=0)
            for list_id in range(len(list_ids))
        ]
    )
    nearest = (matrix @ means.T / np.linalg.norm(means, axis=1)).argmax(axis=1)
    assert (nearest == assignments).mean() >= 0.9


def test_centroids_do_not_depend_on_partitioning(spark):
    rows = enumerate(np.random.default_rng(1).normal(size=(3000, 8)).tolist())
    vectors_df = create_df(spark, VECTOR_SCHEMA, rows)
    centroids = [
        clustering.fit_centroids(vectors_df.repartition(num_partitions, "emb_id"), 10)
        for num_partitions in (1, 5)
    ]
    assert np.array_equal(*centroids)


@pytest.mark.parametrize("directions, scalings", [(100, 1), (301, 60_000)])
def test_rare_directions_are_assigned_their_own_clusters(spark, directions, scalings):
    points = np.random.default_rng(2).normal(size=(directions, 8))
    points = np.vstack([points[1:], points[0] * np.linspace(1, 9, scalings)[:, None]])
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    centroids = [
        clustering.fit_centroids(vectors_df.repartition(n, "emb_id"), 100)
        for n in (1, 5)
    ]
    assert np.array_equal(*centroids)
    assert (
        len(np.unique((points @ centroids[0].T).argmax(axis=1)))
        == len(centroids[0])
        == 100
    )


def test_centroids_from_unrepresentative_sample_are_refined_on_all_rows(spark):
    points = np.random.default_rng(3).normal(size=(3000, 8))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    assignments = (
        unit_vectors @ clustering.fit_centroids(vectors_df, 5, sample_vectors=1).T
    ).argmax(axis=1)
    means = np.stack(
        [unit_vectors[assignments == list_id].mean(axis=0) for list_id in range(5)]
    )
    nearest = (unit_vectors @ means.T / np.linalg.norm(means, axis=1)).argmax(axis=1)
    assert (nearest == assignments).mean() >= 0.95


def test_fit_centroids_raises_when_not_converged(spark):
    rows = enumerate(np.random.default_rng(1).normal(size=(3000, 8)).tolist())
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.fit_centroids(
            create_df(spark, VECTOR_SCHEMA, rows), 10, unsettled_share=0, max_passes=2
        )


def test_list_count_is_capped_by_distinct_directions_and_unchanged_by_appends(
    spark, warehouse
):
    index = VectorIndex(warehouse, 2)
    old_rows = [
        (1, [1.0, 0.0]),
        (2, [3.0, 0.0]),
        (3, [0.0, 1.0]),
        (4, None),
        (5, [0.0, 0.0]),
    ]
    new_rows = [(6, [0.0, 7.0]), (7, [4.0, 3.0])]
    with warehouse.run() as run:
        for rows in (old_rows[3:], old_rows, old_rows + new_rows, new_rows):
            index.add(run, create_df(spark, VECTOR_SCHEMA, rows))
    assert [entry["rows_inserted"] for entry in run.entries] == [0, 3, 2, 0]
    assignments_df = index.lists.read().join(index.centroids.read(), "list_id")
    assert collect_tuples(assignments_df, "emb_id", "centroid", "centroid_cos") == [
        (1, [1, 0], 1),
        (2, [1, 0], 1),
        (3, [0, 1], 1),
        (6, [0, 1], 1),
        (7, [1, 0], 0.8),
    ]
    query_df = create_df(
        spark, {"query_id": "bigint", "embedding": "array<float>"}, [(1, [1.0, 2.0])]
    )
    assert collect_tuples(
        index.search(query_df, probes=1, min_vectors=2), "emb_id"
    ) == [(3,), (6,)]
    assert index.search(query_df, probes=1, min_vectors=3).count() == 5


def test_vector_index_appends_ids_above_the_median(spark, data_dir, units):
    ids = sorted(row["emb_id"] for row in read_input_rows(data_dir, "request_corpus"))
    median = ids[(len(ids) - 1) // 2]
    assert collect_tuples(
        search.vector_index_append(spark, data_dir), "emb_id", "appended"
    ) == [(emb_id, emb_id > median) for emb_id in sorted(units)]


@pytest.mark.parametrize(
    ("query", "exact_sql", "column"),
    [
        (search.vector_index_topk, search_sql.NEAREST_VECTORS, "cos"),
        (search.hybrid_search_indexed, search_sql.HYBRID_HITS, "bm25"),
    ],
    ids=["vectors", "hybrid"],
)
def test_indexed_search_has_high_recall_against_exact_search(
    spark, data_dir, query, exact_sql, column
):
    indexed_hits = key_by_query_and_emb_id(collect_dicts(query(spark, data_dir)))
    exact_hits = key_by_query_and_emb_id(run_sql(data_dir, exact_sql))
    assert sorted(query_id for query_id, _ in indexed_hits) == sorted(
        query_id for query_id, _ in exact_hits
    )
    common_keys = indexed_hits.keys() & exact_hits.keys()
    assert len(common_keys) >= 0.9 * len(exact_hits)
    assert [indexed_hits[key][column] for key in common_keys] == pytest.approx(
        [exact_hits[key][column] for key in common_keys]
    )


def test_recall_increases_to_one_with_probe_count(spark, data_dir):
    probes, query_counts, *metrics = zip(
        *collect_tuples(search.vector_index_recall(spark, data_dir))
    )
    assert probes == search.RECALL_DEPTHS and len(set(query_counts)) == 1
    for metric in metrics:
        assert list(metric) == sorted(metric) and 0 <= metric[0] < metric[-1] == 1
    assert metrics[0][3] > 2 * metrics[2][3]


@pytest.mark.parametrize("common_words", [encoders.MAX_COMMON_WORDS, 100])
def test_fitted_encoder_embeds_held_out_texts_near_their_category(
    spark, data_dir, common_words
):
    corpus_df = Inputs(spark, data_dir).corpus()
    model = encoders.fit_word_vectors(
        corpus_df.filter("emb_id % 4 != 0"), 64, 3, common_words
    )
    embed = encoders.word_vector_encoder("fitted", materialize(model)).embed
    labelled_df = with_metadata(corpus_df, "category").filter("category IS NOT NULL")
    embedded_df = embed(labelled_df, "text", "emb_id")
    rows = collect_tuples(embedded_df, expr("emb_id % 4 = 0"), "category", "embedding")
    held_out_mask, categories, vectors = map(np.array, zip(*rows))
    nearest = (vectors[held_out_mask] @ vectors[~held_out_mask].T).argmax(axis=1)
    assert (
        categories[~held_out_mask][nearest] == categories[held_out_mask]
    ).mean() >= 0.9

    texts_df = create_df(
        spark, {"text": "string"}, [(" BROKEN\tlight",), ("broken light",), ("?",)]
    )
    padded_vector, no_words_vector, plain_vector = (
        row[1] for row in collect_tuples(embed(texts_df, "text", "text"))
    )
    assert padded_vector == plain_vector and no_words_vector is None


def test_fitted_encoder_distinguishes_words_beyond_the_broadcast_limit(
    spark, warehouse
):
    vocab_size = encoders.MAX_COMMON_WORDS + 5000
    words_df = spark.range(vocab_size).selectExpr("id AS emb_id", "'w' || id AS text")
    with warehouse.run() as run:
        corpus_jobs.fit_encoder(run, words_df, 8)
        vectors_df = corpus_jobs.reembed(run, words_df)
    assert vectors_df.agg(count_distinct("embedding")).first()[0] == vocab_size


def test_rare_word_topics_cluster_regardless_of_common_word_limit(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"c{n}" for n in rng.integers(300, size=6)) for _ in range(3000)]
    texts += [
        " ".join(f"t{i % 5}w{n}" for n in rng.integers(25, size=4)) for i in range(150)
    ]
    corpus_df = create_df(
        spark, {"emb_id": "bigint", "text": "string"}, enumerate(texts)
    )
    similarities = []
    for common_words in (300, 1000):
        model = materialize(encoders.fit_word_vectors(corpus_df, 64, 3, common_words))
        embedded_df = encoders.word_vector_encoder("fitted", model).embed(
            corpus_df, "text", "emb_id"
        )
        vectors = np.array(
            [
                row[1]
                for row in collect_tuples(embedded_df, "emb_id", "embedding")[3000:]
            ]
        )
        similarities.append(vectors @ vectors.T - np.eye(150))
    np.testing.assert_allclose(*similarities, atol=1e-5)
    assert (similarities[0].argmax(axis=1) % 5 == np.arange(150) % 5).all()


def test_every_request_with_words_is_reembedded_at_unit_length(spark, data_dir):
    vectors = dict(collect_tuples(search.text_encoder_fit(spark, data_dir)))
    assert {emb_id: vector is not None for emb_id, vector in vectors.items()} == {
        row["emb_id"]: any(map(str.isalnum, row["text"]))
        for row in read_input_rows(data_dir, "request_corpus")
    }
    matrix = np.array(list(filter(None, vectors.values())))
    assert matrix.shape[1] == 64 and np.allclose(np.linalg.norm(matrix, axis=1), 1)


def test_hashing_encoder_similarity_increases_with_word_overlap(spark):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 20)) for start in (0, 2, 10, 50)
    ]
    texts_df = create_df(
        spark, {"at": "int", "text": "string"}, enumerate([*texts, " | "])
    )
    embedded_df = encoders.hashing_encoder(256).embed(texts_df, "text", "at")
    vectors = np.array(
        [row[1] for row in collect_tuples(embedded_df, "at", "embedding")]
    )
    assert (
        list(np.argsort(-vectors[:4] @ vectors[0])) == [0, 1, 2, 3]
        and not vectors[4].any()
    )


def test_hash_collisions_never_produce_a_zero_vector(spark):
    word_pairs_df = spark.range(50).selectExpr("id", "'lamp w' || id AS text")
    embedded_df = encoders.hashing_encoder(1).embed(word_pairs_df, "text", "id")
    assert set(collect_tuples(embedded_df, F.abs(col("embedding")[0]))) == {(1,)}


def test_duplicate_content_is_embedded_once(spark, warehouse):
    def embed(descriptions, encoder):
        records = [
            {"service_request_id": text, "description": text} for text in descriptions
        ]
        facts_df = staging.get_first_state(
            create_landing_df(spark, ("é", at(1), records)), REQUESTS
        )
        with warehouse.run() as run:
            return corpus_jobs.embed_requests(run, facts_df, encoder)

    def fail_on_reembed(text):
        return when(lower(text).contains("hole"), raise_error("again")).otherwise(
            lit([1.0, 0.0])
        )

    assert embed(["A hole", "a  HOLE"], encoders.hashing_encoder(2)) == 1
    assert (
        embed(["A HOLE", "A lamp"], encoders.column_encoder("own", 2, fail_on_reembed))
        == 1
    )
    with pytest.raises(Exception, match="must return 2 numbers"):
        embed(["A tree"], replace(encoders.hashing_encoder(3), dimension=2))
    stored_rows = collect_tuples(
        corpus_jobs.search_table(warehouse).read(), "emb_id", "text", "meta", "encoder"
    )
    meta = '{"source_file":"é","district":null,"opened_date":null,"category":null}'
    assert [row[1:] for row in stored_rows] == [
        (" |  | A hole |  | ", meta, "hashing-2"),
        (" |  | A lamp |  | ", meta, "own"),
    ]


def test_fitted_query_embeddings_are_similar_to_their_keyword_hits(spark, data_dir):
    hits = collect_dicts(search.hybrid_search_fitted(spark, data_dir))
    exact_hits = key_by_query_and_emb_id(
        run_sql(data_dir, search_sql.COVER_DENSITY_HITS)
    )
    keyword_hits = key_by_query_and_emb_id(hit for hit in hits if hit["bm25"])
    assert [hit["bm25"] for hit in keyword_hits.values()] == pytest.approx(
        [exact_hits[key]["score"] for key in keyword_hits]
    )
    assert np.mean([hit["cos"] > 0 for hit in keyword_hits.values()]) >= 0.9
