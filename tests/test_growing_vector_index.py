"""Tests for vector index growth after the initial load: list splits, quantization and generations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from recordflow.operators.centroids import Centroids
from recordflow.operators.list_splitting import split_oversized_lists
from recordflow.operators.vector_search import vector_topk
from recordflow.plans.vector_index import CENTROIDS, LIST_SIZES, VectorIndex
from recordflow.queries import search, search_sql
from tests.support import (
    assert_same_rows,
    measure_bytes_read,
    crash_before_writing,
    create_df,
    read_input_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)

VECTOR_SCHEMA = {"emb_id": "bigint", "embedding": "array<float>"}
QUERY_SCHEMA = {"query_id": "bigint", "embedding": "array<float>"}


def normalize_vector(vector):
    return np.array(vector) / np.linalg.norm(vector)


def generate_clustered_vectors(count, dimension, seed=0):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(40, dimension))
    return centers[rng.integers(40, size=count)] + 0.4 * rng.normal(
        size=(count, dimension)
    )


def test_rebuild_bounds_list_sizes_with_high_recall(spark, data_dir):
    rows = sorted(
        collect_dicts(search.vector_index_rebuild(spark, data_dir)),
        key=lambda r: r["emb_id"],
    )
    initial_count = math.ceil(len(rows) / 100)
    assert [row["appended"] for row in rows] == [False] * initial_count + [True] * (
        len(rows) - initial_count
    )
    assert_high_candidate_recall(rows, data_dir)


def test_local_split_bounds_list_sizes_and_reassigns_only_some_vectors(spark, data_dir):
    rows = collect_dicts(search.vector_index_local_split(spark, data_dir))
    assert_same_rows(rows, run_sql(data_dir, search_sql.INDEXED_VECTOR_IDS))
    assert {row["moved"] for row in rows} == {False, True}
    assert_high_candidate_recall(rows, data_dir)


def assert_high_candidate_recall(rows, data_dir):
    vectors = {
        row["emb_id"]: row["embedding"]
        for row in read_input_rows(data_dir, "request_corpus")
    }
    max_list_size = math.ceil(2 * math.sqrt(len(rows)))
    lists = defaultdict(set)
    centroids = {row["list_id"]: normalize_vector(row["centroid"]) for row in rows}
    for row in rows:
        lists[row["list_id"]].add(row["emb_id"])
        similarity = (
            normalize_vector(vectors[row["emb_id"]]) @ centroids[row["list_id"]]
        )
        assert row["centroid_cos"] == pytest.approx(similarity, abs=1e-12)
    assert len(lists) <= 100 + 2 * max_list_size
    assert all(
        len({tuple(normalize_vector(vectors[i])) for i in ids}) <= max_list_size
        for ids in lists.values()
    )

    exact_neighbors, recalls = defaultdict(set), []
    for hit in run_sql(data_dir, search_sql.NEAREST_VECTORS):
        exact_neighbors[hit["query_id"]].add(hit["emb_id"])
    for query in read_input_rows(data_dir, "search_queries"):
        if expected_ids := exact_neighbors[query["query_id"]]:
            candidate_ids = set()
            lists_by_similarity = sorted(
                lists, key=lambda n: centroids[n] @ query["embedding"]
            )
            while lists_by_similarity and len(candidate_ids) < max(
                1000, len(rows) / 10
            ):
                candidate_ids |= lists[lists_by_similarity.pop()]
            recalls.append(len(expected_ids & candidate_ids) / len(expected_ids))
    assert np.mean(recalls) >= 0.9


def test_splitting_lists_too_large_for_one_task_is_independent_of_partitioning(spark):
    points = generate_clustered_vectors(1500, 8).astype(np.float32)
    points[:500] = points[0] * 2.0 ** (np.arange(500) % 5)[:, None]
    points[500:600] = points[500] + np.outer(np.arange(100), np.eye(8)[0]) * 1e-6
    rows = [(emb_id, point, 0) for emb_id, point in enumerate(points.tolist())]
    members_df = create_df(spark, VECTOR_SCHEMA | {"list_id": "int"}, rows)
    results = [
        split_oversized_lists(members_df.repartition(n), 30, 8, task_directions=200)
        for n in (1, 5)
    ]
    assignments = [
        collect_tuples(assigned_df, "emb_id", "list_id") for assigned_df, _ in results
    ]
    assert assignments[0] == assignments[1] and collect_tuples(
        results[0][1]
    ) == collect_tuples(results[1][1])
    sizes = Counter(list_id for _, list_id in assignments[0][499:])
    assert (
        len(assignments[0]) == 1500
        and len({list_id for _, list_id in assignments[0][:500]}) == 1
    )
    assert max(sizes.values()) <= 30 and sorted(sizes) == list(range(len(sizes)))


def test_opposite_vectors_produce_nonzero_centroid(spark):
    members_df = create_df(
        spark,
        VECTOR_SCHEMA | {"list_id": "int"},
        [(1, [1.0, 0.0], 0), (2, [-1.0, 0.0], 0)],
    )
    [(_, centroid)] = collect_tuples(split_oversized_lists(members_df, 2, 2)[1])
    assert np.abs(centroid).tolist() == [1, 0]


def test_chunked_centroids_match_unchunked(spark):
    centroids_df = create_df(
        spark, CENTROIDS, enumerate(generate_clustered_vectors(11, 4, seed=1).tolist())
    )
    sizes_df = create_df(
        spark, LIST_SIZES, [(list_id, 3 + list_id) for list_id in range(1, 11)]
    )
    vectors_df = create_df(
        spark, QUERY_SCHEMA, enumerate(generate_clustered_vectors(50, 4).tolist())
    )
    unchunked = Centroids(centroids_df, 11, 4)
    chunked = Centroids(centroids_df, 11, 4, chunk_bytes=4 * 32)
    assert_same_rows(
        collect_dicts(chunked.assign(vectors_df)),
        collect_dicts(unchunked.assign(vectors_df)),
    )
    assert_same_rows(
        *(
            collect_dicts(centroids.probe_order(vectors_df, sizes_df, 2, 30))
            for centroids in (chunked, unchunked)
        )
    )


def test_assign_handles_centroid_id_gaps_spanning_chunks(spark):
    ids = [5, 6, 14]
    centers = generate_clustered_vectors(3, 4, seed=1)
    points = generate_clustered_vectors(20, 4)
    centroids_df = create_df(spark, CENTROIDS, zip(ids, centers.tolist()))
    vectors_df = create_df(spark, QUERY_SCHEMA, enumerate(points.tolist()))
    assigned_df = Centroids(centroids_df, 15, 4, chunk_bytes=4 * 32).assign(vectors_df)
    nearest_indices = (
        points @ np.transpose([normalize_vector(center) for center in centers])
    ).argmax(axis=1)
    assert collect_tuples(assigned_df, "query_id", "list_id") == list(
        enumerate(ids[i] for i in nearest_indices)
    )


def test_rebuild_after_100x_growth_is_atomic(spark, warehouse):
    points = generate_clustered_vectors(12_001, 64)
    index = VectorIndex(warehouse, 64)
    corpus = create_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    queries = create_df(spark, QUERY_SCHEMA, enumerate((points[:20] + 0.1).tolist()))
    with warehouse.run() as run:
        index.add(run, corpus.filter("emb_id < 120"), lists=3)
        index.add(run, corpus.filter("emb_id < 12000"))
    before = collect_tuples(index.search(queries, 5))

    with crash_before_writing("codebook"), warehouse.run() as run:
        index.reorganise(run, 5000)
    assert (
        index.centroids.count() == 3
        and collect_tuples(index.search(queries, 5)) == before
    )

    with warehouse.run() as run:
        index.reorganise(run, 600)
        index.add(run, corpus)
    after, before = sorted(
        collect_dicts(index.reorganisations.read()), key=lambda row: row["state"]
    )
    assert (
        after["largest_list"] <= 600 < before["largest_list"] and after["recall"] >= 0.9
    )
    assert after["scanned_share"] < before["scanned_share"] / 2
    assert (
        index.lists.read().filter("length(code) = 16").count()
        == index.lists.count()
        == 12_001
    )

    expected = {
        hit[:2]: hit[2]
        for hit in collect_tuples(vector_topk(corpus, queries, 50, dimension=64))
    }
    actual = {
        hit[:2]: hit[2]
        for hit in collect_tuples(VectorIndex(warehouse, 64).search(queries, 50))
    }
    common_pairs = list(actual.keys() & expected.keys())
    assert len(common_pairs) >= 0.9 * len(expected)
    assert [actual[pair] for pair in common_pairs] == pytest.approx(
        [expected[pair] for pair in common_pairs]
    )

    single_query = queries.filter("query_id = 0")
    _, quantized_scan_bytes = measure_bytes_read(
        spark, lambda: index.search(single_query, 10, probes=25)
    )
    _, vector_scan_bytes = measure_bytes_read(
        spark, lambda: index.search(single_query, 10, probes=25, rerank=None)
    )
    assert quantized_scan_bytes < vector_scan_bytes / 2

    with warehouse.run() as run:
        assert index.split_long_lists(run, after["largest_list"] - 1)
    assert index.members().filter("length(code) = 16").count() == 12_001
    actual = {hit[:2] for hit in collect_tuples(index.search(queries, 50))}
    assert len(actual & expected.keys()) >= 0.9 * len(expected)
