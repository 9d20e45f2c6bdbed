"""Tests for index maintenance: deletions, growth-triggered rebuilds, and list splits and merges."""

from collections import Counter
from pathlib import Path

import numpy as np

from recordflow.operators.encoders import hashing_encoder
from recordflow.operators.vector_search import vector_topk
from recordflow.plans.corpus import import_corpus
from recordflow.plans.search import update_indexes, withdraw
from recordflow.plans.vector_index import VectorIndex
from recordflow.queries import search, search_sql
from tests.support import (
    assert_same_rows,
    crash_before_writing,
    create_df,
    collect_dicts,
    run_sql,
    collect_tuples,
)

CORPUS_SCHEMA = {"emb_id": "bigint", "text": "string", "embedding": "array<float>"}
QUERY_SCHEMA = {"query_id": "bigint", "embedding": "array<float>"}


def create_corpus_df(spark, points):
    return create_df(
        spark,
        CORPUS_SCHEMA,
        [(n, f"text {n}", point) for n, point in enumerate(points.tolist())],
    )


def test_search_excludes_deleted_vectors_until_reinserted(spark, warehouse):
    points = np.random.default_rng(0).normal(size=(300, 8))
    corpus = create_corpus_df(spark, points)
    index = VectorIndex(warehouse, 8)
    queries = create_df(spark, QUERY_SCHEMA, enumerate(points[:5].tolist()))

    def assert_matches_exact_search(corpus_df):
        exact_df = vector_topk(corpus_df, queries, 20, dimension=8)
        assert_same_rows(
            collect_dicts(index.search(queries, 20, min_vectors=300)),
            collect_dicts(exact_df),
        )

    with warehouse.run() as run:
        index.add(run, corpus, lists=10)
        for _ in range(2):
            index.withdraw(run, spark.range(-5, 280).toDF("emb_id"))
        assert_matches_exact_search(corpus.filter("emb_id >= 280"))
        assert index.search(queries, 20, probes=1, min_vectors=20).count() == 5 * 20
        index.add(run, corpus.filter("emb_id % 2 = 0"))
    assert_matches_exact_search(corpus.filter("emb_id >= 280 OR emb_id % 2 = 0"))
    assert [entry.get("rows_dropped") for entry in run.entries] == [None, 280, 0, None]


def test_index_is_rebuilt_after_outgrowing_small_initial_load(spark, warehouse):
    corpus = create_corpus_df(spark, np.random.default_rng(1).normal(size=(401, 8)))
    encoder = hashing_encoder(8)
    index = VectorIndex(warehouse, 8)
    with warehouse.run() as run:
        import_corpus(warehouse, corpus.filter("emb_id < 3"), encoder.name)
        update_indexes(run, encoder, regrow=True)
        assert index.centroids.count() == 3 and not index.is_outgrown()
        withdraw(run, corpus.filter("emb_id = 1"), 8)
        import_corpus(warehouse, corpus.filter("emb_id >= 3"), encoder.name)
        update_indexes(run, encoder, regrow=True)

    sizes = [
        size
        for _, size in collect_tuples(index.lists.read().groupBy("list_id").count())
    ]
    assert sum(sizes) == 400 and max(sizes) <= 40 and not index.is_outgrown()
    assert collect_tuples(index.reorganisations.read().filter("recall < 0.9")) == []


def test_split_is_atomic_and_rewrites_only_oversized_list(spark, warehouse):
    axes = np.eye(8)
    noise = np.random.default_rng(2).normal(size=(160, 8)) / 20
    # One list becomes oversized, one gains only duplicates of a single vector, and one stays small.
    points = np.vstack([axes[:3], np.tile(axes[1], (97, 1)), axes[0] + noise])
    corpus = create_corpus_df(spark, points)
    index = VectorIndex(warehouse, 8)
    with warehouse.run() as run:
        index.add(run, corpus.filter("emb_id < 3"))
        index.add(run, corpus.filter("emb_id < 250"))
        index.withdraw(run, corpus.filter("emb_id IN (3, 100, 101)"))
    before = dict(collect_tuples(index.members(), "emb_id", "list_id"))

    with crash_before_writing("lists"), warehouse.run() as run:
        index.split_long_lists(run, 60)
    assert collect_tuples(index.members(), "emb_id", "list_id") == sorted(
        before.items()
    )
    assert index.list_count() == 3

    # Temporarily corrupt the small list's Parquet file to verify that the split never reads it.
    [small_list_file] = Path(index.lists.path).glob(f"*/list_id={before[2]}/*.parquet")
    original_bytes = small_list_file.read_bytes()
    small_list_file.write_bytes(bytes(len(original_bytes)))
    with warehouse.run() as run:
        assert [index.split_long_lists(run, 60) for _ in range(2)] == [1, 0]
        small_list_file.write_bytes(original_bytes)
        index.add(run, corpus.filter("emb_id > 100"))
    assert (run.entries[0]["rows_updated"], run.entries[0]["rows_total"]) == (149, 247)

    remaining_df = corpus.filter("emb_id NOT IN (3, 100)")
    after = collect_dicts(index.members())
    assert_same_rows(after, collect_dicts(remaining_df.select("emb_id")))
    sizes = Counter(row["list_id"] for row in after)
    assert [sizes.pop(before[emb_id], 0) for emb_id in range(3)] == [0, 97, 1]
    assert max(sizes.values()) <= 60 + 11 and index.list_count() == len(sizes) + 2
    queries = create_df(
        spark, QUERY_SCHEMA, enumerate(points[[1, 2, 100, 259]].tolist())
    )
    exact_df = vector_topk(remaining_df, queries, 20, dimension=8)
    assert_same_rows(collect_dicts(index.search(queries, 20)), collect_dicts(exact_df))


def test_merge_is_atomic_and_reassigns_only_vectors_in_undersized_lists(
    spark, warehouse
):
    axes = np.eye(8)
    noise = np.random.default_rng(3).normal(size=(156, 8)) / 20
    points = np.vstack([axes[:4], np.tile(axes[:4], (39, 1)) + noise])
    corpus = create_corpus_df(spark, points)
    index = VectorIndex(warehouse, 8)
    # The deletion empties one of the four lists and leaves another with only three vectors.
    remaining_df = corpus.filter("emb_id % 4 < 2 OR emb_id IN (6, 10, 14)")
    with warehouse.run() as run:
        index.add(run, corpus.filter("emb_id < 4"))
        index.add(run, corpus)
        index.withdraw(run, corpus.join(remaining_df, "emb_id", "anti"))
    before = dict(collect_tuples(index.members(), "emb_id", "list_id"))

    with crash_before_writing("lists"), warehouse.run() as run:
        index.merge_short_lists(run, 5)
    assert collect_tuples(index.members(), "emb_id", "list_id") == sorted(
        before.items()
    )

    with warehouse.run() as run:
        assert [
            index.merge_short_lists(run, min_list_size) for min_list_size in (1, 5, 5)
        ] == [1, 1, 0]
    assert [entry["rows_updated"] for entry in run.entries] == [0, 3]
    reassigned = {n: before[int(points[n, :2].argmax())] for n in (6, 10, 14)}
    assert collect_tuples(index.members(), "emb_id", "list_id") == sorted(
        (before | reassigned).items()
    )
    queries = create_df(spark, QUERY_SCHEMA, enumerate(points[4:8].tolist()))
    exact_df = vector_topk(remaining_df, queries, 20, dimension=8)
    assert_same_rows(
        collect_dicts(index.search(queries, 20, probes=2, min_vectors=0)),
        collect_dicts(exact_df),
    )


def test_merge_keeps_each_vector_exactly_once_and_leaves_no_undersized_lists(
    spark, data_dir
):
    members = collect_dicts(search.vector_index_local_merge(spark, data_dir))
    assert_same_rows(members, run_sql(data_dir, search_sql.DISTINCT_CONTENT_VECTOR_IDS))
    min_list_size = np.ceil(2 * len(members) ** 0.5) / 8
    sizes_before = Counter(row["former_list_id"] for row in members)
    for row in members:
        assert (row["list_id"] != row["former_list_id"]) == (
            sizes_before[row["former_list_id"]] < min_list_size
        )
        assert sizes_before[row["list_id"]] >= min_list_size


def test_search_on_deduplicated_indexes_matches_deduplicated_corpus(spark, data_dir):
    actual = collect_dicts(
        search.hybrid_search_deduplicated(spark, data_dir, probes=100)
    )
    assert_same_rows(
        actual, run_sql(data_dir, search_sql.HYBRID_HITS_WITHOUT_DUPLICATES)
    )
