"""Tests for the per-vector cost and exactness of splitting a vector index's inverted lists."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from recordflow.functions.vectors import (
    cosine_similarity,
    cosine_similarity_matrix,
    normalize_rows,
)
from recordflow.operators.centroids import Centroids
from recordflow.plans.vector_index import CENTROIDS, VectorIndex
from tests.support import (
    NO_BROADCAST_CONF,
    create_df,
    get_physical_plan,
    settings,
    collect_tuples,
)

VECTOR_SCHEMA = {"emb_id": "bigint", "embedding": "array<float>"}


def create_vectors_df(spark, vectors):
    return create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))


@pytest.fixture
def index(spark, warehouse):
    index = VectorIndex(warehouse, 8)
    with warehouse.run() as run:
        index.add(
            run,
            create_vectors_df(spark, np.random.default_rng(0).normal(size=(200, 8))),
            lists=2,
        )
    return index


def test_split_scans_lists_once_without_per_element_vector_operations(
    warehouse, index, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with warehouse.run() as run:
        assert index.split_long_lists(run, 30) == 2
    assert len(re.findall(r"FileScan .*/lists/commit=", "\n".join(plans))) == 1
    assert not re.search(
        r"(posexplode|transform|zip_with)\(embedding#", "\n".join(plans)
    )

    members_df = index.members().withColumn(
        "cos", cosine_similarity("embedding", "centroid")
    )
    assert members_df.filter("centroid_cos = cos").count() == 200


def test_members_join_centroids_without_shuffle(spark, index):
    with settings(spark, NO_BROADCAST_CONF):
        assert "hashpartitioning" not in get_physical_plan(index.members())


def test_members_are_unchanged_when_centroids_exceed_broadcast_limit(
    spark, index, monkeypatch
):
    columns = index.members().columns
    expected = collect_tuples(index.members())
    monkeypatch.setattr("recordflow.plans.vector_index.MAX_BROADCAST_BYTES", 0)
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_physical_plan(index.members())
        assert collect_tuples(index.members(), *columns) == expected


def test_assign_distinguishes_centroids_closer_than_float32_precision(spark):
    rng = np.random.default_rng(1)
    centroids = np.tile(normalize_rows(rng.normal(size=(5, 64))), (4, 1))
    centroids[10:] += 1e-8 * rng.normal(size=(10, 64))
    scales = 10.0 ** rng.integers(-30, 30, size=(300, 1))
    vectors = (
        (rng.normal(size=(300, 64)) * scales).astype(np.float32).astype(np.float64)
    )
    # Centroids 5-9 duplicate 0-4 and must never be assigned, since ties go to the lowest ID.
    distinct_ids = np.r_[0:5, 10:20]
    nearest_ids = distinct_ids[
        cosine_similarity_matrix(vectors, centroids[distinct_ids]).argmax(axis=1)
    ]
    centroids_df = create_df(spark, CENTROIDS, enumerate(centroids.tolist()))
    assigned_df = Centroids(centroids_df, 20, 64).assign(
        create_vectors_df(spark, vectors)
    )
    assert collect_tuples(assigned_df, "emb_id", "list_id") == list(
        enumerate(nearest_ids)
    )


def test_measure_uses_assigned_centroid_across_chunks(spark):
    rng = np.random.default_rng(2)
    centroids_df = create_df(
        spark, CENTROIDS, zip([1, 6, 11], rng.normal(size=(3, 4)).tolist())
    )
    members_df = create_vectors_df(spark, rng.normal(size=(20, 4)))
    members_df = members_df.withColumn("list_id", expr("int(emb_id % 3 * 5 + 1)"))
    actual_df = Centroids(centroids_df, 12, 4, chunk_bytes=4 * 32).measure(members_df)
    cos = cosine_similarity("embedding", "centroid")
    expected_df = members_df.join(centroids_df, "list_id").select("emb_id", cos)
    assert collect_tuples(actual_df, "emb_id", "centroid_cos") == collect_tuples(
        expected_df
    )
