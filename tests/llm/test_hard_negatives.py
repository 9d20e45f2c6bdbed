"""Tests for hard negative mining against a brute-force Python reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array

from recordflow.llm.documents import EMBEDDINGS_SCHEMA
from recordflow.llm.hard_negatives import (
    MiningConfig,
    _ShardedRTreeIndex,
    mine_hard_negatives,
)
from recordflow.llm.rtree import HIGHEST, LOWEST, RangeQueries, RTree
from tests.llm.plain_python import mine_triplets
from tests.support import NO_BROADCAST_CONF, create_df, settings, collect_tuples

SMALL_LAYOUT = MiningConfig(
    shard_values=400, block_anchors=16, walk_anchors=5, leaf_size=4, fanout=3
)


def collect_hard_negatives(spark, rows, anchor_stride, layout=MiningConfig()):
    conflicting_columns = [
        "shard",
        "block",
        "score",
        "windows",
        "is_anchor",
        "tree",
        "anchor_id",
    ]
    df = create_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        dict.fromkeys(conflicting_columns, lit("other"))
    )
    return collect_tuples(
        mine_hard_negatives(df, col("vec_id") % anchor_stride == 0, layout=layout)
    )


@pytest.mark.parametrize("layout", [MiningConfig(), SMALL_LAYOUT])
def test_handles_ties_and_many_duplicate_vectors(spark, layout):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (400, 4)) / 4
    vectors[::3] = vectors[0]
    rows = list(
        zip(range(-100, 300), vectors.tolist(), rng.integers(0, 4, 400).tolist())
    )
    assert (
        collect_hard_negatives(spark, rows, 5, layout) == mine_triplets(rows, 5) != []
    )


def test_handles_skewed_labels_without_broadcast(spark):
    vectors = np.random.default_rng(2).integers(-8, 9, (300, 4)) / 8
    rows = [
        (n, vector, 20 if n % 2 else n // 6)
        for n, vector in enumerate(vectors.tolist())
    ]
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_hard_negatives(spark, rows, 7, MiningConfig(160, 16, 5, 4, 3))
            == mine_triplets(rows, 7)
            != []
        )


def test_anchors_are_routed_only_to_candidate_shards(spark):
    labels = [0] * 50 + [1] * 300 + [2] * 150
    df = create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, [1.0] * 4, label) for n, label in enumerate(labels)],
    )
    index = _ShardedRTreeIndex(df, 256, SMALL_LAYOUT)
    anchors_df = df.filter("vec_id IN (0, 50, 350)")

    def get_shards_by_label(same_label):
        grouped_visits = index.visits(anchors_df, same_label).groupBy("label")
        return dict(
            collect_tuples(grouped_visits.agg(sort_array(collect_list("shard"))))
        )

    assert get_shards_by_label(True) == {0: [0], 1: [0, 1, 2, 3], 2: [3, 4]}
    assert get_shards_by_label(False) == {
        0: [0, 1, 2, 3, 4],
        1: [0, 3, 4],
        2: [0, 1, 2, 3],
    }


def test_handles_edge_case_rows(spark):
    rows = [(n, [1.0, n / 8, -0.001953125], n % 2) for n in range(12)] + [
        (20, None, 0),
        (21, [1.0, None], 1),
        (22, [1.0, float("nan")], 0),
        (23, [float("-inf"), 0.0], 1),
        (24, [1.0, 1.0], None),
        (None, [0.75, 1.0], 1),
        (26, [], 0),
        (27, [0.75], 1),
        (28, [-1.0, -1.0, 0.0, 5.0], 0),
        (30, [1.0, 1.0], 7),
        (2**63 - 1, [0.875, 0.5], 1),
    ]
    excluded_rows = [rows[4], (4, [9.0, 9.0], 1), (40, [1e30, 1.0], 0)]
    assert (
        collect_hard_negatives(spark, rows + excluded_rows, 2, SMALL_LAYOUT)
        == mine_triplets(rows, 2)
        != []
    )
    assert (
        collect_hard_negatives(spark, [], 1)
        == collect_hard_negatives(spark, rows[12:17], 1)
        == []
    )


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(n, [float(4_000_001 - 150_001 * n), n / 256], n % 2) for n in range(14)]
    actual = collect_hard_negatives(spark, rows, 3, SMALL_LAYOUT)
    assert actual == mine_triplets(rows, 3) and any(
        row[4] != int(float(row[4])) for row in actual
    )


def test_rtree_prunes_bounding_boxes_by_kth_score_and_score_range():
    points = np.random.default_rng(1).integers(-500, 500, (20_000, 3))
    ids = np.arange(len(points))
    labels = np.zeros(len(points), np.int64)
    tree = RTree.from_bytes(RTree.pack(ids, labels, points, 16, 8).to_bytes())
    scores = points[:10] @ points.T
    np.fill_diagonal(scores, LOWEST)
    for max_score, max_scored_fraction in ((HIGHEST, 0.1), (0, 0.3)):
        score_range = np.full(10, LOWEST + 1), np.full(10, max_score)
        top_k = tree.search(
            RangeQueries(ids[:10], labels[:10], points[:10], *score_range), 3, True
        )
        expected = np.sort(np.where(scores <= max_score, scores, LOWEST))[:, :-4:-1]
        assert (
            top_k.scores == expected
        ).all() and top_k.scored < max_scored_fraction * scores.size
