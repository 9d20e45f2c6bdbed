"""Graph traversal operators that converge in O(log n) iterations, for a longest path of n edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from recordflow.execution import (
    materialize,
    materialize_and_count,
    register_pickle_by_value,
)
from recordflow.operators.grouping import look_up

register_pickle_by_value(__name__)

# Approximate number of edges a task processes at a time.
CHUNK_ROWS = 1 << 21


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the lowest node in its connected component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def connected_components(edges: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, with each component's lowest ID as root.

    Each task contracts its own edges into star graphs. If a node appears in stars from several
    tasks, their centres are connected and the resulting smaller graph is solved recursively.
    Edges are range-partitioned, so a high-degree node is spread across tasks.
    """
    stars = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .repartitionByRange("node", "other")
        .sortWithinPartitions("node", "other")
        .mapInArrow(
            lambda batches: _contract_to_stars(batches, chunk_rows),
            "node bigint, centre bigint",
        )
    )
    stars, conflict_count = materialize_and_count(
        stars.withColumn(
            "root", F.min("centre").over(Window.partitionBy("node"))
        ).distinct(),
        col("centre") != col("root"),
    )
    roots = stars.filter("centre = root").select("node", "root")
    if not conflict_count:
        return roots
    centre_edges = stars.filter("centre != root").select("centre", "root").distinct()
    merged_roots = connected_components(centre_edges, chunk_rows).toDF("root", "final")
    resolved = look_up(roots, merged_roots, ["root"], "node")
    return materialize(resolved.select("node", coalesce("final", "root").alias("root")))


def find_chain_roots(pointers: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Resolve acyclic ``(id, target, distance)`` pointers to ``(node, root, distance, hops)``.

    Each task first compresses the paths within its own ID range. Every iteration then self-joins
    the pointers, doubling the path length covered (pointer jumping). Distances are summed along
    each path.
    """
    paths = materialize(
        pointers.toDF("node", "root", "distance")
        .repartitionByRange("node")
        .mapInArrow(
            lambda batches: _compress_paths(batches, chunk_rows),
            "node bigint, root bigint, distance bigint, hops bigint",
        )
    )
    while True:
        next_paths = paths.toDF("root", "next_root", "next_distance", "next_hops")
        if paths.select("root").distinct().join(next_paths, "root").isEmpty():
            return paths
        paths = materialize(
            look_up(paths, next_paths, ["root"], "node").selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "distance + coalesce(next_distance, 0) AS distance",
                "hops + coalesce(next_hops, 0) AS hops",
            )
        )


def _chunks(batches: Iterator[pa.RecordBatch], chunk_rows: int) -> Iterator[np.ndarray]:
    """Yield integer columns as arrays of shape ``(columns, n)``, with ``n <= chunk_rows``."""
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        while sum(array.shape[1] for array in buffer) >= chunk_rows:
            chunk, *buffer = np.hsplit(np.hstack(buffer), [chunk_rows])
            yield chunk
    if any(array.size for array in buffer):
        yield np.hstack(buffer)


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches, chunk_rows):
        nodes, (src, dst) = np.unique(chunk, return_inverse=True)
        yield pa.record_batch(
            {"node": nodes, "centre": nodes[label_components(len(nodes), src, dst)]}
        )


def _compress_paths(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches, chunk_rows):
        nodes, (src, dst) = np.unique(chunk[:2], return_inverse=True)
        root, (distance, hops) = np.arange(len(nodes)), np.zeros(
            (2, len(nodes)), np.int64
        )
        root[src], distance[src], hops[src] = dst, chunk[2], 1
        for _ in range(len(nodes).bit_length()):
            root, distance, hops = (
                root[root],
                distance + distance[root],
                hops + hops[root],
            )
        paths = {"node": nodes, "root": nodes[root], "distance": distance, "hops": hops}
        yield pa.record_batch(paths).take(src)
