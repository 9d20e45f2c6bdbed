"""Nearest-centroid search for vectors and queries, chunked to handle any number of centroids."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, row_number

from recordflow.execution import materialize, create_empty_df, register_pickle_by_value
from recordflow.functions.vectors import (
    cosine_similarity_matrix,
    paired_cosine_similarity,
    to_matrix,
    normalize_rows,
)
from recordflow.schemas import Schema, to_ddl

register_pickle_by_value(__name__)

# Maximum size of the centroids collected and broadcast at once.
MAX_CHUNK_BYTES = 64 << 20
_COSINES_PER_PRODUCT = 1 << 22
# Sized so that the float32 similarity estimates stay in a core's CPU cache during the argmax.
_ESTIMATES_PER_PRODUCT = 1 << 18

PROBE_ORDER_SCHEMA: Schema = {
    "query_id": "bigint",
    "embedding": "array<float>",
    "list_id": "int",
    "centroid_cos": "double",
    "list_size": "bigint",
    "probe_no": "int",
}

# Decodes a column of vectors into a float64 matrix.
VectorDecoder = Callable[[pa.Array], np.ndarray]


class Centroids:
    """A ``(list_id, centroid)`` table that is broadcast to tasks one chunk at a time.

    List ids are in ``[0, num_lists)`` and may have gaps.
    """

    def __init__(
        self,
        table: DataFrame,
        num_lists: int,
        dimension: int,
        chunk_bytes: int = MAX_CHUNK_BYTES,
    ):
        self._table = table
        chunk_size = max(chunk_bytes // (8 * dimension), 1)
        self._chunks = [
            range(start, min(start + chunk_size, num_lists))
            for start in range(0, num_lists, chunk_size)
        ]

    def assign(
        self, vectors: DataFrame, decode: VectorDecoder = to_matrix
    ) -> DataFrame:
        """Set ``list_id`` and ``centroid_cos`` from each valid ``embedding``'s nearest centroid.

        Ties resolve to the lowest ``list_id``.
        """
        defaults = {"list_id": lit(0), "centroid_cos": lit(-np.inf)}
        vectors = vectors.drop(*defaults).withColumns(defaults)
        for chunk, list_ids, centroids_bc in self._broadcasts():
            current_df = materialize(vectors) if chunk.start else vectors
            vectors = _update_assignments(current_df, centroids_bc, list_ids, decode)
        return vectors

    def measure(
        self, vectors: DataFrame, decode: VectorDecoder = to_matrix
    ) -> DataFrame:
        """Compute ``centroid_cos`` between each valid ``embedding`` and its assigned centroid."""
        vectors = vectors.withColumn("centroid_cos", lit(np.nan))
        for chunk, list_ids, centroids_bc in self._broadcasts():
            current_df = materialize(vectors) if chunk.start else vectors
            vectors = current_df.withColumn(
                "centroid_cos",
                _assigned_centroid_cosine(centroids_bc, list_ids, decode),
            )
        return vectors

    def probe_order(
        self,
        queries: DataFrame,
        list_sizes: DataFrame,
        probes: int,
        min_vectors: int = 0,
    ) -> DataFrame:
        """Return each query's nearest ``probes`` lists, or more if needed to reach ``min_vectors``.

        ``list_sizes`` has the ``size`` of each ``list_id``. Lists are ranked in ``probe_no``.
        """
        candidates = create_empty_df(queries.sparkSession, PROBE_ORDER_SCHEMA)
        for chunk, list_ids, centroids_bc in self._broadcasts():
            size_rows = _rows_of(list_sizes, chunk)
            sizes = np.zeros(len(chunk), np.int64)
            sizes[size_rows["list_id"].to_numpy() - chunk.start] = size_rows[
                "size"
            ].to_numpy()
            sizes = sizes[list_ids - chunk.start]
            nearest_lists = _rank_closest_lists(
                queries, centroids_bc, list_ids, sizes, probes, min_vectors
            )
            if len(self._chunks) == 1:
                return nearest_lists
            candidates = candidates.union(materialize(nearest_lists))
        rank_window = Window.partitionBy("query_id").orderBy(
            desc("centroid_cos"), "list_id"
        )
        return (
            candidates.withColumn("probe_no", row_number().over(rank_window))
            .withColumn(
                "held_before", F.sum("list_size").over(rank_window) - col("list_size")
            )
            .filter((col("probe_no") <= probes) | (col("held_before") < min_vectors))
            .drop("held_before")
        )

    def _broadcasts(self) -> Iterator[tuple[range, np.ndarray, Broadcast]]:
        """Yield each non-empty chunk with its list ids and broadcast centroid matrix."""
        sc = self._table.sparkSession.sparkContext
        for chunk in self._chunks:
            if len(rows := _rows_of(self._table, chunk)):
                matrix = to_matrix(rows["centroid"])
                yield chunk, rows["list_id"].to_numpy(), sc.broadcast(matrix)


def _rows_of(table: DataFrame, chunk: range) -> pa.Table:
    return (
        table.filter(col("list_id").between(chunk[0], chunk[-1]))
        .toArrow()
        .sort_by("list_id")
    )


def _with_cosines(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    slice_size = max(_COSINES_PER_PRODUCT // len(centroids), 1)
    for batch in batches:
        for rows in (
            batch.slice(start, slice_size) for start in range(0, len(batch), slice_size)
        ):
            yield rows, cosine_similarity_matrix(
                to_matrix(rows["embedding"]), centroids
            )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's exact nearest centroid. Ties resolve to the lowest index.

    The float32 result is used when the best centroid's margin exceeds the rounding error bound.
    The remaining vectors are compared with all centroids in float64.
    """
    tolerance = 2 * (vectors.shape[1] + 2) * np.finfo(np.float32).eps
    unit_vectors, unit_centroids = (
        normalize_rows(matrix).astype(np.float32) for matrix in (vectors, centroids)
    )
    slice_size = max(_ESTIMATES_PER_PRODUCT // len(centroids), 32)
    assignments = []
    for start in range(0, len(vectors), slice_size):
        estimates = unit_vectors[start : start + slice_size] @ unit_centroids.T
        rows = np.arange(len(estimates))
        nearest = estimates.argmax(axis=1)
        best_cos = estimates[rows, nearest]
        estimates[rows, nearest] = -np.inf
        if len(
            near_ties := np.flatnonzero(best_cos - estimates.max(axis=1) <= tolerance)
        ):
            nearest[near_ties] = cosine_similarity_matrix(
                vectors[start + near_ties], centroids
            ).argmax(axis=1)
        assignments.append(nearest)
    return np.concatenate(assignments)


def _update_assignments(
    vectors: DataFrame,
    centroids_bc: Broadcast,
    list_ids: np.ndarray,
    decode: VectorDecoder,
) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = decode(batch["embedding"])
            current_cos = batch["centroid_cos"].to_numpy()
            nearest = _find_nearest_centroids(matrix, centroids_bc.value)
            best_cos = paired_cosine_similarity(matrix, centroids_bc.value[nearest])
            assigned_ids = np.where(
                best_cos > current_cos, list_ids[nearest], batch["list_id"]
            )
            columns = [
                *batch.columns[:-2],
                assigned_ids.astype(np.int32),
                np.maximum(best_cos, current_cos),
            ]
            yield pa.record_batch(columns, batch.column_names)

    return vectors.mapInArrow(assign, vectors.schema)


def _assigned_centroid_cosine(
    centroids_bc: Broadcast, list_ids: np.ndarray, decode: VectorDecoder
) -> Column:
    @arrow_udf("double")
    def cosine(
        vectors: pa.Array, assigned_ids: pa.Array, current_cos: pa.Array
    ) -> pa.Array:
        indices = np.searchsorted(list_ids, assigned_ids).clip(max=len(list_ids) - 1)
        cos = paired_cosine_similarity(decode(vectors), centroids_bc.value[indices])
        return pa.array(
            np.where(list_ids[indices] == assigned_ids.to_numpy(), cos, current_cos)
        )

    return cosine("embedding", "list_id", "centroid_cos")


def _rank_closest_lists(
    queries: DataFrame,
    centroids_bc: Broadcast,
    list_ids: np.ndarray,
    sizes: np.ndarray,
    probes: int,
    min_vectors: int,
) -> DataFrame:
    def rank_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cos in _with_cosines(batches, centroids_bc.value):
            sorted_indices = np.argsort(-cos, axis=1, kind="stable")
            preceding_vectors = (
                sizes[sorted_indices].cumsum(axis=1) - sizes[sorted_indices]
            )
            row, rank = np.nonzero(
                (np.arange(len(sizes)) < probes) | (preceding_vectors < min_vectors)
            )
            probed = sorted_indices[row, rank]
            probe_columns = [
                list_ids[probed],
                cos[row, probed],
                sizes[probed],
                rank.astype(np.int32) + 1,
            ]
            yield pa.record_batch(
                [*batch.take(row).columns, *probe_columns], list(PROBE_ORDER_SCHEMA)
            )

    return queries.select("query_id", "embedding").mapInArrow(
        rank_lists, to_ddl(PROBE_ORDER_SCHEMA)
    )
