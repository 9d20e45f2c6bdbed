"""Spherical k-means whose result depends only on the vectors, not on how they are partitioned."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    ln,
    min_by,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from recordflow.execution import register_pickle_by_value
from recordflow.functions.vectors import to_matrix, normalize_rows

register_pickle_by_value(__name__)

# Cap on the distinct vectors sampled by hash for training, raised to 32 per centroid if needed.
MAX_SAMPLE_VECTORS = 1 << 15

_SEEDS_PER_CENTROID = 32
_SAME_DIRECTION_TOLERANCE = 1e-12
# Coordinates are quantized to integer multiples of this step, so sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-12
# A vector counts as reassigned only if its similarity improves by more than this.
_MIN_IMPROVEMENT = 1e-6
# Each partition's partial sum is split into this many blocks, which are reduced in parallel.
_SUM_BLOCKS = 256


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``batch_fn`` returns per Arrow batch, reducing in Spark."""

    def sum_blocks(
        blocks: Iterator[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for block, values in blocks:
            totals[block] = totals.get(block, 0) + values
        if totals:
            values = [total.tobytes() for total in totals.values()]
            yield pa.record_batch({"block": list(totals), "values": values})

    def compute_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            yield from enumerate(np.array_split(batch_fn(batch).ravel(), _SUM_BLOCKS))

    def deserialize_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            yield from zip(
                batch[0].to_pylist(), map(np.frombuffer, batch[1].to_pylist())
            )

    schema = "block bigint, values binary"
    merged = (
        df.mapInArrow(lambda batches: sum_blocks(compute_blocks(batches)), schema)
        .repartition("block")
        .mapInArrow(lambda batches: sum_blocks(deserialize_blocks(batches)), schema)
    )
    values = b"".join(merged.toArrow().sort_by("block")["values"].to_pylist())
    return np.frombuffer(values).reshape(shape) if values else np.zeros(shape)


def sample_seed_vectors(vectors: DataFrame, sample_size: int) -> np.ndarray:
    """Sample up to ``sample_size`` distinct ``embedding`` values by hash, as unit vectors."""
    hashed = vectors.select(xxhash64("embedding").alias("hash"), "embedding")
    buckets = hashed.groupBy(pmod("hash", lit(sample_size)).alias("slot"))
    sample = (
        buckets.agg(min_by("embedding", "hash").alias("embedding"))
        .toArrow()
        .sort_by("slot")
    )
    return (
        normalize_rows(to_matrix(sample["embedding"]))
        if len(sample)
        else np.empty((0, 0))
    )


def init_centroids(seeds: np.ndarray, num_centroids: int, steps: int = 8) -> np.ndarray:
    """Cluster a small sample of unit vectors with k-means++ followed by Lloyd iterations.

    Returns fewer than ``num_centroids`` centroids if there are too few distinct directions.
    """
    centroids = _extend_kmeans_plus_plus(seeds[:1], seeds, num_centroids)
    for _ in range(steps):
        nearest = np.argmax(seeds @ centroids.T, axis=1)
        centroids = _update_centroids(
            centroids, _sum_by_group(nearest, seeds, len(centroids))
        )
    return centroids


def fit_centroids(
    vectors: DataFrame,
    num_centroids: int,
    *,
    sample_vectors: int = MAX_SAMPLE_VECTORS,
    unsettled_share: float = 0.05,
    max_passes: int = 200,
) -> np.ndarray:
    """Fit ``num_centroids`` unit centroids, or one per distinct direction if there are fewer.

    Centroids are trained on a bounded sample, then validated in two passes over the full dataset:
    no cluster may be empty, and moving each centroid to its cluster mean may reassign at most
    ``unsettled_share`` of the vectors. Further passes run only if the sample was unrepresentative.
    Raises ``RuntimeError`` if the centroids do not converge within ``max_passes``.
    """
    vectors = vectors.select("embedding")
    sample = sample_seed_vectors(
        vectors, max(sample_vectors, num_centroids * _SEEDS_PER_CENTROID)
    )
    if not len(sample):
        return sample
    previous = None
    centroids = _add_missing_centroids(
        vectors, init_centroids(sample, num_centroids), num_centroids
    )
    for _ in range(max_passes):
        means, sizes, reassigned_fraction = _run_lloyd_iteration(
            vectors, centroids, previous
        )
        if reassigned_fraction <= unsettled_share:
            return previous
        if sizes.all():
            previous, centroids = centroids, means
        else:
            previous = None
            centroids = _add_missing_centroids(
                vectors, centroids[sizes > 0], num_centroids
            )
    raise RuntimeError(f"The centroids have not settled in {max_passes} passes.")


def _add_missing_centroids(
    vectors: DataFrame, centroids: np.ndarray, num_centroids: int
) -> np.ndarray:
    """Add centroids from the full dataset up to ``num_centroids``, or one per direction."""
    while len(centroids) < num_centroids:
        candidates = _sample_by_distance(
            vectors, centroids, num_centroids * _SEEDS_PER_CENTROID
        )
        if not len(candidates):
            break
        centroids = _extend_kmeans_plus_plus(
            centroids, normalize_rows(to_matrix(candidates)), num_centroids
        )
    return centroids


def _sample_by_distance(
    vectors: DataFrame, centroids: np.ndarray, sample_size: int
) -> pa.ChunkedArray:
    """Sample up to ``sample_size`` distinct vectors, weighted by distance to the nearest centroid.

    Each vector's hash is used in place of a random number, so sampling is deterministic.
    """

    @arrow_udf("double")
    def distance(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            1 - (normalize_rows(to_matrix(embeddings)) @ centroids.T).max(axis=1)
        )

    uniform = (shiftrightunsigned(xxhash64("embedding"), 11) + 1) / 2**53
    candidates = vectors.withColumn("distance", distance("embedding"))
    candidates = candidates.filter(col("distance") > 2 * _SAME_DIRECTION_TOLERANCE)
    buckets = candidates.groupBy(
        pmod(F.hash("embedding"), lit(sample_size)).alias("slot")
    )
    sample = buckets.agg(
        min_by("embedding", -ln(uniform) / col("distance")).alias("embedding")
    )
    return sample.toArrow().sort_by("slot")["embedding"]


def _extend_kmeans_plus_plus(
    centroids: np.ndarray, seeds: np.ndarray, num_centroids: int
) -> np.ndarray:
    """Extend ``centroids`` with vectors selected from ``seeds`` by k-means++."""
    rng = np.random.default_rng(0)
    selected = list(centroids)
    distance = 1 - (seeds @ centroids.T).max(axis=1)
    while len(selected) < num_centroids and distance.max() > _SAME_DIRECTION_TOLERANCE:
        weights = np.where(distance > _SAME_DIRECTION_TOLERANCE, distance, 0)
        selected.append(seeds[rng.choice(len(seeds), p=weights / weights.sum())])
        distance = np.minimum(distance, 1 - seeds @ selected[-1])
    return np.array(selected)


def _run_lloyd_iteration(
    vectors: DataFrame, centroids: np.ndarray, previous: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return cluster means and sizes, and the fraction of vectors reassigned since ``previous``."""
    num_centroids, dimension = centroids.shape

    def compute_cluster_sums(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
        similarities = unit_vectors @ centroids.T
        reassigned = np.ones(len(unit_vectors))
        if previous is not None:
            old_cluster_cos = similarities[
                np.arange(len(unit_vectors)),
                np.argmax(unit_vectors @ previous.T, axis=1),
            ]
            reassigned = similarities.max(axis=1) > old_cluster_cos + _MIN_IMPROVEMENT
        columns = np.column_stack(
            [
                np.rint(unit_vectors / _QUANTIZATION_STEP),
                reassigned,
                np.ones(len(unit_vectors)),
            ]
        )
        return _sum_by_group(similarities.argmax(axis=1), columns, num_centroids)

    totals = sum_over_batches(
        vectors, compute_cluster_sums, (num_centroids, dimension + 2)
    )
    reassigned_counts, sizes = totals[:, dimension:].T
    reassigned_fraction = (
        np.inf if previous is None else reassigned_counts.sum() / sizes.sum()
    )
    return (
        _update_centroids(centroids, totals[:, :dimension]),
        sizes,
        reassigned_fraction,
    )


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    num_cols = values.shape[1]
    flat_indices = groups[:, None] * num_cols + np.arange(num_cols)
    return np.bincount(
        flat_indices.ravel(), values.ravel(), num_groups * num_cols
    ).reshape(num_groups, num_cols)


def _update_centroids(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.where(sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids)
