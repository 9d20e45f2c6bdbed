"""Split the oversized inverted lists of a vector index, using Spark jobs over all vectors.

Identical vectors cannot be separated, so list size is measured in distinct directions, and each
direction is processed once regardless of how many rows share it. An oversized list is recursively
bisected with 2-means. One task plans the splits from the whole list, or from a bounded sample of a
larger one, and many tasks then apply the plan to slices of the list. This repeats until no list
exceeds the limit.

All hyperplanes and centroids are computed from quantized values, whose sums are exact in any
order. The same vectors and lists therefore produce the same new lists under any partitioning.

The members are read once. After that, vectors are passed as packed binary values, which avoids
storing and converting arrays element by element in every iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    pmod,
    posexplode,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from recordflow.execution import materialize, observe_metrics, register_pickle_by_value
from recordflow.functions.vectors import (
    matrix_to_arrow,
    pack_rows,
    to_matrix,
    normalize_rows,
    unpack_rows,
)
from recordflow.operators.centroids import Centroids
from recordflow.operators.grouping import look_up
from recordflow.operators.numbering import number_rows

register_pickle_by_value(__name__)

# Approximate number of a list's directions that one task handles when planning or applying splits.
MAX_DIRECTIONS_PER_TASK = 1 << 14

_POINT_SCALE = 2.0**12
_CENTROID_SCALE = 2.0**24
_KMEANS_ITERATIONS = 8
# Lower bound on the target part size when splitting a sample, as a fraction of the sample.
_MIN_SPLIT_FRACTION = 1 / 256

_ROUTED_SCHEMA = "direction bigint, embedding binary, list bigint, part bigint"
# NumPy dtypes of a packed vector and of its quantized point.
_FLOATS, _GRID_STEPS = "<f4", "<i2"


def pack_members(members: DataFrame) -> DataFrame:
    """Materialize the members with a ``direction``, quantized ``point`` and packed ``embedding``.

    ``direction`` is a hash shared by a vector and its positive multiples. Already packed members
    are returned unchanged, so several steps can share a single scan.
    """
    if dict(members.dtypes)["embedding"] == "binary":
        return members

    @arrow_udf("struct<embedding: binary, point: binary, scaled: array<double>>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        point = pack_rows(np.rint(normalize_rows(matrix) * _POINT_SCALE), _GRID_STEPS)
        scaled = _to_double_list_array(
            matrix / np.abs(matrix).max(axis=1, keepdims=True)
        )
        columns = [pack_rows(matrix, _FLOATS), point, scaled]
        return pa.StructArray.from_arrays(columns, ["embedding", "point", "scaled"])

    packed_columns = {name: col(f"forms.{name}") for name in ("embedding", "point")}
    packed_columns["direction"] = xxhash64("forms.scaled")
    members = members.withColumn("forms", encode_vectors("embedding"))
    return materialize(members.withColumns(packed_columns).drop("forms"))


def find_oversized_lists(members: DataFrame, limit: int) -> DataFrame:
    """Return each ``list_id`` whose members have more than ``limit`` distinct directions."""
    lists = pack_members(members).groupBy("list_id")
    sizes = lists.agg(count_distinct("direction").alias("size"))
    return sizes.filter(col("size") > limit).select("list_id")


def split_oversized_lists(
    members: DataFrame,
    limit: int,
    dimension: int,
    task_directions: int = MAX_DIRECTIONS_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Split lists until none has more than ``limit`` distinct directions.

    ``members`` must have ``emb_id``, a valid float ``embedding`` and the current ``list_id``.
    Returns the members with a new 0-based ``list_id`` and ``centroid_cos``, and the ``centroid``
    of each list.

    After the first pass, every direction is reassigned to its nearest centroid, which corrects old
    list boundaries that ran through a cluster. Lists that then exceed the limit are split again.
    Every split leaves at least a quarter of the points on each side, so each pass adds at most
    four lists per ``limit`` directions.
    """
    if limit < 1:
        raise ValueError(f"The limit on a list must be positive, not {limit}")
    members = pack_members(members)
    points = members.groupBy("direction").agg(
        min_by("point", "emb_id").alias("embedding"),
        F.min("list_id").cast("bigint").alias("list"),
    )
    points = _split_to_limit(materialize(points), limit, task_directions)
    centroids, num_lists = _compute_centroids(points)
    reassigned = Centroids(centroids, num_lists, dimension).assign(
        points, _unpack_grid_matrix
    )
    reassigned = reassigned.selectExpr(
        "direction", "embedding", "bigint(list_id) AS list"
    )
    points = _split_to_limit(materialize(reassigned), limit, task_directions)

    centroids, num_lists = _compute_centroids(points)
    assignments = look_up(
        points, centroids.select("list", "list_id"), ["list"], "direction"
    )
    assignments = materialize(assignments.select("direction", "list_id"))
    assigned = look_up(
        members.drop("list_id", "point"), assignments, ["direction"], "emb_id"
    )
    assigned = Centroids(centroids, num_lists, dimension).measure(
        assigned, _unpack_vector_matrix
    )
    assigned = assigned.withColumn("embedding", _unpack_vector(col("embedding")))
    return assigned.drop("direction"), centroids.drop("list")


def _unpack_vector(vector: Column) -> Column:
    @arrow_udf("array<float>")
    def unpack(vectors: pa.Array) -> pa.Array:
        return matrix_to_arrow(_unpack_vector_matrix(vectors))

    return unpack(vector)


def _unpack_vector_matrix(vectors: pa.Array) -> np.ndarray:
    return unpack_rows(vectors, _FLOATS)


def _unpack_grid_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_rows(points, _GRID_STEPS)


def _to_double_list_array(matrix: np.ndarray) -> pa.Array:
    rows = pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
    return rows.cast(pa.list_(pa.float64()))


def _sum_points_per_batch(points: DataFrame) -> DataFrame:
    """Return the ``total`` of the points and the lowest-hash ``member`` per batch and ``list``."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by([("list", "ascending"), ("direction", "ascending")])
            matrix = _unpack_grid_matrix(batch["embedding"])
            _, offsets = np.unique(batch["list"].to_numpy(), return_index=True)
            sums = batch.select(["list", "direction"]).take(offsets)
            sums = sums.append_column(
                "total", _to_double_list_array(np.add.reduceat(matrix, offsets))
            )
            yield sums.append_column("member", _to_double_list_array(matrix[offsets]))

    schema = "list bigint, direction bigint, total array<double>, member array<double>"
    return points.mapInArrow(sum_batches, schema)


def _compute_centroids(points: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``list`` with its ``list_id`` and ``centroid``, and the number of lists.

    If a list's points sum to zero, one of them is used as the centroid.
    """
    sums = (
        _sum_points_per_batch(points)
        .select(
            "list", "direction", "member", posexplode("total").alias("axis", "value")
        )
        .groupBy("list", "axis")
        .agg(
            F.sum("value").alias("total"),
            expr("min_by(member[axis], direction) AS member"),
        )
        .groupBy("list")
        .agg(sort_array(collect_list(struct("axis", "total", "member"))).alias("axes"))
        .selectExpr(
            "list",
            "if(exists(axes.total, x -> x != 0), axes.total, axes.member) AS sum",
        )
    )
    norm = sqrt(aggregate("sum", lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = transform(
        "sum", lambda x: rint(x / col("norm") * _CENTROID_SCALE) / _CENTROID_SCALE
    )
    numbered, num_lists = number_rows(
        materialize(sums.withColumn("norm", norm)), [col("list")]
    )
    centroids = numbered.selectExpr("row.*", "int(number) AS list_id")
    return (
        materialize(centroids.select("list", "list_id", unit_vector.alias("centroid"))),
        num_lists,
    )


def _split_to_limit(points: DataFrame, limit: int, task_directions: int) -> DataFrame:
    while True:
        sizes = points.groupBy("list").agg(count("*").alias("size"))
        oversized, metrics = observe_metrics(
            sizes.filter(col("size") > limit), longest=F.max("size")
        )
        oversized = materialize(oversized)
        if not metrics.get["rows"]:
            return points
        with_sizes = look_up(points, oversized, ["list"], "direction")
        split_points = _cut(
            with_sizes.filter("size IS NOT NULL"),
            metrics.get["longest"],
            limit,
            task_directions,
        )
        points = materialize(
            split_points.unionByName(with_sizes.filter("size IS NULL").drop("size"))
        )


def _cut(
    points: DataFrame, max_list_size: int, limit: int, task_directions: int
) -> DataFrame:
    """Reassign the points of oversized lists to sublists. Each point must have its list's ``size``.

    If even the largest list fits in one task, the same task both plans and applies the splits.
    """

    def build_plan(sample: pa.Table) -> pa.Table:
        sample, list_size = sample.sort_by("direction"), sample["size"][0].as_py()
        # Keep the parts of a sample large enough for the next iteration to split them exactly.
        fraction = max(
            max(limit, task_directions // 2) / list_size, _MIN_SPLIT_FRACTION
        )
        max_part_size = (
            limit if len(sample) == list_size else max(fraction * len(sample), 1)
        )
        splits = _plan_splits(
            _unpack_grid_matrix(sample["embedding"]),
            sample["direction"].to_numpy(),
            max_part_size,
        )
        return sample.select(["list", "slices"])[:1].append_column(
            "cuts", [[splits.tobytes()]]
        )

    def apply_plan(rows: pa.Table, plan: pa.Table) -> pa.Table:
        part_ids = np.ones(len(rows), np.int64)
        if len(rows) and len(plan):
            vectors = _unpack_grid_matrix(rows["embedding"])
            directions = rows["direction"].to_numpy()
            splits = np.frombuffer(plan["cuts"][0].as_py(), np.int64)
            part_ids = _apply_splits(
                vectors, directions, splits.reshape(-1, 3 + vectors.shape[1])
            )
        return rows.select(["direction", "embedding", "list"]).append_column(
            "part", [part_ids]
        )

    points = points.withColumn("slices", ceil(col("size") / task_directions))
    if max_list_size <= task_directions:
        routed = points.groupBy("list").applyInArrow(
            lambda rows: apply_plan(rows, build_plan(rows)), _ROUTED_SCHEMA
        )
    else:
        points = points.withColumn(
            "slice", pmod(xxhash64("list", "direction"), "slices")
        )
        plans = points.filter("slice = 0").groupBy("list")
        plans = materialize(
            plans.applyInArrow(build_plan, "list bigint, slices bigint, cuts binary")
        )
        replicated_plans = plans.selectExpr(
            "list", "explode(sequence(0L, slices - 1)) AS slice", "cuts"
        )
        cogrouped = points.groupBy("list", "slice").cogroup(
            replicated_plans.groupBy("list", "slice")
        )
        routed = cogrouped.applyInArrow(apply_plan, _ROUTED_SCHEMA)
    return routed.withColumn("list", xxhash64("list", "part")).drop("part")


def _plan_splits(
    points: np.ndarray, directions: np.ndarray, max_part_size: float
) -> np.ndarray:
    """Plan the splits that leave at most ``max_part_size`` points in each part.

    Returns one row of ``part_id, threshold, direction, normal...`` per split. Part ``n`` is split
    into ``2n`` and ``2n + 1``. The direction hash breaks ties between equal projections.
    """
    splits, stack = [], [(1, np.arange(len(points)))]
    while stack:
        part_id, indices = stack.pop()
        if len(indices) <= max_part_size:
            continue
        normal = _fit_two_means_plane(points[indices])
        projections = (points[indices] @ normal).astype(np.int64)
        order = np.lexsort((directions[indices], projections))
        min_size = math.ceil(len(indices) / 4)
        num_below = np.clip((projections <= 0).sum(), min_size, len(indices) - min_size)
        pivot = order[num_below]
        splits.append(
            [
                part_id,
                projections[pivot],
                directions[indices[pivot]],
                *normal.astype(np.int64),
            ]
        )
        stack += [
            (2 * part_id, indices[order[:num_below]]),
            (2 * part_id + 1, indices[order[num_below:]]),
        ]
    return np.array(splits, np.int64)


def _fit_two_means_plane(points: np.ndarray) -> np.ndarray:
    """Return the normal of the 2-means separating plane, initialized from the principal axis."""
    centred = points - points.mean(axis=0)
    normal = centred[np.argmax(np.abs(centred).sum(axis=1))]
    for _ in range(_KMEANS_ITERATIONS):
        normal = normalize_rows((centred @ normal @ centred)[None])[0]
    is_above = centred @ normal > 0
    for _ in range(_KMEANS_ITERATIONS):
        if is_above.all() or not is_above.any():
            break
        upper_centroid, lower_centroid = normalize_rows(
            np.stack([is_above, ~is_above]) @ points
        )
        normal = upper_centroid - lower_centroid
        is_above = points @ normal > 0
    return np.rint(normalize_rows(normal[None])[0] * _POINT_SCALE)


def _apply_splits(
    points: np.ndarray, directions: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    part_ids = np.ones(len(points), np.int64)
    for (part_id, threshold, direction), normal in zip(splits[:, :3], splits[:, 3:]):
        indices = np.flatnonzero(part_ids == part_id)
        projections = points[indices] @ normal
        is_above = (projections > threshold) | (
            (projections == threshold) & (directions[indices] >= direction)
        )
        part_ids[indices] = 2 * part_id + is_above
    return part_ids
