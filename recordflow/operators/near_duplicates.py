"""Find near-duplicate requests at the same address within a few days, by embedding similarity.

The result is exact, and Spark never generates row pairs. Rows are partitioned into bounded tiles
so that any two rows that could match share a tile. Each tile is compared by matrix multiplication.

1. Rows are blocked into cells by address and a period of a few days, overlapping the preceding
   days. Almost every cell is a single tile.
2. In a skewed cell, rows with the same day and vector are deduplicated, with the first row as
   their representative.
3. The remaining rows are partitioned into regions by nearest pivot, using a few pivots chosen from
   the cell's own vectors. A row near the boundary of another region is replicated to it. A skewed
   region is split again with its own pivots, as long as that at least halves its comparisons.
4. Among the rows near a pivot, each day's first row is a leader. Rows that match every leader in
   their time window are followers. Followers need not be compared with each other, because a
   leader is always the earlier match.
5. A region that is still too large is sharded, and each pair of shards forms a tile, unless both
   hold followers. A large cluster of near-duplicates therefore takes linear time. Rows that no
   pivot can separate must be compared pairwise, but shard size grows with the region to limit
   replication. Within a large tile, an upper bound computed from vector prefixes prunes almost
   all full comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from recordflow.execution import (
    materialize,
    materialize_and_count,
    register_pickle_by_value,
)
from recordflow.functions.text import is_not_blank
from recordflow.functions.vectors import (
    cosine_similarity,
    cosine_similarity_matrix,
    is_valid_vector,
    to_matrix,
    normalize_rows,
)
from recordflow.operators.clustering import init_centroids
from recordflow.operators.graph import label_components
from recordflow.operators.grouping import look_up, find_duplicate_key_rows
from recordflow.operators.prefix_bounds import compute_bounding_prefixes

register_pickle_by_value(__name__)

# Maximum rows and cosines per matrix multiplication, to bound task memory.
_BAND_ROWS = 256
_BAND_COSINES = 1 << 23
# Above this many comparisons per row, computing prefix bounds first is worth the cost.
_MIN_COMPARISONS_FOR_BOUNDS = 1024
# Sample size for pivot selection. The choice of pivots affects performance, never the result.
_PIVOT_SEEDS = 4096
_PIVOT_COUNTS = (1, 4, 16, 64, 256)
_MAX_SPLIT_ROUNDS = 8
# Maximum shard size, as a multiple of ``shard_rows``.
_MAX_SHARD_GROWTH = 16
# Safety margin for pruning, well above any floating-point error.
_TOLERANCE = 1e-6

_ROW_COLUMNS = ["emb_id", "day", "embedding"]
_TILE_COLUMNS = ["tile", *_ROW_COLUMNS, "central"]


@dataclass(frozen=True)
class NearRule:
    """Match criteria: same address, at most ``days`` apart, and cosine similarity above ``min_cos``.

    ``shard_rows`` controls task size and does not affect the result.
    """

    dimension: int
    min_cos: float = 0.98
    days: int = 3
    shard_rows: int = 4096

    def __post_init__(self) -> None:
        if not 0 <= self.min_cos < 1 or self.days < 0:
            raise ValueError("min_cos must be in [0, 1), and days must not be negative")


def find_earliest_matches(requests: DataFrame, rule: NearRule) -> DataFrame:
    """Return the earliest match for each row that has a prior match in ``(opened_date, emb_id)`` order.

    Expects ``emb_id``, ``address``, ``opened_date`` and ``embedding``. If an ``encoder`` column is
    present, only vectors from the same encoder can match. Returns ``emb_id``, ``duplicate_of``,
    ``cos`` and ``days_apart``.
    """
    tiles_df, duplicates_df = _build_tiles(requests, rule)
    matches_df = tiles_df.mapInArrow(
        lambda batches: _find_earliest_in_tiles(batches, rule),
        "emb_id bigint, day_offset int, duplicate_of bigint, cos double",
    )
    earliest_match = F.min(struct("day_offset", "duplicate_of", "cos"))
    earliest_df = matches_df.groupBy("emb_id").agg(earliest_match.alias("first"))
    if duplicates_df is not None:
        # An exact duplicate inherits its representative's match, or else matches the representative.
        earliest_df = materialize(earliest_df)
        representative_matches_df = earliest_df.withColumnRenamed(
            "emb_id", "group_first"
        )
        inherited_df = look_up(
            duplicates_df, representative_matches_df, ["group_first"], "emb_id"
        )
        fallback_expr = (
            "struct(0 AS day_offset, group_first AS duplicate_of, 1D AS cos)"
        )
        inherited_df = inherited_df.selectExpr(
            "emb_id", f"coalesce(first, {fallback_expr})"
        )
        earliest_df = (
            earliest_df.union(inherited_df)
            .groupBy("emb_id")
            .agg(F.min("first").alias("first"))
        )
    return earliest_df.selectExpr(
        "emb_id", "first.duplicate_of", "first.cos", "-first.day_offset AS days_apart"
    )


def build_match_links(requests: DataFrame, rule: NearRule) -> DataFrame:
    """Return sparse ``(emb_id, linked_id)`` edges with the same connected components as all matches."""
    tiles_df, duplicates_df = _build_tiles(requests, rule)
    links_df = tiles_df.mapInArrow(
        lambda batches: _find_links_in_tiles(batches, rule),
        "emb_id bigint, linked_id bigint",
    )
    return (
        links_df
        if duplicates_df is None
        else links_df.union(duplicates_df.select("emb_id", "group_first"))
    )


def _build_tiles(
    requests: DataFrame, rule: NearRule
) -> tuple[DataFrame, DataFrame | None]:
    """Return the sorted rows of all tiles, and the exact duplicates removed from skewed cells."""
    valid_df = requests.filter(
        is_not_blank("address")
        & isnotnull("opened_date")
        & is_valid_vector("embedding", rule.dimension)
    )
    # Counting without validating the vectors avoids reading them, and can only overestimate a size.
    cell_sizes_df = (
        _assign_cells(requests.filter(is_not_blank("address")), rule)
        .groupBy("tile")
        .count()
    )
    skewed_df, num_skewed = materialize_and_count(
        cell_sizes_df.filter(col("count") > 2 * rule.shard_rows)
    )
    tiles_df = _assign_cells(valid_df, rule)
    duplicates_df = None
    if num_skewed:
        split_df, duplicates_df = _split_skewed_cells(
            materialize(tiles_df.join(skewed_df, "tile", "left_semi")), rule
        )
        tiles_df = tiles_df.join(skewed_df, "tile", "left_anti").unionByName(split_df)
    return (
        tiles_df.repartition("tile").sortWithinPartitions("tile", "day", "emb_id"),
        duplicates_df,
    )


def _assign_cells(requests: DataFrame, rule: NearRule) -> DataFrame:
    period_days = rule.days + 1
    periods_expr = f"sequence(floor(day / {period_days}), floor((day + {rule.days}) / {period_days}))"
    encoder_key = [xxhash64("encoder")] if "encoder" in requests.columns else []
    return (
        requests.withColumn("day", unix_date("opened_date"))
        .withColumn("period", expr(f"explode({periods_expr})"))
        .select(
            concat_ws("|", "period", *encoder_key, "address").alias("tile"),
            *_ROW_COLUMNS,
        )
    )


def _split_skewed_cells(rows: DataFrame, rule: NearRule) -> tuple[DataFrame, DataFrame]:
    """Split skewed cells into tiles, following steps 2 to 5 in the module docstring."""
    # Deduplicate on a 128-bit hash to avoid shuffling and sorting the vectors.
    hashes_df = rows.selectExpr(
        "tile",
        "day",
        "emb_id",
        "xxhash64(embedding) AS high",
        "xxhash64(1, embedding) AS low",
    )
    duplicate_groups_df = find_duplicate_key_rows(
        hashes_df, ["tile", "day", "high", "low"], "emb_id"
    )
    duplicates_df = duplicate_groups_df.filter("emb_id != group_first").select(
        "tile", "emb_id", "day", "group_first"
    )
    duplicates_df = materialize(duplicates_df)
    regions_df = rows.join(duplicates_df, ["tile", "emb_id"], "left_anti").withColumn(
        "central", lit(False)
    )
    regions_df = materialize(regions_df.select(*_TILE_COLUMNS))
    finalized_dfs = []
    for _ in range(_MAX_SPLIT_ROUNDS):
        pivots_df, num_splittable = materialize_and_count(
            _choose_pivots(regions_df, rule)
        )
        if not num_splittable:
            break
        finalized_dfs.append(
            look_up(
                regions_df, pivots_df.select("tile"), ["tile"], "emb_id", "left_anti"
            )
        )
        regions_df = materialize(_partition_by_pivots(regions_df, pivots_df, rule))
    all_regions_df = reduce(DataFrame.unionByName, finalized_dfs, regions_df)
    return _assign_shard_tiles(
        materialize(_mark_followers(all_regions_df, rule)), rule
    ), duplicates_df.drop("tile")


def _choose_pivots(regions_df: DataFrame, rule: NearRule) -> DataFrame:
    """Return ``(tile, slices, pivots)`` for each skewed region that is worth splitting."""

    def choose_region_pivots(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("slot")
        seeds = normalize_rows(to_matrix(sample["embedding"]))
        is_central = sample["central"].to_numpy()
        pivot_sets = [init_centroids(seeds, count) for count in _PIVOT_COUNTS]
        costs = [
            _count_comparisons(*_assign_regions(seeds, pivots, rule))
            for pivots in pivot_sets
        ]
        should_split = 2 * min(costs) <= _count_comparisons(
            np.ones_like(is_central), is_central
        )
        best_pivots = pa.array([pivot_sets[np.argmin(costs)].tobytes()])
        split_plan = (
            sample.select(["tile", "slices"])
            .slice(0, 1)
            .append_column("pivots", best_pivots)
        )
        return split_plan.slice(0, int(should_split))

    region_sizes_df = regions_df.groupBy("tile").agg(
        expr("count_if(NOT central) AS outlying"),
        ceil(F.count("*") / rule.shard_rows).alias("slices"),
    )
    skewed_df = materialize(
        region_sizes_df.filter(col("outlying") > 2 * rule.shard_rows)
    )
    sample_hash = xxhash64("tile", "emb_id")
    return (
        look_up(regions_df, skewed_df, ["tile"], "emb_id", "inner")
        .groupBy("tile", "slices", pmod(sample_hash, lit(_PIVOT_SEEDS)).alias("slot"))
        .agg(min_by(struct("embedding", "central"), sample_hash).alias("seed"))
        .select("tile", "slices", "slot", "seed.*")
        .groupBy("tile")
        .applyInArrow(choose_region_pivots, "tile string, slices bigint, pivots binary")
    )


def _count_comparisons(is_member: np.ndarray, is_central: np.ndarray) -> int:
    """Estimate the comparisons within regions (one per column), excluding pairs of central rows."""
    return (
        is_member.sum(axis=0) ** 2 - (is_member & is_central).sum(axis=0) ** 2
    ).sum() + is_member.sum()


def _partition_by_pivots(
    regions_df: DataFrame, pivots_df: DataFrame, rule: NearRule
) -> DataFrame:
    """Split each region that has pivots into subregions, one slice of rows at a time."""

    def assign_subregions(rows: pa.Table, region_pivots: pa.Table) -> pa.Table:
        if not len(rows):
            return rows.select(_TILE_COLUMNS)
        pivots = np.frombuffer(region_pivots["pivots"][0].as_py()).reshape(
            -1, rule.dimension
        )
        is_member, is_central = _assign_regions(
            normalize_rows(to_matrix(rows["embedding"])), pivots, rule
        )
        row_idx, region_idx = np.nonzero(is_member)
        tile_keys = pa.array(
            [f"{i}/{region_pivots['tile'][0]}" for i in range(len(pivots))]
        )
        columns = [
            tile_keys.take(region_idx),
            *rows.select(_ROW_COLUMNS).take(row_idx).columns,
            is_central[row_idx, region_idx],
        ]
        return pa.table(columns, _TILE_COLUMNS)

    sliced_df = look_up(
        regions_df, pivots_df.drop("pivots"), ["tile"], "emb_id", "inner"
    )
    sliced_df = sliced_df.withColumn("slice", pmod(xxhash64("emb_id"), "slices"))
    replicated_pivots_df = pivots_df.selectExpr(
        "tile", "explode(sequence(0, slices - 1)) AS slice", "pivots"
    )
    cogrouped = sliced_df.groupBy("tile", "slice").cogroup(
        replicated_pivots_df.groupBy("tile", "slice")
    )
    return cogrouped.applyInArrow(assign_subregions, regions_df.schema)


def _assign_regions(
    units: np.ndarray, pivots: np.ndarray, rule: NearRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the regions each unit vector belongs to and those in which it is central.

    If two matching vectors have different nearest pivots, one of them lies within half the match
    distance of the hyperplane between those pivots. Central vectors are close enough to the pivot
    that they are likely to match each other.
    """
    half_distance = math.sqrt(2 - 2 * rule.min_cos) / 2
    similarities = units @ pivots.T
    nearest_pivot = similarities.argmax(axis=1)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    similarity_gap = similarities.max(axis=1, keepdims=True) - similarities
    is_member = (
        similarity_gap <= half_distance * pivot_distances[nearest_pivot] + _TOLERANCE
    )
    return is_member, similarities > math.sqrt(rule.min_cos)


def _mark_followers(regions_df: DataFrame, rule: NearRule) -> DataFrame:
    """Flag followers in ``follows``. A region spans only a few days, so its leader list is small."""
    leaders_df = (
        regions_df.filter("central")
        .groupBy("tile", "day")
        .agg(min_by(struct(*_ROW_COLUMNS), "emb_id").alias("leader"))
        .groupBy("tile")
        .agg(collect_list("leader").alias("leaders"))
    )

    def matches_if_in_window(leader: Column) -> Column:
        in_window = (col("day") - leader["day"]).between(0, rule.days)
        is_match = (
            cosine_similarity("embedding", leader["embedding"])
            > rule.min_cos + _TOLERANCE
        )
        return ~in_window | ((col("emb_id") != leader["emb_id"]) & is_match)

    is_follower = (col("central") & forall("leaders", matches_if_in_window)).alias(
        "follows"
    )
    return look_up(regions_df, materialize(leaders_df), ["tile"], "emb_id").select(
        "tile", *_ROW_COLUMNS, is_follower
    )


def _assign_shard_tiles(rows: DataFrame, rule: NearRule) -> DataFrame:
    """Shard each region and replicate every row to the tiles that include its shard.

    Followers go in separate shards, which are numbered after the non-follower ("free") shards and
    paired only with those.
    """
    # This many shards yield four tiles per core. More are used only to bound memory per tile.
    target_shards = math.isqrt(8 * rows.sparkSession.sparkContext.defaultParallelism)
    shards_at_min_size = expr(f"count_if(NOT follows) / {rule.shard_rows}")
    free_shards = greatest(
        least(shards_at_min_size, lit(target_shards)),
        shards_at_min_size / _MAX_SHARD_GROWTH,
    )
    shard_counts_df = rows.groupBy("tile").agg(
        ceil(free_shards).alias("free_shards"),
        expr(f"ceil(count_if(follows) / {rule.shard_rows}) AS follower_shards"),
    )
    shard = expr(
        "if(follows, free_shards + pmod(xxhash64(emb_id), follower_shards),"
        " pmod(xxhash64(emb_id), free_shards))"
    )
    partner_shards = expr(
        "sequence(0, free_shards + if(follows, 0, follower_shards) - 1)"
    )
    # Every tile also compares rows within each of its shards, so a shard is paired with itself
    # only when it is the region's only shard.
    return (
        look_up(rows, materialize(shard_counts_df), ["tile"], "emb_id")
        .withColumn("shard", shard)
        .withColumn("partner", explode(partner_shards))
        .filter("partner != shard OR free_shards + follower_shards = 1")
        .selectExpr(
            "concat_ws('+', least(shard, partner), greatest(shard, partner), tile) AS tile",
            *_ROW_COLUMNS,
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile is split across batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        last_tile_start = pc.index(buffer["tile"], buffer["tile"][-1]).as_py()
        if last_tile_start:
            yield buffer.slice(0, last_tile_start)
            buffer = buffer.slice(last_tile_start)
    if buffer is not None:
        yield buffer


def _compare_in_bands(
    batch: pa.RecordBatch, rule: NearRule
) -> Iterator[tuple[np.ndarray, ...]]:
    """Compare each row with the preceding rows in the same tile and time window.

    Yields the row indices, candidate indices, cosine matrix and match mask for each band of rows.
    """
    vectors = to_matrix(batch["embedding"])
    tile_ids = batch["tile"].dictionary_encode().indices.to_numpy().astype(np.int64)
    tile_day_key = (tile_ids << 32) + batch["day"].to_numpy()
    window_start = np.searchsorted(tile_day_key, tile_day_key - rule.days)
    units = normalize_rows(vectors)
    threshold = rule.min_cos - _TOLERANCE * rule.dimension
    if (np.arange(len(batch)) - window_start).mean() > _MIN_COMPARISONS_FOR_BOUNDS:
        units = compute_bounding_prefixes(units, threshold, _BAND_ROWS)
    units = units.astype(np.float32)
    band_rows = max(min(_BAND_ROWS, _BAND_COSINES // len(batch)), 1)
    for start in range(0, len(batch), band_rows):
        end = min(start + band_rows, len(batch))
        rows = np.arange(start, end)
        candidates = np.arange(window_start[start], end)
        # Prefilter in single precision to find the few pairs that could match.
        band = units[start:end]
        candidates = candidates[
            _max_dot_products(band, units[window_start[start] : end]) > threshold
        ]
        in_window = (candidates >= window_start[start:end, None]) & (
            candidates < rows[:, None]
        )
        candidate_mask = in_window & (band @ units[candidates].T > threshold)
        cos = _masked_cosines(candidate_mask, vectors[start:end], vectors[candidates])
        yield rows, candidates, cos, candidate_mask & (cos > rule.min_cos)


def _max_dot_products(band: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each candidate's maximum dot product with the band, in chunks that fit the CPU cache."""
    chunks = (
        candidates[start : start + 2 * _BAND_ROWS]
        for start in range(0, len(candidates), 2 * _BAND_ROWS)
    )
    return np.concatenate([(band @ chunk.T).max(axis=0) for chunk in chunks])


def _masked_cosines(
    mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute cosines for at least the pairs in ``mask``. If it is sparse, the rest are left at zero."""
    if np.count_nonzero(mask) * left.shape[1] > mask.size:
        return cosine_similarity_matrix(left, right)
    (row_idx, col_idx), cos = np.nonzero(mask), np.zeros(mask.shape)
    left, right = left[row_idx], right[col_idx]
    norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    cos[row_idx, col_idx] = np.einsum("ij,ij->i", left, right) / norm_products
    return cos


def _find_earliest_in_tiles(
    batches: Iterator[pa.RecordBatch], rule: NearRule
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        earliest_idx = np.full(len(batch), -1)
        similarity = np.zeros(len(batch))
        for rows, candidates, cos, matches in _compare_in_bands(batch, rule):
            has_match = matches.any(axis=1)
            first_match = matches[has_match].argmax(axis=1)
            earliest_idx[rows[has_match]] = candidates[first_match]
            similarity[rows[has_match]] = cos[has_match, first_match]
        duplicate_idx = np.flatnonzero(earliest_idx >= 0)
        day = batch["day"].to_numpy()
        yield pa.record_batch(
            {
                "emb_id": batch["emb_id"].take(duplicate_idx),
                "day_offset": day[earliest_idx[duplicate_idx]] - day[duplicate_idx],
                "duplicate_of": batch["emb_id"].take(earliest_idx[duplicate_idx]),
                "cos": similarity[duplicate_idx],
            }
        )


def _find_links_in_tiles(
    batches: Iterator[pa.RecordBatch], rule: NearRule
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        labels = np.arange(len(batch))
        for rows, candidates, _, matches in _compare_in_bands(batch, rule):
            # In a dense cluster, merging each row with its first match leaves few other pairs to merge.
            has_match = matches.any(axis=1)
            labels = _merge(
                labels, rows[has_match], candidates[matches[has_match].argmax(axis=1)]
            )
            row_idx, candidate_idx = np.nonzero(
                matches & (labels[rows, None] != labels[candidates])
            )
            labels = _merge(labels, rows[row_idx], candidates[candidate_idx])
        linked_idx = np.flatnonzero(labels != np.arange(len(batch)))
        ids = batch["emb_id"]
        yield pa.record_batch(
            {"emb_id": ids.take(linked_idx), "linked_id": ids.take(labels[linked_idx])}
        )


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return label_components(len(labels), labels[left], labels[right])[labels]
