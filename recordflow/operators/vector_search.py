"""Top-k cosine similarity search. Each task scores batches of vectors and emits its local top k."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit

from recordflow.execution import (
    MAX_BROADCAST_BYTES,
    materialize,
    materialize_and_measure,
    register_pickle_by_value,
)
from recordflow.functions.vectors import (
    cosine_similarity_matrix,
    is_valid_vector,
    to_matrix,
)
from recordflow.operators.grouping import ranking_order, top_k
from recordflow.operators.search_filters import (
    compute_filter_mask,
    prepare_search_inputs,
)

register_pickle_by_value(__name__)

# Queries per matrix multiplication, and tile dimensions for queries too large to broadcast.
_QUERIES_PER_PRODUCT = 256
_TILE_QUERIES = 1 << 13
_TILE_VECTORS = 1 << 17

_HITS_SCHEMA = "query_id bigint, emb_id bigint, cos double, list_id int"

# Returns the score matrix between a batch of probes and a batch of members of one inverted list.
Scorer = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def vector_topk(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 200,
    *,
    dimension: int,
    filtered: bool = False,
) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbours. Skip invalid vectors on either side."""
    inputs = prepare_search_inputs(corpus, "embedding", queries, "embedding", filtered)
    is_valid = is_valid_vector("embedding", dimension)
    vectors, probes = (
        df.filter(is_valid).withColumn("list_id", lit(0)) for df in inputs
    )
    return nearest_in_lists(vectors, probes, k)


def nearest_in_lists(
    vectors: DataFrame,
    probes: DataFrame,
    k: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors in the inverted lists it probes, ranked by ``cos``.

    Both inputs need a ``list_id`` and a valid ``embedding``. A small batch of probes is broadcast,
    so only the probed lists are read and no vectors are shuffled. A large one is split into tiles.
    """
    return topk_in_lists(vectors, probes, k, _exact_cosines, max_broadcast_bytes).drop(
        "list_id"
    )


def topk_in_lists(
    vectors: DataFrame,
    probes: DataFrame,
    k: int,
    score: Scorer,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Like :func:`nearest_in_lists`, but accept any ``cos`` estimator and keep ``list_id``."""
    probes, size_bytes = materialize_and_measure(probes)
    if size_bytes <= max_broadcast_bytes:
        probe_table = probes.toArrow()
        probes_bc = vectors.sparkSession.sparkContext.broadcast(probe_table)
        candidates = vectors.filter(
            col("list_id").isin(probe_table["list_id"].unique().to_pylist())
        )
        hits = candidates.mapInArrow(
            lambda blocks: _topk_in_blocks(blocks, probes_bc.value, k, score),
            _HITS_SCHEMA,
        )
    else:
        hits = _score_in_tiles(vectors, probes, k, score)
    return top_k(hits, "query_id", ranking_order("cos", "emb_id"), k)


def _exact_cosines(probes: pa.RecordBatch, members: pa.RecordBatch) -> np.ndarray:
    return cosine_similarity_matrix(
        to_matrix(probes["embedding"]), to_matrix(members["embedding"])
    )


def _score_in_tiles(
    vectors: DataFrame, probes: DataFrame, k: int, score: Scorer
) -> DataFrame:
    def count_splits(df: DataFrame, rows_per_split: int, alias: str) -> DataFrame:
        return df.groupBy("list_id").agg(ceil(count("*") / rows_per_split).alias(alias))

    grid = count_splits(vectors, _TILE_VECTORS, "shards").join(
        count_splits(probes, _TILE_QUERIES, "blocks"), "list_id"
    )
    grid = materialize(grid)
    vector_tiles = vectors.join(grid, "list_id").selectExpr(
        "*",
        "pmod(xxhash64(emb_id), shards) AS shard",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    probe_tiles = probes.join(grid, "list_id").selectExpr(
        "*",
        "pmod(xxhash64(query_id), blocks) AS block",
        "explode(sequence(0, shards - 1)) AS shard",
    )

    def score_tile(tile_vectors: pa.Table, tile_probes: pa.Table) -> pa.Table:
        blocks = tile_vectors.to_batches(10_000)
        return pa.Table.from_batches(_topk_in_blocks(blocks, tile_probes, k, score))

    vector_groups, probe_groups = (
        df.drop("shards", "blocks").groupBy("list_id", "shard", "block")
        for df in (vector_tiles, probe_tiles)
    )
    return vector_groups.cogroup(probe_groups).applyInArrow(score_tile, _HITS_SCHEMA)


def _topk_in_blocks(
    blocks: Iterable[pa.RecordBatch], probes: pa.Table, k: int, score: Scorer
) -> Iterator[pa.RecordBatch]:
    empty_hits = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int32)
    top_hits: dict[int, tuple[np.ndarray, ...]] = {}
    for block in blocks:
        for query_id, block_hits in _score_block(block, probes, score):
            ids, cos, list_ids = map(
                np.append, top_hits.get(query_id, empty_hits), block_hits
            )
            top_indices = _topk_indices(ids, cos, k)
            top_hits[query_id] = (
                ids[top_indices],
                cos[top_indices],
                list_ids[top_indices],
            )
    query_ids = np.repeat(
        np.array([0, *top_hits], np.int64), [0, *(len(h[0]) for h in top_hits.values())]
    )
    columns = map(np.concatenate, zip(empty_hits, *top_hits.values()))
    yield pa.record_batch(
        [query_ids, *columns], ["query_id", "emb_id", "cos", "list_id"]
    )


def _score_block(
    block: pa.RecordBatch, probes: pa.Table, score: Scorer
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Yield each probe's query id with the ids, cosines and list ids of rows passing its filters."""
    block_list_ids = block["list_id"].to_numpy()
    probe_list_ids = probes["list_id"].to_numpy()
    for list_id in np.unique(block_list_ids):
        members = block.filter(block_list_ids == list_id)
        ids = members["emb_id"].to_numpy()
        list_ids = members["list_id"].to_numpy()
        for probe_batch in probes.filter(probe_list_ids == list_id).to_batches(
            _QUERIES_PER_PRODUCT
        ):
            if not len(probe_batch):
                continue
            queries = probe_batch.drop_columns("embedding").to_pylist()
            for query, cos in zip(queries, score(probe_batch, members)):
                mask = slice(None)
                if "filters" in query:
                    mask = compute_filter_mask(members["facets"], query["filters"])
                yield query["query_id"], (ids[mask], cos[mask], list_ids[mask])


def _topk_indices(ids: np.ndarray, cos: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` hits, selected consistently with ``ranking_order``."""
    if len(ids) <= k:
        return np.arange(len(ids))
    sort_key = -np.floor(cos * 1e9 + 0.5)
    candidates = np.flatnonzero(sort_key <= np.partition(sort_key, k - 1)[k - 1])
    return candidates[np.lexsort((ids[candidates], sort_key[candidates]))[:k]]
