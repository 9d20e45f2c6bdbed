"""An in-memory R-tree for top-k inner product search over labelled integer vectors in one task.

The tree is bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997). Each
dimension of a node's bounding box contributes an interval to the inner product with a query, and
the sum of these intervals bounds the score of every vector in the node's subtree.
"""

from __future__ import annotations

import heapq
import io
import math
from typing import NamedTuple

import numpy as np

from recordflow.execution import register_pickle_by_value

register_pickle_by_value(__name__)

LOWEST, HIGHEST = -(2**63), 2**63 - 1


class RangeQueries(NamedTuple):
    """A batch of queries for scores in ``[low, high]``, each excluding vectors with its own id.

    Consecutive queries with the same id are score ranges for one anchor, and share its label and
    point.
    """

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray


class TopKResults:
    """The top ``k`` ``scores`` and ``ids`` per query. ``scored`` counts the scores computed."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), LOWEST)
        self.ids = np.full((queries, k), HIGHEST)
        self.scored = 0

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the top ``k``, ranked by descending score, then ascending id."""
        kth_score = self.scores[query_idx, -1]
        kth_id = self.ids[query_idx, -1]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        updated = np.unique(query_idx[is_better])
        k = self.scores.shape[1]
        query_idx = np.append(query_idx[is_better], np.repeat(updated, k))
        scores = np.append(scores[is_better], self.scores[updated])
        ids = np.append(ids[is_better], self.ids[updated])
        order = np.lexsort((ids, ~scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_k_idx], ids[top_k_idx]


class RTree(NamedTuple):
    """An array-backed R-tree: vectors in leaf order, and nodes stored bottom-up with the root last.

    The first ``leaves`` nodes are leaf nodes. The range ``[first, stop)`` indexes a leaf's vectors
    or an internal node's children. ``low`` and ``high`` are the corners of each bounding box, with
    the label prepended as an extra dimension.
    """

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    leaves: int
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    stop: np.ndarray

    @classmethod
    def pack(
        cls,
        ids: np.ndarray,
        labels: np.ndarray,
        points: np.ndarray,
        leaf_size: int,
        fanout: int,
    ) -> RTree:
        """Bulk-load a tree. Requires at least one vector."""
        coords = np.column_stack([labels, points])
        order = _sort_tile_recursive(coords, leaf_size)
        levels = [_build_parent_nodes(coords[order], coords[order], leaf_size, 0)]
        offset = 0
        while len(levels[-1][0]) > 1:
            node_order = _sort_tile_recursive(
                levels[-1][0] / 2 + levels[-1][1] / 2, fanout
            )
            low, high, *_ = levels[-1] = [column[node_order] for column in levels[-1]]
            levels.append(_build_parent_nodes(low, high, fanout, offset))
            offset += len(low)
        downcast_points = points[order].astype(
            np.min_scalar_type(-np.abs(points).max() - 1)
        )
        nodes = map(np.concatenate, zip(*levels))
        return cls(
            ids[order], labels[order], downcast_points, len(levels[0][0]), *nodes
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> RTree:
        """Deserialize a tree produced by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree in ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    def search(self, queries: RangeQueries, k: int, same_label: bool) -> TopKResults:
        """Return each query's exact top ``k`` among vectors with the same or a different label.

        All queries share one best-first traversal. A node is pruned for a query if its score bounds
        are outside the query's range or strictly below its ``k``-th score. Ties are not pruned,
        because a tied vector may have a smaller id.
        """
        top_k = TopKResults(len(queries.ids), k)
        points = self._exactly(queries.points)
        all_queries = np.arange(len(points))
        queue = [(0, len(self.low) - 1, all_queries, queries.high)]
        while queue:
            _, node, active, upper_bound = heapq.heappop(queue)
            active = active[upper_bound >= top_k.scores[active, -1]]
            if not len(active):
                continue
            children = slice(self.first[node], self.stop[node])
            if node < self.leaves:
                self._score_leaf(
                    children, queries._replace(points=points), active, same_label, top_k
                )
                continue
            threshold = np.maximum(queries.low[active], top_k.scores[active, -1])[
                :, None
            ]
            high = queries.high[active, None]
            label = queries.labels[active, None]
            min_scores, max_scores = _compute_score_bounds(
                points[active], self.low[children], self.high[children]
            )
            upper_bounds = np.minimum(max_scores, high)
            visit = (upper_bounds >= threshold) & (min_scores <= high)
            visit &= _may_match_label(
                label, self.low[children, 0], self.high[children, 0], same_label
            )
            for child in np.flatnonzero(visit.any(axis=0)):
                upper_bound = upper_bounds[visit[:, child], child]
                entry = (
                    -int(upper_bound.max()),
                    children.start + child,
                    active[visit[:, child]],
                    upper_bound,
                )
                heapq.heappush(queue, entry)
        return top_k

    def _score_leaf(
        self,
        leaf: slice,
        queries: RangeQueries,
        active: np.ndarray,
        same_label: bool,
        top_k: TopKResults,
    ) -> None:
        """Score the leaf once per anchor and merge the candidates into its queries' top ``k``."""
        query_ids = queries.ids[active]
        high = queries.high[active]
        threshold = np.maximum(queries.low[active], top_k.scores[active, -1])
        anchor_starts = np.flatnonzero(np.append(True, query_ids[1:] != query_ids[:-1]))
        scores = _inner_products(
            queries.points[active[anchor_starts]], self.points[leaf]
        )
        top_k.scored += scores.size
        is_candidate = (
            self.labels[leaf] == queries.labels[active[anchor_starts], None]
        ) == same_label
        is_candidate &= scores >= np.minimum.reduceat(threshold, anchor_starts)[:, None]
        is_candidate &= scores <= np.maximum.reduceat(high, anchor_starts)[:, None]
        anchor, column = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])

        num_ranges = np.diff(anchor_starts, append=len(active))[anchor]
        idx = np.repeat(
            anchor_starts[anchor] + num_ranges - num_ranges.cumsum(), num_ranges
        )
        idx += np.arange(len(idx))
        candidate_scores = scores[anchor, column].repeat(num_ranges)
        ids = self.ids[leaf][column].repeat(num_ranges)
        is_match = (
            (candidate_scores >= threshold[idx])
            & (candidate_scores <= high[idx])
            & (ids != query_ids[idx])
        )
        if is_match.any():
            top_k.offer(
                active[idx[is_match]], candidate_scores[is_match], ids[is_match]
            )

    def _exactly(self, points: np.ndarray) -> np.ndarray:
        """Cast points to float64 if all inner products stay exact, otherwise to Python integers."""
        max_abs_coord = max(-int(self.low[-1, 1:].min()), int(self.high[-1, 1:].max()))
        bound = max_abs_coord * int(np.abs(points).sum(axis=1).max(initial=0))
        return points.astype(np.float64 if bound < 2**53 else object)


def _inner_products(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    products = points @ others.astype(points.dtype).T
    return (
        products.clip(LOWEST, HIGHEST) if points.dtype == object else products
    ).astype(np.int64)


def _compute_score_bounds(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum possible inner product for each point and bounding box."""
    signed = np.hstack([np.maximum(points, 0), np.minimum(points, 0)])
    low, high = low[:, 1:], high[:, 1:]
    return _inner_products(signed, np.hstack([low, high])), _inner_products(
        signed, np.hstack([high, low])
    )


def _may_match_label(
    label: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool
) -> np.ndarray:
    return (
        (low <= label) & (label <= high)
        if same_label
        else (low != label) | (high != label)
    )


def _sort_tile_recursive(centres: np.ndarray, capacity: int) -> np.ndarray:
    """Return the row indices in Sort-Tile-Recursive order.

    Sorts by one axis, splits into slabs of whole nodes, and recurses on the remaining axes. The
    label axis comes first, with one slab per label, followed by the others in descending order of
    standard deviation.
    """
    axes = [0, *(1 + np.argsort(-centres[:, 1:].std(axis=0), kind="stable"))]

    def tile(rows: np.ndarray, depth: int) -> np.ndarray:
        num_nodes = math.ceil(len(rows) / capacity)
        if num_nodes == 1 or depth == len(axes):
            return rows
        values = centres[rows, axes[depth]]
        rows = rows[np.argsort(values, kind="stable")]
        num_slabs = (
            math.ceil(num_nodes ** (1 / (len(axes) - depth)))
            if depth
            else len(np.unique(values))
        )
        slab_size = capacity * math.ceil(num_nodes / num_slabs)
        starts = range(0, len(rows), slab_size)
        return np.concatenate(
            [tile(rows[start : start + slab_size], depth + 1) for start in starts]
        )

    return tile(np.arange(len(centres)), 0)


def _build_parent_nodes(
    low: np.ndarray, high: np.ndarray, capacity: int, offset: int
) -> list[np.ndarray]:
    """Return ``low``, ``high``, ``first`` and ``stop`` for one parent per ``capacity`` boxes."""
    first = np.arange(0, len(low), capacity)
    stop = np.minimum(first + capacity, len(low))
    box = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
    return [*box, first + offset, stop + offset]
