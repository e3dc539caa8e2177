"""KD-tree for maximum inner product search over one shard of integer vectors."""

import heapq
import io
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class KdTree:
    """Array-backed complete binary tree in which node i splits its points evenly between nodes 2i + 1 and 2i + 2.

    `lows` and `highs` are the corners of each node's minimum bounding box, and `least_ids` is its minimum point id.
    """

    ids: np.ndarray
    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Split nodes at the median of their widest dimension until leaves fit `leaf_size`, which must be at least 2."""
        n_internal = (1 << ((len(ids) - 1) // leaf_size).bit_length()) - 1
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        boxes = []
        for node in range(2 * n_internal + 1):
            start, stop = spans[node]
            indices = order[start:stop]
            low = points[indices].min(axis=0)
            high = points[indices].max(axis=0)
            boxes.append((low, high, ids[indices].min()))
            if node < n_internal:
                middle = (start + stop) // 2
                order[start:stop] = indices[
                    np.argpartition(
                        points[indices, np.argmax(high - low)], middle - start
                    )
                ]
                spans += [(start, middle), (middle, stop)]
        return cls(ids[order], points[order], *map(np.array, zip(*boxes)))

    @classmethod
    def from_bytes(cls, data: bytes) -> "KdTree":
        """Deserialize a tree written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def improve(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Update each query's sorted top-k `scores` and `ids` in place with this tree's points. Lower ids win ties.

        Runs a batched best-first search, always expanding the node with the highest upper bound. A node is pruned
        for a query when its bounding box cannot beat that query's current k-th best result.
        """
        n_dims = min(queries.shape[1], self.points.shape[1])
        dtype = _fastest_exact_dtype(queries[:, :n_dims], self.points[:, :n_dims])
        matrices = queries, self.points, self.lows, self.highs
        queries, points, lows, highs = (
            matrix[:, :n_dims].astype(dtype) for matrix in matrices
        )
        positive_part = np.maximum(queries, 0)
        negative_part = np.minimum(queries, 0)
        heap = []

        def push_node(node: int, start: int, stop: int, active: np.ndarray) -> None:
            bounds = (
                positive_part[active] @ highs[node] + negative_part[active] @ lows[node]
            ).astype(np.int64)
            heapq.heappush(
                heap, (-int(bounds.max()), node, start, stop, active, bounds)
            )

        push_node(0, 0, len(points), np.arange(len(queries)))
        while heap:
            _, node, start, stop, active, bounds = heapq.heappop(heap)
            active = active[
                _ranks_higher(
                    bounds, self.least_ids[node], scores[active, -1], ids[active, -1]
                )
            ]
            if len(active) and 2 * node + 1 < len(lows):
                push_node(2 * node + 1, start, (start + stop) // 2, active)
                push_node(2 * node + 2, (start + stop) // 2, stop, active)
            elif len(active):
                leaf_scores = (queries[active] @ points[start:stop].T).astype(np.int64)
                leaf_ids = self.ids[start:stop]
                leaf_scores[query_ids[active, None] == leaf_ids] = NO_SCORE
                _merge(scores, ids, active, leaf_scores, leaf_ids)


def search(
    trees: Iterable[KdTree],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    cutoff_scores: np.ndarray,
    cutoff_ids: np.ndarray,
    block_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to `k` top points per query, across all trees, that outrank the query's (score, id) cutoff.

    Returns parallel arrays of query ids, point ids and scores. Queries traverse each tree in blocks of `block_size`,
    and their k-th best score carries over to prune the next tree.
    """
    scores = np.repeat(cutoff_scores[:, None], k, axis=1)
    ids = np.repeat(cutoff_ids[:, None], k, axis=1)
    blocks = [
        slice(start, start + block_size) for start in range(0, len(queries), block_size)
    ]
    for tree in trees:
        for block in blocks:
            tree.improve(query_ids[block], queries[block], scores[block], ids[block])
    above_cutoff = (scores > NO_SCORE) & _ranks_higher(
        scores, ids, cutoff_scores[:, None], cutoff_ids[:, None]
    )
    return (
        query_ids[np.nonzero(above_cutoff)[0]],
        ids[above_cutoff],
        scores[above_cutoff],
    )


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def _merge(
    scores: np.ndarray,
    ids: np.ndarray,
    active: np.ndarray,
    found: np.ndarray,
    found_ids: np.ndarray,
) -> None:
    """Merge a leaf's scores into the sorted top-k results of the active queries, in place."""
    can_improve = (found >= scores[active, -1:]).any(axis=1)
    active = active[can_improve]
    found = found[can_improve]
    all_scores = np.hstack((scores[active], found))
    all_ids = np.hstack((ids[active], np.broadcast_to(found_ids, found.shape)))
    top_k = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
    scores[active], ids[active] = np.take_along_axis(
        all_scores, top_k, 1
    ), np.take_along_axis(all_ids, top_k, 1)


def _fastest_exact_dtype(queries: np.ndarray, points: np.ndarray) -> type:
    """Return the fastest dtype that represents all query-point inner products exactly."""
    upper_bound = (
        np.abs(queries, dtype=float) @ np.abs(points, dtype=float).max(axis=0)
    ).max()
    if upper_bound >= 2.0**63:
        raise OverflowError(
            "the vectors are so large that their inner products may not fit into 64 bits"
        )
    return np.float64 if upper_bound < 2.0**53 else np.int64
