"""Ball tree for maximum inner product search within one shard (Ram and Gray, KDD 2012)."""

import heapq
import io
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max

# Radius padding, relative to radius + centre norm. Far exceeds floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


class BallTree(NamedTuple):
    """Node i holds the vectors from spans[i, 0] to spans[i, 1]. Its children are 2i+1 and 2i+2."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


class Matches(NamedTuple):
    """Top-k ids and scores per query, by descending score. `NO_SCORE` marks an empty slot."""

    ids: np.ndarray
    scores: np.ndarray
    n_scored: int


def to_bytes(*arrays: np.ndarray) -> bytes:
    np.savez(buffer := io.BytesIO(), *arrays)
    return buffer.getvalue()


def from_bytes(data: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(data)).values())


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> BallTree:
    """Build a tree by median splits between two distant pivots, even if all vectors are equal."""
    depth = max(len(ids) // leaf_size, 1).bit_length() - 1
    order = np.arange(len(ids))
    spans = [(0, len(ids))]
    centres = []
    radii = []
    for node in range(2 ** (depth + 1) - 1):
        start, end = spans[node]
        points = vectors[order[start:end]].astype(float)
        centres.append(points.mean(axis=0))
        distances = np.linalg.norm(points - centres[-1], axis=1)
        radii.append(
            distances.max() * (1 + _BOUND_TOLERANCE)
            + np.linalg.norm(centres[-1]) * _BOUND_TOLERANCE
        )
        if node < 2**depth - 1:
            pivot = points[distances.argmax()]
            axis = points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot
            order[start:end] = order[start:end][np.argsort(points @ axis)]
            spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
    return BallTree(ids[order], vectors[order], *map(np.array, (spans, centres, radii)))


def search_tree(
    tree: BallTree,
    queries: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    skip_ids: np.ndarray | None,
) -> Matches:
    """Find each query's top `k` vectors at or above its threshold, breaking ties by smaller id.

    Uses best-first branch and bound over all queries at once. Scores in a ball are bounded by
    query * centre + |query| * radius. A branch is pruned for a query when this bound is below the
    query's threshold, which is raised to its k-th best score so far.
    """
    n_dims = min(queries.shape[1], tree.vectors.shape[1])
    queries, vectors, centres = (
        a[:, :n_dims] for a in (queries, tree.vectors, tree.centres)
    )
    points = queries.astype(float)
    thresholds = thresholds.copy()
    norms = np.linalg.norm(points, axis=1)
    best_ids, best_scores = np.full((2, len(queries), k), NO_SCORE)

    n_scored = 0
    frontier = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
    while frontier:
        _, node, active, bounds = heapq.heappop(frontier)
        active = active[np.maximum(bounds, -_MAX_SCORE) >= thresholds[active]]
        if not len(active):
            continue
        if 2 * node + 1 < len(tree.spans):
            for child in (2 * node + 1, 2 * node + 2):
                bounds = (
                    points[active] @ centres[child] + norms[active] * tree.radii[child]
                )
                heapq.heappush(frontier, (-bounds.max(), child, active, bounds))
            continue

        leaf = slice(*tree.spans[node])
        scores = _exact_products(queries[active], vectors[leaf])
        n_scored += scores.size
        scores[scores < thresholds[active, None]] = NO_SCORE
        if skip_ids is not None:
            scores[skip_ids[active, None] == tree.ids[leaf]] = NO_SCORE
        has_candidates = (scores != NO_SCORE).any(axis=1)
        active = active[has_candidates]
        scores = scores[has_candidates]
        ids = np.hstack(
            [best_ids[active], np.broadcast_to(tree.ids[leaf], scores.shape)]
        )
        scores = np.hstack([best_scores[active], scores])
        top_indices = np.lexsort((ids, ~scores))[:, :k]
        best_ids[active] = np.take_along_axis(ids, top_indices, axis=1)
        best_scores[active] = np.take_along_axis(scores, top_indices, axis=1)
        thresholds[active] = np.maximum(thresholds[active], best_scores[active, -1])
    return Matches(best_ids, best_scores, n_scored)


def _exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products: doubles below 2**53, otherwise Python ints clipped to int64."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    return np.clip(products, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)
