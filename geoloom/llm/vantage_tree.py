"""A vantage-point tree (Yianilos, 1993) for maximum inner product search (MIPS).

The inner product is not a metric, so MIPS is reduced to nearest-neighbour search: each vector gets
an extra coordinate that makes all norms equal, and queries are padded with 0. The nearest points
are then those with the largest inner product.
"""

from typing import NamedTuple

import numpy as np

from geoloom.llm.arrays import ranges

# Upper bounds on the rounding error of an inner product or distance between unit vectors.
_PRODUCT_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6
_VALUES_PER_STEP = 1 << 20


class SearchResult(NamedTuple):
    """Matching (query index, vector id) pairs, their scores, and the number of pairs compared."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    compared: int


class _Shell(NamedTuple):
    """Points between two radii of a vantage point. ``longest`` is their largest vector norm."""

    inner: float
    outer: float
    longest: float
    node: "_Fork | np.ndarray"


class _Fork(NamedTuple):
    vantage: np.ndarray
    near: _Shell
    far: _Shell


class VantageTree:
    """An index of finite, non-zero vectors of the same dimension, with unique ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self._ids = ids
        self._vectors = vectors
        self._leaf_size = max(1, leaf_size)
        points = vectors / np.abs(vectors).max()
        points /= np.linalg.norm(points, axis=1).max()
        extra_coordinate = np.sqrt(
            np.maximum(0, 1 - np.einsum("ij,ij->i", points, points))
        )
        self._points = np.column_stack([points, extra_coordinate])
        # Rounding error scales with magnitude. A shared tolerance would make all small vectors tie.
        self._slack = _PRODUCT_TOLERANCE * np.maximum(
            np.abs(points).sum(axis=1), np.finfo(float).tiny
        )
        self._lengths = np.hypot.reduce(np.abs(points), axis=1) + 2 * self._slack
        self._root = _Shell(
            0.0, 2.0, self._lengths.max(), self._build(np.arange(len(ids)))
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, pruning_factor: float
    ) -> SearchResult:
        """Find each query's top ``k`` vectors, excluding its own id and breaking ties by lower id.

        A shell is pruned if ``pruning_factor`` times its triangle-inequality lower bound exceeds
        the distance to the current k-th best match. Both distances are measured as if the shell's
        largest norm were 1, so a large vector elsewhere does not make pruning more aggressive.
        Queries traverse the tree as a batch, visiting the nearer child first.
        """
        points = queries / np.abs(queries).max(axis=1, keepdims=True)
        points = np.pad(
            points / np.linalg.norm(points, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        # Lower bounds on each query's current top-k inner products, with the smallest in column 0.
        top_k = np.full((len(queries), k), -np.inf)
        candidates, comparison_count = [], 0

        stack = [(self._root, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            (_, _, max_norm, node), active, min_distances = stack.pop()
            max_products = (
                1
                + _PRODUCT_TOLERANCE
                - np.maximum(0, min_distances - _DISTANCE_TOLERANCE) ** 2 / 2
            )
            should_visit = (
                max_norm - pruning_factor**2 * np.maximum(0, max_norm - max_products)
                >= top_k[active, 0]
            )
            active = active[should_visit]
            min_distances = min_distances[should_visit]
            if not len(active):
                continue
            if isinstance(node, _Fork):
                stack += _plan_shell_visits(
                    node,
                    active,
                    min_distances,
                    _products_to_distances(points[active] @ node.vantage),
                )
                continue
            products = points[active] @ self._points[node].T
            products[query_ids[active, None] == self._ids[node]] = -np.inf
            lower = products - self._slack[node]
            upper = products + self._slack[node]
            top_k[active] = np.partition(np.hstack([top_k[active], lower]), -k)[:, -k:]
            rows, columns = np.nonzero(upper > top_k[active, :1])
            candidates.append((active[rows], node[columns], upper[rows, columns]))
            comparison_count += products.size

        query_indices, vector_indices, upper = map(np.concatenate, zip(*candidates))
        is_candidate = upper > top_k[query_indices, 0]
        query_indices = query_indices[is_candidate]
        vector_indices = vector_indices[is_candidate]
        scores = _exact_inner_products(
            queries, query_indices, self._vectors, vector_indices
        )
        order = np.lexsort([self._ids[vector_indices], -scores, query_indices])
        counts = np.bincount(query_indices)
        order = order[ranges(np.zeros_like(counts), counts) < k]
        return SearchResult(
            query_indices[order],
            self._ids[vector_indices[order]],
            scores[order],
            comparison_count,
        )

    def _build(self, vector_indices: np.ndarray) -> _Fork | np.ndarray:
        if len(vector_indices) <= self._leaf_size:
            return vector_indices
        points = self._points[vector_indices]
        # A vantage point far from the centroid gives the widest spread of distances.
        vantage = points[np.argmin(points @ points.mean(axis=0))].copy()
        distances = _products_to_distances(points @ vantage)
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        shells = (
            _Shell(
                *distances[half[[0, -1]]],
                self._lengths[child_indices].max(),
                self._build(child_indices)
            )
            for half, child_indices in zip(
                halves, (vector_indices[half] for half in halves)
            )
        )
        return _Fork(vantage, *shells)


def _products_to_distances(products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * products))


def _plan_shell_visits(
    node: _Fork,
    query_indices: np.ndarray,
    min_distances: np.ndarray,
    distances: np.ndarray,
) -> list:
    """Return (shell, query indices, distance lower bounds) entries in reverse traversal order."""
    is_inside = distances <= (node.near.outer + node.far.inner) / 2
    push_order = (
        (node.near, ~is_inside),
        (node.far, slice(None)),
        (node.near, is_inside),
    )
    visits = []
    for shell, selector in push_order:
        lower_bounds = np.maximum(
            min_distances, np.maximum(shell.inner - distances, distances - shell.outer)
        )
        visits.append((shell, query_indices[selector], lower_bounds[selector]))
    return visits


def _exact_inner_products(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    vector_indices: np.ndarray,
) -> np.ndarray:
    """Compute inner products, summing left to right so that equal vectors always tie exactly."""
    scores = np.empty(len(query_indices))
    chunk_size = max(1, _VALUES_PER_STEP // queries.shape[1])
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_indices), chunk_size)
    ):
        scores[chunk] = np.cumsum(
            queries[query_indices[chunk]] * vectors[vector_indices[chunk]], axis=1
        )[:, -1]
    return scores
