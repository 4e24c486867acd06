"""Nearest-neighbour search within a block of vectors, using a kd-tree over random projections."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.kernels.arrays import from_list_array

_LEAF_SIZE = 64
_QUERY_BATCH_SIZE = 1024
_MAX_PENDING_PAIRS = 1 << 18
# Floating-point tolerance for squared distances between unit vectors.
_EPSILON = 1e-9


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection on a series expansion of the CDF."""

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            exp(shape * log(value / 2) - value / 2 - lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree with per-node bounding boxes, split at the median of the widest dimension."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        node_points = points[rows]
        self.rows = rows
        self.low = node_points.min(axis=0)
        self.high = node_points.max(axis=0)
        self.halves = []
        if len(rows) > _LEAF_SIZE:
            sorted_rows = rows[
                np.argsort(
                    node_points[:, np.argmax(self.high - self.low)], kind="stable"
                )
            ]
            self.halves = [
                KdTree(points, child_rows)
                for child_rows in np.array_split(sorted_rows, 2)
            ]

    def leaves_within(
        self, centres: np.ndarray, sq_radii: np.ndarray, active_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's rows with the indices of the active centres whose radius reaches it."""
        deltas = centres[active_idx] - np.clip(centres[active_idx], self.low, self.high)
        active_idx = active_idx[
            _row_dot_products(deltas, deltas) <= sq_radii[active_idx] + _EPSILON
        ]
        if len(active_idx) and not self.halves:
            yield self.rows, active_idx
        for child in self.halves if len(active_idx) else ():
            yield from child.leaves_within(centres, sq_radii, active_idx)


class _Vectors:
    def __init__(self, rows: pa.Table, dimensions: int, seed: int):
        self.ids = rows["vec_id"].to_numpy()
        values = (
            from_list_array(rows["embedding"])[0].astype(float).reshape(len(rows), -1)
        )
        # Scale by a power of two to prevent overflow without changing cosine similarities.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(_row_dot_products(self.values, self.values))
        projection_matrix = np.random.default_rng(seed).standard_normal(
            (values.shape[1], dimensions)
        )
        self.projected = self.values / self.norms[:, None] @ projection_matrix
        self.squares = _row_dot_products(self.projected, self.projected)


class _TopK:
    """The running top `count` scores for each query, with ties broken by lower row index."""

    def __init__(self, queries: int, count: int):
        self.scores = np.full((queries, count), -np.inf)
        self.rows = np.zeros((queries, count), np.int64)
        self.pending, self.waiting = [], 0

    def offer(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        is_candidate = scores >= self.scores[query_idx, -1]
        self.pending.append(
            (query_idx[is_candidate], row_idx[is_candidate], scores[is_candidate])
        )
        self.waiting += is_candidate.sum()
        if self.waiting > _MAX_PENDING_PAIRS:
            self.settle()

    def settle(self) -> None:
        num_queries, k = self.scores.shape
        current = (
            np.repeat(np.arange(num_queries), k),
            self.rows.ravel(),
            self.scores.ravel(),
        )
        query_idx, row_idx, scores = map(
            np.concatenate, zip(current, *self.pending, strict=True)
        )
        order = np.lexsort((row_idx, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], np.arange(num_queries))[:, None]
            + np.arange(k)
        ]
        self.rows, self.scores, self.pending, self.waiting = (
            row_idx[top_idx],
            scores[top_idx],
            [],
            0,
        )


@dataclass(frozen=True)
class BlockSearch:
    """Nearest-neighbour search of a query block against a vector block of the same dimension."""

    count: int
    dimensions: int
    quantile: float
    seed: int

    def search(self, block: pa.Table) -> pa.Table:
        """Return `query_id`, `vec_id` and `score` for each `is_query` row's nearest neighbours."""
        queries = _deduplicate_by_id(block.filter(block["is_query"]))
        indexed = _deduplicate_by_id(block.filter(pc.invert(block["is_query"])))
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(indexed):
            points = _Vectors(indexed, self.dimensions, self.seed)
            tree = KdTree(points.projected, np.arange(len(indexed)))
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                query_batch = _Vectors(
                    queries.slice(start, _QUERY_BATCH_SIZE), self.dimensions, self.seed
                )
                top_k = self._nearest(query_batch, points, tree)
                query_idx, rank = np.nonzero(top_k.scores > -np.inf)
                rows = top_k.rows[query_idx, rank]
                scores = top_k.scores[query_idx, rank]
                results.append((query_batch.ids[query_idx], points.ids[rows], scores))
        columns = [np.concatenate(column) for column in zip(*results, strict=True)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _nearest(self, queries: _Vectors, points: _Vectors, tree: KdTree) -> _TopK:
        """Score candidates in expanding shells of projected distance, with early termination.

        A projected squared distance is the true one times a chi-square variable. Once the squared
        search radius exceeds `quantile` times the squared distance of the k-th best neighbour,
        any closer vector has been visited with the probability corresponding to that quantile.
        """
        top_k = _TopK(len(queries.ids), self.count)
        active_idx = np.arange(len(queries.ids))
        inner_sq = np.full(len(active_idx), -np.inf)
        outer_sq = np.full(len(active_idx), self.dimensions / 64)
        while len(active_idx):
            for rows, nearby_idx in tree.leaves_within(
                queries.projected, outer_sq, active_idx
            ):
                projected_dots = (
                    queries.projected[nearby_idx] @ points.projected[rows].T
                )
                sq_dists = (
                    queries.squares[nearby_idx, None]
                    + points.squares[rows]
                    - 2 * projected_dots
                )
                in_shell = (inner_sq[nearby_idx, None] < sq_dists) & (
                    sq_dists <= outer_sq[nearby_idx, None]
                )
                query_idx, row_idx = np.nonzero(
                    in_shell & (queries.ids[nearby_idx, None] != points.ids[rows])
                )
                query_idx = nearby_idx[query_idx]
                row_idx = rows[row_idx]
                dots = _row_dot_products(
                    queries.values[query_idx], points.values[row_idx]
                )
                top_k.offer(
                    query_idx,
                    row_idx,
                    dots / (queries.norms[query_idx] * points.norms[row_idx]),
                )
            top_k.settle()
            stop_sq_dist = self.quantile * (2 - 2 * top_k.scores[:, -1] + _EPSILON)
            max_sq_dist = (
                np.sqrt(queries.squares) + np.sqrt(points.squares.max())
            ) ** 2 + _EPSILON
            inner_sq = outer_sq
            outer_sq = np.minimum(2 * outer_sq, np.minimum(stop_sq_dist, max_sq_dist))
            active_idx = active_idx[outer_sq[active_idx] > inner_sq[active_idx]]
        return top_k


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    """Keep the first row for each `vec_id`, in ascending id order."""
    return rows.take(np.unique(rows["vec_id"].to_numpy(), return_index=True)[1])


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
