"""Cover trees over a block of vectors, and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

import io
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tripmill.llm.arrays import expand_counts, sizes_to_offsets, slice_by_size

# Ratio of a node's radius to the covering radius of its children.
_SCALE_BASE = 1.3

# Relative tolerance added to bounds so that floating-point error never prunes a true result.
_BOUND_TOLERANCE = 1e-9

# Approximate number of points scored between updates of the kth-best scores.
_POINTS_PER_STEP = 2048

# Parallel arrays of query positions in the query tree, data IDs and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def farthest_first_traversal(
    points: np.ndarray, radius: float, max_centers: int
) -> tuple[list[int], np.ndarray]:
    """Greedily select centers more than ``radius`` apart, starting at the first point, until every point is within
    ``radius`` of one or ``max_centers`` is reached. Return the centers and each point's nearest center.
    """
    sq_norms = np.einsum("ij,ij->i", points, points)
    centers = []
    nearest = np.zeros(len(points), np.int64)
    min_sq_dists = np.full(len(points), np.inf)
    while len(centers) < max_centers and min_sq_dists.max() > radius**2:
        center = int(min_sq_dists.argmax())
        sq_dists = sq_norms - 2 * (points @ points[center]) + sq_norms[center]
        sq_dists[center] = -np.inf
        nearest[sq_dists < min_sq_dists] = len(centers)
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
        centers.append(center)
    return centers, nearest


class CoverTree(NamedTuple):
    """A cover tree stored as flat arrays, with node 0 as the root.

    Node ``n`` holds ``size[n]`` points starting at index ``first[n]``. The first point is its center, and all of them
    lie within ``radius[n]`` of it. Its children are the nodes in ``range(children[n], children[n + 1])``.
    """

    ids: np.ndarray
    points: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "CoverTree":
        """Build the tree top-down. The first child shares its parent's center; sibling centers are well separated."""
        order = np.arange(len(ids))
        nodes = [(0, len(ids))]
        radii = []
        fanouts = []
        for start, size in nodes:
            members = order[start : start + size]
            centered = points[members].astype(float) - points[members[0]]
            radii.append(np.sqrt(np.einsum("ij,ij->i", centered, centered).max()))
            child_sizes = []
            if size > leaf_size and 0 < radii[-1] < np.inf:
                centers, nearest = farthest_first_traversal(
                    centered / radii[-1], 1 / _SCALE_BASE, size
                )
                order[start : start + size] = members[
                    np.argsort(2 * nearest - np.isin(np.arange(size), centers))
                ]
                child_sizes = np.bincount(nearest)
                nodes.extend(zip(start + sizes_to_offsets(child_sizes), child_sizes))
            fanouts.append(len(child_sizes))
        return cls(
            ids[order],
            points[order],
            *np.array(nodes).T,
            np.array(radii),
            sizes_to_offsets(fanouts) + 1,
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CoverTree":
        return cls(**np.load(io.BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def centres(self, nodes: np.ndarray | int) -> np.ndarray:
        return self.points[self.first[nodes]].astype(float)

    def is_leaf(self, nodes: np.ndarray | int) -> np.ndarray:
        return self.children[nodes] == self.children[nodes + 1]

    def below(self, nodes: np.ndarray) -> np.ndarray:
        parent_idx, child_offset = expand_counts(
            self.children[nodes + 1] - self.children[nodes]
        )
        return self.children[nodes][parent_idx] + child_offset

    def members(self, nodes: np.ndarray) -> np.ndarray:
        node_idx, point_offset = expand_counts(self.size[nodes])
        return self.first[nodes][node_idx] + point_offset


class DualTreeSearch:
    """Finds the top ``k`` data points for each query, excluding those with the query's ID. Ties go to the smaller ID.

    ``min_scores`` are known lower bounds on each query's kth-best score; hits below them are not reported.
    ``scored`` counts the inner products that were computed rather than pruned.
    """

    def __init__(
        self,
        query_tree: CoverTree,
        data_tree: CoverTree,
        k: int,
        min_scores: np.ndarray,
    ):
        self.queries = query_tree
        self.data = data_tree
        self.k = k
        self.scored = 0
        self._largest = np.prod(
            [
                np.linalg.norm(tree.centres(0)) + tree.radius[0]
                for tree in (query_tree, data_tree)
            ]
        )
        self._kth = min_scores - _BOUND_TOLERANCE * self._largest

    def results(self) -> Iterator[Hits]:
        """Yield the hits for each leaf of the query tree, in descending score order within each query."""
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            query_node, nodes = stack.pop()
            nodes = self._promising(query_node, nodes)
            if not len(nodes):
                continue
            should_expand = ~self.data.is_leaf(nodes) & (
                self.data.radius[nodes] > self.queries.radius[query_node]
            )
            if self.queries.is_leaf(query_node):
                yield self._search_leaf(query_node, nodes)
            elif should_expand.any():
                stack.append(
                    (
                        query_node,
                        np.concatenate(
                            [
                                nodes[~should_expand],
                                self.data.below(nodes[should_expand]),
                            ]
                        ),
                    )
                )
            else:
                stack.extend(
                    (child, nodes)
                    for child in self.queries.below(np.array([query_node]))
                )

    def _promising(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Prune data nodes whose upper bound is below the lowest kth-best score in ``query_node``.

        The remaining nodes are returned in descending order of bound. For points within radii a and b of centers p and
        q, the inner product is at most p.q + a|q| + b|p| + ab.
        """
        center = self.queries.centres(query_node)
        radius = self.queries.radius[query_node]
        centers = self.data.centres(nodes)
        radii = self.data.radius[nodes]
        norm = np.linalg.norm(center)
        norms = np.linalg.norm(centers, axis=1)
        bounds = (
            centers @ center
            + (1 + _BOUND_TOLERANCE) * (norm + radius) * (norms + radii)
            - norm * norms
        )
        threshold = self._kth[self.queries.first[query_node] :][
            : self.queries.size[query_node]
        ].min()
        candidates = np.flatnonzero(~(bounds < threshold))
        return nodes[candidates[np.argsort(-bounds[candidates])]]

    def _search_leaf(self, query_node: int, nodes: np.ndarray) -> Hits:
        query_idx = self.queries.members(np.array([query_node]))
        top_hits = _empty_hits(self.queries)
        while len(nodes):
            chunk = next(slice_by_size(self.data.size[nodes], _POINTS_PER_STEP))
            batch = nodes[chunk]
            is_leaf = self.data.is_leaf(nodes[chunk])
            if is_leaf.any():
                new_hits = self._score(query_idx, self.data.members(batch[is_leaf]))
                top_hits = _keep_top_k([top_hits, new_hits], self.k, self._kth)
            nodes = self._promising(
                query_node,
                np.concatenate([self.data.below(batch[~is_leaf]), nodes[chunk.stop :]]),
            )
        return top_hits

    def _score(self, query_idx: np.ndarray, data_idx: np.ndarray) -> Hits:
        scores = self._products(
            self.queries.points[query_idx], self.data.points[data_idx]
        )
        self.scored += scores.size
        not_self = self.queries.ids[query_idx, None] != self.data.ids[data_idx]
        thresholds = self._kth[query_idx]
        if len(data_idx) > self.k and np.isinf(thresholds).any():
            thresholds = np.maximum(
                thresholds,
                np.partition(np.where(not_self, scores, -np.inf), -self.k)[:, -self.k],
            )
        row, column = np.nonzero(not_self & (scores >= thresholds[:, None]))
        return (
            query_idx[row],
            self.data.ids[data_idx[column]],
            scores[row, column].astype(self.data.points.dtype),
        )

    def _products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise inner products. Large integers use Python ints, as float64 is only exact up to 2 ** 53."""
        if left.dtype.kind == "f" or self._largest < 2**52:
            return left.astype(float) @ right.astype(float).T
        limits = np.iinfo(np.int64)
        return np.clip(
            left.astype(object) @ right.astype(object).T, limits.min, limits.max
        ).astype(np.int64)


def search_forest(
    query_tree: CoverTree, forest: Iterable[CoverTree], k: int, min_scores: np.ndarray
) -> Hits:
    """Run ``DualTreeSearch`` on each tree, most promising first, using earlier hits to tighten the pruning bounds."""
    top_hits = _empty_hits(query_tree)
    min_scores = min_scores.copy()
    for data_tree in sorted(
        forest, key=lambda tree: -tree.centres(0) @ query_tree.centres(0)
    ):
        top_hits = _keep_top_k(
            [top_hits, *DualTreeSearch(query_tree, data_tree, k, min_scores).results()],
            k,
            min_scores,
        )
    return top_hits


def _empty_hits(query_tree: CoverTree) -> Hits:
    return (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, query_tree.points.dtype),
    )


def _keep_top_k(hit_batches: list[Hits], k: int, kth_scores: np.ndarray) -> Hits:
    """Return the top ``k`` hits per query, updating ``kth_scores`` in place for queries with at least ``k`` hits."""
    query_idx, ids, scores = map(np.concatenate, zip(*hit_batches))
    order = np.lexsort((~ids, scores, -query_idx))[::-1]
    query_idx = query_idx[order]
    ids = ids[order]
    scores = scores[order]
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    np.maximum.at(kth_scores, query_idx[rank == k - 1], scores[rank == k - 1])
    return query_idx[rank < k], ids[rank < k], scores[rank < k]
