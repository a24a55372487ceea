"""Maximum inner product search between two blocks of integer-valued vectors, using dual cover tree traversal.

The pruning bound is from Curtin and Ram, "Dual-tree fast exact max-kernel search".
"""

import numpy as np

_LEAF_SIZE = 256
_SCALE_STEP = 1.3
_POINT_BATCH_SIZE = 2048
_QUERY_BATCH_SIZE = 512
# A node may always have this many children, and more only if they average at least a quarter of the leaf size.
_FREE_CHILDREN = 32
# Relative tolerance added to the floating-point bounds so that rounding never prunes a valid result.
_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min

# Scores are clipped to [-SCORE_LIMIT, SCORE_LIMIT].
SCORE_LIMIT = 2**63 - 1


def inner_product_upper_bounds(
    points: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds on inner products between vectors within ``radius`` of each point and those in each ball."""
    point_norms = np.linalg.norm(points, axis=-1, keepdims=True)
    centre_norms = np.linalg.norm(centres, axis=1)
    bounds = (
        points @ centres.T
        + radius * centre_norms
        + radii * point_norms
        + radius * radii
    )
    return np.maximum(
        bounds + _TOLERANCE * (point_norms + radius) * (centre_norms + radii),
        -SCORE_LIMIT,
    )


class CoverTree:
    """A hierarchy of bounding balls centred on input points. Node 0 is the root.

    A node's children cover its points at the next smaller scale, their centres are separated by more than that
    scale, and the first child shares its parent's centre. Small nodes remain leaves, as do nodes that would
    split into many tiny children, as happens with uniformly distributed high-dimensional points: computing a
    bound for each child would cost more than the inner products it could prune.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int = _LEAF_SIZE):
        self.points = vectors.astype(np.float64)
        self.members = [np.arange(len(vectors))]
        self.children: list[np.ndarray] = []
        radii = []
        for members in self.members:
            distances = np.linalg.norm(
                self.points[members] - self.points[members[0]], axis=1
            )
            radii.append(distances.max())
            child_members = (
                self._cover(members, distances, leaf_size)
                if len(members) > leaf_size
                else []
            )
            self.children.append(np.arange(len(child_members)) + len(self.members))
            self.members.extend(child_members)
        self.radii = np.array(radii)
        self.centres = self.points[[members[0] for members in self.members]]
        self.sizes = np.array([len(members) for members in self.members])
        self.is_leaf = np.array([not len(children) for children in self.children])

    def open(self, nodes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return ``nodes`` with those selected by ``mask`` replaced by their children."""
        return np.concatenate(
            [nodes[~mask], *(self.children[node] for node in nodes[mask])]
        )

    def upper_centres(self, count: int) -> np.ndarray:
        """Return the centres of up to ``count`` nodes near the root by repeatedly expanding the largest ball."""
        nodes = np.zeros(1, np.int64)
        while (
            len(nodes) < count
            and (radii := np.where(self.is_leaf[nodes], 0, self.radii[nodes])).any()
        ):
            nodes = self.open(nodes, np.arange(len(nodes)) == radii.argmax())
        return self.centres[nodes[:count]]

    def _cover(
        self, members: np.ndarray, distances: np.ndarray, leaf_size: int
    ) -> list[np.ndarray]:
        """Return each child's members, centre first, or an empty list if there would be too many children.

        Centres are chosen by farthest-first traversal until all points are covered.
        """
        scale = distances.max() / _SCALE_STEP
        if not scale:
            return np.array_split(members, -(-len(members) // leaf_size))
        offsets = self.points[members] - self.points[members[0]]
        sq_dists = distances**2
        labels = np.zeros(len(members), np.int64)
        min_sq_dists = sq_dists.copy()
        num_centres = 1
        while min_sq_dists[farthest := min_sq_dists.argmax()] > scale**2:
            if num_centres >= max(_FREE_CHILDREN, 4 * len(members) // leaf_size):
                return []
            new_sq_dists = (
                sq_dists + sq_dists[farthest] - 2 * (offsets @ offsets[farthest])
            )
            labels[new_sq_dists < min_sq_dists] = num_centres
            np.minimum(min_sq_dists, new_sq_dists, out=min_sq_dists)
            num_centres += 1
        return np.split(
            members[np.lexsort((min_sq_dists, labels))],
            np.cumsum(np.bincount(labels))[:-1],
        )


class DualTreeSearch:
    """Find each query's top ``k`` points by inner product, excluding its own id. Ties go to the smaller id."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        leaf_size: int = _LEAF_SIZE,
    ):
        self._query_ids = query_ids
        self._ids = ids
        self._k = k
        self._queries = CoverTree(queries, leaf_size)
        self._data = CoverTree(vectors, leaf_size)
        self._exact = queries, vectors
        self._lengths = [
            np.linalg.norm(tree.points, axis=1).clip(min=1)
            for tree in (self._queries, self._data)
        ]
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._found = np.zeros((len(queries), k), np.int64)
        self.pairs_scored = 0
        self._traverse()

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all matches as arrays of query ids, point ids and scores."""
        rows, ranks = np.nonzero(self._scores != _NO_SCORE)
        return (
            self._query_ids[rows],
            self._found[rows, ranks],
            self._scores[rows, ranks],
        )

    def kth_scores(self) -> np.ndarray:
        """Return each query's k-th best score, or a sentinel below any score if it has fewer than k matches."""
        return self._scores[:, -1]

    def _traverse(self) -> None:
        """Traverse both trees, expanding the larger ball first. At a query leaf, visit data nodes best-first."""
        query_tree, data_tree = self._queries, self._data
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            query_node, nodes = stack.pop()
            nodes = self._promising(query_node, nodes)
            if not len(nodes):
                continue
            if query_tree.is_leaf[query_node]:
                visit_mask = np.cumsum(data_tree.sizes[nodes]) - data_tree.sizes[
                    nodes
                ] < min(_POINT_BATCH_SIZE, data_tree.sizes[0] / 8)
            else:
                visit_mask = data_tree.radii[nodes] > query_tree.radii[query_node]
            if (expand_mask := visit_mask & ~data_tree.is_leaf[nodes]).any():
                stack.append((query_node, data_tree.open(nodes, expand_mask)))
            elif query_tree.is_leaf[query_node]:
                self._score(
                    query_tree.members[query_node],
                    np.concatenate(
                        [data_tree.members[node] for node in nodes[visit_mask]]
                    ),
                )
                stack.append((query_node, nodes[~visit_mask]))
            else:
                stack += [(child, nodes) for child in query_tree.children[query_node]]

    def _promising(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Prune data nodes whose bound is below the query node's lowest k-th score, and return the rest best-first."""
        query_tree, data_tree = self._queries, self._data
        bounds = inner_product_upper_bounds(
            query_tree.centres[query_node],
            query_tree.radii[query_node],
            data_tree.centres[nodes],
            data_tree.radii[nodes],
        )
        order = np.argsort(-bounds)
        return nodes[
            order[
                bounds[order] >= self._scores[query_tree.members[query_node], -1].min()
            ]
        ]

    def _score(self, query_indices: np.ndarray, point_indices: np.ndarray) -> None:
        """Score a query leaf against the given points, in batches that fit in the CPU cache."""
        self.pairs_scored += len(query_indices) * len(point_indices)
        dtype = _exact_type(
            self._lengths[0][query_indices].max()
            * self._lengths[1][point_indices].max()
        )
        query_batches = [
            (rows, _as_type(self._exact[0][rows], dtype))
            for rows in _split_into_chunks(query_indices, _QUERY_BATCH_SIZE)
        ]
        for point_batch in _split_into_chunks(point_indices, _POINT_BATCH_SIZE):
            point_vectors = _as_type(self._exact[1][point_batch], dtype).T
            for rows, query_vectors in query_batches:
                scores = query_vectors @ point_vectors
                if dtype is object:
                    scores = scores.clip(-SCORE_LIMIT, SCORE_LIMIT)
                candidate_rows = np.flatnonzero(
                    scores.max(axis=1).astype(np.int64) >= self._scores[rows, -1]
                )
                if len(candidate_rows):
                    self._merge(
                        rows[candidate_rows],
                        self._ids[point_batch],
                        scores[candidate_rows],
                    )

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge the ``scores`` for the points in ``ids`` into the top-k results of the queries in ``rows``."""
        k, thresholds = self._k, self._scores[rows, -1]
        if (thresholds == _NO_SCORE).any():
            scores = scores.astype(np.int64)
            scores[self._query_ids[rows, None] == ids] = _NO_SCORE
            if len(ids) > k:
                thresholds = np.maximum(
                    thresholds, np.partition(scores, -k, axis=1)[:, -k]
                )
        # Casting a threshold to the score dtype cannot round it above a score that meets it.
        new_rows, new_points = np.divmod(
            np.flatnonzero(scores >= thresholds.astype(scores.dtype)[:, None]), len(ids)
        )
        new_scores = scores[new_rows, new_points].astype(np.int64)
        new_ids = ids[new_points]
        query_indices = rows[new_rows]
        outranks_kth = (new_scores > self._scores[query_indices, -1]) | (
            new_ids < self._found[query_indices, -1]
        )
        is_candidate = outranks_kth & (new_ids != self._query_ids[query_indices])
        merged_rows = np.concatenate(
            [np.repeat(np.arange(len(rows)), k), new_rows[is_candidate]]
        )
        merged_scores = np.concatenate(
            [self._scores[rows].ravel(), new_scores[is_candidate]]
        )
        merged_ids = np.concatenate([self._found[rows].ravel(), new_ids[is_candidate]])
        order = np.lexsort((merged_ids, ~merged_scores, merged_rows))
        top_k = order[
            np.searchsorted(merged_rows[order], np.arange(len(rows)))[:, None]
            + np.arange(k)
        ]
        self._scores[rows], self._found[rows] = merged_scores[top_k], merged_ids[top_k]


def _split_into_chunks(indices: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return np.array_split(indices, -(-len(indices) // chunk_size))


def _exact_type(max_sum: float) -> type:
    """Return the fastest dtype that represents all integers up to ``max_sum`` exactly, falling back to Python ints."""
    return (
        np.float32 if max_sum < 2.0**23 else np.float64 if max_sum < 2.0**52 else object
    )


def _as_type(vectors: np.ndarray, dtype: type) -> np.ndarray:
    return (
        np.frompyfunc(int, 1, 1)(vectors) if dtype is object else vectors.astype(dtype)
    )
