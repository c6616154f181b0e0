"""A vantage-point tree for maximum inner product search within one shard (after Yianilos, 1993).

The inner product is not a metric, so the tree partitions unit vectors, whose distances obey the triangle inequality.
This bounds the cosine similarity between a query and the rows of a subtree, and scaling by the row norms bounds the
inner product. A vector with a large norm therefore loosens the bounds only for the subtrees that contain it.
"""

from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 64

# Tolerances so that rounding errors never prune a tie. The square root makes a distance near zero far less precise
# than an inner product.
_DISTANCE_SLACK, _PRODUCT_SLACK = 1e-6, 1e-12


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in which node `n` splits its row range evenly between children `2n + 1` and `2n + 2`.

    The left child holds the rows closer to the node's vantage point. `shells[n, child]` holds the minimum and maximum
    distance from that point to the child's unit vectors, and `lengths[n, child]` the minimum and maximum norm of the
    child's rows. `copy_ranks` holds, for each row, the number of smaller ids with an identical vector.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray
    lengths: np.ndarray
    copy_ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "VantageTree":
        """Build the tree. Each node's vantage point is its row farthest from the parent's, to spread the distances."""
        norms, unit_vectors = _norms_and_unit_vectors(vectors)
        n_internal = (1 << ((len(ids) - 1) // LEAF_SIZE).bit_length()) - 1
        order = np.argsort(ids, kind="stable")
        row_ranges = [(0, len(ids))]
        vantages, (shells, norm_bounds) = np.zeros(
            (n_internal, vectors.shape[1])
        ), np.zeros((2, n_internal, 2, 2))
        for node in range(n_internal):
            start, end = row_ranges[node]
            vantages[node] = unit_vectors[order[end - 1]]
            distances = _distance(unit_vectors[order[start:end]] @ vantages[node])
            order[start:end] = order[start:end][np.argsort(distances, kind="stable")]
            half = (end - start) // 2
            shells[node] = np.sort(distances)[[[0, half - 1], [half, -1]]]
            norm_bounds[node] = [
                (child.min(), child.max())
                for child in np.split(norms[order[start:end]], [half])
            ]
            row_ranges += [(start, start + half), (start + half, end)]
        return cls(
            ids[order],
            vectors[order],
            vantages,
            shells,
            norm_bounds,
            _rank_duplicates(ids, vectors)[order],
        )


class KnnSearch:
    """A batched top-`k` search in which all queries traverse the tree together.

    A subtree is pruned if its inner product bound is below the query's current k-th best score. A `relaxation` above 1
    lowers that bound. Rows with the query's own id are excluded.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._relaxation = relaxation
        self._lengths, self._directions = _norms_and_unit_vectors(queries)
        self._slack = (
            _PRODUCT_SLACK * self._lengths * np.linalg.norm(tree.vectors, axis=1).max()
        )
        self._home = np.full(len(queries), -1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_compared = 0
        # The greedy pass visits only each query's most promising leaf, to get an initial pruning threshold.
        for greedy in (True, False):
            self._descend(0, 0, len(tree.ids), np.arange(len(queries)), greedy)

    def _descend(
        self, node: int, start: int, end: int, active: np.ndarray, greedy: bool
    ) -> None:
        if not len(active):
            return
        if node >= len(self._tree.vantages):
            self._scan(slice(start, end), active[self._home[active] != node])
            if greedy:
                self._home[active] = node
            return
        distances = _distance(self._directions[active] @ self._tree.vantages[node])
        min_distance, max_distance = self._tree.shells[node].T[:, :, None]
        gaps = np.maximum(min_distance - distances, distances - max_distance)
        if greedy:
            visit = np.arange(2)[:, None] == gaps.argmin(axis=0)
        else:
            visit = (
                self._bounds(node, gaps) * self._lengths[active]
                >= self.scores[active, -1] - self._slack[active]
            )
        middle = (start + end) // 2
        self._descend(2 * node + 1, start, middle, active[visit[0]], greedy)
        self._descend(2 * node + 2, middle, end, active[visit[1]], greedy)

    def _bounds(self, node: int, gaps: np.ndarray) -> np.ndarray:
        """Return each child's inner product upper bound for unit queries at distance `gaps` outside its shell.

        Relaxation scales up the gap, but may narrow the shell by at most the same factor. Without that cap, rows
        roughly equidistant from a query would all be pruned, including the best match. The resulting cosine penalty
        is scaled by the child's minimum norm, so that rows with large norms do not amplify it.
        """
        gaps = np.maximum(gaps - _DISTANCE_SLACK, 0)
        widths = np.diff(self._tree.shells[node])
        relaxed_gaps = np.minimum(
            gaps * self._relaxation, gaps + widths * (1 - 1 / self._relaxation)
        )
        cosines = 1 - gaps**2 / 2
        penalty = (relaxed_gaps**2 - gaps**2) / 2
        min_norm, max_norm = self._tree.lengths[node].T[:, :, None]
        return np.maximum(cosines * min_norm, cosines * max_norm) - penalty * min_norm

    def _scan(self, rows: slice, active: np.ndarray) -> None:
        """Score a leaf's rows against the active queries and update their top-k results.

        Matrix multiplication may round identical vectors differently, so it only selects candidate pairs, which are
        then scored individually. Ties go to the smaller id, so only the first k ids of a duplicated vector can
        qualify, plus one in case the query's own id is among them.
        """
        k = self.scores.shape[1]
        is_eligible = self._tree.copy_ranks[rows] <= k
        ids = self._tree.ids[rows][is_eligible]
        vectors = self._tree.vectors[rows][is_eligible]
        self.n_compared += len(active) * len(ids)
        cutoff = self.scores[active, -1] - self._slack[active]
        is_candidate = (self._queries[active] @ vectors.T >= cutoff[:, None]) & (
            self._query_ids[active, None] != ids
        )
        query_idx, row_idx = np.nonzero(is_candidate)
        updated = active[is_candidate.any(axis=1)]
        pair_queries = np.concatenate([active[query_idx], np.repeat(updated, k)])
        scores = np.einsum(
            "ij,ij->i", self._queries[active[query_idx]], vectors[row_idx]
        )
        scores = np.concatenate([scores, self.scores[updated].ravel()])
        ids = np.concatenate([ids[row_idx], self.ids[updated].ravel()])
        order = np.lexsort((ids, -scores, pair_queries))
        top_k = order[
            np.searchsorted(pair_queries[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]


def _rank_duplicates(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    vector_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    group_ids, id_ranks = (
        np.unique(values, return_inverse=True)[1] for values in (vector_bytes, ids)
    )
    unique_keys, key_ranks = np.unique(
        group_ids * len(ids) + id_ranks, return_inverse=True
    )
    return key_ranks - np.searchsorted(unique_keys, group_ids * len(ids))


def _norms_and_unit_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Rescale first: squaring tiny components would underflow to zero and make the vector impossible to normalize.
    max_abs = np.abs(vectors).max(axis=1)
    norms = max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
    return norms, vectors / norms[:, None]


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
