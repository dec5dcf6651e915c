"""Exact nearest-centroid lookup using best-first search in a vantage-point tree (Yianilos, 1993).

Each internal node splits its centroids at the median distance from one of them, the vantage point. Each child thus
lies in a spherical shell around that point, and by the triangle inequality a vector's distance to the shell is a
lower bound on its distance to the child's centroids. Only these bounds use floating point, and they are rounded
conservatively; centroids are compared by integer squared distance.
"""

import math

import numpy as np

MIN_LEAF_SIZE = 4

_MAX_BATCH_VALUES = 1 << 18
# Much larger than the relative rounding error of a square root.
_TOLERANCE = 1e-9


class VantagePointTree:
    """A tree over integer ``centroids``, one per row. The children of node n are nodes 2n + 1 and 2n + 2."""

    def __init__(self, centroids: np.ndarray):
        self._centroids = centroids
        groups, vantage_ids, shells = [np.arange(len(centroids))], [], [(0, 0)]
        # Without pruning, queue cost is quadratic in the leaf count. This size keeps it linear in the centroid count.
        leaf_size = max(math.isqrt(len(centroids)) // 8, MIN_LEAF_SIZE)
        while max(map(len, groups)) > leaf_size:
            child_groups = []
            for members in groups:
                # Pick an outlying centroid to maximise the spread of distances to the others.
                vantage_ids.append(
                    members[
                        _squared(centroids[members], centroids[members[0]]).argmax()
                    ]
                )
                distances = _squared(centroids[members], centroids[vantage_ids[-1]])
                for half in np.array_split(distances.argsort(kind="stable"), 2):
                    child_groups.append(members[half])
                    shells.append(distances[half[[0, -1]]])
            groups = child_groups
        self._vantages = np.array(vantage_ids, np.int64)
        self._inner, self._outer = (
            np.sqrt(shells) * [1 - _TOLERANCE, 1 + _TOLERANCE]
        ).T
        self._leaves = np.sort(
            [np.resize(members, leaf_size) for members in groups], axis=1
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance. Ties go to the lowest index."""
        results = np.full((2, len(points)), np.iinfo(np.int64).max)
        batch_size = math.ceil(
            _MAX_BATCH_VALUES
            / (self._leaves.shape[1] * points.shape[1] + len(self._leaves))
        )
        for start in range(0, len(points), batch_size):
            self._search(
                points[start : start + batch_size],
                *results[:, start : start + batch_size]
            )
        return results[0], results[1]

    def _search(
        self, points: np.ndarray, nearest_ids: np.ndarray, distances: np.ndarray
    ) -> None:
        """Fill ``nearest_ids`` and ``distances`` in place. Each point's priority queue is a row of nodes and bounds."""
        rows = np.arange(len(points))
        nodes = np.zeros((len(points), 1), np.int64)
        bounds = np.zeros((len(points), 1))
        while len(rows):
            queue_head = np.arange(len(rows)), bounds.argmin(axis=1)
            node = nodes[queue_head]
            bound = bounds[queue_head]
            is_internal = node < len(self._vantages)
            self._visit_leaves(
                points, rows[~is_internal], node[~is_internal], nearest_ids, distances
            )

            children = 2 * node[:, None] + [1, 2]
            child_bounds = np.full((len(rows), 2), np.inf)
            vantage_dist = np.sqrt(
                _squared(
                    points[rows[is_internal]],
                    self._centroids[self._vantages[node[is_internal]]],
                )
            )[:, None]
            shell_dist = np.maximum(
                self._inner[children[is_internal]] - vantage_dist,
                vantage_dist - self._outer[children[is_internal]],
            )
            child_bounds[is_internal] = np.maximum(shell_dist, bound[is_internal, None])
            # Replace the parent with its left child in the queue, and append the right child.
            nodes[queue_head], bounds[queue_head] = children[:, 0], child_bounds[:, 0]
            nodes = np.hstack([nodes, children[:, 1:]])
            bounds = np.hstack([bounds, child_bounds[:, 1:]])

            # The radius is inclusive: a node at exactly the best distance may hold a tied centroid with a lower index.
            is_active = bounds.min(axis=1) <= np.sqrt(distances[rows]) * (
                1 + _TOLERANCE
            )
            rows = rows[is_active]
            nodes = nodes[is_active]
            bounds = bounds[is_active]

    def _visit_leaves(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        nearest_ids: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        members = self._leaves[nodes - len(self._vantages)]
        leaf_distances = _squared(points[rows, None], self._centroids[members])
        centroid_id = members[np.arange(len(rows)), leaf_distances.argmin(axis=1)]
        distance = leaf_distances.min(axis=1)
        is_better = (distance < distances[rows]) | (
            (distance == distances[rows]) & (centroid_id < nearest_ids[rows])
        )
        nearest_ids[rows[is_better]], distances[rows[is_better]] = (
            centroid_id[is_better],
            distance[is_better],
        )


def _squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    diffs = points - others
    return np.einsum("...i,...i->...", diffs, diffs)
