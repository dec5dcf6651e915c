"""Exact nearest-neighbour search in a small codebook, using slicing (Nene and Nayar, 1997) with bitmasks.

Entries are sorted along each dimension, and each sorted position stores a prefix mask of all preceding
entries. A coordinate range query is then the difference of two masks, and a hypercube query around a point
is the AND of one such range per dimension. A hypercube contains the ball of the same radius, so once the
radius reaches the best distance found, no closer or tied entry can lie outside it.
"""

import numpy as np

_POINT_BATCH_SIZE = 512
# Small enough for the pairwise differences to fit in the CPU cache.
_PAIR_BATCH_SIZE = 2048
_UNKNOWN_DISTANCE = np.iinfo(np.int64).max


class SliceMasks:
    """Index of sorted coordinates and prefix masks over integer ``entries``, one per row."""

    def __init__(self, entries: np.ndarray):
        num_entries, num_dims = entries.shape
        order = np.argsort(entries.T, axis=1)
        self._entries = entries
        self._coordinates = np.take_along_axis(entries.T, order, axis=1)
        entry_bits = np.zeros((num_dims, num_entries + 1, -(-num_entries // 64)), "<u8")
        entry_bits[
            np.arange(num_dims)[:, None], np.arange(1, num_entries + 1), order // 64
        ] = 1 << (order % 64).astype("u8")
        self._prefixes = np.bitwise_or.accumulate(entry_bits, axis=1)
        self._initial_radius = _median_spacing(entries)

    def within(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return 64-bit masks of the entries that lie within each point's radius in every dimension."""
        masks = np.tile(self._prefixes[0, -1], (len(points), 1))
        for values, coordinates, prefixes in zip(
            points.T, self._coordinates, self._prefixes
        ):
            start = coordinates.searchsorted(values - radii)
            end = coordinates.searchsorted(values + radii, "right")
            masks &= prefixes.take(end, axis=0) ^ prefixes.take(start, axis=0)
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index and squared distance. Ties go to the lowest index."""
        entry_ids, distances = np.empty((2, len(points)), np.int64)
        for start in range(0, len(points), _POINT_BATCH_SIZE):
            batch = slice(start, start + _POINT_BATCH_SIZE)
            distance_matrix = self._measure_candidates(points[batch])
            entry_ids[batch], distances[batch] = distance_matrix.argmin(
                axis=1
            ), distance_matrix.min(axis=1)
        return entry_ids, distances

    def _measure_candidates(self, points: np.ndarray) -> np.ndarray:
        """Return the point-by-entry matrix of squared distances, with ``_UNKNOWN_DISTANCE`` for pruned entries."""
        candidates = np.zeros((len(points), self._prefixes.shape[2]), "<u8")
        distance_matrix = np.full(
            (len(points), 64 * candidates.shape[1]), _UNKNOWN_DISTANCE
        )
        pending = np.arange(len(points))
        radii = np.full(len(points), self._initial_radius)
        while len(pending):
            prev_candidates = candidates.copy()
            candidates[pending] = self.within(points[pending], radii)
            self._measure(points, candidates ^ prev_candidates, distance_matrix)

            min_distances = distance_matrix.min(axis=1)[pending]
            next_radii = np.where(
                min_distances == _UNKNOWN_DISTANCE,
                2 * radii,
                np.sqrt(min_distances).astype(np.int64) + 1,
            )
            needs_expansion = next_radii > radii
            pending = pending[needs_expansion]
            radii = next_radii[needs_expansion]
        return distance_matrix

    def _measure(
        self, points: np.ndarray, masks: np.ndarray, distance_matrix: np.ndarray
    ) -> None:
        """Write squared distances into ``distance_matrix`` for the pairs whose bits are set in ``masks``."""
        pair_indices = np.flatnonzero(
            np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)
        )
        for start in range(0, len(pair_indices), _PAIR_BATCH_SIZE):
            batch_indices = pair_indices[start : start + _PAIR_BATCH_SIZE]
            rows = batch_indices // distance_matrix.shape[1]
            diffs = points.take(rows, axis=0)
            diffs -= self._entries.take(
                batch_indices - rows * distance_matrix.shape[1], axis=0
            )
            distance_matrix.put(batch_indices, np.einsum("ij,ij->i", diffs, diffs))


def _median_spacing(entries: np.ndarray) -> int:
    """Return the median Chebyshev distance from each distinct entry to its nearest neighbour (at least 1)."""
    distinct = np.unique(entries, axis=0)
    if len(distinct) == 1:
        return 1
    return int(
        np.median(
            [
                np.partition(np.abs(distinct - entry).max(axis=1), 1)[1]
                for entry in distinct
            ]
        )
    )
