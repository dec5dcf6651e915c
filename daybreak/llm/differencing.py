"""Balanced partitioning of items into windows, using the Karmarkar-Karp differencing method (1982).

Every item starts as a partial partition in which one window holds it and all others are empty. The two most
imbalanced partial partitions are merged, pairing the fullest window of one with the emptiest of the other so
that their imbalances cancel. This repeats until one partition remains.
"""

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple


class Piece(NamedTuple):
    """A slice of ``length`` units from the item at index ``item``, beginning at offset ``start``."""

    length: int
    item: int
    start: int = 0


# (load, pieces), where the load is the total length of the pieces.
Window = tuple[int, list[Piece]]


def partition(pieces: Sequence[Piece], num_windows: int) -> list[Window]:
    """Partition ``pieces`` into ``num_windows`` windows of nearly equal load, omitting empty windows.

    A partial partition is a heap of its non-empty windows, so the cost of a merge scales with the smaller side.
    """
    queue = [
        (-piece.length, index, piece.length, [(piece.length, [piece])])
        for index, piece in enumerate(pieces)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, index, max_load, windows), (_, _, other_max_load, other_windows) = (
            heapq.heappop(queue),
            heapq.heappop(queue),
        )
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # Pair windows in opposite load order. The fullest pair with empty ones, so only the least loaded need merging.
        overlap = range(len(windows) + len(other_windows) - num_windows)
        smallest, other_smallest = (
            [heapq.heappop(heap) for _ in overlap] for heap in (windows, other_windows)
        )
        for window in (
            *map(_merge_windows, smallest, reversed(other_smallest)),
            *other_windows,
        ):
            heapq.heappush(windows, window)
            max_load = max(max_load, other_max_load, window[0])
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(queue, (min_load - max_load, index, max_load, windows))
    return queue[0][-1] if queue else []


def pack_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Pack all items into windows of at most ``capacity``. Item ``lengths`` must be between 1 and ``capacity``.

    The window count starts at its lower bound and grows whenever a window overflows. Once the count allows
    padding of ``max_padding`` times the total length, overflowing windows are instead split at capacity and
    finalized, and the overflow is repartitioned with the remaining pieces.
    """
    full_windows = [
        [Piece(length, item)]
        for item, length in enumerate(lengths)
        if length == capacity
    ]
    pieces = [
        Piece(length, item) for item, length in enumerate(lengths) if length < capacity
    ]
    num_windows, max_windows = (
        math.ceil(sum(lengths) * factor / capacity) for factor in (1, 1 + max_padding)
    )
    while True:
        windows = partition(pieces, num_windows - len(full_windows))
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return full_windows + [
                sorted(window_pieces, reverse=True) for _, window_pieces in windows
            ]
        if num_windows < max_windows:
            num_windows = min(num_windows + math.ceil(overflow / capacity), max_windows)
            continue
        pieces = []
        for load, window_pieces in windows:
            if load >= capacity:
                packed, window_pieces = _split_to_fit(window_pieces, capacity)
                full_windows.append(packed)
            pieces += window_pieces


def _merge_windows(window: Window, other: Window) -> Window:
    shorter, longer = sorted((window[1], other[1]), key=len)
    longer.extend(shorter)
    return window[0] + other[0], longer


def _split_to_fit(
    pieces: list[Piece], capacity: int
) -> tuple[list[Piece], list[Piece]]:
    """Return the pieces that fit in ``capacity``, shortest first, and the overflow. At most one piece is split."""
    packed, overflow = [], []
    for length, item, start in sorted(pieces):
        packed_length = min(length, capacity)
        capacity -= packed_length
        if packed_length:
            packed.append(Piece(packed_length, item, start))
        if packed_length < length:
            overflow.append(Piece(length - packed_length, item, start + packed_length))
    return packed, overflow
