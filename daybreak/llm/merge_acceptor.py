"""Byte-pair encoding as a finite-state constraint.

BPE scores are merge priorities, not probabilities, so the highest-scoring path is not the BPE tokenization.
However, a sequence of pieces is a valid BPE output if and only if every adjacent pair, encoded in isolation,
yields that same pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). This defines an
acceptor whose state is the last piece. It has too many arcs to enumerate, so they are computed on demand.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

_CACHE_SLOTS = 2_097_143


class MergeAcceptor:
    """Checks which BPE pieces can be adjacent. Piece ids missing from ``ids`` never merge."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a BPE piece must be a piece itself")
        self._size = len(scores)
        merges = {
            ids[text[:split]] * self._size + ids[text[split:]]: scores[piece_id]
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_scores = np.array([*merges.values(), -np.inf])

        # Merge history per piece: the first and last symbols at each step, and the score of the next merge.
        shape = (self._size, max(map(len, ids)))
        self._first, self._last = (
            np.tile(np.arange(self._size)[:, None], shape[1]) for _ in range(2)
        )
        self._next_score = np.full(shape, -np.inf)
        self.formable = {
            text: piece_id
            for text, piece_id in ids.items()
            if self._trace(text, ids, scores)
        }

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE can emit ``right`` immediately after ``left``, for each pair of ids."""
        pairs = left * self._size + right
        entries = self._memo[pairs % _CACHE_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            self._memo[new_pairs % _CACHE_SLOTS] = new_entries = (
                new_pairs << 1 | self._stay_apart(*np.divmod(new_pairs, self._size))
            )
            entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    @cached_property
    def _memo(self) -> np.ndarray:
        """Fixed-size, per-process cache of recent results, packed as ``pair << 1 | allowed``."""
        return np.full(_CACHE_SLOTS, -1)

    def _trace(self, text: str, ids: dict[str, int], scores: np.ndarray) -> bool:
        """Record the merge history of ``text`` and return whether it merges into a single piece."""
        piece_id, symbols = ids[text], list(text)
        for step in range(len(text)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_scores = [
                scores[ids[left + right]] if left + right in ids else -np.inf
                for left, right in pairwise(symbols)
            ]
            self._next_score[piece_id, step] = best_score = max(
                pair_scores, default=-np.inf
            )
            if best_score == -np.inf:
                break
            merge_idx = pair_scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in order, leftmost first on ties, and return true if none crosses the boundary."""
        allowed = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(left)
        while len(active_pairs):
            left_idx = (left[active_pairs], left_step)
            right_idx = (right[active_pairs], right_step)
            left_score = self._next_score[left_idx]
            right_score = self._next_score[right_idx]
            boundary_pair = self._last[left_idx] * self._size + self._first[right_idx]
            boundary_score = self._merge_scores[self._merges.get_indexer(boundary_pair)]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            advance_left = left_score >= right_score
            active_pairs = active_pairs[is_active]
            left_step = (left_step + advance_left)[is_active]
            right_step = (right_step + ~advance_left)[is_active]
        return allowed
