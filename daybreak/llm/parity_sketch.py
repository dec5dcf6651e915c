"""Parity sketches of shingle sets, and the bounds needed for an exact similarity join.

Each shingle is hashed and XORed into one cell of a sketch. Shingles common to two sets cancel out, and each
remaining shingle changes at most one cell, so the Hamming distance between two sketches is a lower bound on the
size of the symmetric difference. Each set has two sketches, whose widths depend on a *size band*:

- a *block* sketch, with more 64-bit blocks than similar sets can have differences. By the pigeonhole principle,
  similar sets match in at least one block, so the blocks serve as join keys;
- a *bit* sketch, with many more cells, whose distance approximates the symmetric difference and is used to
  filter candidate pairs.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

from daybreak.llm.arrays import splitmix64

BLOCKS_PER_DIFFERENCE = 1.25
SPARE_BLOCKS = 16
BITS_PER_BLOCK = 16
MAX_BITS = 8192

# Minimum set size of each band; the boundaries grow by a factor of about 1.5.
_BAND_STARTS = list(
    accumulate(range(54), lambda start, _: start + (start + 1) // 2, initial=1)
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if their ``shingle_words``-word shingle sets have a Jaccard index of at least ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word at least, and the threshold must be above 0 and at most 1"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set. Text shorter than a shingle yields one shingle; text with no words yields none."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def jaccard_if_similar(self, left_text: bytes, right_text: bytes) -> float | None:
        """Return the Jaccard index, or None if below the threshold. The check uses raw words and exact arithmetic."""
        left = self.shingles(left_text)
        right = self.shingles(right_text)
        overlap = len(left & right)
        union_size = len(left) + len(right) - overlap
        return (
            overlap / union_size
            if overlap and overlap >= self.threshold * union_size
            else None
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + word_hashes[offset : offset + len(hashes)]
            )
        hashes = np.sort(splitmix64(hashes))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def most_differences(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two similar sets whose sizes sum to ``total_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def bands(self, size: int) -> list[tuple[int, int]]:
        """Return (band, maximum symmetric difference) for each band a set is joined in, starting with its own.

        A pair of sets is compared in the band of the smaller set.
        """
        if not size:
            return []
        numerator, denominator = self.threshold.as_integer_ratio()
        min_band, own_band = (
            bisect_right(_BAND_STARTS, count) - 1
            for count in (-(-size * numerator // denominator), size)
        )
        max_match_sizes = {own_band: size * denominator // numerator} | {
            band: _BAND_STARTS[band + 1] - 1 for band in range(min_band, own_band)
        }
        return [
            (band, self.most_differences(size + max_size))
            for band, max_size in max_match_sizes.items()
        ]

    def block_keys(
        self, hashes: np.ndarray, band: int, max_differences: int
    ) -> np.ndarray:
        """Return the join keys: the sketch's blocks, each XORed with a hash of its band and position.

        Empty blocks match between unrelated sets, so they are included only as needed to produce
        more than ``max_differences`` keys.
        """
        lower_bounds, position_hashes = _block_layout(band, self._blocks(band))
        prefix_xor = np.concatenate(
            [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(hashes)]
        )
        boundary_xor = np.append(
            prefix_xor[np.searchsorted(hashes, lower_bounds)], prefix_xor[-1]
        )
        blocks = boundary_xor[1:] ^ boundary_xor[:-1]
        is_empty = blocks == 0
        keep_mask = ~is_empty | (
            np.cumsum(is_empty) <= max_differences + 1 - np.count_nonzero(blocks)
        )
        return (blocks ^ position_hashes)[keep_mask].view(np.int64)

    def bits(self, hashes: np.ndarray, band: int) -> bytes:
        """Return the bit sketch, packed into a whole number of 64-bit words."""
        width = min(math.ceil(self._blocks(band) * BITS_PER_BLOCK / 64) * 64, MAX_BITS)
        return np.packbits(
            np.bincount((hashes % width).astype(np.int64), minlength=width) & 1
        ).tobytes()

    def _blocks(self, band: int) -> int:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            math.ceil(
                BLOCKS_PER_DIFFERENCE
                * _BAND_STARTS[band + 1]
                * (denominator - numerator)
                / numerator
            )
            + SPARE_BLOCKS
        )


@lru_cache(maxsize=64)
def _block_layout(band: int, num_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower bound of each block's hash range, and a hash of its band and position."""
    indices = np.arange(num_blocks, dtype=np.uint64)
    return indices * np.uint64(2**64 // num_blocks), splitmix64(
        indices + np.uint64((band + 1) << 40)
    )
