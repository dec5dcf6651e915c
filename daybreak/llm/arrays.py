"""NumPy helpers for batches of texts or lists stored as one flat array with offsets."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def shift_array(values: np.ndarray, shift: int) -> np.ndarray:
    """Shift ``values`` right by ``shift`` positions (left if negative), padding with zeros."""
    result = np.roll(values, shift)
    result[slice(shift) if shift > 0 else slice(shift, None)] = 0
    return result


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the offsets that delimit each text."""
    code_points = np.frombuffer(bytearray("".join(texts), "utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def from_code_points(code_points: np.ndarray) -> str:
    """Decode an array of code points into a string."""
    return code_points.astype(np.uint32, copy=False).tobytes().decode("utf-32-le")


def is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that are Unicode letters or combining marks."""
    return _build_letter_table().take(code_points)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@cache
def _build_letter_table() -> np.ndarray:
    return np.fromiter(
        (
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ),
        bool,
    )
