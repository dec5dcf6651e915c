"""Character and whitespace normalisation: the first stage of the SentencePiece transducer, before segmentation."""

import re
import struct
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybreak.llm.piece_model import SPACE_MARK, PieceModel

# This byte never occurs in UTF-8, so no rule can match across it.
_END_OF_TEXT = b"\xff"


class Normaliser:
    """Applies a model's character map, then its whitespace rules. ``SPACE_MARK`` is output as a plain space."""

    def __init__(self, model: PieceModel):
        self._characters = (
            CharacterMap(model.character_map, model.symbol_pattern())
            if model.character_map
            else None
        )
        self._leading_space = model.leading_space
        self._squeeze_spaces = model.squeeze_spaces

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise ``texts``, which must not contain nulls."""
        normalised = (
            self._characters.apply(texts)
            if self._characters
            else texts.cast(pa.string())
        )
        if self._squeeze_spaces:
            normalised = pc.replace_substring_regex(
                pc.ascii_ltrim(normalised, " "), "  +", " "
            )
        if self._leading_space:
            normalised = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), normalised, ""
            )
        normalised = pc.replace_substring(normalised, SPACE_MARK, " ")
        return pc.ascii_rtrim(normalised, " ") if self._squeeze_spaces else normalised


class CharacterMap:
    """Applies normalisation rules, such as NFKC, using leftmost-longest matching.

    The model stores the rules as a double-array trie over bytes, whose final states point into a list of
    replacements. Matches of ``protected_pattern`` are left unchanged.
    """

    def __init__(self, charsmap: bytes, protected_pattern: re.Pattern | None):
        (trie_bytes,) = struct.unpack_from("<I", charsmap)
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        # Unpack each unit's bit fields, as defined by the trie's file format.
        self._labels = units & 0x800000FF
        self._is_final = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._targets = np.arange(len(units)) ^ (units >> 10 << (units >> 6 & 8))
        self._replacements = charsmap[4 + trie_bytes :]
        self._protected = protected_pattern

    def apply(self, texts: pa.Array) -> pa.Array:
        """Apply the rules to ``texts``, which must not contain nulls."""
        content = _END_OF_TEXT.join([*texts.cast(pa.binary()).to_pylist(), b""])
        parts, cursor = [], 0
        symbol_match = self._protected and self._protected.search(content)
        for start, end, offset in zip(
            *self._longest_matches(np.frombuffer(content, np.uint8))
        ):
            while symbol_match and symbol_match.end() <= start:
                symbol_match = self._protected.search(content, symbol_match.end())
            if start >= cursor and not (symbol_match and symbol_match.start() <= start):
                parts += [
                    content[cursor:start],
                    self._replacements[offset : self._replacements.index(0, offset)],
                ]
                cursor = end
                if symbol_match and symbol_match.start() < end:
                    symbol_match = self._protected.search(content, end)
        rewritten = b"".join([*parts, content[cursor:]]).split(_END_OF_TEXT)[:-1]
        return pa.array(rewritten, pa.binary()).cast(pa.string())

    def _longest_matches(
        self, content: np.ndarray
    ) -> tuple[list[int], list[int], list[int]]:
        """Find the longest trie match at each position and return the starts, ends and replacement offsets."""
        ends, offsets = np.zeros((2, len(content)), np.int32)
        start = np.arange(len(content), dtype=np.int32)
        state = self._targets[0]
        for length in count(1):
            next_bytes = content[start + length - 1]
            arcs = state ^ next_bytes
            has_arc = self._labels[arcs] == next_bytes
            start, arcs = start[has_arc], arcs[has_arc]
            if not len(start):
                match_starts = np.flatnonzero(ends)
                return (
                    match_starts.tolist(),
                    ends[match_starts].tolist(),
                    offsets[match_starts].tolist(),
                )
            state = self._targets[arcs]
            is_final = self._is_final[arcs]
            ends[start[is_final]], offsets[start[is_final]] = (
                start[is_final] + length,
                self._values[state[is_final]],
            )
