"""A SentencePiece model implemented as a weighted finite-state transducer from text to piece ids.

The transducer is a cascade of three stages. The :class:`Normaliser` normalises characters and whitespace. The
*lexicon* is a trie that emits a piece id and returns to its root; an out-of-vocabulary character takes a fallback
arc, which emits its UTF-8 bytes, or ``<unk>`` if the model has no byte pieces. For BPE models, the
:class:`MergeAcceptor` then rejects every sequence except the canonical BPE segmentation.

Composing an input with the cascade produces a lattice over the input positions, and the encoding is its
shortest path in the tropical (min-plus) semiring. Composition is vectorised across a batch of inputs.
"""

from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from daybreak.llm.arrays import to_code_points, lengths_to_offsets, from_code_points
from daybreak.llm.merge_acceptor import MergeAcceptor
from daybreak.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    Piece,
    PieceModel,
)
from daybreak.llm.piece_normaliser import Normaliser

# SentencePiece's penalty for an unknown character, relative to the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0

_CODE_BITS = 21
_END_OF_INPUT = (1 << _CODE_BITS) - 1
_UTF8_LIMITS = (0x80, 0x800, 0x10000)
_SPAN_BATCH_SIZE = 20_000


class PieceTransducer:
    """Encodes and decodes with the same results as the SentencePiece library."""

    def __init__(self, model: PieceModel):
        self._normaliser = Normaliser(model)
        self._leading_space = model.leading_space

        # The fallback arc uses the id after the last piece. Decoding maps out-of-range ids to the same index.
        self._fallback = len(model.pieces)
        surfaces = [_surface_form(piece, model) for piece in model.pieces]
        self._surfaces = pa.array([*surfaces, model.unknown_surface], pa.binary())

        def get_piece_ids(kind: int) -> dict[bytes, int]:
            return {
                surfaces[piece_id]: piece_id
                for piece_id, piece in enumerate(model.pieces)
                if piece.kind == kind
            }

        self._unknown = get_piece_ids(UNKNOWN)[model.unknown_surface]
        byte_ids = [piece_id for _, piece_id in sorted(get_piece_ids(BYTE).items())]
        self._byte_ids = np.array(
            byte_ids if model.byte_fallback else [self._unknown] * 256
        )
        self._byte_fallback = model.byte_fallback
        self._symbols = model.symbol_pattern(" ")
        self._symbol_ids = get_piece_ids(USER_DEFINED)

        vocab = {
            surface.decode(): piece_id
            for surface, piece_id in get_piece_ids(NORMAL).items()
        }
        scores = np.array([piece.score for piece in model.pieces])
        scores = np.append(
            scores, scores[list(vocab.values())].min() - _FALLBACK_PENALTY
        )
        self._acceptor = MergeAcceptor(vocab, scores) if model.merges else None
        self._weights = np.ones_like(scores) if model.merges else -scores
        self._arcs, self._piece_at = _compile_lexicon(
            self._acceptor.formable if model.merges else vocab, self._fallback
        )

        # It is safe to split between two bytes unless they are adjacent within a piece or a multi-byte character.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for first, second in {
            pair for text in vocab for pair in pairwise(text.encode())
        }:
            self._may_cut[first, second] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode ``texts``, which must not contain nulls, as lists of piece ids."""
        spans, span_offsets = self._cut(self._normaliser.apply(texts))
        dict_spans = spans.dictionary_encode()
        starts = range(0, len(dict_spans.dictionary), _SPAN_BATCH_SIZE)
        batches = (
            dict_spans.dictionary.slice(start, _SPAN_BATCH_SIZE) for start in starts
        )
        paths = pa.chunked_array(
            [self._shortest_paths(batch.to_pylist()) for batch in batches],
            pa.list_(pa.int32()),
        )
        ids_per_span = self._with_symbols(
            dict_spans.dictionary, paths.combine_chunks()
        ).take(dict_spans.indices)
        encoded = pa.ListArray.from_arrays(
            ids_per_span.offsets.take(span_offsets), ids_per_span.values
        )
        return (
            encoded
            if self._byte_fallback
            else _collapse_repeats(self._unknown, encoded)
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode non-null lists of ids to bytes. Null and out-of-range ids are decoded as ``<unk>``."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids < 0) | (ids > self._fallback), self._fallback, ids)
        )
        offsets = lengths_to_offsets(encoded.value_lengths().to_numpy()).astype(
            np.int32
        )
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
        return (
            pc.replace_substring_regex(texts, r"\A ", "")
            if self._leading_space
            else texts
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at the states that every path visits. Return the spans and each text's offset into them.

        The shortest path can be computed for each span independently, and most spans are duplicates.
        """
        encoded = texts.cast(pa.binary()).to_pylist()
        content = np.frombuffer(b"".join(encoded), np.uint8)
        offsets = lengths_to_offsets([len(text) for text in encoded])
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        is_boundary[offsets] = True
        for offset, text in zip(offsets, encoded if self._symbols else ()):
            for symbol_match in self._symbols.finditer(text):
                start = offset + symbol_match.start()
                end = offset + symbol_match.end()
                is_boundary[start:end], is_boundary[[start, end]] = False, True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        spans = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        return spans, np.searchsorted(boundaries, offsets)

    def _with_symbols(self, spans: pa.Array, paths: pa.ListArray) -> pa.ListArray:
        """A span that is a user-defined piece has that piece's arc as its only path."""
        if not self._symbols:
            return paths
        symbol_indices = pc.index_in(
            spans.cast(pa.binary()), pa.array(list(self._symbol_ids), pa.binary())
        )
        return pc.coalesce(
            pa.array(
                [[piece_id] for piece_id in self._symbol_ids.values()], paths.type
            ).take(symbol_indices),
            paths,
        )

    def _compose(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the lexicon from every position and return the lattice arcs (start, end, piece), shortest first."""
        start = np.flatnonzero(code_points != _END_OF_INPUT)
        state, arcs = np.zeros_like(start), []
        for length in count(1):
            state = (
                self._arcs.get_indexer(
                    state << _CODE_BITS | code_points[start + length - 1]
                )
                + 1
            )
            piece = self._piece_at[state]
            has_output = (piece != self._fallback) | (length == 1)
            arcs.append(
                (start[has_output], start[has_output] + length, piece[has_output])
            )
            start, state = start[state > 0], state[state > 0]
            if not len(start):
                return tuple(map(np.concatenate, zip(*arcs)))

    def _shortest_paths(self, spans: list[str]) -> pa.ListArray:
        code_points, offsets = to_code_points([f"{span} " for span in spans])
        code_points[offsets[1:] - 1] = _END_OF_INPUT
        depth = np.arange(len(code_points)) - offsets[:-1].repeat(np.diff(offsets))
        starts, ends, pieces = self._compose(code_points)
        arcs_by_depth = np.argsort(
            depth[ends].astype(np.min_scalar_type(depth.max())), kind="stable"
        )

        # Each prefix has exactly one BPE encoding, so the only acceptor state to track is the best path's last piece.
        distance = np.where(depth == 0, 0.0, np.inf)
        last_piece = np.full(len(code_points), self._fallback)
        backpointers = np.zeros(len(code_points), np.int64)
        for low, high in pairwise(np.cumsum(np.bincount(depth[ends])).tolist()):
            arcs = arcs_by_depth[low:high]
            if self._acceptor:
                arcs = arcs[
                    self._acceptor.allows(last_piece[starts[arcs]], pieces[arcs])
                ]
            start = starts[arcs]
            end = ends[arcs]
            piece = pieces[arcs]
            candidate_distance = distance[start] + self._weights[piece]
            np.minimum.at(distance, end, candidate_distance)
            is_best = candidate_distance == distance[end]
            last_piece[end[is_best]], backpointers[end[is_best]] = (
                piece[is_best],
                start[is_best],
            )

        on_path = np.zeros(len(code_points), bool)
        state = offsets[1:] - 1
        while len(state):
            on_path[state] = True
            state = backpointers[state]
            state = state[depth[state] > 0]
        states = np.flatnonzero(on_path)
        return self._outputs(
            last_piece[states],
            code_points[states - 1],
            np.searchsorted(states, offsets),
        )

    def _outputs(
        self, pieces: np.ndarray, last_code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the ids emitted along each path, expanding fallback arcs to one id per UTF-8 byte."""
        is_fallback = pieces == self._fallback
        lengths = 1 + is_fallback * np.searchsorted(
            _UTF8_LIMITS, last_code_points, side="right"
        )
        ids = pieces.repeat(lengths)
        ids[ids == self._fallback] = self._byte_ids[
            np.frombuffer(
                from_code_points(last_code_points[is_fallback]).encode(), np.uint8
            )
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths)[offsets].astype(np.int32), ids.astype(np.int32)
        )


def _collapse_repeats(piece_id: int, encoded: pa.ListArray) -> pa.ListArray:
    """Collapse consecutive occurrences of ``piece_id`` within each list into one."""
    ids = encoded.flatten().to_numpy()
    row_indices = pc.list_parent_indices(encoded).to_numpy()
    keep_mask = np.ones(len(ids), bool)
    keep_mask[1:] = (
        (ids[1:] != piece_id)
        | (ids[:-1] != piece_id)
        | (row_indices[1:] != row_indices[:-1])
    )
    offsets = lengths_to_offsets(
        np.bincount(row_indices[keep_mask], minlength=len(encoded))
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[keep_mask])


def _surface_form(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind in (NORMAL, USER_DEFINED):
        return piece.text.replace(SPACE_MARK, " ").encode()
    if piece.kind == BYTE:
        return bytes.fromhex(piece.text.removeprefix("<0x").removesuffix(">"))
    return model.unknown_surface if piece.kind == UNKNOWN else b""


def _compile_lexicon(
    vocab: dict[str, int], fallback_id: int
) -> tuple[pd.Index, np.ndarray]:
    """Build the trie and return its (state, character) arcs and each state's piece id. Arc i leads to state i + 1."""
    transitions: dict[int, int] = {}
    piece_by_state = {}
    for text, piece_id in vocab.items():
        state = 0
        for character in text:
            state = transitions.setdefault(
                state << _CODE_BITS | ord(character), len(transitions) + 1
            )
        piece_by_state[state] = piece_id
    return pd.Index(list(transitions)), np.array(
        [
            piece_by_state.get(state, fallback_id)
            for state in range(len(transitions) + 1)
        ]
    )
