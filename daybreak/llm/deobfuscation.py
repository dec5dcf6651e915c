"""Deobfuscation of spellings used to evade profanity filters: ``1d10t``, ``i d i o t``, ``idiooot``.

Obfuscation is modelled as a noisy channel. Each suspicious word becomes a lattice of candidate characters
and their costs at every position. Viterbi decoding finds the path with the lowest combined channel and
language model cost. All other words are left unchanged.

The language model covers a to z, the only letters a symbol can replace, and buckets all other letters into ten
classes. Including the space, the alphabet has 37 characters, so any corpus yields fewer than two million n-grams.
"""

from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daybreak.llm.arrays import (
    to_code_points,
    is_letter,
    lengths_to_offsets,
    concat_ranges,
    shift_array,
    from_code_points,
)
from daybreak.llm.char_model import ORDER, SPACE, CharModel, hash_rows

# Candidate letters for each symbol. INNER_ONLY_SYMBOLS are treated as punctuation at the end of a word.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "i",
    "|": "il",
    "*": "aeiou",
}
INNER_ONLY_SYMBOLS = "!|*"
SEPARATORS = ".-_"

# Channel costs in nats, the same unit as the language model. Punctuation between letters is more likely a word
# boundary than noise. A space between single letters is free to keep or delete, so the language model alone decides.
SUBSTITUTION_COST = 1.0
LITERAL_SYMBOL_COST = 3.0
REPEAT_DELETION_COST = 1.5
MARK_DELETION_COST = 2.0

_LETTER_CLASSES = 10
_LATTICE_BATCH_SIZE = 1024
# A batch takes as many steps as its longest lattice, so longer ones are decoded individually, with the same result.
_MAX_BATCHED_LENGTH = 128
_EPSILON_CODE = 0x10FFFF
_ASCII_END = 127
_CANDIDATE_LETTERS = np.array(
    [
        list(LEETSPEAK.get(chr(code), "").ljust(5, "\0").encode())
        for code in range(_ASCII_END + 1)
    ],
    np.uint32,
)


class _ObfuscationMasks(NamedTuple):
    """Per-character masks for possible letter substitutions, inserted separators and added repeats."""

    symbol: np.ndarray
    separator: np.ndarray
    repeat: np.ndarray


def spelling_alphabet(codes: np.ndarray) -> np.ndarray:
    """Map letters and spaces to the model's alphabet, where a Greek letter represents each non-ASCII class."""
    mapped = codes.copy()
    non_ascii = np.flatnonzero(codes > _ASCII_END)
    mapped[non_ascii] = ord("α") + codes[non_ascii] % _LETTER_CLASSES
    return mapped


def deobfuscate(texts: pa.Array, model: CharModel | None) -> pa.Array:
    """Lowercase ``texts`` and replace obfuscated words with their most likely spelling.

    ``texts`` must not contain nulls. Decoding is skipped if ``model`` is None.
    """
    codes, offsets = to_code_points([f"{text.lower()}\n" for text in texts.to_pylist()])
    deleted = np.zeros(len(codes), bool)
    if model is not None:
        masks, starts, lengths = _find_obfuscated_spans(codes)
        short_spans = np.flatnonzero(lengths <= _MAX_BATCHED_LENGTH)
        long_spans = np.flatnonzero(lengths > _MAX_BATCHED_LENGTH)
        short_batches = (
            short_spans[i : i + _LATTICE_BATCH_SIZE]
            for i in range(0, len(short_spans), _LATTICE_BATCH_SIZE)
        )
        for batch in (*short_batches, *long_spans[:, None]):
            indices = concat_ranges(starts[batch], lengths[batch])
            candidates, costs = _build_lattice(
                codes[indices], _ObfuscationMasks(*(mask[indices] for mask in masks))
            )
            if lengths[batch[0]] > _MAX_BATCHED_LENGTH:
                codes[indices] = _viterbi_single(candidates, costs, model)
            else:
                codes[indices] = _viterbi(candidates, costs, lengths[batch], model)
            deleted[indices] = codes[indices] == _EPSILON_CODE
    decoded = from_code_points(codes[~deleted])
    offsets -= np.searchsorted(np.flatnonzero(deleted), offsets)
    return pa.array(
        [decoded[start : end - 1] for start, end in zip(offsets, offsets[1:])],
        pa.string(),
    )


def _find_obfuscated_spans(
    codes: np.ndarray,
) -> tuple[_ObfuscationMasks, np.ndarray, np.ndarray]:
    """Return the obfuscation masks, and the starts and lengths of words that contain a letter and look obfuscated."""
    ascii_codes = np.minimum(codes, _ASCII_END).astype(np.uint8)
    letter = is_letter(codes)
    inner_only = _char_mask(ascii_codes, INNER_ONLY_SYMBOLS)
    word_char = letter | (_char_mask(ascii_codes, "".join(LEETSPEAK)) & ~inner_only)
    wordlike = word_char | (
        inner_only
        & shift_array(word_char | (inner_only & shift_array(word_char, -1)), -1)
    )
    prev_wordlike = shift_array(wordlike, 1)
    next_wordlike = shift_array(wordlike, -1)

    isolated = wordlike & ~prev_wordlike & ~next_wordlike
    letter_gap = (
        (ascii_codes == SPACE) & shift_array(isolated, 1) & shift_array(isolated, -1)
    )
    spelt_out = letter_gap & (shift_array(letter_gap, 2) | shift_array(letter_gap, -2))
    separator = spelt_out | (
        _char_mask(ascii_codes, SEPARATORS + "*") & prev_wordlike & next_wordlike
    )
    repeat = wordlike & (codes == shift_array(codes, 1))
    masks = _ObfuscationMasks(wordlike & ~letter, separator, repeat)

    # One doubled letter is ordinary spelling; a tripled one, or two doubled ones in a row, is not.
    suspicious = (
        masks.symbol
        | separator
        | (repeat & (shift_array(repeat, 1) | shift_array(repeat, 2)))
    )
    in_word = wordlike | separator
    spans = np.flatnonzero(in_word != shift_array(in_word, 1)).reshape(-1, 2)
    spans = spans[
        np.unique(
            np.searchsorted(spans[:, 0], np.flatnonzero(suspicious), side="right") - 1
        )
    ]
    starts = spans[:, 0]
    lengths = spans[:, 1] - spans[:, 0]
    has_letter = np.logical_or.reduceat(
        letter[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)[:-1]
    )
    return masks, starts[has_letter], lengths[has_letter]


def _char_mask(ascii_codes: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(ascii_codes.tobytes().translate(table), bool)


def _build_lattice(
    codes: np.ndarray, masks: _ObfuscationMasks
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidates (keep, delete, substitute) and their channel costs, infinite if disallowed."""
    letters = _CANDIDATE_LETTERS[np.minimum(codes, _ASCII_END)]
    candidates = np.column_stack([codes, np.full_like(codes, _EPSILON_CODE), letters])
    separator_costs = np.where(codes == SPACE, 0.0, MARK_DELETION_COST)
    costs = np.column_stack(
        [
            np.where(masks.symbol, LITERAL_SYMBOL_COST, 0.0),
            np.select(
                [masks.separator, masks.repeat],
                [separator_costs, REPEAT_DELETION_COST],
                np.inf,
            ),
            np.where(masks.symbol[:, None] & (letters > 0), SUBSTITUTION_COST, np.inf),
        ]
    )
    return candidates, costs


def _viterbi(
    candidates: np.ndarray,
    channel_costs: np.ndarray,
    lengths: np.ndarray,
    model: CharModel,
) -> np.ndarray:
    """Return the code points on the lowest-cost paths through concatenated lattices of the given lengths.

    All lattices are decoded in lockstep. A state is a lattice position and its n-gram history.
    """
    position = lengths_to_offsets(lengths)[:-1]
    end = position + lengths
    history = np.zeros((len(lengths), ORDER - 1), np.uint32)
    history[:, -1] = SPACE
    cost = np.zeros(len(lengths))
    active = np.arange(len(lengths))
    backpointers = []
    while len(active):
        state, choice = np.nonzero(np.isfinite(channel_costs[position[active]]))
        parent = active[state]
        char_index, end = position[parent], end[parent]
        code = candidates[char_index, choice]
        history, lm_cost = _advance_histories(history[parent], code, model)
        cost = cost[parent] + channel_costs[char_index, choice] + lm_cost

        # At the end of a lattice, add the word boundary cost and merge all paths into one final state.
        is_final = char_index + 1 == end
        if is_final.any():
            cost[is_final] += _advance_histories(
                history[is_final], np.full(is_final.sum(), SPACE, np.uint32), model
            )[1]
            history[is_final] = 0
        best = _argmin_per_state(
            hash_rows(np.column_stack([char_index.astype(np.uint32), history])), cost
        )
        position = char_index[best] + 1
        end = end[best]
        history = history[best]
        cost = cost[best]
        backpointers.append(
            (parent[best], char_index[best], code[best], np.flatnonzero(is_final[best]))
        )
        active = np.flatnonzero(~is_final[best])

    decoded = np.empty(len(candidates), np.uint32)
    path = np.empty(0, np.int64)
    for parent, char_index, code, final_states in reversed(backpointers):
        path = np.concatenate([path, final_states])
        decoded[char_index[path]] = code[path]
        path = parent[path]
    return decoded


def _viterbi_single(
    candidates: np.ndarray, channel_costs: np.ndarray, model: CharModel
) -> list[int]:
    """Decode one lattice as :func:`_viterbi` does. Transitions are cached because long spans tend to be repetitive."""

    @lru_cache(1 << 12)
    def get_transitions(histories: tuple, options: tuple) -> list[tuple]:
        arcs = [(history, *option) for history in histories for option in options]
        prev_history, code, cost = zip(*arcs)
        next_history, lm_cost = _advance_histories(
            np.array(prev_history, np.uint32), np.array(code, np.uint32), model
        )
        return list(
            zip(
                prev_history,
                code,
                cost,
                lm_cost.tolist(),
                map(tuple, next_history.tolist()),
            )
        )

    # Map each history to (lowest cost, best path), where a path is a linked list of (last code point, previous path).
    states = {(*[0] * (ORDER - 2), SPACE): (0.0, None)}
    positions = (
        zip(codes.tolist(), costs.tolist())
        for codes, costs in zip(candidates, channel_costs)
    )
    for options in chain(positions, [[(SPACE, 0.0)]]):
        prev_states, states = states, {}
        allowed = tuple(option for option in options if option[1] < np.inf)
        for prev_history, code, cost, lm_cost, next_history in get_transitions(
            tuple(prev_states), allowed
        ):
            path_cost, path = prev_states[prev_history]
            if (
                next_history not in states
                or path_cost + cost + lm_cost < states[next_history][0]
            ):
                states[next_history] = path_cost + cost + lm_cost, (code, path)

    decoded, (_, (_, path)) = [], min(states.values(), key=lambda state: state[0])
    while path:
        code, path = path
        decoded.append(code)
    return decoded[::-1]


def _advance_histories(
    history: np.ndarray, codes: np.ndarray, model: CharModel
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each history by one code point, and return the new histories and their language model costs."""
    ngrams = np.column_stack(
        [history, spelling_alphabet(np.where(is_letter(codes), codes, SPACE))]
    )
    skipped = (codes == _EPSILON_CODE) | (ngrams[:, -2:] == SPACE).all(axis=1)
    return np.where(skipped[:, None], history, ngrams[:, 1:]), np.where(
        skipped, 0.0, model.costs(ngrams)
    )


def _argmin_per_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    by_cost = np.argsort(costs, kind="stable")
    return np.sort(by_cost[np.unique(states[by_cost], return_index=True)[1]])
