"""Tokenization with a ``tokenizers`` definition, encoding each distinct word only once.

The library spends most of its time normalising and splitting repeated words. If a tokenizer marks word ends
and ignores case and whitespace, a text's token ids are the concatenation of its words' ids. Words are
therefore deduplicated across texts with Arrow, and the library encodes only the new ones. Any other
tokenizer, or one that fails a probe of these assumptions, falls back to encoding whole texts.
"""

import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer, pre_tokenizers

from daybreak.llm.arrays import lengths_to_offsets
from daybreak.llm.tasks import iter_slices

# Lower-case Latin, Greek and Cyrillic letters, which are unchanged by Unicode composition and lower-casing.
_LETTERS = "a-zß-öø-ÿα-ωа-я"
# ASCII punctuation, excluding the characters that start contractions and special tokens.
_MARKS = r"!-&(-/:;=-@\[-`{-~"
_SIMPLE_WORD_PATTERN = f"^[A-Z0-9{_LETTERS}{_MARKS}]+$"
_SIMPLE_PIECE_PATTERN = f"^(?:[{_LETTERS}]+|[0-9]|[{_MARKS}]+)$"
_PROBE_TEXTS = [
    "",
    " The  THE,\tthe.\nit's 42nd... (a-b)!? Über straße, été ΟΔΟΣ λόγος да  語 x\xa0y ",
    string.printable,
]
# Each worker caches the token ids of the first pieces it sees, using about 30 MB.
_REMEMBERED_PIECES = 1_000_000
# Encoding a text takes on the order of a hundred times its size in memory.
_BYTES_PER_CALL = 1 << 16
_WORDS_PER_LINE = 256


class WordEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, without truncation or padding."""

    def __init__(self, definition: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = np.dtype(id_type)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = pa.array([], pa.string())
        self._ids_of_pieces = pa.array([], pa.large_binary())
        self.by_words = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._word_ends = [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
            self._for_plain_words = Tokenizer(self._tokenizer.model)
            self._for_plain_words.pre_tokenizer = pre_tokenizers.Sequence(
                [
                    pre_tokenizers.WhitespaceSplit(),
                    pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
                ]
            )
            probes = pa.array(
                _PROBE_TEXTS
                + [
                    f"a{token}b"
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ]
            )
            self.by_words = self._encode_by_words(probes) == self._encode_whole(probes)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the token ids of each of the non-null ``texts``, as the bytes of an ``id_type`` array."""
        return (
            self._encode_by_words(texts) if self.by_words else self._encode_whole(texts)
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.LargeBinaryArray:
        words = pc.ascii_split_whitespace(texts)
        distinct = words.values.dictionary_encode()
        return _concat_encoded(
            self._encode_words(distinct.dictionary.cast(pa.string())).take(
                distinct.indices
            ),
            words.offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Encode words as cached pieces, since variants in case, digits and punctuation share few distinct pieces."""
        spaced = pc.replace_substring_regex(
            pc.ascii_lower(words), f"[0-9]|[{_MARKS}]+", r" \0 "
        )
        pieces = pc.ascii_split_whitespace(
            pc.if_else(
                pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN), spaced, words
            )
        )
        num_cached = len(self._pieces)
        distinct = pa.concat_arrays([self._pieces, pieces.values]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids_of_pieces, self._encode_pieces(distinct.dictionary[num_cached:])]
        )
        self._pieces, self._ids_of_pieces = (
            distinct.dictionary[:_REMEMBERED_PIECES],
            ids[:_REMEMBERED_PIECES],
        )
        return _concat_encoded(ids.take(distinct.indices[num_cached:]), pieces.offsets)

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeBinaryArray:
        is_plain = pc.match_substring_regex(pieces, _SIMPLE_PIECE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded = pa.concat_arrays(
            [
                self._encode_plain(pieces.filter(is_plain)),
                self._encode_whole(pieces.filter(~is_plain)),
            ]
        )
        return encoded.take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _encode_plain(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Encode already normalised words by batching them into lines and splitting the ids at end-of-word tokens."""
        line_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_LINE), len(words)
        ).astype(np.int32)
        ids, _ = self._ids(
            self._for_plain_words,
            pc.binary_join(pa.ListArray.from_arrays(line_offsets, words), " "),
        )
        end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        return (
            _to_binary_array(ids, np.append(0, end_offsets))
            if len(end_offsets) == len(words)
            else self._encode_whole(words)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.LargeBinaryArray:
        return _to_binary_array(*self._ids(self._tokenizer, texts))

    def _ids(
        self, tokenizer: Tokenizer, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and each text's offset into them."""
        ids, lengths = [np.empty(0, self._id_type)], []
        for batch in iter_slices(texts, _BYTES_PER_CALL):
            batch_ids = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch.to_pylist(), add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), self._id_type))
            lengths += map(len, batch_ids)
        return np.concatenate(ids), lengths_to_offsets(lengths)


@lru_cache(1)
def worker_encoder(definition: Broadcast, id_type: str) -> WordEncoder:
    """Return the encoder a Python worker caches for one job. Threading is off by default, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition.value, id_type)


def _concat_encoded(
    encoded: pa.LargeBinaryArray, group_offsets: pa.Array
) -> pa.LargeBinaryArray:
    """Concatenate the ``encoded`` values between each pair of consecutive ``group_offsets``."""
    _, offsets, data = encoded.buffers()
    return _to_binary_array(
        np.frombuffer(data, np.uint8),
        np.frombuffer(offsets, np.int64)[group_offsets.to_numpy()],
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
