import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybreak.llm import jobs, word_encoder
from daybreak.llm.differencing import Piece, pack_windows, partition
from daybreak.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from daybreak.llm.word_encoder import WordEncoder
from tests.llm.corpora import make_documents_df, generate_text, with_clashing_columns

FRAGMENTS = [
    "the",
    "The",
    "ÜBER",
    "straße",
    "été",
    "é",
    "ΟΔΟΣ",
    "λογος",
    "да",
    "İ",
    "語",
    "😀",
    "42",
    "'s",
    "'LL",
    ".",
    ",",
    "...",
    "-",
    " ",
    " ",
    "\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x00",
    "\x85",
    " ",
    " ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "$$$",
    "_",
    "\\",
    "~",
    "@x.7",
    "'",
    "<",
    "\x7f",
]


def read_tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(read_tokenizer_file(), "<u2")


def reference_bin_loads(lengths: list[int], num_bins: int) -> list[int]:
    tuples = [
        (index, [0] * (num_bins - 1) + [length]) for index, length in enumerate(lengths)
    ]
    while len(tuples) > 1:
        (index, first), (_, second), *tuples = sorted(
            tuples, key=lambda entry: (entry[1][0] - entry[1][-1], entry[0])
        )
        tuples.append((index, sorted(a + b for a, b in zip(first, reversed(second)))))
    return [load for load in tuples[0][1] if load]


def group_contiguous_pieces(
    pieces: list, group_col: str, offset_col: str
) -> dict[int, list]:
    """Group pieces by ``group_col``, asserting that each group starts at offset 0 and has no gaps or overlaps."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        group = groups[piece[group_col]]
        assert piece.length > 0 and piece[offset_col] == (
            group[-1][offset_col] + group[-1].length if group else 0
        )
        group.append(piece)
    return groups


def unpack_token_ids(pieces: list) -> list[int]:
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=8,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert encoder.by_words
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_encoding_is_unchanged_when_cache_is_full(ids_of, monkeypatch):
    monkeypatch.setattr(word_encoder, "_REMEMBERED_PIECES", 100)
    small_cache_encoder = WordEncoder(read_tokenizer_file(), "<u2")
    for text in (generate_text(300, seed) for seed in (1, 2, 1)):
        assert np.frombuffer(
            small_cache_encoder.encode(pa.array([text]))[0].as_py(), "<u2"
        ).tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer_json = read_tokenizer_file("byte_bpe_50k.json")
    text = "Two  words,\nand more"
    (encoded,) = WordEncoder(tokenizer_json, "<u4").encode(pa.array([text])).to_pylist()
    assert (
        np.frombuffer(encoded, "<u4").tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text).ids
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=40), st.integers(2, 9))
def test_differencing_matches_reference_implementation(lengths, num_bins):
    windows = partition(
        [Piece(length, item) for item, length in enumerate(lengths)], num_bins
    )
    assert sorted(load for load, _ in windows) == reference_bin_loads(lengths, num_bins)
    assert all(
        load == sum(piece.length for piece in pieces) for load, pieces in windows
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=80), st.sampled_from([0, 0.05, 2]))
def test_windows_cover_each_token_once_within_capacity_and_padding_limits(
    lengths, max_padding
):
    windows = pack_windows(lengths, 32, max_padding)
    tokens = sorted(
        (item, start + n)
        for window in windows
        for length, item, start in window
        for n in range(length)
    )
    assert tokens == [
        (item, n) for item, length in enumerate(lengths) for n in range(length)
    ]
    assert all(0 < sum(piece.length for piece in window) <= 32 for window in windows)
    assert len(windows) <= math.ceil(sum(lengths) * (1 + max_padding) / 32)


def test_packing_adds_windows_before_splitting_items():
    assert sorted(pack_windows([6] * 5, 10, max_padding=1)) == [
        [Piece(6, item)] for item in range(5)
    ]
    assert len(pack_windows([6] * 5, 10, max_padding=0)) == 3


def test_documents_and_sequences_reassemble_regardless_of_partitioning(spark, ids_of):
    texts = {
        doc_id: generate_text(random.Random(doc_id).randint(1, 90), doc_id)
        for doc_id in range(200)
    }
    texts |= {
        200: None,
        201: "",
        202: " \n",
        203: generate_text(30_000, 1),
        204: "a" * 20_000,
        None: "no id",
    }
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts.items()), "start", "ids", "block", "copy"
    )
    packed_df, repacked_df = (
        pack_documents(df, 70_000, sequence_length=256, block_bytes=50_000)
        for df in (docs_df, docs_df.repartition(2))
    )
    pieces = packed_df.collect()
    assert sorted(pieces, key=str) == sorted(repacked_df.collect(), key=str)
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    assert {i: unpack_token_ids(group) for i, group in by_document.items()} == {
        i: [*ids_of(t), 70_000] for i, t in texts.items()
    }
    assembled = assemble_sequences(
        spark.createDataFrame(pieces, packed_df.schema), 7, 256
    ).collect()
    assert {
        row.sequence_id: (unpack_token_ids([row]), row.piece_lengths)
        for row in assembled
    } == {
        sequence_id: (
            (unpack_token_ids(group) + [7] * 256)[:256],
            [piece.length for piece in group],
        )
        for sequence_id, group in group_contiguous_pieces(
            pieces, "sequence_id", "offset"
        ).items()
    }


def test_duplicate_rows_are_fully_packed_without_block_skew(spark):
    docs_df = make_documents_df(spark, [(1, "same")] * 4000)
    pieces = pack_documents(
        docs_df, 1, sequence_length=64, block_bytes=260 * 400
    ).collect()
    assert sum(piece.length for piece in pieces) == 2 * 4000
    assert max(Counter(piece.sequence_id % 10 for piece in pieces).values()) < 500


def test_sample_corpus_packs_with_low_padding_and_few_splits(spark, sample_dir, ids_of):
    texts = dict(
        jobs.read_corpus_table(spark, sample_dir("sf0.01"))
        .select("doc_id", "text")
        .collect()
    )
    pieces = jobs.packed_pieces(spark, sample_dir("sf0.01")).collect()
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in texts.items():
        ids = np.array([*ids_of(text), 1], "<u4")
        assert sum(piece.length for piece in by_document[doc_id]) == len(ids)
        for piece in by_document[doc_id]:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(ids[piece.start :][: piece.length]),
                len(ids),
            )
    loads = [
        group[-1].offset + group[-1].length
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(loads) <= 2048 and sum(loads) > 0.995 * 2048 * len(loads)
    # Naive concatenation would split a document at nearly every sequence boundary.
    assert len(pieces) < len(texts) + len(loads)
