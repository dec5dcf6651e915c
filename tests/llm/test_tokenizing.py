import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from daybreak.llm import jobs, piece_model
from daybreak.llm.piece_transducer import PieceTransducer
from daybreak.llm.tokenizing import (
    DEFAULT_MODEL,
    decode_ids,
    encode_texts,
    load_transducer,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "   ",
    " lead",
    "trail  ",
    "a" * 301,
    "=" * 77,
    " " * 41 + "x",
    "tab\there\r\n\n",
    "<s></s><unk><0x41>",
    "日本語のテキスト",
    "🙂👩‍👩‍👧\U0010ffff",
    "nul\0byte",
    "12,345.678",
    "naïve café",
    "é",
    "﻿ ",
]

# Whitespace, plus characters that NFKC normalization removes, expands or composes with adjacent characters.
NORMALIZATION_CHARS = [
    " ",
    " ",
    "▁",
    "\t",
    "\n",
    "\x01",
    "\u3000",
    "¨",
    "ﬁ",
    "㍿",
    "Ａ",
    "e",
    "\u0301",
    "\u0323",
    "ｶ",
    "ﾞ",
    "ᄀ",
    "ᅡ",
]


@pytest.fixture(scope="module")
def content():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


def field(field_number: int, value: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(value)]) + value


def encode_vocab_entry(text: str, score: float, kind: int) -> bytes:
    return field(1, field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, kind))


def assert_same_ids(model: bytes, texts: list[str]) -> None:
    encoded = (
        PieceTransducer(piece_model.parse_model(model))
        .encode(pa.array(texts))
        .to_pylist()
    )
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert [
        text
        for text, ids, expected_ids in zip(texts, encoded, expected, strict=True)
        if ids != expected_ids
    ][:5] == []


def generate_random_texts(fragments: list[str], count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(count)]


def generate_texts_from_pieces(processor, count: int) -> list[str]:
    rng = random.Random(0)
    id_sequences = (
        [rng.randrange(259, rng.choice([1000, 32000])) for _ in range(6)]
        for _ in range(count)
    )
    return [
        "".join(map(processor.id_to_piece, ids)).replace("▁", " ")
        for ids in id_sequences
    ]


def test_ids_match_sentencepiece_and_round_trip(library):
    texts = EDGE_CASE_TEXTS + generate_texts_from_pieces(library, 20_000)
    ids = load_transducer().encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert load_transducer().decode(ids[1:]).to_pylist() == [
        text.encode() for text in texts[1:]
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" ▁ab\n"), min_size=1, max_size=5))
def test_ids_match_sentencepiece_for_arbitrary_text(library, texts):
    assert load_transducer().encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_unigram_model_selects_most_likely_segmentation(content, library):
    # Reuse the vocabulary with random log-probabilities, marked as a unigram model with byte fallback.
    rng = random.Random(0)
    pieces = piece_model.parse_model(content).pieces
    unigram = b"".join(
        encode_vocab_entry(piece.text, rng.randrange(-16384, -4096) / 1024, piece.kind)
        for piece in pieces
    )
    unigram += field(2, b"\x18\x01\x98\x02\x01")
    assert_same_ids(
        unigram, EDGE_CASE_TEXTS + generate_texts_from_pieces(library, 3000)
    )
    with pytest.raises(ValueError, match="user-defined"):
        piece_model.parse_model(
            unigram + encode_vocab_entry("<sep>", 0, piece_model.USER_DEFINED)
        )


@pytest.mark.parametrize(
    ("rules", "squeeze", "lead"),
    [("nmt_nfkc", 1, 1), ("nmt_nfkc", 0, 1), ("nfkc_cf", 1, 0)],
)
def test_character_and_whitespace_normalization_match_sentencepiece(
    content, rules, squeeze, lead
):
    normalizer_proto = SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    model = content + normalizer_proto + field(3, bytes([24, lead, 32, squeeze, 40, 1]))
    unicode_ranges = [
        "".join(map(chr, range(start, start + 64))) for start in range(0, 0x3400, 64)
    ]
    assert_same_ids(
        model,
        EDGE_CASE_TEXTS
        + unicode_ranges
        + generate_random_texts(NORMALIZATION_CHARS, 4000),
    )


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc"])
def test_user_defined_pieces_are_not_normalized_or_merged(content, rules):
    symbols = ["<sep>", "<sep>x", "\n", "\n\n", "ﬁ!", "▁<b>", "\u0301x", "hethe"]
    model = content + b"".join(
        encode_vocab_entry(symbol, 0, piece_model.USER_DEFINED) for symbol in symbols
    )
    model += SentencePieceNormalizer(rule_name=rules).serialized_model_proto() + field(
        3, bytes([24, 1, 40, 1])
    )
    assert_same_ids(
        model,
        EDGE_CASE_TEXTS
        + generate_random_texts(
            [*NORMALIZATION_CHARS, *symbols, "<b>", "<sep", "x", "!", "the", "t"], 6000
        ),
    )


def test_consecutive_unknown_characters_merge_without_byte_fallback(content):
    pieces = [
        piece
        for piece in piece_model.parse_model(content).pieces
        if piece.kind != piece_model.BYTE
    ]
    model = b"".join(
        encode_vocab_entry(piece.text, piece.score, piece.kind) for piece in pieces
    ) + field(2, b"\x18\x02")
    assert_same_ids(
        model + field(3, bytes([24, 0])),
        EDGE_CASE_TEXTS
        + generate_random_texts(["\n", "\U0010ffff", " ", "a", "the"], 2000),
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (0, None),
        (1, generate_text(300_000, 1)),
        (None, "twice"),
        (None, "twice"),
        (2, "a▁b"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "token_ids")
    decoded = decode_ids(
        encode_texts(docs_df, load_transducer()), load_transducer()
    ).collect()
    assert [row.decoded_text for row in decoded] == [
        "",
        rows[1][1],
        "twice",
        "twice",
        "a b",
    ]
    assert [row.round_trip for row in decoded] == [True, True, True, True, False]
    assert (decoded[0].token_ids, decoded[0].n_tokens) == ([], 0)
    assert preserves_clashing_columns(decoded)


def test_decoding_handles_null_special_and_invalid_ids(spark, library):
    id_sequences = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [0],
        [None, 99_999],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = decode_ids(
        spark.createDataFrame([(ids,) for ids in id_sequences], "token_ids array<int>"),
        load_transducer(),
    )
    assert [row.decoded_text for row in decoded_df.collect()] == [
        "",
        "",
        "hi",
        "⁇ ",
        "⁇  ⁇ ",
        "�",
    ]


def test_ids_match_sentencepiece_for_sample_corpus(spark, sample_dir, library):
    encoded = collect_by_id(jobs.piece_encoding(spark, sample_dir("sf0.01")))
    for row in jobs.read_corpus_table(spark, sample_dir("sf0.01")).collect():
        assert (encoded[row.doc_id].token_ids, encoded[row.doc_id].round_trip) == (
            library.encode(row.text),
            True,
        )
