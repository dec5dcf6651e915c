"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are tokenised map-side and split at multiples of the sequence length. The resulting chunks are
hash-partitioned into blocks of a few million tokens, which mixes the corpus and prevents skew from very large
documents. Each block is then packed by :mod:`~daybreak.llm.differencing`. Token ids go through a single shuffle,
using two bytes each if the vocabulary allows.
"""

import math
import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, octet_length, pmod, xxhash64
from tokenizers import Tokenizer

from daybreak.llm.columns import column, text_or_empty
from daybreak.llm.differencing import pack_windows
from daybreak.llm.tasks import coalesce_batches, prepare_workers
from daybreak.llm.word_encoder import worker_encoder

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
MAX_PADDING = 0.0025
BLOCK_BYTES = 8 << 20

# Larger batches have a smaller proportion of words that the task has not yet encoded.
_ENCODE_BATCH_BYTES = 24 << 20
# Per-document overhead added to the text size, so that many tiny documents cannot overload a block.
_ROW_BYTES = 256
_CHUNKS_PER_BATCH = 1024
_CHUNK_SCHEMA = "draw long, copy long, start long, doc_tokens long, ids binary"
_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    eos_id: int,
    tokenizer_path: str | None = None,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence. Every token is in exactly one piece.

    Each document is tokenised in full and terminated with ``eos_id``. The tokenizer is a ``tokenizers`` file, by
    default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. The output has the id column, ``start`` (token offset in
    the document), ``length``, ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` (position
    in the sequence, contiguous from 0) and the token ``ids`` as little-endian unsigned 32-bit integers.

    Padding is at most ``max_padding`` times the token count, plus one sequence per block of about ``block_bytes``
    of text. A document that fits in one sequence is split only when needed to meet that bound. If document ids
    are unique, the result does not depend on how ``docs`` is partitioned.

    Null or empty text is encoded as just ``eos_id``. All rows are packed, including those with null or duplicate
    ids. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    total_bytes = docs.agg(
        F.sum(coalesce(octet_length(column(text_column)), lit(0)) + _ROW_BYTES)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    tokenizer_json = Path(
        tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    ).read_text("utf-8")
    token_dtype = (
        "<u2"
        if max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )

    def pack(block: pa.Table) -> pa.Table:
        return _pack_block(block, num_blocks, token_dtype, sequence_length, max_padding)

    return (
        _tokenize_into_chunks(
            texts, tokenizer_json, np.array([eos_id], token_dtype), sequence_length
        )
        .withColumn("block", pmod(xxhash64("draw", "copy", "start"), num_blocks))
        .groupBy("block")
        .applyInArrow(pack, f"{texts.schema[:1].toDDL()}, {_PIECE_SCHEMA}")
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded with ``pad_id`` and ``piece_lengths`` for the attention mask."""
    padding_expr = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', int({sequence_length} - tokens)))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("sort_array(collect_list(struct(offset, length, ids))) AS pieces"),
            expr("sum(length) AS tokens"),
        )
        .selectExpr(
            "sequence_id",
            f"aggregate(pieces.ids, X'', (so_far, next) -> so_far || next) || {padding_expr} AS ids",
            "pieces.length AS piece_lengths",
        )
    )


def _tokenize_into_chunks(
    texts: DataFrame, tokenizer_json: str, eos: np.ndarray, max_length: int
) -> DataFrame:
    """Tokenise each document into chunks of at most ``max_length`` tokens.

    Documents are identified by ``draw`` (a hash of the id and text) and ``copy`` (a salt). The salt is 0 unless
    the task has already seen the same row, so duplicate rows are also distributed across blocks.
    """
    prepare_workers(texts.sparkSession)
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(tokenizer_json)
    itemsize = eos.itemsize
    schema = f"{texts.schema[:1].toDDL()}, {_CHUNK_SCHEMA}"

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        hash_counts = Counter()
        for batch in coalesce_batches(batches, _ENCODE_BATCH_BYTES):
            encoded = worker_encoder(tokenizer_broadcast, eos.dtype.str).encode(
                batch["text"]
            )
            chunks = []
            for row_index, doc_hash in enumerate(batch["draw"].to_pylist()):
                ids = encoded[row_index].as_py() + eos.tobytes()
                salt = (
                    hash_counts[doc_hash]
                    and (partition_id << 32) + hash_counts[doc_hash]
                )
                hash_counts[doc_hash] += 1
                for start in range(0, len(ids) // itemsize, max_length):
                    chunk_bytes = ids[
                        start * itemsize : (start + max_length) * itemsize
                    ]
                    chunks.append(
                        (
                            row_index,
                            doc_hash,
                            salt,
                            start,
                            len(ids) // itemsize,
                            chunk_bytes,
                        )
                    )
            for batch_start in range(0, len(chunks), _CHUNKS_PER_BATCH):
                yield _with_document_ids(
                    batch,
                    chunks[batch_start : batch_start + _CHUNKS_PER_BATCH],
                    _CHUNK_SCHEMA,
                )
            pa.default_memory_pool().release_unused()

    return texts.withColumn("draw", xxhash64("id", "text")).mapInArrow(
        tokenize_partition, schema
    )


def _pack_block(
    chunks: pa.Table,
    num_blocks: int,
    token_dtype: str,
    sequence_length: int,
    max_padding: float,
) -> pa.Table:
    """Pack one block and return its pieces. Block b uses sequence ids b, b + ``num_blocks``, and so on."""
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("draw", "copy", "start")]
    ).combine_chunks()
    ids = [
        np.frombuffer(chunk_bytes, token_dtype)
        for chunk_bytes in chunks["ids"].to_pylist()
    ]
    starts = chunks["start"].to_pylist()
    doc_lengths = chunks["doc_tokens"].to_pylist()
    pieces = []
    sequence_id = chunks["block"][0].as_py()
    for window in pack_windows(list(map(len, ids)), sequence_length, max_padding):
        offset = 0
        for size, row_index, start in window:
            piece_bytes = ids[row_index][start : start + size].astype("<u4").tobytes()
            pieces.append(
                (
                    row_index,
                    starts[row_index] + start,
                    size,
                    doc_lengths[row_index],
                    sequence_id,
                    offset,
                    piece_bytes,
                )
            )
            offset += size
        sequence_id += num_blocks
    return pa.Table.from_batches(
        [_with_document_ids(chunks.to_batches()[0], pieces, _PIECE_SCHEMA)]
    )


def _with_document_ids(
    source: pa.RecordBatch, records: list[tuple], schema: str
) -> pa.RecordBatch:
    """Build a batch from ``records`` (a row index, then the ``schema`` fields), mapping indices to ``source`` ids."""
    row_indices, *columns = map(pa.array, zip(*records))
    return pa.record_batch(
        [source["id"].take(row_indices), *columns], ["id", *schema.split()[::2]]
    )
