"""SentencePiece encoding and decoding of a corpus, using the transducer in ``piece_transducer``."""

import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr

from daybreak.llm.columns import column, text_or_empty
from daybreak.llm.piece_model import parse_model
from daybreak.llm.piece_transducer import PieceTransducer
from daybreak.llm.tasks import with_computed_columns

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is encoded once per slice, so larger slices save work but use more memory.
_SLICE_BYTES = 3 << 20


def load_transducer(model_path: str | None = None) -> PieceTransducer:
    """Load and compile a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The transducer is broadcast, so executors do not need the file. Its size depends only on the vocabulary.
    """
    if model_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "pass the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return _compile_transducer(Path(model_path).read_bytes())


def encode_texts(
    docs_df: DataFrame, transducer: PieceTransducer, *, text_column: str = "text"
) -> DataFrame:
    """Encode each text without truncation, adding ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text. Normalisation can be lossy:
    U+2581 is treated as a space, and some models collapse spaces or remap characters. ``<unk>`` is also
    lossy in models without byte fallback. Null text is treated as empty and has no ids. Duplicate rows get
    identical results, and empty input returns an empty result. Existing columns with these three names are
    overwritten. No shuffle is required.
    """
    transducer_bc = docs_df.sparkSession.sparkContext.broadcast(transducer)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = transducer_bc.value.encode(texts)
        return [
            ids,
            ids.value_lengths(),
            pc.equal(transducer_bc.value.decode(ids), texts.cast(pa.binary())),
        ]

    schema_ddl = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_computed_columns(
        docs_df, text_or_empty(text_column), encode, schema_ddl, _SLICE_BYTES
    )


def decode_ids(
    df: DataFrame, transducer: PieceTransducer, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into ``decoded_text``, overwriting any existing column with that name.

    A null or empty list decodes to an empty string. Control ids are skipped, null and unknown ids are
    treated as ``<unk>``, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    transducer_bc = df.sparkSession.sparkContext.broadcast(transducer)
    ids = coalesce(column(ids_column), array())
    decoded_df = with_computed_columns(
        df,
        ids,
        lambda batch: [transducer_bc.value.decode(batch)],
        "decoded_text binary",
    )
    return decoded_df.withColumn(
        "decoded_text", expr("make_valid_utf8(string(decoded_text))")
    )


@lru_cache(maxsize=1)
def _compile_transducer(model_bytes: bytes) -> PieceTransducer:
    return PieceTransducer(parse_model(model_bytes))
