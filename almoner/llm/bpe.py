"""Byte-pair encoding and decoding of a corpus, without a shuffle.

Token IDs and decoded text match the ``tokenizers`` library with no special tokens added or skipped
and no truncation or padding. See ``kernels.prefix_bpe`` for the algorithm.

Each input row produces one output row, including duplicates and rows with a null ``doc_id``. Null
and empty text encode to an empty array, which decodes to an empty string. Runtime is linear in
text length, even for a single long word. Other columns are ignored, and empty input returns no
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from almoner.llm.corpus import text_or_empty
from almoner.llm.kernels import prefix_bpe, tokens
from almoner.llm.vocabulary import broadcast_vocabulary

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode ``(doc_id, text)`` rows as ``(doc_id, ids)``."""
    vocabulary = broadcast_vocabulary(docs_df.sparkSession, tokenizer_path)
    return _select_texts(docs_df).mapInArrow(
        tokens.make_encoder(vocabulary, prefix_bpe.piece_encoder), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` to ``(doc_id, ids, text)``, skipping null and unknown token IDs."""
    vocabulary = broadcast_vocabulary(encoded_df.sparkSession, tokenizer_path)
    token_ids_df = encoded_df.select(_doc_id(), col("ids").cast("array<int>"))
    return token_ids_df.mapInArrow(tokens.make_decoder(vocabulary), _DECODED_SCHEMA)


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass to get the text a model will see."""
    vocabulary = broadcast_vocabulary(docs_df.sparkSession, tokenizer_path)
    encoder = tokens.make_encoder(vocabulary, prefix_bpe.piece_encoder)
    decoder = tokens.make_decoder(vocabulary)
    return _select_texts(docs_df).mapInArrow(
        lambda batches: decoder(encoder(batches)), _DECODED_SCHEMA
    )


def _select_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(_doc_id(), text_or_empty().alias("text"))


def _doc_id() -> Column:
    return col("doc_id").cast("bigint")
