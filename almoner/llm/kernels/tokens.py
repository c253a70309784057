"""Encode and decode batches, building each encoder and decoder only once per Python worker."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import Broadcast
from tokenizers import Tokenizer

from almoner.llm.kernels.arrays import Batches, Kernel, slice_batches_by_size
from almoner.llm.kernels.pieces import PieceCache, PieceEncoder
from almoner.llm.kernels.prefix_bpe import Decoder

_TEXT_BYTES_PER_BATCH = 4 << 20


def library_encoder(definition: str) -> PieceEncoder:
    """Build a ``tokenizers`` encoder, with parallelism disabled because a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    return encode


def make_encoder(
    vocabulary: Broadcast, factory: Callable[[str], PieceEncoder]
) -> Kernel:
    """Build a kernel that replaces the ``text`` column with token ``ids``."""

    def encode(batches: Batches) -> Batches:
        cache = _get_or_build_cached(
            vocabulary, "encoder", lambda definition: PieceCache(factory(definition))
        )
        for batch in slice_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            yield batch.append_column("ids", cache.encode(batch["text"])).drop_columns(
                "text"
            )

    return encode


def make_decoder(vocabulary: Broadcast) -> Kernel:
    """Build a kernel that adds a ``text`` column decoded from ``ids``."""

    def decode(batches: Batches) -> Batches:
        decoder = _get_or_build_cached(vocabulary, "decoder", Decoder)
        for batch in batches:
            yield batch.append_column("text", decoder.decode(batch["ids"]))

    return decode


def _get_or_build_cached(vocabulary: Broadcast, key: str, factory: Callable):
    """Return the object cached under ``key`` in the broadcast value, building it on first use.

    Workers keep broadcast values across tasks, so anything stored in one is reused too.
    """
    cache = vocabulary.value
    if key not in cache:
        cache[key] = factory(cache["definition"])
    return cache[key]
