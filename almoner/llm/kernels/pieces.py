"""Batch tokenization that deduplicates text pieces and encodes each distinct piece once.

Texts are split only where byte-level pre-tokenizers would also split them: at the start of
whitespace, and between an ASCII letter and a punctuation mark. Most pieces are then words that are
already cached.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almoner.llm.kernels.arrays import unflatten_bytes, flatten_bytes, lists

TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PIECES_PER_BATCH = 10_000
# UTF-8 lead bytes of non-ASCII whitespace: U+0085 and U+00A0 (2 bytes), U+1680 to U+3000 (3 bytes).
_SPACE_LEAD_OF_TWO = 0xC2
_SPACE_LEADS_OF_THREE = (0xE1, 0xE2, 0xE3)

PieceEncoder = Callable[[list[str]], list[list[int]]]


def find_piece_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a new piece."""
    boundary_pairs = np.zeros((256, 256), bool)
    boundary_pairs[0x21:, list(b" \n")] = True
    boundary_pairs[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = boundary_pairs.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[2:] &= data[:-2] != _SPACE_LEAD_OF_TWO
    for lead_byte in _SPACE_LEADS_OF_THREE:
        is_boundary[3:] &= data[:-3] != lead_byte
    return is_boundary


class PieceCache:
    """Caches the token IDs of pieces in two Arrow arrays.

    When the cache exceeds ``max_bytes``, all pieces outside the current batch are evicted.
    """

    def __init__(self, encode_pieces: PieceEncoder, max_bytes: int = 48 << 20):
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.append(find_piece_boundaries(data), True)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = unflatten_bytes(data, piece_offsets).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return lists(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        piece_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[hits]] = hits

        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        chunks = (
            misses[start : start + _PIECES_PER_BATCH]
            for start in range(0, len(misses), _PIECES_PER_BATCH)
        )
        encoded = (
            self._encode_pieces(chunk.cast(pa.string()).to_pylist()) for chunk in chunks
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(pa.array(ids, TOKEN_IDS_TYPE) for ids in encoded)]
        )
        self._pieces = pa.concat_arrays([self._pieces, misses])

        ids = self._ids.take(cache_indices)
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._pieces, self._ids = pieces, ids
        return ids
