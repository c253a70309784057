"""Split texts into overlapping word windows and score them with a recurrent network."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almoner.llm.kernels import gru
from almoner.llm.kernels.arrays import (
    Batches,
    slice_batches_by_size,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)

FEATURE_BITS = 18
NGRAM_SIZES = (5, 6, 7)
MAX_WORD_BYTES = 64
_TEXT_BYTES_PER_BATCH = 4 << 20
_CHUNK_BYTES = 1 << 18
_WINDOWS_PER_BATCH = 512
_FEATURES_PER_BATCH = 1 << 16
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_IS_LETTER = np.arange(256) >= 0x80
_IS_LETTER[list((string.ascii_letters + string.digits).encode())] = True
# UTF-8 lead bytes of U+0080 to U+00BF and U+2000 to U+2FFF, mapped to the encoded length in bytes.
_PUNCTUATION_LEAD_BYTES = {0xC2: 2, 0xE2: 3}


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts, with the token offsets of each text in ``bounds``.

    ``tokens`` are indices into ``spellings``, the vocabulary of distinct lowercased words. Its last
    entry is the empty word, which pads short windows.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts into words, defined as runs of letters and digits.

        Runs longer than ``MAX_WORD_BYTES`` are split into several words to cap the work per window.
        """
        words, counts = zip(*map(_split_words, _iter_text_chunks(texts)))
        encoded = pa.chunked_array([*words, pa.array([b""])]).dictionary_encode().chunks
        tokens = np.concatenate([chunk.indices.to_numpy() for chunk in encoded])
        return cls(
            tokens, sizes_to_offsets(np.concatenate(counts)), encoded[-1].dictionary
        )

    def windows(self, width: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding token windows, at least one per text, and each text's window offsets."""
        counts = 1 + -(-np.maximum(np.diff(self.bounds) - width, 0) // stride)
        starts = np.repeat(self.bounds[:-1], counts) + stride * concat_ranges(
            0 * counts, counts
        )
        indices = starts[:, None] + np.arange(width)
        indices[indices >= np.repeat(self.bounds[1:], counts)[:, None]] = -1
        return self.tokens[indices], sizes_to_offsets(counts)


@dataclass(frozen=True)
class HashedFeatures:
    """Word and character n-gram hashes. ``bounds`` has each word's column offsets in ``grams``."""

    whole: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, spellings: pa.Array) -> HashedFeatures:
        """Hash each word, plus n-grams of every size starting at a leading space and each byte."""
        word_hashes, ngram_hashes, sizes = map(
            np.hstack, zip(*map(_hash_words, _iter_text_chunks(spellings)))
        )
        return cls(word_hashes, ngram_hashes, sizes_to_offsets(sizes))

    def take(self, word_ids: np.ndarray) -> HashedFeatures:
        """Return the features of the given words."""
        sizes = self.bounds[word_ids + 1] - self.bounds[word_ids]
        ngram_hashes = self.grams[:, concat_ranges(self.bounds[word_ids], sizes)]
        return HashedFeatures(
            self.whole[word_ids], ngram_hashes, sizes_to_offsets(sizes)
        )


@dataclass(frozen=True)
class WindowModel:
    """Embeddings for hashed words and n-grams, and the GRU that scores windows of them."""

    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    network: gru.Parameters
    window_words: int
    stride: int

    def embed(self, features: HashedFeatures) -> np.ndarray:
        """Concatenate each word's vector with the sum of its n-gram vectors. Padding maps to 0."""
        ngram_sums = np.zeros(
            (len(features.whole), self.gram_vectors.shape[1]), np.float32
        )
        for start in range(0, features.bounds[-1], _FEATURES_PER_BATCH):
            ngram_hashes = features.grams[:, start : start + _FEATURES_PER_BATCH]
            low, high = np.searchsorted(
                features.bounds, [start + 1, start + ngram_hashes.shape[1]]
            )
            offsets = np.maximum(features.bounds[low - 1 : high] - start, 0)
            per_byte = self.gram_vectors.take(ngram_hashes, axis=0).sum(axis=0)
            ngram_sums[low - 1 : high] += np.add.reduceat(per_byte, offsets)
        has_letters = np.diff(features.bounds)[:, None] > 1
        return np.hstack([self.word_vectors[features.whole], ngram_sums]) * has_letters

    def window_logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the network's logit for each token window."""
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        inputs = (embeddings.take(batch.T, axis=0).swapaxes(1, 2) for batch in batches)
        return np.concatenate([gru.forward(self.network, batch)[0] for batch in inputs])

    def score(self, batches: Batches) -> Batches:
        """Replace ``text`` with its highest window ``score`` and that window's first word index."""
        for batch in slice_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            tokenized = TokenizedTexts.of(batch["text"])
            windows, offsets = tokenized.windows(self.window_words, self.stride)
            logits = self.window_logits(
                self.embed(HashedFeatures.of(tokenized.spellings)), windows
            )
            max_indices = segment_argmax(logits, offsets)
            scores = gru.sigmoid(logits[max_indices].astype(np.float64))
            scored = batch.append_column("score", pa.array(scores)).drop_columns("text")
            yield scored.append_column(
                "worst_word", pa.array((max_indices - offsets[:-1]) * self.stride)
            )


def segment_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment. Segments must be non-empty."""
    maxima = np.repeat(np.maximum.reduceat(values, offsets[:-1]), np.diff(offsets))
    indices = np.flatnonzero(values == maxima)
    return indices[np.searchsorted(indices, offsets[:-1])]


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash an array of unsigned 64-bit integers."""
    for _ in range(2):
        values = (values ^ values >> 32) * _GOLDEN_RATIO_64
    return values


def _iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in small chunks, since each input byte needs dozens of bytes of memory."""
    batches = iter([pa.record_batch({"text": texts})])
    return (
        chunk["text"] for chunk in slice_batches_by_size(batches, "text", _CHUNK_BYTES)
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words of all texts and the word count of each text."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    is_letter = _IS_LETTER[data]
    for lead_byte, size in _PUNCTUATION_LEAD_BYTES.items():
        is_letter[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = False
    starts, ends = np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
    n_words = -((starts - ends) // MAX_WORD_BYTES)
    starts = np.repeat(starts, n_words) + MAX_WORD_BYTES * concat_ranges(
        0 * n_words, n_words
    )
    sizes = np.minimum(np.repeat(ends, n_words) - starts, MAX_WORD_BYTES)
    words = unflatten_bytes(data[is_letter], sizes_to_offsets(sizes))
    return words, np.diff(np.searchsorted(starts, offsets))


def _hash_words(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, the n-gram hashes and the n-gram count of each word."""
    empty, space = (pa.scalar(value, pa.binary()) for value in (b"", b" "))
    data, offsets = flatten_bytes(pc.binary_join_element_wise(empty, spellings, space))
    next_eight_bytes = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    remaining = (np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))).view(
        np.uint64
    )
    ngram_hashes = np.empty((len(NGRAM_SIZES), len(data)), np.int32)
    for row, size in enumerate(NGRAM_SIZES):
        hashes = hash_uint64(
            (next_eight_bytes << 64 - 8 * np.minimum(remaining, size)) + size
        )
        ngram_hashes[row] = hashes >> 64 - FEATURE_BITS
    word_hashes = (
        hash_uint64(np.add.reduceat(hashes, offsets[:-1])) >> 64 - FEATURE_BITS
    )
    return word_hashes.astype(np.int32), ngram_hashes, np.diff(offsets)
