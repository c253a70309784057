"""Linear-time byte-pair encoding (BPE) by dynamic programming over the prefixes of a word.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
that pair's text. Dropping the last token therefore leaves the encoding of a prefix. Of all tokens
that are suffixes of a prefix, exactly one is compatible with the last token of the preceding text.
An Aho-Corasick automaton enumerates those suffixes, and the last tokens serve as backpointers.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from almoner.llm.kernels.arrays import lists, sizes_to_offsets
from almoner.llm.kernels.pieces import PieceEncoder

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES}
CHAR_TO_BYTE |= {chr(0x100 + n): byte for n, byte in enumerate(_NON_PRINTABLE_BYTES)}

# Code point offset for a word's last character, used if the vocabulary has an end-of-word suffix.
_WORD_END = 0x200


class PrefixEncoder:
    """Encodes words in the byte-level alphabet using the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._end_shift = _WORD_END if suffix else 0
        token_texts = {vocabulary[char]: char for char in CHAR_TO_BYTE}
        token_texts |= {
            vocabulary[char + suffix]: self._ended(char) for char in CHAR_TO_BYTE
        }

        self._pair_ranks: dict[tuple[int, int], int] = {}
        self._origins = {token: (-1, token, token) for token in token_texts}
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
                self._origins[token] = (rank, left, right)
                self._pair_ranks[left, right] = rank

        self._suffixes = ahocorasick.Automaton()
        for token, text in token_texts.items():
            self._suffixes.add_word(text, (token, len(text)))
        self._suffixes.make_automaton()
        self._compatible = lru_cache(maxsize=1 << 17)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return the token IDs of a non-empty word."""
        last_tokens: list[tuple[int, int] | None] = [None] * len(word)
        is_compatible = self._compatible
        for end, match in self._suffixes.iter(self._ended(word)):
            if last_tokens[end] is None:
                token, length = match
                if length > end or is_compatible(last_tokens[end - length][0], token):
                    last_tokens[end] = match

        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _ended(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._end_shift)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE builds both tokens without merging across their boundary.

        Undoes the merges that built them in reverse order. Merges of equal rank apply left to
        right, so a cross-boundary merge wins a tie against the right token only.
        """
        rank_limit = math.inf
        while self._pair_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False


def piece_encoder(definition: str) -> PieceEncoder:
    """Build a piece encoder backed by :class:`PrefixEncoder`.

    The ``tokenizers`` library is only used for normalisation and pre-tokenization.
    """
    config = json.loads(definition)
    encode_word = lru_cache(maxsize=1 << 16)(PrefixEncoder(config["model"]).encode)
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    added_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    split_on_added_tokens = re.compile(f"({added_pattern or '(?!)'})").split
    config_without_merges = config | {
        "model": {"type": "BPE", "vocab": {}, "merges": []}
    }
    tokenizer = Tokenizer.from_str(json.dumps(config_without_merges))
    normalise = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode(piece: str) -> list[int]:
        ids = []
        for segment in split_on_added_tokens(piece):
            if segment in added_tokens:
                ids.append(added_tokens[segment])
            else:
                for word, _ in pre_tokenize(normalise(segment)):
                    ids += encode_word(word)
        return ids

    return lambda pieces: list(map(encode, pieces))


class Decoder:
    """Decodes token IDs to text, including special tokens. Null and unknown IDs are skipped."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        self._byte_level = config["decoder"] is not None
        token_bytes = {
            token_id: self._spell(token) for token_id, token in tokens.items()
        }
        self._spellings = pa.array(
            map(token_bytes.get, range(max(tokens) + 2)), pa.binary()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs to a string, replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._spellings.take(np.minimum(flat_ids, len(self._spellings) - 1))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            lists(tokens, offsets), b"" if self._byte_level else b" "
        )
        return pa.array(
            (text.as_py().decode(errors="replace") for text in joined), pa.string()
        )

    def _spell(self, token: str) -> bytes:
        if self._byte_level and CHAR_TO_BYTE.keys() >= set(token):
            return bytes(CHAR_TO_BYTE[char] for char in token)
        return token.encode()
