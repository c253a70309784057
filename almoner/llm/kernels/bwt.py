"""Repeated substring detection by merging per-shard Burrows-Wheeler transforms (BWTs).

Suffixes are only sorted within a shard. The BWTs are merged by iteratively refining their
interleave (Holt and McMillan, 2014). The pass that separates two adjacent rows gives the length of
their longest common prefix, or LCP (Egidi and Manzini, 2017).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from almoner.llm.kernels.arrays import sizes_to_offsets

END_SYMBOL = 0
_MAX_SHARD_BITS = 21


def shard_text(strings: Sequence[bytes]) -> np.ndarray:
    """Concatenate the strings, incrementing each byte and terminating each with ``END_SYMBOL``.

    UTF-8 never contains 0xFF, so only the terminators wrap around to zero.
    """
    return np.frombuffer(b"\xff".join([*strings, b""]), np.uint8) + np.uint8(1)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by prefix doubling. Terminators are ordered by position."""
    size, bits = len(text), len(text).bit_length()
    if bits > _MAX_SHARD_BITS:
        raise ValueError(f"a shard of {size} bytes is too large")
    depth = (63 - bits) // 8
    position_mask = (1 << bits) - 1

    prefixes, symbols = text.astype(np.int64), text
    for shift in range(1, depth):
        symbols = np.roll(text, -shift) * (symbols != END_SYMBOL)
        prefixes = prefixes << 8 | symbols
    rows = np.arange(size)
    packed = np.sort(prefixes << bits | rows)
    is_terminated = (packed >> bits) & 0xFF == END_SYMBOL

    suffixes = np.empty_like(rows)
    ranks = np.empty_like(rows)
    while len(rows):
        keys = packed >> bits
        starts = packed & position_mask
        is_first = (np.diff(keys, prepend=-1) != 0) | is_terminated
        suffixes[rows], ranks[starts] = starts, np.maximum.accumulate(rows * is_first)
        is_tied = ~(is_first & np.append(is_first[1:], True))
        rows, starts = rows[is_tied], starts[is_tied]
        packed = np.sort(
            (ranks[starts] << bits | ranks[starts + depth]) << bits | starts
        )
        depth, is_terminated = 2 * depth, False
    return suffixes


class Interleave:
    """Merged row order of several BWTs, sorted up to the prefix length compared so far.

    ``rows`` holds global row indices, each identifying a shard and a row within it. ``common``
    holds the known LCP length of each row and its predecessor. Rows that are still tied form a
    block.
    """

    def __init__(self, bwts: Sequence[np.ndarray]):
        offsets = sizes_to_offsets([len(bwt) for bwt in bwts])
        orders = (bwt.argsort(kind="stable") for bwt in bwts)
        inverse_lf = np.concatenate(
            [offset + order for offset, order in zip(offsets, orders)]
        )
        self._preceding = np.concatenate(bwts)
        self._longer = np.empty_like(inverse_lf)
        self._longer[inverse_lf] = np.arange(len(inverse_lf))

        symbol_order = self._preceding.argsort(kind="stable")
        first_symbols = self._preceding[symbol_order]
        self.rows = self._longer[symbol_order]
        self._n_ends = np.count_nonzero(first_symbols == END_SYMBOL)
        self._opens_block = (first_symbols == END_SYMBOL) | (
            first_symbols != np.roll(first_symbols, 1)
        )
        self.common = (~self._opens_block).astype(np.uint16)

    def refine(self, n_passes: int) -> None:
        """Extend the sorted prefix by one symbol per pass."""
        for _ in range(n_passes):
            self._deal(
                self._preceding,
                self._longer,
                slice(self._n_ends, None),
                self._n_ends,
                1,
            )

    def refine_by(self, stride: int, n_passes: int) -> None:
        """Extend the sorted prefix by ``stride`` symbols per pass.

        Exactly ``stride`` symbols must have been compared already, so that a block ID identifies
        a prefix of that length and can be used as a single wide symbol.
        """
        lf_mapping = np.arange(len(self.rows))
        in_bounds = True
        for _ in range(stride):
            in_bounds &= self._preceding[lf_mapping] != END_SYMBOL
            lf_mapping = self._longer[lf_mapping]
        row_to_slot = np.empty_like(lf_mapping)
        row_to_slot[self.rows] = np.arange(len(lf_mapping))
        block_ids = self._blocks()
        targets = row_to_slot[lf_mapping]
        preceding = (block_ids[targets] * in_bounds).astype(
            np.min_scalar_type(block_ids[-1])
        )
        slots = np.flatnonzero(np.bincount(targets[in_bounds]))
        for _ in range(n_passes):
            self._deal(
                preceding, lf_mapping, slots, len(lf_mapping) - len(slots), stride
            )

    def _deal(
        self,
        preceding: np.ndarray,
        lf_mapping: np.ndarray,
        slots: slice | np.ndarray,
        n_at_start: int,
        stride: int,
    ) -> None:
        """Run one stable counting sort of the rows by their preceding symbol.

        This orders the extended suffixes given by ``lf_mapping``, which are written to ``slots``.
        Rows at the start of a string cannot be extended. The remaining slots hold rows whose order
        is already fixed by a terminator.
        """
        order = preceding[self.rows].argsort(kind="stable")[n_at_start:]
        source_blocks = self._blocks()[order]
        self.rows[slots] = lf_mapping[self.rows[order]]
        self._opens_block[slots] |= source_blocks != np.roll(source_blocks, 1)
        self.common += ~self._opens_block * np.uint16(stride)

    def _blocks(self) -> np.ndarray:
        return self._opens_block.astype(np.int32).cumsum(dtype=np.int32)


def merge_transforms(bwts: Sequence[np.ndarray], depth: int, stride: int) -> Interleave:
    """Merge the BWTs into an interleave sorted by the first ``depth`` symbols.

    An LCP length is exact if it is below ``stride`` or reaches ``depth``. Lengths in between are
    underestimated by less than ``stride``.
    """
    interleave = Interleave(bwts)
    interleave.refine(stride - 1)
    interleave.refine_by(stride, depth // stride - 1)
    interleave.refine(depth % stride)
    return interleave


def find_repeated_windows(
    texts: Sequence[np.ndarray], global_positions: np.ndarray, length: int
) -> np.ndarray:
    """Flag each position whose next ``length`` symbols also occur at a lower global position.

    Equal windows form a contiguous interval of merged rows with an LCP of at least ``length``.
    """
    suffix_arrays = [suffix_array(text) for text in texts]
    bwts = [text[suffixes - 1] for text, suffixes in zip(texts, suffix_arrays)]
    merged = merge_transforms(bwts, length, math.isqrt(length))
    offsets = sizes_to_offsets([len(text) for text in texts])
    positions = np.concatenate(
        [offset + suffixes for offset, suffixes in zip(offsets, suffix_arrays)]
    )[merged.rows]

    is_interval_start = merged.common < length
    row_positions = global_positions[positions]
    first_positions = np.minimum.reduceat(
        row_positions, np.flatnonzero(is_interval_start)
    )
    is_repeat = np.empty(len(positions), bool)
    is_repeat[positions] = (
        row_positions > first_positions[np.cumsum(is_interval_start) - 1]
    )
    return is_repeat
