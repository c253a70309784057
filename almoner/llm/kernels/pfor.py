"""Patched frame-of-reference (PFOR) coding of uint32 values (Zukowski et al., ICDE 2006).

Each block stores its minimum once, plus the low ``width`` bits of each value's offset from it as
consecutive bit planes. ``width`` is the bit length of a percentile of the offsets. Each offset that
does not fit gets a patch: its position in the block, followed by its high bits in whole bytes.
"""

from __future__ import annotations

import math

import numpy as np

from almoner.llm.kernels.arrays import sizes_to_offsets

BLOCK_SIZE = 256
_PLANE_BYTES = BLOCK_SIZE // 8
_MAX_PATCH_BYTES = 5

INDEX_DTYPE = np.dtype(
    [
        ("base", "<u4"),
        ("width", "u1"),
        ("n_patches", "u1"),
        ("patch_bytes", "u1"),
        ("planes_at", "<u4"),
        ("patches_at", "<u4"),
    ]
)


def pack(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode values as a block index, bit planes and patches. The last value pads its block."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    index = np.zeros(len(blocks), INDEX_DTYPE)
    index["base"] = blocks.min(axis=1)
    blocks -= index["base"][:, None]
    rank = max(0, math.ceil(percentile / 100 * BLOCK_SIZE) - 1)
    index["width"] = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])

    has_plane = _prefix_mask(index["width"], index["width"].max(initial=0))
    planes = np.zeros((*has_plane.shape, _PLANE_BYTES), np.uint8)
    for bit in range(has_plane.shape[1]):
        if bit % 8 == 0:
            octets = (blocks >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(octets & (1 << bit % 8), axis=1, bitorder="little")

    blocks >>= index["width"][:, None]
    block_ids, positions = np.divmod(np.flatnonzero(blocks > 0), BLOCK_SIZE)
    index["n_patches"] = np.bincount(block_ids, minlength=len(blocks))
    index["patch_bytes"] = 1 + (_bit_length(blocks.max(axis=1)) + 7) // 8
    high_bytes = (
        blocks[block_ids, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    patches = np.column_stack([positions.astype(np.uint8), high_bytes])

    index["planes_at"] = sizes_to_offsets(index["width"])[:-1] * _PLANE_BYTES
    index["patches_at"] = sizes_to_offsets(
        index["n_patches"].astype(int) * index["patch_bytes"]
    )[:-1]
    has_byte = _prefix_mask(index["patch_bytes"][block_ids], _MAX_PATCH_BYTES)
    return index, planes[has_plane].ravel(), patches[has_byte]


def unpack(
    index: np.ndarray, all_planes: np.ndarray, all_patches: np.ndarray
) -> np.ndarray:
    """Decode the consecutive blocks in ``index``, reading only the bytes that belong to them."""
    blocks = np.zeros((len(index), BLOCK_SIZE), np.uint32)
    if not len(index):
        return blocks.ravel()

    has_plane = _prefix_mask(index["width"], index["width"].max())
    planes = np.zeros((*has_plane.shape, _PLANE_BYTES), np.uint8)
    stored_planes = all_planes[index["planes_at"][0] :].reshape(-1, _PLANE_BYTES)
    planes[has_plane] = stored_planes[: has_plane.sum()]
    for shift in range(0, has_plane.shape[1], 8):
        octets = np.zeros(blocks.shape, np.uint8)
        for bit, plane in enumerate(planes.swapaxes(0, 1)[shift : shift + 8]):
            octets |= np.unpackbits(plane, axis=1, bitorder="little") * np.uint8(
                1 << bit
            )
        blocks |= octets.astype(np.uint32) << shift

    block_ids = np.repeat(np.arange(len(index)), index["n_patches"])
    has_byte = _prefix_mask(index["patch_bytes"][block_ids], _MAX_PATCH_BYTES)
    patches = np.zeros(has_byte.shape, np.uint8)
    patches[has_byte] = all_patches[index["patches_at"][0] :][: has_byte.sum()]
    blocks[block_ids, patches[:, 0]] |= (
        patches[:, 1:].ravel().view("<u4") << index["width"][block_ids]
    )
    blocks += index["base"][:, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _prefix_mask(counts: np.ndarray, n_columns: int) -> np.ndarray:
    """Return a boolean mask in which the first ``counts[i]`` entries of row ``i`` are true."""
    return np.arange(n_columns) < counts[:, None]
