"""Kernels that compute, summarise and compare 64-bit SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from almoner.kernels import stars
from almoner.llm.kernels.arrays import Batches, Kernel

FINGERPRINT_BITS = 64
_ROWS_PER_BATCH = 1 << 16
_LINKS_PER_BATCH = 1 << 19


def compute_simhash(text: bytes, shingle_size: int, seed: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, n, None) for n in range(min(shingle_size, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _ROWS_PER_BATCH):
        bit_counts += _unpack_bits(hashes[start : start + _ROWS_PER_BATCH]).sum(
            axis=0, dtype=np.int32
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def make_fingerprinter(shingle_size: int, seed: int) -> Kernel:
    """Build a kernel that replaces the binary ``text`` column with its SimHash ``fingerprint``."""

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                compute_simhash(text.as_py(), shingle_size, seed)
                for text in batch["text"]
            ]
            other_columns = batch.drop_columns("text")
            yield other_columns.append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    return fingerprint_batches


def count_bit_pairs(batches: Batches) -> Batches:
    """Yield one row per task counting, for each pair of bits, the fingerprints with both set."""
    pair_counts = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for batch in batches:
        bits = _unpack_bits(batch["fingerprint"].to_numpy()).astype(np.float64)
        pair_counts += bits.T @ bits
    yield pa.record_batch({"counts": [pair_counts.ravel().astype(np.int64)]})


def make_candidate_verifier(max_distance: int) -> Kernel:
    """Build a kernel that turns ``(mask, key, members)`` buckets into near-duplicate edges.

    Pairs within Hamming distance ``max_distance`` are contracted into stars, which preserves their
    connected components. Members that only probe a bucket are compared with the members indexed
    under its key, but not with each other.
    """

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
            members = batch["members"].flatten().to_numpy()
            is_probe = (
                members & batch["mask"].to_numpy()[bucket_ids]
                != batch["key"].to_numpy()[bucket_ids]
            )
            probes_last = np.lexsort((is_probe, bucket_ids))
            members = members[probes_last]
            bucket_ends = np.cumsum(sizes)[bucket_ids]
            indexed_rows = np.flatnonzero(~is_probe[probes_last])
            for offset in range(1, sizes.max(initial=0)):
                indexed_rows = indexed_rows[
                    indexed_rows + offset < bucket_ends[indexed_rows]
                ]
                a = members[indexed_rows]
                b = members[indexed_rows + offset]
                is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
                yield pa.record_batch({"a": a[is_match], "b": b[is_match]})

    contract_stars = stars.make_star_contractor(_LINKS_PER_BATCH)
    return lambda batches: contract_stars(verify_pairs(batches))


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
