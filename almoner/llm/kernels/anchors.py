"""Find candidate duplicate windows in a corpus and group those that must be compared.

A window's anchor (its minimizer) is the fixed-length substring with the lowest hash, so identical
windows have identical anchors. Adjacent windows usually share an anchor and are shuffled as a
single ``RUN_DTYPE`` record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from almoner.llm.kernels.arrays import (
    Batches,
    Kernel,
    slice_batches_by_size,
    unflatten_bytes,
    find_equal_runs,
    flatten_bytes,
    iter_rows,
)

RUN_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("piece", "<i8"),
        ("first", "<u2"),
        ("count", "<u2"),
        ("recurs", "?"),
        ("crowded", "?"),
    ]
)
RUNS_PER_BATCH = 1 << 18
_BYTES_PER_BATCH = 1 << 16
_POSITION_BITS = 20
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)
_BYTE_HASHES = np.array(
    [xxh64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)


def find_runs(
    pieces: pa.RecordBatch, window_size: int, anchor_length: int
) -> np.ndarray:
    """Find the runs in ``(piece, data)`` rows. ``recurs`` flags an anchor repeated in its run."""
    data, offsets = flatten_bytes(pieces["data"])
    hashes = _BYTE_HASHES[data]
    for multiplier, shift in zip(_BYTE_HASHES | 1, _doubling_shifts(anchor_length)):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(window_size - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])

    start_limits = offsets[1:] - window_size + 1
    is_boundary = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[row_indices]
    starts = boundaries[:-1][in_bounds]
    counts = np.diff(boundaries)[in_bounds]
    row_indices = row_indices[in_bounds]
    anchors = hashes[minimizers[starts] & _POSITION_MASK]

    continues_run = (
        (anchors[1:] == anchors[:-1])
        & (row_indices[1:] == row_indices[:-1])
        & (anchor_length < window_size)
    )
    run_starts = np.flatnonzero(np.append(True, ~continues_run))
    runs = np.zeros(len(run_starts), RUN_DTYPE)
    runs["anchor"], runs["piece"] = (
        anchors[run_starts],
        pieces["piece"].to_numpy()[row_indices[run_starts]],
    )
    runs["first"], runs["count"] = (starts - offsets[row_indices])[
        run_starts
    ], np.add.reduceat(counts, run_starts)
    runs["recurs"] = np.diff(run_starts, append=len(starts)) > 1
    return runs


def make_run_partitioner(
    window_size: int, anchor_length: int, skew_threshold: int, n_buckets: int
) -> Kernel:
    """Build a kernel that hash-partitions runs by anchor into packed ``(bucket, runs)`` rows.

    If an anchor is skewed within a task, one representative run goes to the anchor's bucket and the
    others are spread across all buckets.
    """

    def partition_runs(batches: Batches) -> Batches:
        slices = slice_batches_by_size(batches, "data", _BYTES_PER_BATCH)
        for runs in _coalesce_runs(
            find_runs(pieces, window_size, anchor_length) for pieces in slices
        ):
            overflow, retained = _split_skewed_runs(runs, skew_threshold)
            partition_keys = (retained["anchor"] >> _POSITION_BITS).astype(np.int64)
            buckets = np.concatenate([overflow["piece"], partition_keys]) % n_buckets
            order = np.argsort(buckets)
            packed = np.concatenate([overflow, retained]).take(order).view(np.uint8)
            starts, _ = find_equal_runs(buckets[order])
            offsets = np.append(starts, len(order)) * RUN_DTYPE.itemsize
            yield pa.record_batch(
                {
                    "bucket": buckets[order[starts]],
                    "runs": unflatten_bytes(packed, offsets),
                }
            )

    return partition_runs


def make_shared_run_finder(skew_threshold: int) -> Kernel:
    """Build a kernel that emits the runs whose anchor occurs more than once in the corpus.

    Input rows must be sorted by bucket. A run's ``group`` is the lowest piece ID with its anchor,
    which keeps the runs of a long duplicate span together even though their anchors differ.
    """

    def find_shared_runs(batches: Batches) -> Batches:
        for _, bucket_rows in groupby(iter_rows(batches), key=itemgetter(0)):
            runs = np.empty(0, RUN_DTYPE)
            for new_runs in _coalesce_runs(
                np.frombuffer(packed, RUN_DTYPE) for _, packed in bucket_rows
            ):
                overflow, runs = _split_skewed_runs(
                    np.concatenate([runs, new_runs]), skew_threshold
                )
                yield _runs_to_batch(overflow, overflow["piece"])
            starts, sizes = find_equal_runs(runs["anchor"])
            group_ids = np.repeat(np.minimum.reduceat(runs["piece"], starts), sizes)
            is_shared = np.repeat(sizes > 1, sizes) | runs["recurs"] | runs["crowded"]
            yield _runs_to_batch(runs[is_shared], group_ids[is_shared])

    return find_shared_runs


def _split_skewed_runs(
    runs: np.ndarray, skew_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the runs of skewed anchors as ``crowded`` and return ``(overflow, retained)``.

    The overflow holds all but one run of each skewed anchor. Retained runs are sorted by anchor.
    """
    runs = runs.take(np.argsort(runs["anchor"]))
    starts, sizes = find_equal_runs(runs["anchor"])
    is_skewed = (sizes > skew_threshold) | np.logical_or.reduceat(
        runs["crowded"], starts
    )
    runs["crowded"] = is_overflow = np.repeat(is_skewed, sizes)
    is_overflow[starts] = False
    return runs.compress(is_overflow), runs.compress(~is_overflow)


def _runs_to_batch(runs: np.ndarray, group_ids: np.ndarray) -> pa.RecordBatch:
    int_columns = {name: runs[name].astype(np.int32) for name in ("first", "count")}
    flag_columns = {name: runs[name].copy() for name in ("recurs", "crowded")}
    group = np.where(runs["crowded"], 0, group_ids)
    return pa.record_batch(
        {"piece": runs["piece"].copy(), **int_columns, **flag_columns, "group": group}
    )


def _coalesce_runs(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk.tobytes()
        if len(buffer) >= RUNS_PER_BATCH * RUN_DTYPE.itemsize:
            yield np.frombuffer(buffer, RUN_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, RUN_DTYPE)


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts that double a span from 1 to ``length``. The last step may overlap."""
    span = 1
    while span < length:
        yield (shift := min(span, length - span))
        span += shift
