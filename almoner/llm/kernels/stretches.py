"""Extract candidate duplicate text segments and determine which of their windows are repeats."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from almoner.llm.kernels import bwt
from almoner.llm.kernels.arrays import (
    Batches,
    Kernel,
    slice_batches_by_size,
    find_equal_runs,
    sizes_to_offsets,
    iter_rows,
    concat_ranges,
)

# Segment kinds. REPEAT: a confirmed duplicate. GROUPED: all possible matches are in its group.
# CROWDED: has a high-frequency anchor, so it is only compared with its exact copies.
# RECURRING: like CROWDED, but may also contain repeats within itself.
REPEAT, GROUPED, CROWDED, RECURRING = range(4)

_DEDUP_BUFFER_BYTES = 8 << 20
_MERGE_BYTES = 24 << 10
_SHARD_BYTES = 8 << 10
_ROWS_PER_BATCH = 2000


class Segment(NamedTuple):
    """The byte range ``start:end`` of a document. Segments sort in corpus order."""

    id: int
    variant: int
    start: int
    end: int
    kind: int
    group: int
    data: bytes | None


_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in Segment._fields[:-1]), ("data", pa.binary())]
)


def make_segment_extractor(window: int) -> Kernel:
    """Build a kernel that extracts segments from shared ``runs`` and deduplicates them per task."""

    def extract(batches: Batches) -> Iterator[Segment]:
        deduplicator = _SegmentDeduplicator()
        slices = slice_batches_by_size(batches, "data", _DEDUP_BUFFER_BYTES)
        for segment in (
            segment
            for chunks in slices
            for segment in _extract_segments(chunks, window)
        ):
            if duplicate := deduplicator.add(segment):
                yield duplicate
            if deduplicator.size >= _DEDUP_BUFFER_BYTES:
                yield from deduplicator.drain()
        yield from deduplicator.drain()

    return lambda batches: _to_batches(_merge_adjacent_repeats(extract(batches)))


def make_repeat_resolver(window: int) -> Kernel:
    """Build a kernel that emits confirmed repeats and still unresolved ``CROWDED`` segments.

    The input segments must be sorted by group.
    """

    def resolve(batches: Batches) -> Iterator[Segment]:
        deduplicator = _SegmentDeduplicator()
        current_group = None
        for segment in map(Segment._make, iter_rows(batches)):
            if segment.group != current_group and deduplicator.size >= _MERGE_BYTES:
                yield from _resolve_repeats(deduplicator.drain(), window)
            current_group = segment.group
            if repeat := (
                segment if segment.kind == REPEAT else deduplicator.add(segment)
            ):
                yield repeat
        yield from _resolve_repeats(deduplicator.drain(), window)

    return lambda batches: _to_batches(resolve(batches))


class _SegmentDeduplicator:
    """Buffer the earliest of each set of identical segments and mark the others as repeats."""

    def __init__(self):
        self._earliest: dict[bytes, Segment] = {}
        self.size = 0

    def add(self, segment: Segment) -> Segment | None:
        existing = self._earliest.setdefault(segment.data, segment)
        if existing is segment:
            self.size += len(segment.data)
        if existing[:3] == segment[:3]:
            return None
        self._earliest[segment.data], later = sorted((existing, segment))
        return Segment(*later[:4], REPEAT, hash(later[:3]), None)

    def drain(self) -> list[Segment]:
        buffered, self._earliest, self.size = self._earliest, {}, 0
        return list(buffered.values())


def _extract_segments(chunks: pa.RecordBatch, window: int) -> Iterator[Segment]:
    """Merge adjacent runs of the same group into segments. Each crowded run is its own segment."""
    runs = chunks["runs"].flatten()
    row_index = pc.list_parent_indices(chunks["runs"]).to_numpy()
    first, count, recurs, crowded, group = map(np.asarray, runs.flatten())
    is_adjacent = (row_index[1:] == row_index[:-1]) & (
        first[1:] == (first + count)[:-1]
    )
    is_continuation = (
        is_adjacent & (group[1:] == group[:-1]) & ~crowded[1:] & ~crowded[:-1]
    )
    heads = np.flatnonzero(np.append(True, ~is_continuation))
    end = first[heads] + np.add.reduceat(count, heads) + window - 1
    kind = np.where(crowded, np.where(recurs, RECURRING, CROWDED), GROUPED)

    rows = list(iter_rows([chunks.select(["id", "variant", "start", "data"])]))
    spans = np.column_stack(
        [row_index[heads], first[heads], end, kind[heads], group[heads]]
    )
    for n, low, high, span_kind, span_group in map(np.ndarray.tolist, spans):
        doc_id, variant, start, data = rows[n]
        data = data[low:high]
        group_key = span_group if span_kind == GROUPED else xxh64_intdigest(data) >> 1
        # Chunks with colliding hashes also get each other's runs, which is harmless if in bounds.
        if len(data) == high - low:
            yield Segment(
                doc_id, variant, start + low, start + high, span_kind, group_key, data
            )


def _resolve_repeats(segments: list[Segment], window: int) -> Iterator[Segment]:
    """Find the repeats in a set of complete groups by merging their Burrows-Wheeler transforms."""
    yield from (segment for segment in segments if segment.kind == CROWDED)
    shards = _deal([segment for segment in segments if segment.kind != CROWDED])
    if not shards:
        return
    members = [segment for shard in shards for segment in shard]
    sizes = np.array([len(segment.data) + 1 for segment in members])
    doc_ranks = {
        doc_key: rank for rank, doc_key in enumerate(sorted({s[:2] for s in members}))
    }
    positions = concat_ranges(
        np.array([doc_ranks[s[:2]] << 32 | s.start for s in members]), sizes
    )
    texts = [bwt.shard_text([segment.data for segment in shard]) for shard in shards]

    offsets = sizes_to_offsets(sizes)
    is_recurring = np.array([segment.kind == RECURRING for segment in members])
    kinds = np.full(offsets[-1], GROUPED)
    kinds[concat_ranges(offsets[:-1][is_recurring], sizes[is_recurring] - window)] = (
        CROWDED
    )
    kinds[bwt.find_repeated_windows(texts, positions, window)] = REPEAT

    starts, counts = find_equal_runs(kinds)
    indices = np.searchsorted(offsets, starts, "right") - 1
    spans = np.column_stack(
        [indices, starts - offsets[indices], counts + window - 1, kinds[starts]]
    )
    for index, first, size, kind in spans[kinds[starts] != GROUPED].tolist():
        doc_id, variant, start, _, _, group, data = members[index]
        span_data = None if kind == REPEAT else data[first : first + size]
        yield Segment(
            doc_id, variant, start + first, start + first + size, kind, group, span_data
        )


def _deal(segments: list[Segment]) -> list[list[Segment]]:
    """Partition segments into shards of similar size.

    Segments with a common prefix are spread across shards, which makes each shard faster to sort.
    """
    n_shards = sum(len(segment.data) for segment in segments) // _SHARD_BYTES + 2
    shards = [(0, shard_id, []) for shard_id in range(min(n_shards, len(segments)))]
    for segment in sorted(segments, key=lambda segment: segment.data):
        size, shard_id, members = shards[0]
        members.append(segment)
        heapq.heapreplace(shards, (size + len(segment.data), shard_id, members))
    return [members for _, _, members in shards]


def _merge_adjacent_repeats(segments: Iterable[Segment]) -> Iterator[Segment]:
    """Merge consecutive repeats that overlap or are adjacent. Other segments pass through."""
    pending = None
    for segment in segments:
        if segment.kind != REPEAT:
            yield segment
        elif (
            pending
            and pending[:2] == segment[:2]
            and pending.start <= segment.start <= pending.end
        ):
            pending = Segment(*pending[:3], max(pending.end, segment.end), *pending[4:])
        else:
            if pending:
                yield pending
            pending = segment
    if pending:
        yield pending


def _to_batches(segments: Iterator[Segment]) -> Batches:
    while rows := list(islice(segments, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=_SCHEMA)
