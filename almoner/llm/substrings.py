"""Exact substring deduplication across a corpus.

A window of ``min_length`` bytes is a repeat if it also occurs earlier: in a document with a smaller
id, or at a lower offset in the same document. Repeats are detected from merged Burrows-Wheeler
transforms (see ``kernels.bwt``), without building a transform of the whole corpus:

1. Assign each window an anchor that identical windows share. A window with a unique anchor cannot
   be a repeat.
2. Extract the remaining windows as segments and group them so that identical windows are colocated.
   Deduplicate identical segments before and after the shuffle, keeping the earliest.
3. Split each group into shards and merge their transforms.

An anchor shared by many texts would produce a skewed group. Its segments that remain unresolved
after deduplication and merging go through a second pass, with the full window as the anchor.
Hashes are only used for partitioning; repeats are confirmed by comparing bytes.

Map-side deduplication depends on the order of a task's pieces. They are sorted first, so that a
task retried after executor loss sends every row to the same partition as before.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    length,
    lit,
    nvl,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from almoner.functions.columns import alias_columns
from almoner.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    pack_row,
    text_or_empty,
    unpack_with_text,
)
from almoner.llm.frames import freeing_shuffles, bind_once
from almoner.llm.kernels import anchors, stretches
from almoner.relational.joins import lookup_join, get_shuffle_partitions
from almoner.sources.scratch import materialize, materialize_with_metrics

_RUN_SCHEMA = (
    "piece bigint, first int, count int, recurs boolean, crowded boolean, group bigint"
)
_SEGMENT_SCHEMA = """
    id bigint, variant bigint, start bigint, end bigint, kind bigint, group bigint, data binary
"""


@dataclass(frozen=True)
class RepeatSearchSettings:
    """Settings for the repeated substring search.

    ``min_length`` is the minimum repeat length in bytes. The other settings limit group size and do
    not affect the result: texts are split into overlapping pieces of ``piece_windows`` windows, and
    an anchor is treated as a hot key if it occurs more than ``crowd`` times.
    """

    min_length: int = 100
    piece_windows: int = 8192
    crowd: int = 32

    def __post_init__(self):
        if not (0 < self.min_length < 1 << 16 and 0 < self.piece_windows < 1 << 16):
            raise ValueError(
                "min_length and piece_windows must lie between 1 and 65535"
            )


def remove_repeats(
    docs: DataFrame, settings: RepeatSearchSettings = RepeatSearchSettings()
) -> DataFrame:
    """Return ``n_bytes``, removed ``spans`` and ``kept`` bytes per row of ``docs(doc_id, text)``.

    A span is a maximal range ``(start, end)`` of UTF-8 bytes covered by repeats. Windows may
    overlap, never cross document boundaries, and are evaluated against the original input.

    Null texts are treated as empty, and long texts are searched in full. Rows with the same id and
    text count as one document and each receive its result. Other rows that share an id are ordered
    by text hash, and null ids sort last. Other columns are ignored; empty input returns no rows.
    """
    df = docs.select(
        *document_key(), "doc_id", text_or_empty().cast("binary").alias("data")
    )
    df = _with_repeat_spans(df, docs, settings)
    kept_bytes = bind_once(
        col("data"), lambda data: _remove_spans(data, col("spans"))
    ).cast("binary")
    return df.select(
        "doc_id",
        *alias_columns(
            n_bytes=length("data").cast("bigint"), spans="spans", kept=kept_bytes
        ),
    )


def deduplicate_substrings(
    docs: DataFrame, settings: RepeatSearchSettings = RepeatSearchSettings()
) -> DataFrame:
    """Remove the spans found by :func:`remove_repeats` from the texts, keeping all rows and columns.

    Spans are expanded to character boundaries so that the texts remain valid UTF-8.
    """
    df = _with_repeat_spans(docs.select(*document_key(), pack_row()), docs, settings)

    def remove_aligned_spans(data: Column) -> Column:
        def align_span(span: Column) -> Column:
            start = _align_to_char_boundary(data, span.start, -1)
            end = _align_to_char_boundary(data, span.end, 1)
            return struct(alias_columns(start=start, end=end))

        return bind_once(
            transform("spans", align_span), lambda spans: _remove_spans(data, spans)
        )

    return unpack_with_text(
        df,
        size("spans") > 0,
        bind_once(col("row.text").cast("binary"), remove_aligned_spans),
    )


def _with_repeat_spans(
    df: DataFrame, docs: DataFrame, settings: RepeatSearchSettings
) -> DataFrame:
    """Add a ``spans`` column holding each document's merged repeat intervals.

    Starts and ends are sorted independently; there is a gap wherever an end precedes the next start.
    """
    bounds = (
        sort_array(collect_list(col(side).cast("int"))) for side in ("start", "end")
    )
    repeats = (
        _find_repeats(docs, settings)
        .groupBy(DOCUMENT_KEY_COLUMNS)
        .agg(*bounds)
        .toDF(*DOCUMENT_KEY_COLUMNS, "starts", "ends")
    )
    starts = F.filter(
        "starts", lambda start, i: nvl(start > get("ends", i - 1), lit(True))
    )
    ends = F.filter("ends", lambda end, i: nvl(end < get("starts", i + 1), lit(True)))
    spans = zip_with(
        starts, ends, lambda start, end: struct(alias_columns(start=start, end=end))
    )
    joined = lookup_join(
        df,
        repeats.select(*DOCUMENT_KEY_COLUMNS, spans.alias("spans")),
        DOCUMENT_KEY_COLUMNS,
    )
    return joined.withColumn("spans", coalesce("spans", array()))


def _find_repeats(docs: DataFrame, settings: RepeatSearchSettings) -> DataFrame:
    """Return possibly overlapping segments ``(id, variant, start, end)`` covering exactly the repeats."""
    pieces = _split_into_pieces(docs, settings)
    n_windows = F.sum(length("data") - settings.min_length + 1)
    n_remaining = pieces.agg(n_windows).first()[0] or 0
    repeat_dfs = []
    for anchor_length in (settings.min_length // 3 or 1, settings.min_length):
        pieces = pieces.withColumn("piece", xxhash64(*DOCUMENT_KEY_COLUMNS, "start"))
        with freeing_shuffles(docs.sparkSession):
            runs = _find_shared_runs(
                pieces, n_remaining, settings.min_length, anchor_length, settings.crowd
            )
            segments = _resolve_segments(
                pieces, materialize(runs, "shared-runs"), settings.min_length
            )
            segments, metrics = materialize_with_metrics(
                segments, "stretches", left=n_windows
            )
        repeat_dfs.append(segments.filter("data IS NULL"))
        pieces = segments.filter("data IS NOT NULL").select(
            *DOCUMENT_KEY_COLUMNS, "start", "data"
        )
        if not (n_remaining := metrics["left"]):
            break
    return reduce(DataFrame.unionByName, repeat_dfs)


def _split_into_pieces(docs: DataFrame, settings: RepeatSearchSettings) -> DataFrame:
    """Split texts into pieces ``(id, variant, start, data)``, with each window in exactly one piece."""
    texts = docs.filter(octet_length("text") >= settings.min_length)
    texts = texts.select(*document_key(), col("text").cast("binary").alias("data"))
    starts = sequence(
        lit(0), length("data") - settings.min_length, lit(settings.piece_windows)
    )
    data = substring(
        "data", col("start") + 1, settings.piece_windows + settings.min_length - 1
    )
    pieces = texts.withColumn("start", explode(starts))
    return pieces.select(
        *DOCUMENT_KEY_COLUMNS,
        *alias_columns(start=col("start").cast("bigint"), data=data),
    )


def _find_shared_runs(
    pieces: DataFrame,
    n_windows: int,
    window_length: int,
    anchor_length: int,
    skew_threshold: int,
) -> DataFrame:
    """Return each piece's ``runs`` of windows with a non-unique anchor, omitting pieces with none."""
    n_partitions = get_shuffle_partitions(pieces.sparkSession)
    n_runs = 2 * n_windows // (window_length - anchor_length + 2)
    n_buckets = max(8 * n_partitions, n_runs // anchors.RUNS_PER_BATCH)
    partition_runs = anchors.make_run_partitioner(
        window_length, anchor_length, skew_threshold, n_buckets
    )
    runs = (
        pieces.select("piece", "data")
        .sortWithinPartitions("piece")
        .mapInArrow(partition_runs, "bucket bigint, runs binary")
        .repartition(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(anchors.make_shared_run_finder(skew_threshold), _RUN_SCHEMA)
    )
    sorted_runs = sort_array(collect_set(struct(runs.columns[1:])))
    return runs.groupBy("piece").agg(sorted_runs.alias("runs"))


def _resolve_segments(
    pieces: DataFrame, runs: DataFrame, window_length: int
) -> DataFrame:
    """Return confirmed repeats (null ``data``) and unresolved segments (non-null ``data``)."""
    return (
        lookup_join(pieces, runs, "piece", "inner")
        .sortWithinPartitions("piece")
        .mapInArrow(stretches.make_segment_extractor(window_length), _SEGMENT_SCHEMA)
        .repartition(get_shuffle_partitions(pieces.sparkSession), "group")
        .sortWithinPartitions("group")
        .mapInArrow(stretches.make_repeat_resolver(window_length), _SEGMENT_SCHEMA)
        .drop("kind", "group")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans`` into a string."""

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(data, start + 1, end - start).cast("string")

    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    return array_join(zip_with(starts, ends, slice_bytes), "")


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Move ``offset`` to the nearest UTF-8 character boundary in the given direction."""
    distance = lit(3)
    for step in (2, 1, 0):
        is_continuation_byte = substring(
            data, offset + direction * step + 1, 1
        ).between(b"\x80", b"\xbf")
        distance = when(is_continuation_byte, distance).otherwise(step)
    return offset + direction * distance
