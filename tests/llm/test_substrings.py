"""Tests for substring deduplication, validated against naive suffix sorting and window lookup."""

from __future__ import annotations

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import queries
from almoner.llm.kernels import anchors, bwt
from almoner.llm.substrings import (
    RepeatSearchSettings,
    remove_repeats,
    deduplicate_substrings,
)
from tests.comparing import assert_rows, to_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, sample_rows, table


def brute_force_deduplicate(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return the expected ``(doc_id, n_bytes, spans, kept)`` per row. Rows must be sorted."""
    seen, results = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, x in zip(data, removal_mask) if not x),
            )
        )
    return results


def run_substring_removal(spark, rows: list[tuple], settings: RepeatSearchSettings):
    results = remove_repeats(documents(spark, rows), settings).collect()
    return to_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in results
    )


@pytest.mark.parametrize(
    "depth, stride", [(1, 1), (12, 1), (12, 3), (14, 4), (100, 10)]
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp(depth, stride):
    rng = random.Random(depth)
    motifs = [b"a", b"b", b"\0", b"ab" * 30, bytes(rng.choices(b"ab", k=70))]
    shards = [
        [b"".join(rng.choices(motifs, k=n)) for n in (0, 1, 4, 6)] for _ in range(5)
    ]
    texts = list(map(bwt.shard_text, shards))
    suffix_arrays = list(map(bwt.suffix_array, texts))
    merged = bwt.merge_transforms(
        [t[a - 1] for t, a in zip(texts, suffix_arrays)], depth, stride
    )

    suffixes_by_shard = [
        [t[n:].tobytes().split(b"\0")[0] for n in a]
        for t, a in zip(texts, suffix_arrays)
    ]
    assert suffixes_by_shard == list(map(sorted, suffixes_by_shard))
    suffixes = sum(suffixes_by_shard, [])
    prefixes = [suffixes[row][:depth] for row in merged.rows]
    assert sorted(merged.rows) == list(range(len(suffixes))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = np.array(
        [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    )
    is_exact = (expected_lcp < stride) | (expected_lcp == depth)
    assert np.array_equal(merged.common[is_exact], expected_lcp[is_exact])
    assert set(expected_lcp - merged.common) <= set(range(stride))


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchSettings(),
        RepeatSearchSettings(31, piece_windows=50, crowd=3),
        RepeatSearchSettings(9, 400, crowd=500),
    ],
)
def test_repeated_passages_near_duplicates_and_periodic_text_match_brute_force(
    spark, search
):
    rng = random.Random(search.min_length)
    passages = [prose(rng, n) for n in (5, 9, 16, 17, 40, 200)] + [
        "-" * 150,
        "la lü " * 60,
    ]

    def generate_text() -> str:
        parts = [p[rng.choice([0, 0, 3, 40]) :] for p in rng.sample(passages, 2)]
        return prose(rng, rng.randint(0, 20)).join([prose(rng, 3), *parts, "é"])

    texts = [generate_text() for _ in range(150)] + [passages[5]] * 75 + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    assert run_substring_removal(spark, rows[::-1], search) == to_multiset(
        brute_force_deduplicate(rows, search.min_length)
    )


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    rng = random.Random(3)
    long_text = prose(rng, 50_000)
    unique_text = prose(rng, 50)
    shared_text = prose(rng, 30)
    min_length_text = "".join(rng.choices("abcdef", k=100))
    rows = [
        (1, long_text + long_text[7000:20_000]),
        (2, "a" * 100_000),
        (3, unique_text),
        (4, shared_text),
    ]
    rows += [
        (5, min_length_text),
        (6, min_length_text[:99]),
        (7, min_length_text[99:]),
        (8, f"x{min_length_text}y"),
        (None, shared_text),
    ]
    expected = brute_force_deduplicate(rows, 100)
    assert [row[2] for row in expected[4:8]] == [(), (), (), ((1, 101),)]
    actual = run_substring_removal(spark, rows + [rows[2]] * 50, RepeatSearchSettings())
    assert actual == to_multiset(expected + [expected[2]] * 50)


def test_deduplication_preserves_valid_utf8_and_other_columns(spark):
    rows = [(1, "é0123456789ü", 0), (2, "aũ0123456789öb", 0), (3, None, None)]
    docs = table(spark, rows, "doc_id int, text string, n_chars int")
    deduped_df = deduplicate_substrings(docs, RepeatSearchSettings(min_length=10))
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df,
        [row if row.doc_id != 2 else (2, "ab", 2, *row[3:]) for row in docs.collect()],
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_substring_removal(spark, [], RepeatSearchSettings())


def test_skewed_anchor_runs_are_distributed_across_all_buckets():
    chunks = pa.record_batch({"piece": range(4000), "data": [bytes(range(100))] * 4000})
    partitioned = pa.Table.from_batches(
        anchors.make_run_partitioner(100, 33, 32, 40)(iter([chunks]))
    )
    assert (
        max(map(len, partitioned["runs"].to_pylist()))
        <= 101 * anchors.RUN_DTYPE.itemsize
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = brute_force_deduplicate(
        sorted(sample_rows(sample_dir, "documents", "doc_id", "text")), 100
    )
    assert_rows(
        queries.repeat_removal(spark, sample_dir),
        [
            (
                doc_id,
                size,
                size - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
            for doc_id, size, spans, retained in expected
        ],
    )
