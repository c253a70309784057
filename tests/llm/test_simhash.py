"""Tests for SimHash grouping and search planning, validated against all-pairs comparison."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from almoner.llm import pigeonhole, queries, simhash
from almoner.llm.pigeonhole import BitStatistics, BitPartition
from tests.comparing import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, sample_rows, table


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    previous, labels = None, np.arange(len(adjacency))
    while not np.array_equal(previous, labels):
        previous = labels
        labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
    return labels


def brute_force_clusters(fingerprints: list[int], max_distance: int = 2) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return find_connected_components(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )


def make_bit_statistics(bits: np.ndarray, scale: int = 1) -> BitStatistics:
    return BitStatistics(len(bits) * scale, bits.T.astype(float) @ bits * scale)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    rng = random.Random(1)
    for _ in range(30):
        costs = [sorted(rng.sample(range(1000), 5)) for _ in range(4)]
        feasible = (
            t for t in itertools.product(range(-1, 5), repeat=4) if sum(t) == 4 - 4 + 1
        )
        candidates = ((sum([*c, 0][n] for c, n in zip(costs, t)), t) for t in feasible)
        assert pigeonhole.allocate_thresholds(costs, 4) == min(candidates)


def test_correlated_bits_are_grouped_and_excluded_from_search():
    bits = np.random.default_rng(2).integers(0, 2, (3000, 64))
    bits[:, ::2] = bits[:, :1]
    plan = pigeonhole.plan_search(make_bit_statistics(bits, scale=100), 2)
    skipped_bits = {bit for part in plan if part.threshold == -1 for bit in part.bits}
    assert skipped_bits and skipped_bits <= set(range(0, 64, 2))
    assert sum(part.threshold + 1 for part in plan) == 3


def test_large_corpus_uses_wider_partitions_with_unequal_thresholds():
    bits = np.random.default_rng(3).integers(0, 2, (20_000, 64))
    small_plan, large_plan = (
        pigeonhole.plan_search(make_bit_statistics(bits, scale), 2)
        for scale in (1, 10**6)
    )
    assert [part.threshold for part in small_plan] == [0, 0, 0]
    assert sorted(part.threshold for part in large_plan) == [0, 1]


@pytest.mark.parametrize(
    "thresholds, bucket_rows", [((0, 0, 0), 60), ((1, 0), 200), ((2, -1, 0, -1), 5000)]
)
def test_connected_components_match_brute_force_for_each_plan(
    spark, thresholds, bucket_rows
):
    rng = random.Random(4)
    n_partitions = len(thresholds)
    centres, noisy_bits = [rng.getrandbits(64) for _ in range(20)], [
        0,
        63,
        *range(3, 60, 3),
    ]
    flips = (rng.sample(noisy_bits, rng.randint(0, 5)) for _ in range(700))
    centres += centres[:1] * 40
    values = sorted(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flips}
    )
    signed = np.array(values, np.uint64).view(np.int64).tolist()

    plan = [
        BitPartition(tuple(range(n, 64, n_partitions)), t)
        for n, t in enumerate(thresholds)
    ]
    settings = simhash.SimHashSettings(
        max_distance=sum(thresholds) + n_partitions - 1, bucket_rows=bucket_rows
    )
    fingerprints_df = table(spark, zip(signed), "value bigint").selectExpr(
        "value AS fingerprint"
    )
    adjacency = np.eye(len(values), dtype=bool)
    for a, b in simhash.link_fingerprints(fingerprints_df, plan, settings).collect():
        adjacency[signed.index(a), signed.index(b)] = True
    expected = brute_force_clusters(values, settings.max_distance)
    assert np.array_equal(find_connected_components(adjacency | adjacency.T), expected)


@pytest.fixture
def rows() -> list[tuple]:
    long_text = prose(random.Random(5), 70_000)
    return [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, "TWO\n words"),
        (4, "É"),
        (5, "é"),
        *make_edge_case_rows(),
    ]


def test_edge_case_rows_are_assigned_to_expected_groups(spark, rows):
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    ids = [doc_id for doc_id, _ in rows]
    expected = list(
        zip(ids, signed, (ids[n] for n in brute_force_clusters(fingerprints)))
    )
    assert expected[1][2] == 1
    assert_rows(simhash.find_near_duplicate_groups(documents(spark, rows)), expected)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, rows):
    first_indices = set(
        brute_force_clusters([plain_fingerprint(text) for _, text in rows])
    )
    expected = documents(spark, [rows[n] for n in first_indices]).collect()
    assert_rows(simhash.drop_near_duplicates(documents(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(simhash.find_near_duplicate_groups(documents(spark, [])), [])


def test_sample_data_matches_brute_force(spark, sample_dir):
    ids, texts = zip(*sorted(sample_rows(sample_dir, "documents", "doc_id", "text")))
    fingerprints = list(map(plain_fingerprint, texts))
    assert_rows(
        queries.simhash_groups(spark, sample_dir),
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            (ids[n] for n in brute_force_clusters(fingerprints)),
        ),
    )
