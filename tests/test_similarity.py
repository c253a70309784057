"""Tests for fuzzy name matching against brute-force comparison, including on skewed data."""

from __future__ import annotations

import itertools
import random
import re
import string

import pytest

from almoner.plans.duplicates import duplicate_contact_pairs
from almoner.plans.estimates import approx_holder_matches
from almoner.relational.edit_distance import LevenshteinMatcher
from almoner.relational.trigrams import TrigramMatcher
from tests.building import relation
from tests.comparing import assert_rows, run_query


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def trigrams(name: str) -> set[str]:
    return {name[start : start + 3] for start in range(len(name) - 2)}


def jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / max(1, len(left | right))


def generate_skewed_names(count: int, seed: int) -> list[str]:
    """Generate random names, most of which share the same long surname."""
    rng = random.Random(seed)
    return [
        (
            "".join(
                f"{letter}." for letter in rng.choices("abcdéf😀", k=rng.randint(0, 4))
            )
            + rng.choice([" ", " van ", " de ", " stichting vrienden van "])
            + rng.choice(["bergendalsveld"] * 6 + ["bos", "smit"])
        ).strip()
        for _ in range(count)
    ]


def brute_force_rank_matches(
    probe: str, targets: list[str], min_score: float
) -> list[tuple[float, int]]:
    scores = (
        (1 - edit_distance(probe, name) / max(len(probe), len(name)), target_id)
        for target_id, name in enumerate(targets)
        if name.split(" ")[-1] == probe.split(" ")[-1]
    )
    return sorted(
        (match for match in scores if match[0] >= min_score),
        key=lambda match: (-match[0], match[1]),
    )


def run_search(spark, matcher, probes: list[str], targets: list[str]) -> list:
    invalid_names = ["", None]
    return matcher.run(
        spark.createDataFrame(
            [(name,) for name in probes + invalid_names], "name string"
        ),
        spark.createDataFrame(
            list(enumerate(targets + invalid_names)), "id long, name string"
        ),
    ).collect()


@pytest.mark.parametrize("crowd", [1000, 60, 0], ids=["joined", "mixed", "by segments"])
def test_top_k_matches_equal_brute_force(spark, crowd):
    probes = generate_skewed_names(80, 1)
    targets = generate_skewed_names(300, 2)
    probes.append("ab" * 70 + " bergendalsveld")
    targets.append("ba" * 75 + " bergendalsveld")
    matcher = LevenshteinMatcher(0.4, keep=3, crowd=crowd, tile_rows=50)
    results = run_search(spark, matcher, probes, targets)
    assert {
        name: [(match.score, match.id) for match in matches]
        for name, matches in results
    } == {
        name: expected
        for name in probes
        if (expected := brute_force_rank_matches(name, targets, 0.4)[:3])
    }


def test_best_match_and_ties_equal_brute_force_on_skewed_data(spark):
    probes = generate_skewed_names(80, 3)
    targets = generate_skewed_names(300, 4)

    def get_top_scoring_ids(ranked):
        return [target_id for score, target_id in ranked[:2] if score == ranked[0][0]]

    matcher = LevenshteinMatcher(0.85, keep=2, only_best=True, crowd=60, tile_rows=3)
    results = run_search(spark, matcher, probes, targets)
    assert {
        name: get_top_scoring_ids([(m.score, m.id) for m in matches])
        for name, matches in results
    } == {
        name: get_top_scoring_ids(ranked)
        for name in probes
        if (ranked := brute_force_rank_matches(name, targets, 0.85))
    }


@pytest.mark.parametrize("min_score, keep", [(0.4, 10), (0.75, 400)])
def test_segment_search_handles_insertions_and_deletions(spark, min_score, keep):
    rng = random.Random(8)

    def make_misspelled_name() -> str:
        letters = list(
            rng.choice(["anna maria", "a.b. pieter jan van der", "é", "abababab"])
        )
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(letters))
            letters[position : position + rng.randint(0, 1)] = rng.choices(
                "abé", k=rng.randint(0, 1)
            )
        return "".join(letters) + " bos"

    probes = [make_misspelled_name() for _ in range(40)] + ["bos"]
    targets = [make_misspelled_name() for _ in range(300)]
    results = run_search(
        spark, LevenshteinMatcher(min_score, keep, crowd=0), probes, targets
    )
    assert {
        name: [(match.score, match.id) for match in matches]
        for name, matches in results
    } == {
        name: expected
        for name in probes
        if (expected := brute_force_rank_matches(name, targets, min_score)[:keep])
    }


def test_duplicate_pairs_with_skewed_address_key(spark, tables):
    rng = random.Random(5)
    surnames = ["".join(rng.choices("abcdé", k=rng.randint(1, 7))) for _ in range(150)]
    surnames += ["boer"] * 5 + ["x" * 300 + "ab", "x" * 300 + "cd", "x" * 300 + "efg"]
    contacts = list(enumerate(surnames, 100))
    data_dir = tables(
        relations=[
            relation(n, na1=name.upper(), pos="1234 AB", huisnr="1-a")
            for n, name in contacts
        ]
    )
    assert_rows(
        duplicate_contact_pairs(spark, data_dir),
        [
            (left_id, right_id, distance)
            for (left_id, left_name), (right_id, right_name) in itertools.combinations(
                contacts, 2
            )
            if (distance := edit_distance(left_name, right_name)) <= 2
        ],
    )


def assert_valid_matches(
    matches: list, probes: set[str], targets: dict[int, str]
) -> None:
    """Assert that there are no false positives and every matchable probe gets its best match."""
    target_trigrams = {target_id: trigrams(name) for target_id, name in targets.items()}
    for name, target_id, similarity in matches:
        assert (
            similarity
            == jaccard_similarity(trigrams(name), target_trigrams[target_id])
            >= 0.7
        )
    actual_scores = {name: similarity for name, _, similarity in matches}
    assert len(actual_scores) == len(matches)

    best_scores = {}
    for name, probe_trigrams in zip(probes, map(trigrams, probes)):
        best_scores[name] = max(
            jaccard_similarity(probe_trigrams, candidate)
            for candidate in target_trigrams.values()
        )
    matchable = [name for name in probes if best_scores[name] >= 0.7]
    assert (
        sum(actual_scores.get(name) == best_scores[name] for name in matchable)
        == len(matchable)
        > 0
    )


def test_holder_matches_on_sample_data(spark, sample_dir):
    def normalize_name(name):
        return re.sub("[^a-z0-9]+", " ", (name or "").lower()).strip()

    holders = run_query(
        sample_dir,
        "SELECT split_part(informatie, ';', 1) FROM relation_attributes"
        " WHERE upper(trim(sleutelcd)) = 'IB'",
    )
    contacts = run_query(sample_dir, "SELECT id, display_name FROM crm_contacts")
    assert_valid_matches(
        approx_holder_matches(spark, sample_dir).collect(),
        {normalize_name(name) for (name,) in holders},
        {contact_id: normalize_name(name) for contact_id, name in contacts},
    )


def test_trigram_matcher_has_full_recall_on_skewed_keys(spark):
    targets = generate_skewed_names(1500, 6) + ["ab", "aaaa", "ababa"]
    probes = set(generate_skewed_names(600, 7)) - set(targets) | {"ab", "aaa", "abab"}
    results = run_search(spark, TrigramMatcher(tile_rows=40), list(probes), targets)
    assert_valid_matches(results, probes, dict(enumerate(targets)))


def test_trigram_matcher_finds_best_match_with_long_common_prefix(spark):
    rng = random.Random(9)
    prefix = "stichting vrienden van de protestantse gemeente te "
    names = [
        prefix + "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(2200)
    ]
    results = run_search(spark, TrigramMatcher(), names[:200], names[200:])
    assert_valid_matches(results, set(names[:200]), dict(enumerate(names[200:])))
