"""Tests for source mixing: target sizes, schedule proportionality and output documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from almoner.llm import mixing, queries
from almoner.llm.queries_sql import DOCUMENT_SIZES_SQL
from tests.comparing import assert_rows, to_multiset
from tests.llm.corpora import query_documents, prose, table

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"


def cap_and_redistribute(sizes: list[int], weights: list[float]) -> list[float]:
    """Cap targets at 3x the source size and redistribute the rest until none exceeds its cap."""
    capped = set()
    while True:
        remaining = sum(sizes) - sum(3 * sizes[i] for i in capped)
        scale = remaining / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            3 * size if i in capped else scale * weights[i]
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, target in enumerate(targets) if target > 3 * sizes[i]}
        ):
            return targets
        capped |= over_cap


@pytest.fixture
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["web"] * 150 + ["Books", "é", None] * 40 + ["tiny"]
    rows = [
        (i, prose(rng, rng.randint(1, 120)), source, 0)
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "no id", "é", 0),
        (1, "id used again", "web", 0),
        (900, None, "void", None),
    ]
    return [
        *rows,
        rows[0],
        *edge_cases,
        (901, " ", "web", 1),
        (902, prose(rng, 20_000), "web", 0),
    ]


@pytest.mark.parametrize("count", [*range(10), 40, 200, 1400])
def test_targets_match_iterative_redistribution(spark, count):
    rng = random.Random(count)
    sizes = [rng.choice([0, 1, 10, 1000]) * rng.randint(1, 9) for _ in range(count)] + [
        50
    ]
    weights = rng.choices([5, 2, 1, 0.25, 0.1], k=len(sizes))
    schema = "place int, source_size bigint, weight double"
    sources_df = table(spark, zip(range(len(sizes)), sizes, weights), schema)
    actual = sorted(
        mixing.with_target_sizes(sources_df, 1, 3).select("place", "target").collect()
    )
    assert [row.target for row in actual] == pytest.approx(
        cap_and_redistribute(sizes, weights), rel=1e-12
    )


def test_high_cardinality_skewed_sources_reach_targets(spark, nothing_is_small):
    rows = [
        (i, "word " * (1 + i % 7), f"site{i}" if i % 3 else None, 0)
        for i in range(165_000)
    ]
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(text.split())
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = cap_and_redistribute(
        [sizes[s] for s in sources], [(5, 2, 1)[i % 3] for i in range(len(sources))]
    )

    schedule_df = mixing.mix_sources(table(spark, rows, SCHEMA), (5, 2, 1)).schedule
    blocks = schedule_df.groupBy("slot", "source").sum("n_words").collect()
    source_words = Counter()
    for _, source, n_words in blocks:
        source_words[source] += n_words
    assert len({row.slot for row in blocks}) == len(blocks)
    assert source_words == Counter(dict(zip(sources, map(round, targets))))


@pytest.mark.parametrize("weights", [(), {}, (1, -1), {"web": -1}])
def test_rejects_empty_or_negative_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        mixing.mix_sources(table(spark, [], SCHEMA), weights)


def test_blocks_are_full_and_every_schedule_prefix_is_proportional(spark, rows):
    mix = mixing.mix_sources(table(spark, rows, SCHEMA), (5, 2, 1), block_words=32)
    targets = dict(mix.documents.select("source", "target").distinct().collect())
    schedule = sorted(mix.schedule.collect(), key=lambda row: (row.slot, row.place))

    slot_words = Counter()
    source_words = Counter()
    doc_offsets = Counter()
    for row in schedule:
        assert row.place == slot_words[row.slot]
        assert row.first_word == doc_offsets[row.id, row.variant, row.epoch]
        slot_words[row.slot] += row.n_words
        source_words[row.source] += row.n_words
        doc_offsets[row.id, row.variant, row.epoch] += row.n_words
        progress = source_words.total() / sum(targets.values())
        assert all(
            abs(source_words[source] - progress * target) < 5 * 32
            for source, target in targets.items()
        )
    assert source_words == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert max(slot_words.values()) == 32 and sum(
        n < 32 for n in slot_words.values()
    ) <= len(targets)
    assert {row.epoch for row in schedule} == {0, 1, 2}

    reordered_df = table(spark, rows[::-1], SCHEMA).repartition(5)
    assert_rows(
        mixing.mix_sources(reordered_df, (5, 2, 1), block_words=32).schedule, schedule
    )


def test_documents_are_upsampled_or_truncated_to_meet_targets(spark, rows):
    docs_df = table(spark, rows, SCHEMA)
    mixed_df = mixing.apply_mix(
        docs_df, mixing.mix_sources(docs_df, {"tiny": 1, None: 1}, share=0.05)
    )
    assert mixed_df.dtypes == docs_df.dtypes
    texts = {row[0]: row[1] for row in rows}
    source_words = Counter()
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.size == "my size"
        assert row.n_chars == (0 if row.text == texts[row.doc_id] else len(row.text))
        source_words[row.source] += len(row.text.split())
    total_words = sum(len((row[1] or "").split()) for row in set(rows))
    tiny_cap = 3 * len(texts[270].split())
    assert source_words == {
        "tiny": tiny_cap,
        None: round(0.05 * total_words) - tiny_cap,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, "", "web", 0)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs_df = table(spark, rows, SCHEMA)
    mix = mixing.mix_sources(docs_df, (5, 2, 1))
    assert_rows(
        mix.documents.select("doc_id", "size", "target"),
        [(row[0], 0, 0) for row in rows],
    )
    assert_rows(mixing.apply_mix(docs_df, mix), [])


def test_sample_sources_reach_targets(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir).collect()
    by_source = defaultdict(list)
    assert to_multiset(row[:3] for row in report) == to_multiset(
        query_documents(sample_dir, DOCUMENT_SIZES_SQL)
    )
    for row in sorted(report, key=lambda row: row.source):
        assert 0 <= row.taken <= 3 * row.size
        by_source[row.source].append(row)
    sizes = [source_rows[0].source_size for source_rows in by_source.values()]
    for source_rows, target in zip(
        by_source.values(), cap_and_redistribute(sizes, ([5, 2, 1] * 99)[: len(sizes)])
    ):
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
