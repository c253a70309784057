"""Tests for each corpus pipeline stage, using a synthetic corpus with injected test cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from almoner.llm.corpus import resolve_tokenizer_path
from almoner.llm.queries import WORD_VOCABULARY
from almoner.sources.scratch import materialize
from tests.comparing import to_multiset
from tests.llm.corpora import make_edge_case_rows, prose, table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(1)
    texts = {n: prose(rng, rng.randint(60, 300)) for n in range(60)}
    passage = prose(rng, 60)
    long_text = prose(rng, 20_000)
    injected = {
        70: long_text,
        71: f"{long_text} more",
        72: texts[0],
        73: " | ".join(texts[1].split()[::-1]),
    }
    injected |= {
        n: f"{prose(rng, 200)} {n}:{passage}:{n} {prose(rng, 99)}" for n in (80, 91)
    }
    rows = [
        *(texts | injected).items(),
        (2, texts[2]),
        *make_edge_case_rows()[:6],
        (None, prose(rng, 50)),
    ]
    rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], len(text or ""))
        for n, text in rows
    ]
    docs = table(spark, rows, SCHEMA)

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], ""), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, deduped, trimmed, mixed, encoded = (
        result.collect() for result in results[1:]
    )

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*texts, 2, 70, 71, 72, 80, 91, None]
    )
    assert Counter(row.doc_id for row in deduped) == Counter([*texts, 70, 80, 91, None])
    changed = [(row.doc_id, row.text) for row in set(trimmed) - set(deduped)]
    assert len(trimmed) == len(deduped) and changed == [
        (91, injected[91].replace(f":{passage}:", ""))
    ]
    assert all(row.n_chars == len(row.text) for row in mixed)

    def count_words(rows: list, source: str | None) -> int:
        return sum(len(row.text.split()) for row in rows if row.source == source)

    assert count_words(mixed, "a") == 3 * count_words(trimmed, "a")
    assert count_words(mixed, "b") == pytest.approx(2 * count_words(mixed, None), abs=2)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    expected = to_multiset(
        (row.doc_id, *tokenizer.encode(row.text).ids) for row in mixed
    )
    assert to_multiset((row.doc_id, *row.ids) for row in encoded) == expected


def test_empty_corpus_passes_through_all_stages(spark, out_dir):
    table(spark, [], SCHEMA).write.parquet(f"{out_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, out_dir)
    assert result.columns == ["doc_id", "ids"] and result.isEmpty()
