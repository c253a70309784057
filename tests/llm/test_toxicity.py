"""Tests for the toxicity model, including gradient checks and evaluation on held-out labels."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import queries, toxicity
from almoner.llm.kernels import gru
from almoner.llm.kernels.window_model import TokenizedTexts
from almoner.llm.toxicity_training import TrainingSettings
from tests.comparing import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, sample_rows, table

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults that share their suffixes with the rest of the synthetic vocabulary.
INSULTS = ["grumpkota", "grumpkotane", "snarfila", "blorgimo"]


def insulting(chance: random.Random, n_words: int) -> str:
    words = prose(chance, n_words).split() + chance.sample(INSULTS, 2)
    return " ".join(chance.sample(words, len(words)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = {
        name: value.shape for name, value in gru.init_parameters(3, 2, rng).items()
    }
    parameters = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 4))
    weights = rng.normal(size=4)
    gradients, d_inputs = gru.forward(parameters, inputs, learning=True)[1](weights)

    for values, analytic_grad in [
        (inputs, d_inputs),
        *((parameters[n], gradients[n]) for n in shapes),
    ]:
        for idx in np.ndindex(values.shape):
            outputs = []
            for step in (1e-6, -2e-6, 1e-6):
                values[idx] += step
                outputs.append(gru.forward(parameters, inputs)[0] @ weights)
            assert (outputs[0] - outputs[1]) / 2e-6 == pytest.approx(
                analytic_grad[idx], abs=1e-6
            )


def test_windows_overlap_and_cover_every_word():
    tokenized = TokenizedTexts.of(pa.array(["A, b—c «d» É f", "", "g"]))
    windows, bounds = tokenized.windows(width=4, stride=3)
    window_texts = [
        b" ".join(tokenized.spellings.take(row).to_pylist()).decode().strip()
        for row in windows
    ]
    assert (window_texts, bounds.tolist()) == (
        ["a b c d", "d é f", "", "g"],
        [0, 2, 3, 4],
    )


def test_detects_insults_at_any_position_and_in_unseen_variants(spark):
    rng = random.Random(2)
    texts = [
        (prose if n % 4 else insulting)(rng, rng.randint(5, 150)) for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (1000, 0), (-1, 1)]
    docs = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    model = toxicity.train_toxicity(docs, table(spark, labels, LABEL_SCHEMA))

    long_text = prose(rng, 100_000)
    unseen_rows = [
        (1, long_text),
        (2, f"{long_text} Snarfila!"),
        (3, "you GRUMPKOTAZÜ kosa"),
        *make_edge_case_rows(),
    ]
    scores = toxicity.score_toxicity(documents(spark, unseen_rows), model).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in unseen_rows]
    assert [row.doc_id for row in scores if row.score >= 0.5] == [2, 3]
    assert all(0 <= row.score <= 1 for row in scores) and scores[1].worst_word > 99_950


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, is_toxic, _: is_toxic.tolist())
    docs = documents(spark, [(n, "x" * (100 if n % 2 else 1)) for n in range(200)])
    labels = table(spark, [(n, n % 2) for n in range(900)], LABEL_SCHEMA)
    sampled_labels = toxicity.train_toxicity(
        docs, labels, TrainingSettings(max_examples=20, max_bytes=550)
    )
    assert (sampled_labels.count(False), sampled_labels.count(True)) == (20, 5)


def test_model_without_labels_predicts_non_toxic_and_handles_empty_input(spark):
    model = toxicity.train_toxicity(
        documents(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert_rows(toxicity.score_toxicity(documents(spark, []), model), [])
    assert (
        toxicity.score_toxicity(documents(spark, [(1, None)]), model).first().score
        < 0.5
    )


def test_predicts_held_out_labels_on_sample_data(spark, large_sample_dir):
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, large_sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scores.items()
    )
    labels = sample_rows(large_sample_dir, "labels", "doc_id", "toxic")
    for label, min_recall in ((0, 0.98), (1, 0.85)):
        held_out = [
            scores[n] for n, toxic in labels if toxic == label and scores[n].held_out
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_long_words_are_split_into_tokens_without_truncation():
    tokenized = TokenizedTexts.of(
        pa.array(["a" * 64, "x " + "b" * 65 + " y", "", "語" * 100_000])
    )
    tokens = tokenized.spellings.take(tokenized.tokens).to_pylist()
    assert tokens[:5] == [b"a" * 64, b"x", b"b" * 64, b"b", b"y"]
    assert list(tokenized.bounds[:4]) == [0, 1, 5, 5]
    assert (
        b"".join(tokens[5:]).decode() == "語" * 100_000 and max(map(len, tokens)) == 64
    )
