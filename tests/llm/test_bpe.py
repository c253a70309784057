"""Tests for byte-pair encoding against the ``tokenizers`` library and a naive merge loop."""

from __future__ import annotations

import hashlib
import json
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from almoner.llm import bpe, queries
from almoner.llm.corpus import resolve_tokenizer_path
from almoner.llm.kernels.pieces import PieceCache
from almoner.llm.kernels.prefix_bpe import CHAR_TO_BYTE, PrefixEncoder, piece_encoder
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    sample_rows,
    table,
)


@pytest.fixture(params=[queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY])
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


def round_trip_with_library(tokenizer_path: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (
            doc_id,
            encoding.ids,
            tokenizer.decode(encoding.ids, skip_special_tokens=False),
        )
        for (doc_id, _), encoding in zip(rows, encodings)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choices(tokens, k=2))
        if len(token := "".join(pair)) < 7 and token not in tokens:
            merges.append(pair)
            tokens.append(token)
    vocabulary = {
        token: token_id for token_id, token in enumerate([*CHAR_TO_BYTE, *tokens[3:]])
    }
    encoder = PrefixEncoder({"vocab": vocabulary, "merges": merges})

    for _ in range(100):
        symbols = list(word := "".join(rng.choices(tokens, k=rng.randint(1, 6))))
        while candidates := [
            (merges.index(p), i) for i, p in enumerate(pairwise(symbols)) if p in merges
        ]:
            _, i = min(candidates)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        assert encoder.encode(word) == [vocabulary[symbol] for symbol in symbols]


def test_piecewise_encoding_matches_library_when_cache_overflows(path):
    rng = random.Random(1)
    fragments = [
        *set("".join(filter(None, EDGE_CASE_TEXTS))),
        *"   \n\n..,aaes'",
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    cache = PieceCache(
        piece_encoder(Path(path).read_text(encoding="utf-8")), max_bytes=100_000
    )
    batches = [
        cache.encode(pa.array(texts[i : i + 300])).to_pylist()
        for i in range(0, 3000, 300)
    ]
    assert sum(batches, []) == [
        ids for _, ids, _ in round_trip_with_library(path, list(enumerate(texts)))
    ]


def test_round_trip_matches_library_on_edge_cases_and_long_texts(spark, path):
    rows = [
        *make_edge_case_rows(),
        (1, prose(random.Random(2), 60_000)),
        (2, "ab" * 50_000),
    ]
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), path), path)
    assert list(map(tuple, decoded_df.collect())) == round_trip_with_library(path, rows)
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_decode_skips_invalid_ids_and_replaces_invalid_utf8(spark):
    path = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    rows = [(1, None), (2, []), (3, [64, None, -1, 99_999, 65]), (4, [127, 64])]
    encoded_df = table(spark, rows, "doc_id long, x array<int>").selectExpr(
        "doc_id", "x AS ids"
    )
    decoded_df = bpe.decode(encoded_df, path)
    assert_rows(decoded_df.drop("ids"), [(1, ""), (2, ""), (3, "ab"), (4, "�a")])


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        bpe.round_trip(
            documents(spark, []), resolve_tokenizer_path(queries.WORD_VOCABULARY)
        ),
        [],
    )


def test_rejects_tokenizer_incompatible_with_piecewise_encoding(spark, tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.BYTE_VOCABULARY)).read_text(
            encoding="utf-8"
        )
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="unsupported pre_tokenizer"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))


def test_sample_digests_match_library(spark, sample_dir):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = round_trip_with_library(
        resolve_tokenizer_path(queries.WORD_VOCABULARY), rows
    )
    assert_rows(
        queries.bpe_digests(spark, sample_dir),
        [
            (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
            for doc_id, ids, text in expected
        ],
    )
