"""Round-trip tests for PFOR block encoding and for corpora stored as token files."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from almoner.llm import queries
from almoner.llm.corpus import resolve_tokenizer_path
from almoner.llm.kernels import pfor
from almoner.llm.kernels.token_file import TokenFile
from almoner.llm.token_files import read_token_files, write_token_files
from tests.comparing import assert_rows, to_multiset
from tests.llm.corpora import documents, make_edge_case_rows, prose, sample_rows


@pytest.fixture
def path() -> str:
    return resolve_tokenizer_path(queries.BYTE_VOCABULARY)


def encode_with_library(
    tokenizer_path: str, rows: list[tuple], end_id: int = 0
) -> list[tuple[int, ...]]:
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [(*encoding.ids, end_id) for encoding in encodings]


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 5000])
def test_pack_unpack_round_trip(size, percentile):
    rng = np.random.default_rng(size)
    skewed = rng.integers(0, 1 << 32, size) >> rng.integers(0, 33, size)
    for values in (
        skewed,
        np.full(size, (1 << 32) - 1),
        rng.choice([0, (1 << 32) - 1], size),
    ):
        assert np.array_equal(
            pfor.unpack(*pfor.pack(values, percentile))[:size], values
        )


def test_outliers_are_patched_without_increasing_block_bit_width():
    values = 70_000 + np.arange(2 * pfor.BLOCK_SIZE) % 8
    values[[3, 300, 301]] = 4_000_000
    index, planes, patches = pfor.pack(values, 90)
    assert index.tolist() == [(70_000, 3, 1, 4, 0, 0), (70_000, 3, 2, 4, 96, 4)]
    assert np.array_equal(
        pfor.unpack(index[1:], planes, patches), values[pfor.BLOCK_SIZE :]
    )


def test_edge_case_and_long_rows_round_trip_in_order(spark, path, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (-5, prose(random.Random(1), 50_000)),
        (1 << 40, "last with an id"),
    ]
    output_dir = str(tmp_path / "with space")
    write_token_files(documents(spark, rows), output_dir, path, end_id=50256)
    Path(output_dir, "ids", "left-by-a-failed-task.ids").write_bytes(b"half a file")

    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    ids = [doc_id for doc_id, _ in rows]
    expected = zip(ids, encode_with_library(path, rows, 50256))
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in actual) == to_multiset(
        expected
    )
    assert [row.doc_id for row in actual] == sorted(
        ids, key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, path)


def test_token_file_supports_range_reads_and_rejects_truncated_data(
    spark, path, out_dir
):
    rows = [(1, prose(random.Random(2), 1000))]
    write_token_files(documents(spark, rows), out_dir, path)
    content = next(Path(out_dir, "ids").iterdir()).read_bytes()
    assert (
        tuple(TokenFile(content).ids(700, 1300))
        == encode_with_library(path, rows)[0][700:1300]
    )
    with pytest.raises(ValueError, match="bytes of"):
        TokenFile(content[:-1])


def test_empty_table_round_trip(spark, path, out_dir):
    write_token_files(documents(spark, []), out_dir, path)
    assert_rows(read_token_files(spark, out_dir), [])


def test_sample_data_checksums_match_reference_tokenizer(spark, path, sample_dir):
    rows = sorted(sample_rows(sample_dir, "documents", "doc_id", "text"))
    token_ids = encode_with_library(path, rows)
    offsets = accumulate(map(len, token_ids), initial=0)
    assert_rows(
        queries.token_file_checksums(spark, sample_dir),
        [
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
            for (doc_id, _), ids, offset in zip(rows, token_ids, offsets)
        ],
    )
