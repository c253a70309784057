"""Tests for license scanning on a small source tree. Files and copyright holders are synthetic."""

from __future__ import annotations

import math
import textwrap
from collections import Counter

import pytest

from almoner.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from almoner.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.comparing import assert_rows
from tests.llm.corpora import table

LICENSE_TEXTS = dict(reversed(TEMPLATES))
SAMPLE_CODE = "def add(a, b):\n    return a + b\n"


def run_license_scan(spark, files: list[tuple], **scan_options):
    rows = [(i or None, *file[:2]) for i, file in enumerate(files)]
    return scan_licenses(
        table(spark, rows, "doc_id bigint, path string, text string"), **scan_options
    )


def comment_out(text: str, prefix: str) -> str:
    lines = ["Copyright 2020 Ada Pen", "All rights reserved.", *textwrap.wrap(text, 60)]
    return "".join(f"{prefix} {line}\n" for line in lines)


def test_in_file_license_takes_precedence_over_nearest_license_file(spark):
    mit = ("MIT", "a/LICENSE")
    gpl = ("GPL-2.0", "a/b/COPYING.txt")
    long_text = SAMPLE_CODE * 50_000 + "Licensed under CC BY-NC 4.0."
    files = [
        (
            "a/LICENSE",
            "Copyright (c) 2020 Ada Pen\n" + LICENSE_TEXTS["MIT"],
            *mit,
            "own",
        ),
        ("a/main.py", SAMPLE_CODE, *mit, "inherited"),
        ("a/main.py", SAMPLE_CODE, *mit, "inherited"),
        ("/a//c/./d/deep.py", None, *mit, "inherited"),
        ("a/bb/prefix.py", "", *mit, "inherited"),
        (
            "a/license.py",
            "She lost her driving license under the sofa.",
            *mit,
            "inherited",
        ),
        ("a/b/COPYING.txt", LICENSE_TEXTS["GPL-2.0"], *gpl, "own"),
        ("a/b/x/y.c", SAMPLE_CODE, *gpl, "inherited"),
        (
            "a/1.c",
            comment_out(LICENSE_TEXTS["BSD-3-Clause"], " *") + SAMPLE_CODE,
            "BSD-3-Clause",
            "a/1.c",
            "own",
        ),
        (
            "a/2.py",
            comment_out(LICENSE_TEXTS["BSD-2-Clause"], "#") + SAMPLE_CODE,
            "BSD-2-Clause",
            "a/2.py",
            "own",
        ),
        (
            "a/3.go",
            "// SPDX-License-Identifier: LGPL-2.1\n" + SAMPLE_CODE,
            "LGPL-2.1",
            "a/3.go",
            "own",
        ),
        ("a/b/long.txt", long_text, "CC-BY-NC-4.0", "a/b/long.txt", "own"),
        ("a/v/LICENCE.md", "Ask us first.", UNKNOWN_LICENSE, "a/v/LICENCE.md", "own"),
        ("a/v/lib.js", SAMPLE_CODE, UNKNOWN_LICENSE, "a/v/LICENCE.md", "inherited"),
        ("t/LICENSE-A", LICENSE_TEXTS["ISC"], "ISC", "t/LICENSE-A", "own"),
        ("t/LICENSE-B", LICENSE_TEXTS["ISC"], "ISC", "t/LICENSE-B", "own"),
        ("t/tied.py", SAMPLE_CODE, "ISC", "t/LICENSE-A", "inherited"),
        (
            "z/closed.py",
            "# All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "z/closed.py",
            "own",
        ),
        ("z/bare.py", SAMPLE_CODE, None, None, None),
        ("", SAMPLE_CODE, None, None, None),
        (None, "Released under the MIT licence.", "MIT", None, "own"),
        (None, None, None, None, None),
    ]
    result_df = run_license_scan(spark, files).select(
        "path", "license", "license_path", "origin"
    )
    assert_rows(result_df, [(file[0], *file[2:]) for file in files])


def test_identifies_every_template_and_inherits_root_license(spark):
    files = [(f"d/{i}.txt", text, name) for i, (name, text) in enumerate(TEMPLATES)]
    files += [
        ("UNLICENSE", LICENSE_TEXTS["Unlicense"], "Unlicense"),
        ("d/e/f.c", SAMPLE_CODE, "Unlicense"),
    ]
    assert_rows(
        run_license_scan(spark, files).select("path", "license"),
        [file[::2] for file in files],
    )


def test_similarity_matches_reference_tfidf_cosine(spark):
    templates = list(
        map(LicenseTemplate, "AB", ["license to use and use", "license to sell"])
    )

    def count_terms(text: str) -> Counter:
        return Counter([*(words := text.split()), *zip(words, words[1:])])

    def compute_tfidf(text: str) -> dict:
        doc_freq = {
            term: sum(term in count_terms(t.text) for t in templates)
            for term in count_terms(text)
        }
        idf = {
            term: math.log(1 + 2 / (n or math.sqrt(2))) for term, n in doc_freq.items()
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text = "a license to use and to use"
    cosine = sum(
        w * compute_tfidf(text).get(term, 0)
        for term, w in compute_tfidf(templates[0].text).items()
    )
    result = run_license_scan(spark, [("f", text)], templates=templates).first()
    assert (result.license, result.similarity) == ("A", pytest.approx(cosine))


def test_empty_input_returns_no_rows(spark):
    assert_rows(run_license_scan(spark, []), [])


def test_template_must_contain_a_legal_keyword(spark):
    template = LicenseTemplate("House", "Share this with anyone you like.")
    with pytest.raises(ValueError, match="House"):
        run_license_scan(spark, [], templates=[template])
    result_df = run_license_scan(
        spark, [("f", template.text)], templates=[template], legal_words=["share"]
    )
    assert result_df.first().license == "House"
