"""Load and validate a Hugging Face ``tokenizers`` file, and broadcast it to the executors."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from almoner.llm.kernels.pieces import find_piece_boundaries
from almoner.llm.kernels.prefix_bpe import CHAR_TO_BYTE

# Pipeline steps used by tokenizers that drop whitespace, as serialized in their files.
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SUPPORTED_NORMALISERS = ({"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_WHITESPACE)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file, which only needs to exist on the driver.

    Supports byte-level BPE, with or without an end-of-word suffix. Other configurations are
    rejected, since encoding a text in pieces might give different ids than encoding it whole.
    """
    definition = Path(path).read_text(encoding="utf-8")
    if unsupported := _find_unsupported_components(json.loads(definition)):
        raise ValueError(f"{path}: unsupported {', '.join(unsupported)}")
    return spark.sparkContext.broadcast({"definition": definition})


def _find_unsupported_components(config: dict) -> list[str]:
    model = config["model"]
    *split_steps, last_step = _steps(config["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    checks = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and CHAR_TO_BYTE.keys() <= model["vocab"].keys(),
        "normalizer": all(
            s in _SUPPORTED_NORMALISERS
            for s in _steps(config["normalizer"], "normalizers")
        ),
        "pre_tokenizer": last_step["type"] == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps
        == ([] if last_step.get("use_regex", True) else [_WORD_PRE_TOKENIZER]),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
        "added_tokens": all(map(_is_unsplit_token, config["added_tokens"])),
    }
    return [name for name, is_supported in checks.items() if not is_supported]


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    return [] if component is None else component.get(sequence_key, [component])


def _is_unsplit_token(token: dict) -> bool:
    is_literal = not any(
        map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
    )
    return (
        is_literal
        and not find_piece_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
    )
