"""From raw documents to the token ids of a training mix.

Each stage takes a Spark session, the previous stage's output, and the input directory. All stages
except the last preserve the input schema. When run as a script, writes the ids to a new directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from almoner.llm import bpe, mixing, quality, simhash, substrings
from almoner.llm.corpus import read_corpus_table, resolve_tokenizer_path
from almoner.llm.frames import freeing_shuffles
from almoner.llm.queries import SOURCE_WEIGHTS, WORD_VOCABULARY
from almoner.session import build_session
from almoner.sources.scratch import materialize, remove_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 100 bytes that duplicate earlier text."""
    return substrings.deduplicate_substrings(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, drop or truncate documents so that each source reaches its target weight."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix with BPE and return ``(doc_id, ids)``."""
    return bpe.encode(docs, resolve_tokenizer_path(WORD_VOCABULARY))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with freeing_shuffles(spark):
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the table of ids"
    )
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.input).write.parquet(args.output)
    finally:
        remove_scratch(spark)


if __name__ == "__main__":
    main()
