"""Detect the license of every file in a source tree, using only built-in Spark functions.

Candidate passages must contain a legal keyword. They are the lines, paragraphs and comment blocks
anywhere in a file, the concatenation of its legal paragraphs, and the full text of a license file.
Each distinct passage is scored once against the templates by cosine similarity of sparse TF-IDF
vectors of unigrams and bigrams. A file with no match of its own inherits from the license file in
its nearest ancestor folder.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    log,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
)

from almoner.functions.columns import alias_columns
from almoner.llm.corpus import text_or_empty
from almoner.llm.frames import bind_once, create_literal_df
from almoner.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from almoner.relational.joins import lookup_join, get_shuffle_partitions
from almoner.relational.ranking import first_per_key
from almoner.sources.scratch import materialize

UNKNOWN_LICENSE = "NOASSERTION"

# Every template and candidate passage must contain at least one of these keywords.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "released",
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?\z"
)
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\R?)++"
_TERM_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"
_MATCH_COLUMNS = ["license", "similarity"]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.5,
    legal_words: Sequence[str] = LEGAL_KEYWORDS,
) -> DataFrame:
    """Return the ``license`` and its provenance for each row of ``files(doc_id, path, text)``.

    ``origin`` is ``own`` or ``inherited``, ``license_path`` is the file that matched, and
    ``similarity`` is its cosine similarity; all are null if there is no license. When a file or
    folder has several matches, the one with the most matching text is chosen, with ties broken by
    name. A license file that matches no template is ``NOASSERTION``, which is inherited in place of
    any license higher up the tree.

    Paths are split on ``/``, and a file with a null path inherits nothing. Null text is treated as
    empty, and long texts are searched in full. Each input row gets its own result, even with
    duplicate ids or paths. Other columns are ignored, and empty input returns no rows.
    """
    for name, text in templates:
        if not any(keyword in text.lower() for keyword in legal_words):
            raise ValueError(
                f"a template of {name} holds no legal word, and would never be found"
            )
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    passages = _extract_legal_passages(text_or_empty(), is_license_file, legal_words)
    scanned = files.select(
        "doc_id",
        "path",
        *alias_columns(
            file=monotonically_increasing_id(),
            is_license=is_license_file,
            passages=passages,
        ),
    )
    scanned = materialize(scanned, "passages")

    file_passages = scanned.select("file", explode("passages").alias("text"))
    passage_hash = unhex(md5("text")).alias("passage")
    # Scoring is far more expensive than the data size suggests, so repartition to use every task.
    # Spark would optimize this shuffle away if it used the same key as the previous one.
    unique_passages = (
        file_passages.select("text").distinct().select("text", passage_hash)
    )
    unique_passages = unique_passages.repartition(
        get_shuffle_partitions(files.sparkSession), "passage"
    )
    matches = materialize(
        _match_templates(unique_passages, templates, min_similarity), "matches"
    )
    best_match = min_by(
        struct(*_MATCH_COLUMNS, "matching"), struct(_best_match_order())
    ).alias("best")
    file_matches = lookup_join(
        file_passages.select("file", passage_hash), matches, "passage", "inner"
    )
    file_matches = file_matches.groupBy("file").agg(best_match)

    labeled = scanned.drop("passages").join(
        file_matches.select("file", "best.*"), "file", "left"
    )
    labeled = labeled.withColumn(
        "license", coalesce("license", when(labeled.is_license, UNKNOWN_LICENSE))
    )
    return _inherit_folder_licenses(materialize(labeled, "own-licenses"))


def _extract_legal_passages(
    text: Column, is_license_file: Column, legal_words: Sequence[str]
) -> Column:
    def has_keyword(passage: Column) -> Column:
        return bind_once(
            F.lower(passage),
            lambda lower: reduce(or_, map(lower.contains, legal_words)),
        )

    paragraphs = F.filter(split(text, r"\n[ \t\r]*+\n"), has_keyword)
    candidates = concat(
        split(text, "\n"),
        bind_once(
            paragraphs, lambda items: array_append(items, array_join(items, "\n\n"))
        ),
        regexp_extract_all(text, lit(_COMMENT_BLOCK_PATTERN), 0),
        array(when(is_license_file, text).otherwise("")),
    )
    return when(has_keyword(text), array_distinct(F.filter(candidates, has_keyword)))


def _term_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the log-scaled term ``frequency`` of each unigram and bigram in each text."""

    def with_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    normalized = replace(F.lower("text"), lit("licence"), lit("license"))
    words = regexp_extract_all(
        regexp_replace(normalized, r"\.0\b", ""), lit(_TERM_PATTERN), 0
    )
    terms = texts.select(*keys, explode(bind_once(words, with_bigrams)).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("frequency"))


def _match_templates(
    passages: DataFrame, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    """Return the best-matching template for each passage that reaches ``min_similarity``.

    Terms are weighted by inverse document frequency (IDF) over the templates. Out-of-vocabulary
    terms get the weight of an average term, so names and years in a notice do not dominate it.
    """
    rows = (
        {"template": i, **template._asdict()} for i, template in enumerate(templates)
    )
    template_df = create_literal_df(
        passages.sparkSession, rows, "template int, license string, text string"
    )
    template_df = _term_frequencies(template_df, ["template", "license"])
    idf = log(1 + len(templates) / count("*").over(Window.partitionBy("term")))
    template_df = materialize(
        _l2_normalize(template_df.withColumn("rarity", idf), "template"), "templates"
    )

    terms = _term_frequencies(passages, ["passage"])
    terms = terms.join(
        broadcast(template_df.select("term", "rarity").distinct()), "term", "left"
    )
    terms = terms.fillna({"rarity": math.log(1 + math.sqrt(len(templates)))})
    postings = template_df.select(
        "term", "template", "license", *alias_columns(theirs="weight", size="norm")
    )
    similarities = (
        _l2_normalize(terms, "passage")
        .join(broadcast(postings), "term")
        .groupBy("passage", "template", "license", "size")
        .agg(F.round(F.sum(col("weight") * col("theirs")), 9).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
    )
    best = first_per_key(
        similarities, ["passage"], [desc("similarity"), "license", "template"]
    )
    return best.select(
        "passage", *_MATCH_COLUMNS, (best.similarity * best["size"]).alias("matching")
    )


def _l2_normalize(terms: DataFrame, key: str) -> DataFrame:
    weight = col("frequency") * col("rarity")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    return terms.withColumn("norm", norm).withColumn("weight", weight / col("norm"))


def _best_match_order() -> list[Column]:
    grants_no_rights = col("license").isin(ALL_RIGHTS_RESERVED, UNKNOWN_LICENSE)
    return [grants_no_rights, -col("matching"), col("license")]


def _inherit_folder_licenses(files: DataFrame) -> DataFrame:
    """Fill in missing licenses from the nearest ancestor folder that has a license file.

    Ancestors are joined once per distinct folder rather than once per file.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    files = files.withColumn(
        "folder", F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
    )
    folder_licenses = first_per_key(
        files.filter("is_license"), ["folder"], [*_best_match_order(), "path"]
    )
    license_info = struct(*_MATCH_COLUMNS, col("path").alias("license_path"))
    folder_licenses = folder_licenses.select(
        alias_columns(ancestor="folder", above=license_info)
    )

    depths = sequence(lit(0), size("folder"))
    ancestors = explode(transform(depths, lambda depth: F.slice("folder", 1, depth)))
    folders = (
        files.select("folder").dropna().distinct().withColumn("ancestor", ancestors)
    )
    candidates = lookup_join(folders, folder_licenses, "ancestor", "inner")
    nearest = candidates.groupBy("folder").agg(
        max_by("above", size("ancestor")).alias("above")
    )

    has_own_license = col("license").isNotNull()
    origin = when(has_own_license, "own").when(col("above").isNotNull(), "inherited")
    effective_license = when(has_own_license, license_info).otherwise(col("above"))
    resolved = lookup_join(files, nearest, "folder").withColumns(
        {"found": effective_license, "origin": origin}
    )
    return resolved.select("doc_id", "path", "found.*", "origin")
