"""Near-duplicate detection using SimHash fingerprints.

To find the groups, document text is read once and never shuffled. Fingerprints are deduplicated
before the search, which is exact: ``pigeonhole`` plans the probes, every candidate pair is verified,
and skewed buckets are split rather than truncated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    posexplode,
    size,
    struct,
)

from almoner.functions.columns import alias_columns
from almoner.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    pack_row,
    text_or_empty,
)
from almoner.llm.frames import create_literal_df, literal_structs
from almoner.llm.kernels import fingerprints as kernels
from almoner.llm.kernels.fingerprints import FINGERPRINT_BITS
from almoner.llm.pigeonhole import BitStatistics, BitPartition, plan_search
from almoner.relational.graph import connected_components
from almoner.relational.joins import lookup_join
from almoner.sources.scratch import materialize, materialize_with_metrics

_BUCKET_KEY = ["mask", "key"]


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprinting and matching settings. ``bucket_rows`` affects performance, not results."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    bucket_rows: int = 512


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.

    Only ASCII letters are lower-cased. A text shorter than one shingle is treated as a single
    shingle; null and empty texts have fingerprint 0 and are therefore grouped together. Long texts
    are not truncated. Duplicate rows are preserved, and sharing an id does not put rows in the same
    group. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, settings)
    min_ids = clusters.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component_ids = lookup_join(clusters, min_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id, with all columns, per :func:`find_near_duplicate_groups` group."""
    _, clusters = _cluster_fingerprints(docs, settings)
    canonical_keys = (
        clusters.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    keyed_docs = docs.select(*document_key(), pack_row()).dropDuplicates(
        DOCUMENT_KEY_COLUMNS
    )
    return keyed_docs.join(canonical_keys, DOCUMENT_KEY_COLUMNS, "left_semi").select(
        "row.*"
    )


def compute_bit_statistics(fingerprints: DataFrame, n_rows: int) -> BitStatistics:
    """Compute bit co-occurrence counts over all ``n_rows`` rows of ``fingerprints(fingerprint)``."""
    partial_counts = fingerprints.mapInArrow(
        kernels.count_bit_pairs, "counts array<bigint>"
    )
    pair_counts = np.zeros(FINGERPRINT_BITS * FINGERPRINT_BITS)
    for pair_index, total in (
        partial_counts.select(posexplode("counts")).groupBy("pos").sum("col").collect()
    ):
        pair_counts[pair_index] = total
    return BitStatistics(
        n_rows, pair_counts.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    )


def link_fingerprints(
    fingerprints: DataFrame, plan: list[BitPartition], settings: SimHashSettings
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints that are near duplicates.

    The edges give the same connected components as the full set of matching pairs. A retried task
    may choose different edges, so the result is materialized before it is read.
    """
    flips = [
        {"mask": _to_bitmask(p.bits), "flip": _to_bitmask(bits)}
        for p in plan
        for bits in p.flips()
    ]
    probes = fingerprints.select(
        "*", inline(literal_structs(flips, "mask bigint, flip bigint"))
    )
    probes = probes.selectExpr(
        "fingerprint", "mask", "(fingerprint & mask) ^ flip AS key"
    )

    rebucketed_probes = reduce(
        DataFrame.unionByName, _split_skewed_buckets(probes, settings)
    )
    buckets = rebucketed_probes.groupBy(_BUCKET_KEY).agg(
        collect_set("fingerprint").alias("members")
    )
    candidate_buckets = buckets.filter(size("members") > 1)
    edges = candidate_buckets.mapInArrow(
        kernels.make_candidate_verifier(settings.max_distance), "a bigint, b bigint"
    )
    return materialize(edges, "links")


def _cluster_fingerprints(
    docs: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each distinct fingerprint's first document and component."""
    texts = docs.select(
        *document_key(),
        *alias_columns(
            doc_id=col("doc_id").cast("bigint"), text=text_or_empty().cast("binary")
        ),
    )
    fingerprints = texts.mapInArrow(
        kernels.make_fingerprinter(settings.shingle_words, settings.seed),
        "id bigint, variant bigint, doc_id bigint, fingerprint bigint",
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    first_doc_aggs = alias_columns(
        first=F.min(struct(*DOCUMENT_KEY_COLUMNS)), first_id=F.min("doc_id")
    )
    clusters, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(*first_doc_aggs),
        "classes",
        count=count("*"),
    )
    distinct_fingerprints = clusters.select("fingerprint")
    plan = plan_search(
        compute_bit_statistics(distinct_fingerprints, metrics["count"]),
        settings.max_distance,
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, plan, settings)
    )
    clusters = clusters.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return fingerprints, clusters.withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _split_skewed_buckets(
    probes: DataFrame, settings: SimHashSettings
) -> Iterator[DataFrame]:
    """Yield the probes, repeatedly splitting buckets larger than ``bucket_rows``.

    A skewed bucket's unmasked bits are divided into ``max_distance + 1`` parts, and each part is
    added to the bucket key separately. Near duplicates match exactly on at least one part, so they
    still share a bucket. A bucket with too few unmasked bits is not split, since it can have only a
    few members per probe.
    """
    n_parts = settings.max_distance + 1
    can_split = bit_count("mask") <= FINGERPRINT_BITS - n_parts
    while True:
        bucket_sizes = probes.groupBy(_BUCKET_KEY).count()
        skewed_buckets = bucket_sizes.filter(
            (col("count") > settings.bucket_rows) & can_split
        ).drop("count")
        skewed_buckets, metrics = materialize_with_metrics(
            skewed_buckets, "crowded", masks=collect_set("mask")
        )
        if not metrics["masks"]:
            yield probes
            return
        yield lookup_join(probes, skewed_buckets, _BUCKET_KEY, "left_anti")

        part_masks = [
            {
                "mask": mask,
                "part": _to_bitmask(
                    [b for b in range(FINGERPRINT_BITS) if not mask >> b & 1][
                        i::n_parts
                    ]
                ),
            }
            for mask in metrics["masks"]
            for i in range(n_parts)
        ]
        part_masks = broadcast(
            create_literal_df(
                probes.sparkSession, part_masks, "mask bigint, part bigint"
            )
        )
        split_probes = lookup_join(
            probes, skewed_buckets, _BUCKET_KEY, "left_semi"
        ).join(part_masks, "mask")
        split_probes = split_probes.selectExpr(
            "fingerprint", "mask | part AS mask", "key | (fingerprint & part) AS key"
        )
        probes = materialize(split_probes, "probes")


def _to_bitmask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bit positions set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
