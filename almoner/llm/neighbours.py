"""Nearest-neighbour search over balanced posting lists (Chen et al., NeurIPS 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are also
replicated to other nearby lists. Tasks find nearby centroids by traversing an in-memory graph. A
query probes the lists whose centroid distance is within a pruning ratio of the smallest one, so easy
queries probe few lists. Large or frequently probed lists are tiled across tasks to handle skew.

The pruning ratio is tuned for typical queries and gives no recall guarantee for outliers. An exact
pass therefore follows, scanning every row that could be as close as the current k-th neighbour.
For this pass, lists are partitioned into shells by distance to the centroid, so that a few outliers
do not force a scan of the whole list.

Inputs need the columns ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if
its id or vector is null, or if its vector is all zeros, contains a null or non-finite value, or does
not have the most common dimension. Rows are deduplicated by id, keeping the lexicographically
smallest vector. Empty input produces empty output.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    forall,
    lit,
    log2,
    pmod,
    size,
    try_divide,
    xxhash64,
)

from almoner.functions.columns import alias_columns
from almoner.llm.frames import freeing_shuffles, create_literal_df
from almoner.llm.kernels import centroids as kernels
from almoner.llm.kernels.centroids import CentroidGraph, Shells
from almoner.llm.neighbours_fitting import (
    fit_balanced_centroids,
    fit_boundary_ratio,
    pruning_ratio,
)
from almoner.relational.joins import get_shuffle_partitions, tile_skewed_keys
from almoner.relational.ranking import top_k_per_group
from almoner.sources.scratch import materialize

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_MIN_SAMPLE_PER_LIST = 8


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a vector index.

    Centroids and distance ratios are fitted on at most ``sample_rows`` rows, but all rows are
    indexed. The number of lists is the square root of the row count, capped at one per eight
    sampled rows. The ``boundary_share`` fraction of vectors closest to a cluster boundary is
    assigned to up to ``replicas`` lists.
    """

    sample_rows: int = 32_768
    replicas: int = 4
    boundary_share: float = 0.25
    target_recall: float = 0.98
    tile_rows: int = 1500
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """The ``postings(vec_id, vector, list, radius)`` table and the metadata for probing its lists.

    ``radius`` is a row's distance to the centroid of its primary list, and is null for replicas.
    """

    postings: DataFrame
    graph: CentroidGraph
    list_sizes: np.ndarray
    pruning_ratio: float
    settings: IndexSettings
    shells: Shells


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex | None:
    """Build an index over all valid rows, or return None if there are none."""
    vectors, n_vectors = _filter_to_modal_dimension(
        materialize(_get_valid_vectors(embeddings), "vectors")
    )
    if not n_vectors:
        return None
    sample_hash = xxhash64("vec_id", lit(settings.seed))
    sampled_df = vectors.filter(
        pmod(sample_hash, n_vectors) < 1.1 * settings.sample_rows
    )
    sample = kernels.to_matrix(
        sampled_df.orderBy(sample_hash).limit(settings.sample_rows).toArrow()["vector"]
    )

    n_lists = max(1, min(math.isqrt(n_vectors), len(sample) // _MIN_SAMPLE_PER_LIST))
    centroids = fit_balanced_centroids(
        sample, n_lists, np.random.default_rng(settings.seed)
    )
    graph = CentroidGraph.over(centroids)
    boundary_ratio = fit_boundary_ratio(sample, graph, settings.boundary_share)
    select_lists = partial(
        graph.homes, ratio=boundary_ratio, replicas=settings.replicas
    )
    probe_ratio = pruning_ratio(
        sample, centroids, select_lists(sample), settings.target_recall
    )

    postings = _assign_lists(vectors, graph, select_lists)
    agg_exprs = alias_columns(radius=F.max("radius"), rows=count("*"))
    shell_stats = postings.groupBy("list", _shell_index()).agg(*agg_exprs).toArrow()
    list_sizes = np.bincount(
        shell_stats["list"], shell_stats["rows"], len(centroids)
    ).astype(np.int64)
    shells = Shells(
        *(
            shell_stats.drop_null()[name].to_numpy()
            for name in ("list", "shell", "radius")
        )
    )
    return VectorIndex(postings, graph, list_sizes, probe_ratio, settings, shells)


def search(
    index: VectorIndex | None, queries: DataFrame, k: int = 10, exact: bool = True
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``(query_id, rank, vec_id, score)``.

    The score is the Euclidean distance in double precision, with ties broken by the smaller id. The
    row with the query's own id is excluded. With ``exact=False``, only lists within the pruning
    ratio are scanned, which is faster but may miss most neighbours of an outlier query.
    """
    if index is None:
        return create_literal_df(queries.sparkSession, [], _RESULT_SCHEMA)
    valid_queries = _get_valid_vectors(queries).filter(
        size("vector") == index.graph.centroids.shape[1]
    )
    select_lists = partial(
        index.graph.probes,
        ratio=index.pruning_ratio,
        sizes=index.list_sizes,
        min_rows=(k + 1) * index.settings.replicas,
    )
    probes = _assign_lists(valid_queries, index.graph, select_lists)
    tile_rows = index.settings.tile_rows
    approx_results = _search_lists(probes, index.postings, k, tile_rows)
    if not exact:
        return approx_results
    with freeing_shuffles(queries.sparkSession):
        approx_results = materialize(approx_results, "nearest")
    shell_probes = _find_candidate_shells(
        index, probes, approx_results.filter(col("rank") == k)
    )
    primary_postings = _get_primary_postings(index.postings).select(
        "vec_id", "vector", "list", _shell_index()
    )
    shell_results = _scan_tiles(
        shell_probes, primary_postings, ["list", "shell"], k, tile_rows
    )
    return _select_top_k(approx_results.drop("rank").unionByName(shell_results), k)


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 10, exact: bool = True
) -> float | None:
    """Return the recall@k of :func:`search`, using a brute-force scan as the ground truth."""
    valid_queries = _get_valid_vectors(queries).filter(
        size("vector") == index.graph.centroids.shape[1]
    )
    vectors = index.postings.dropDuplicates(["vec_id"])
    valid_queries, vectors = (
        materialize(df.withColumn("list", lit(0)), "all")
        for df in (valid_queries, vectors)
    )
    results = search(index, queries, k, exact).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    ground_truth = _search_lists(valid_queries, vectors, k, index.settings.tile_rows)
    ground_truth = ground_truth.join(results, results.columns[:2], "left")
    return ground_truth.agg(try_divide(count("hit"), count("*"))).first()[0]


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        alias_columns(vec_id=col("vec_id").cast("bigint"), vector="embedding")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("vector", lambda x: x != 0)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _filter_to_modal_dimension(vectors: DataFrame) -> tuple[DataFrame, int]:
    dimension_counts = vectors.groupBy(size("vector").alias("length")).count()
    dimension, n_vectors = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (0, 0)
    return vectors.filter(size("vector") == dimension), n_vectors


def _assign_lists(
    vectors: DataFrame, graph: CentroidGraph, select_lists: partial
) -> DataFrame:
    new_columns = {"list": lit(0).cast("bigint"), "radius": lit(None).cast("double")}
    schema = vectors.withColumns(new_columns).schema
    assignments = _repartition_by_hash(vectors, "vec_id").mapInArrow(
        kernels.make_list_assigner(graph.centroids, select_lists), schema
    )
    return materialize(assignments, "lists")


def _get_primary_postings(postings: DataFrame) -> DataFrame:
    return postings.filter(col("radius").isNotNull())


def _shell_index() -> Column:
    """Bucket ``radius`` on a log2 scale, so each shell's outer radius is twice the previous one's."""
    return ceil(log2(col("radius") + sys.float_info.min)).alias("shell")


def _find_candidate_shells(
    index: VectorIndex, probes: DataFrame, kth_neighbours: DataFrame
) -> DataFrame:
    """Return the shells that each query still needs to scan.

    A query with fewer than k neighbours so far has an unbounded search radius.
    """
    probes = probes.withColumnsRenamed({"vec_id": "query_id", "vector": "query"})
    scanned_lists = probes.groupBy("query_id").agg(
        collect_list("list").alias("scanned")
    )
    queries = _get_primary_postings(probes).join(scanned_lists, "query_id")
    search_radius = coalesce("score", lit(math.inf)).alias("reach")
    queries = queries.join(kth_neighbours, "query_id", "left").select(
        "query_id", "query", search_radius, "scanned"
    )
    new_columns = dict.fromkeys(["list", "shell"], lit(0).cast("bigint"))
    schema = queries.drop("scanned").withColumns(new_columns).schema
    assign_shells = kernels.make_shell_assigner(index.graph.centroids, index.shells)
    return materialize(
        _repartition_by_hash(queries, "query_id").mapInArrow(assign_shells, schema),
        "shells",
    )


def _repartition_by_hash(df: DataFrame, key: str) -> DataFrame:
    # Hash the key to force a shuffle. The rows were just grouped by it, so Spark would optimise
    # away a repartition on the key itself.
    return df.repartition(get_shuffle_partitions(df.sparkSession), xxhash64(key))


def _search_lists(
    probes: DataFrame, postings: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    probes = probes.select(
        *alias_columns(query_id="vec_id", query="vector", reach=lit(math.inf)), "list"
    )
    return _select_top_k(
        _scan_tiles(probes, postings.drop("radius"), ["list"], k, tile_rows), k
    )


def _scan_tiles(
    probes: DataFrame, postings: DataFrame, join_keys: list[str], k: int, tile_rows: int
) -> DataFrame:
    probes, postings, tile_key = tile_skewed_keys(
        probes, postings, join_keys, tile_rows
    )
    tiles = probes.groupBy(tile_key).cogroup(postings.groupBy(tile_key))
    return tiles.applyInArrow(
        kernels.make_knn_scanner(k), "query_id bigint, vec_id bigint, score double"
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    nearest = top_k_per_group(
        candidates.distinct(), ["query_id"], ["score", "vec_id"], k
    )
    return nearest.select("query_id", "rank", "vec_id", "score")
