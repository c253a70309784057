"""Connected components and link chain resolution in a logarithmic number of iterations."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from almoner.functions.columns import alias_columns
from almoner.kernels import stars
from almoner.relational.joins import lookup_join
from almoner.sources.scratch import materialize, materialize_with_metrics


def connected_components(
    edges: DataFrame, edges_per_batch: int = 1_000_000
) -> DataFrame:
    """Return ``(node, component)`` for each linked node in undirected bigint ``edges(a, b)``.

    The component id is the id of one of its nodes. Each iteration contracts the graph twice: every
    task rewrites its edge batches as stars, and then every node merges into one of its neighbours.
    Merging into the lowest neighbour collapses a star in one step, while merging in hash order
    halves even a sorted path, so iterations alternate between the two.
    """
    parent_mappings = []
    for iteration in itertools.count():
        edges = edges.filter(col("a") != col("b"))
        edges = edges.select(
            alias_columns(a=least("a", "b"), b=greatest("a", "b"))
        ).distinct()
        edges = edges.mapInArrow(
            stars.make_star_contractor(edges_per_batch), "a bigint, b bigint"
        )
        edges, metrics = materialize_with_metrics(edges, "edges", edges=count("*"))
        if not metrics["edges"]:
            break
        parents = materialize(_choose_parents(edges, iteration), "parents")
        parent_mappings.append(parents)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, parents.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.withColumn(endpoint, col("parent")).drop("parent")

    components = edges.select(alias_columns(node="a", component="b"))
    for parents in reversed(parent_mappings):
        parent_components = components.withColumnRenamed("node", "parent")
        components = lookup_join(parents, parent_components, "parent").select(
            "node", coalesce("component", "parent").alias("component")
        )
    return components


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Follow ``links(id, target)``, which has one row per id, from every id that has a target.

    Returns ``(id, status, target, hops)``. A chain is ``resolved`` if it reaches an id without a
    target, ``dangling`` if it reaches an unknown id, and a ``loop`` if it never terminates. Pointer
    jumping doubles the distance covered in each iteration. If no chain terminates in an iteration,
    all remaining chains are loops: any finite chain would have had a suffix short enough to
    terminate in that iteration.
    """
    has_target = col("target").isNotNull()
    pending = links.filter(has_target).select(
        "id",
        "target",
        *alias_columns(hops=lit(1).cast("bigint"), status=lit(None).cast("string")),
    )
    terminal_nodes = links.filter(~has_target).select(
        "id",
        *alias_columns(target="id", hops=lit(0).cast("bigint"), status=lit("resolved")),
    )
    finished = []
    while True:
        pointers = reduce(DataFrame.unionByName, [terminal_nodes, pending, *finished])
        chains, metrics = materialize_with_metrics(
            _jump_pointers(pending, pointers),
            "walks",
            walks=count("*"),
            ended=count("status"),
        )
        pending = chains.filter(col("status").isNull())
        if metrics["ended"] in (0, metrics["walks"]):
            finished.append(chains.fillna({"status": "loop"}))
            break
        finished.append(chains.filter(col("status").isNotNull()))

    is_resolved = col("status") == "resolved"
    resolved_cols = {name: when(is_resolved, col(name)) for name in ("target", "hops")}
    return reduce(DataFrame.unionByName, finished).select(
        "id", "status", *alias_columns(**resolved_cols)
    )


def _choose_parents(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, by this iteration's sort key."""
    sort_key = (
        (lambda endpoint: xxhash64(endpoint, lit(iteration))) if iteration % 2 else col
    )
    a, b = (
        struct(alias_columns(order=sort_key(endpoint), id=endpoint))
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        alias_columns(node=explode(array("a", "b")), first=least(a, b))
    )
    return candidates.groupBy("node").agg(F.min("first")["id"].alias("parent"))


def _jump_pointers(pending: DataFrame, pointers: DataFrame) -> DataFrame:
    """Extend each pending chain with the chain that starts at its current target."""
    successors = pointers.select(
        alias_columns(
            target="id", next_target="target", next_hops="hops", next_status="status"
        )
    )
    status = when(col("next_hops").isNull(), "dangling").otherwise(col("next_status"))
    return lookup_join(pending, successors, "target").select(
        "id",
        *alias_columns(
            target="next_target", hops=col("hops") + col("next_hops"), status=status
        ),
    )
