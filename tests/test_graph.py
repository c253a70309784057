"""Tests for connected components and link chains against pure-Python reference implementations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import collect_list

from almoner.plans.duplicates import contact_identity_clusters
from almoner.relational.graph import connected_components, resolve_link_chains
from tests.building import make_attribute, relation
from tests.comparing import assert_rows


@pytest.mark.parametrize("edges_per_batch", [3, 1_000_000])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_batch):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(-20, 100)] + [(500, n) for n in range(400, 600)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)
    ]

    expected: list[set[int]] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]

    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_batch
    )
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))


def test_resolve_link_chains_handles_cycles_and_dangling_links(spark):
    links = {n: n + 1 for n in range(100)} | {100: None}
    links |= {n: n + 1 for n in range(200, 240)}
    links |= {n: n + 1 for n in range(300, 320)} | {320: 310, 400: 400, 401: 400}

    def resolve_chain(start):
        node, hops = start, 0
        while links.get(node) is not None and hops <= len(links):
            node, hops = links[node], hops + 1
        if node not in links:
            return "dangling", None, None
        return ("resolved", node, hops) if links[node] is None else ("loop", None, None)

    resolved_df = resolve_link_chains(
        spark.createDataFrame(list(links.items()), "id long, target long")
    )
    assert_rows(
        resolved_df,
        [(start, *resolve_chain(start)) for start in links if links[start] is not None],
    )


def test_identity_clusters_ignore_placeholder_values(spark, tables):
    data_dir = tables(
        relations=[relation(contact_id) for contact_id in range(101, 150)],
        relation_attributes=[
            *(
                make_attribute(contact_id, "EA", "family@example.org")
                for contact_id in [*range(101, 121), 101]
            ),
            *(
                make_attribute(contact_id, "EA", "none@example.org")
                for contact_id in range(121, 142)
            ),
            make_attribute(999, "EA", "family@example.org"),
            make_attribute(120, "IB", "nl00test1 TESTNL2A"),
            make_attribute(149, "IB", "NL00TEST1"),
            make_attribute(148, "EA", "NL00TEST1"),
        ],
    )
    family_ids = [*range(101, 121), 149]
    assert_rows(
        contact_identity_clusters(spark, data_dir),
        [(n, 101, 21) if n in family_ids else (n, n, 1) for n in range(101, 150)],
    )
