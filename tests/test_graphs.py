"""Test connected components and shortest paths against a BFS reference on edge-case graphs."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from swipewatch.operators import joins, rings
from swipewatch.operators.graphs import find_component_roots, find_nearest_sources
from swipewatch.schema import LONG, build_schema
from swipewatch.storage import Scratch, create_literal_df
from tests.building import deliveries, collect_sorted_rows


class CountingScratch(Scratch):
    tables = 0

    def store(self, df):
        self.tables += 1
        return super().store(df)


def build_mixed_graph() -> tuple[list, list]:
    """Return edges and sources for a long chain, ring, star and sparse graph with random IDs."""
    rng = random.Random(4)
    nodes = rng.sample(range(10_000), 1000)
    chain = nodes[:600]
    ring = nodes[600:637]
    star = nodes[637:900]
    sparse = nodes[900:]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((star[0], n) for n in star[1:]),
    ]
    edges += {tuple(sorted(rng.sample(sparse, 2))) for _ in range(110)}
    return edges, [chain[0], chain[100], ring[5], star[7], star[8], *sparse[:3]]


def reference_shortest_paths(edges: list, sources: list) -> dict[int, tuple[int, int]]:
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    queue = sorted(sources)
    paths = {source: (0, source) for source in queue}
    for node in queue:
        distance, source = paths[node]
        unvisited = [
            neighbour for neighbour in neighbours[node] if neighbour not in paths
        ]
        paths |= dict.fromkeys(unvisited, (distance + 1, source))
        queue += unvisited
    return paths


def create_edges_df(spark, edges: list):
    return create_literal_df(spark, edges, build_schema(one=LONG, other=LONG))


def test_connected_components_converge_in_few_iterations(spark):
    edges, _ = build_mixed_graph()
    expected = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in expected:
            expected |= dict.fromkeys(reference_shortest_paths(edges, [node]), node)
    with CountingScratch() as scratch:
        actual = collect_sorted_rows(
            find_component_roots(create_edges_df(spark, edges), scratch), "node", "root"
        )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
    assert scratch.tables < 50


def test_shortest_paths_converge_in_few_iterations(spark):
    edges, sources = build_mixed_graph()
    sources_df = create_literal_df(spark, zip(sources), build_schema(node=LONG))
    unit_edges_df = create_edges_df(spark, edges).selectExpr("*", "1 AS length")
    with CountingScratch() as scratch:
        paths_df = find_nearest_sources(unit_edges_df, sources_df, scratch)
        actual = dict(collect_sorted_rows(paths_df, "node", "struct(distance, source)"))
    assert actual == reference_shortest_paths(edges, sources)
    assert scratch.tables < 50


def test_no_edges_are_dropped_when_hot_key_limit_is_exceeded(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    edges = [
        (hub, leaf)
        for hub, start in ((0, 1), (99, 40))
        for leaf in range(start, start + 40)
    ]
    edges_df = create_edges_df(spark, edges)
    sources_df = create_literal_df(spark, [(3,)], build_schema(node=LONG))
    with Scratch() as scratch:
        roots = collect_sorted_rows(
            find_component_roots(edges_df, scratch), "node", "root"
        )
        paths_df = find_nearest_sources(
            edges_df.selectExpr("*", "1 AS length"), sources_df, scratch
        )
        paths = dict(collect_sorted_rows(paths_df, "node", "struct(distance, source)"))
    assert roots == [(node, 0) for node in (*range(1, 80), 99)]
    assert paths == reference_shortest_paths(edges, [3])


@pytest.fixture
def household(spark):
    links = [
        ("a", "d1"),
        ("b", "d1"),
        ("b", "c"),
        ("e", "c"),
        ("c", ""),
        ("d", ""),
        (None, "d1"),
    ]
    rows = [
        {"customer_id": customer, "device_id": device} for customer, device in links
    ]
    fraud_fields = {"is_fraud": True, "amount": 6000.0}
    return deliveries(
        spark, *rows, *({"customer_id": customer, **fraud_fields} for customer in "ae")
    )


def test_only_non_empty_device_ids_link_customers(household):
    assert collect_sorted_rows(rings.find_device_sharing_groups(household), "*") == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "c", 1, 0),
        ("d", "d", 1, 0),
        ("e", "a", 3, 2),
    ]


def test_distance_ties_are_broken_by_smallest_source_id(household):
    assert collect_sorted_rows(rings.distance_to_fraud(household), "*") == [
        ("a", 0, "a"),
        ("b", 1, "a"),
        ("c", None, None),
        ("d", None, None),
        ("e", 0, "e"),
    ]
