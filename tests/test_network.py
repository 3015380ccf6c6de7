"""Co-travel network reports against plain-Python graph algorithms."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest

from contrail import jobs
from contrail.operators import graph
from contrail.plans import reference_sql
from tests.oracle import duckdb_rows

PAIRS_SQL = reference_sql("total_shared_flights")
ALL_PAIRS_SQL = reference_sql("pair_flight_counts")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, *_ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "src long, dst long")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_triangles_on_a_small_graph(spark):
    # Two triangles sharing the edge 1-2, plus a pendant node 5.
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (4, 5)], "src long, dst long")
    for block in (1, 2, 2048):
        got = {r.node: r.triangles for r in graph.triangle_counts(edges, block).collect()}
        assert got == {1: 2, 2: 2, 3: 1, 4: 1, 5: 0}


def test_triangles_in_blocks_match_brute_force(spark):
    # A made-up dense graph, so that nodes have several out-neighbour blocks.
    rng = random.Random(5)
    pairs = {tuple(sorted(rng.sample(range(30), 2))) for _ in range(200)}
    adj = collections.defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    expected = {n: sum(1 for x in adj[n] for y in adj[n] if x < y and y in adj[x]) for n in adj}
    edges = spark.createDataFrame(sorted(pairs), "src long, dst long")
    got = {r.node: r.triangles for r in graph.triangle_counts(edges, 3).collect()}
    assert got == expected


def test_separation_hops_matches_bfs(spark, folder):
    _, pairs = duckdb_rows(folder, ALL_PAIRS_SQL)
    _, counts = duckdb_rows(
        folder,
        "SELECT passengerId FROM legs WHERE passengerId IS NOT NULL GROUP BY 1 "
        "ORDER BY count(*) DESC, passengerId LIMIT 2",
    )
    source = counts[1][0]
    adj = collections.defaultdict(set)
    for a, b, _ in pairs:
        adj[a].add(b)
        adj[b].add(a)
    dist, todo = {source: 0}, collections.deque([source])
    while todo:
        x = todo.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    got = {r.passengerId: r.hops for r in jobs.separation_hops(spark, folder).collect()}
    assert got == dist


def test_rank_settles_in_few_rounds(spark):
    # A made-up chain of 40 passengers: scores travel along it slowly.
    edges = [(k, k + 1, 3 + k % 4) for k in range(39)]
    weights = np.zeros((40, 40))
    for a, b, w in edges:
        weights[a, b] = weights[b, a] = w
    exact = np.linalg.solve(np.eye(40) - 0.85 * (weights / weights.sum(0)), np.full(40, 0.15 / 40))
    ranked = graph.pagerank(spark.createDataFrame(edges, "src long, dst long, flights long"), "flights", max_rounds=50)
    found = dict(ranked.select("node", "score").collect())
    assert np.allclose([found[k] for k in range(40)], exact, rtol=1e-6)


def test_few_edges_keep_the_groups_of_many_links(spark):
    links = [(node, other) for node in range(100, 150) for other in range(10)] + [(7, 5), (200, 199), (201, 200)]
    table = spark.createDataFrame(links, "node long, other long")
    edges = graph.few_edges(table, "node", "other")
    assert edges.count() == 50 + 9 + 3
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == dict.fromkeys([*range(10), *range(100, 150)], 0) | dict.fromkeys([199, 200, 201], 199)
